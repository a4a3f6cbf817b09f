"""Every job of the library by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstream.plans import (
    audience, business, erasure, formats, items, joins, journeys, landing, messages, people, reports, restatements,
    segments, sources_of_visits, warehouse)
from shopstream.streaming import landing as stream_landing
from shopstream.streaming import campaigns, cities, sales, seeded, upgrade, visitors, visits, words

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "daily_visit_report": reports.daily_visit_report,
    "daily_pv_uv": reports.daily_pv_uv,
    "hourly_traffic_report": reports.hourly_traffic_report,
    "session_rollup": reports.session_rollup,
    "session_length_report": reports.session_length_report,
    "campaign_traffic_report": reports.campaign_traffic_report,
    "url_campaign_lookup": reports.url_campaign_lookup,
    "approx_daily_uv": reports.approx_daily_uv,
    "approx_campaign_uv": reports.approx_campaign_uv,
    "track_log_landing": landing.track_log_landing,
    "track_line_rejects": landing.track_line_rejects_report,
    "daily_visit_report_landed": landing.daily_visit_report_landed,
    "click_user_join_report": joins.click_user_join_report,
    "click_user_join_bucketed": joins.click_user_join_bucketed,
    "click_join_literal_users": joins.click_join_literal_users,
    "join_preview_rows": joins.join_preview_rows,
    "label_traffic_report": joins.label_traffic_report,
    "users_parquet_query": formats.users_parquet_query,
    "daily_visit_stats_warehouse": warehouse.daily_visit_stats_warehouse,
    "hourly_visit_stats": warehouse.hourly_visit_stats,
    "campaign_traffic_warehouse": warehouse.campaign_traffic_warehouse,
    "daily_visit_load": warehouse.daily_visit_load,
    "click_message_rejects": messages.click_message_rejects,
    "order_message_rejects": messages.order_message_rejects,
    "track_reject_summary": messages.track_reject_summary,
    "area_daily_sales": messages.area_daily_sales,
    "area_seeded_totals_batch": messages.area_seeded_totals_batch,
    "word_tokens": messages.word_tokens,
    "word_count_batch": messages.word_count_batch,
    "click_time_labels": messages.click_time_labels,
    "click_message_publish": messages.click_message_publish,
    "order_message_publish": messages.order_message_publish,
    "stream_city_sales_job": cities.stream_city_sales_job,
    "crawler_traffic_report": journeys.crawler_traffic_report,
    "session_funnel_report": journeys.session_funnel_report,
    "visitor_retention_report": journeys.visitor_retention_report,
    "order_campaign_credit": journeys.order_campaign_credit,
    "stream_click_landing": stream_landing.stream_click_landing,
    "stream_order_landing": stream_landing.stream_order_landing,
    "stream_word_count_job": words.stream_word_count_job,
    "stream_area_running_sales_job": sales.stream_area_running_sales_job,
    "stream_area_window_sales_job": sales.stream_area_window_sales_job,
    "stream_area_window_sales_arrival": sales.stream_area_window_sales_arrival,
    "stream_area_sales_watermarked": sales.stream_area_sales_watermarked,
    "stream_area_seeded_total_job": seeded.stream_area_seeded_total_job,
    "stream_daily_uv_job": visitors.stream_daily_uv_job,
    "stream_daily_uv_watermarked": visitors.stream_daily_uv_watermarked,
    "approx_stream_daily_uv": visitors.approx_stream_daily_uv,
    "stream_latest_batch_uv_job": visitors.stream_latest_batch_uv_job,
    "stream_campaign_traffic": campaigns.stream_campaign_traffic,
    "visitor_identity_groups": people.visitor_identity_groups,
    "user_activity_profile": people.user_activity_profile,
    "daily_visit_restatements": restatements.daily_visit_restatements,
    "stream_click_sessions": visits.stream_click_sessions,
    "stream_new_visitor_runs": visits.stream_new_visitor_runs,
    "active_visitor_report": audience.active_visitor_report,
    "campaign_audience_overlap": audience.campaign_audience_overlap,
    "daily_business_report": business.daily_business_report,
    "traffic_source_report": sources_of_visits.traffic_source_report,
    "stream_layout_upgrade": upgrade.stream_layout_upgrade,
    "item_also_viewed": items.item_also_viewed,
    "visitor_segments": segments.visitor_segments,
    "deleted_user_erasure": erasure.deleted_user_erasure,
}
