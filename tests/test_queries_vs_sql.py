"""Each query's result equals the same result stated in DuckDB SQL, on two data sets:
the smallest scale and a copy with nulls, repeated rows and repeated keys."""

import pytest

from shopstream.plans import (
    formats, joins, journeys, landing, messages, people, reports, restatements, warehouse)
from shopstream.streaming import landing as stream_landing
from shopstream.streaming import campaigns, cities, sales, seeded, visitors, visits, words
from tests.compare import assert_same_rows, duck

CASES = {
    "daily_visit_report": (reports.daily_visit_report, reports.DAILY_VISIT_REPORT_SQL),
    "daily_pv_uv": (reports.daily_pv_uv, reports.DAILY_PV_UV_SQL),
    "session_rollup": (reports.session_rollup, reports.SESSION_ROLLUP_SQL),
    "campaign_traffic_report": (reports.campaign_traffic_report,
                                reports.CAMPAIGN_TRAFFIC_REPORT_SQL),
    "url_campaign_lookup": (reports.url_campaign_lookup, reports.URL_CAMPAIGN_LOOKUP_SQL),
    "track_log_landing": (landing.track_log_landing, landing.TRACK_LOG_LANDING_SQL),
    "track_line_rejects": (landing.track_line_rejects_report, landing.TRACK_LINE_REJECTS_SQL),
    "click_user_join_report": (joins.click_user_join_report, joins.CLICK_USER_JOIN_SQL),
    "click_user_join_bucketed": (joins.click_user_join_bucketed, joins.CLICK_USER_JOIN_SQL),
    "click_join_literal_users": (joins.click_join_literal_users,
                                 joins.CLICK_JOIN_LITERAL_USERS_SQL),
    "users_parquet_query": (formats.users_parquet_query, formats.USERS_PARQUET_QUERY_SQL),
    "daily_visit_stats_warehouse": (warehouse.daily_visit_stats_warehouse,
                                    warehouse.DAILY_VISIT_STATS_WAREHOUSE_SQL),
    "hourly_visit_stats": (warehouse.hourly_visit_stats, warehouse.HOURLY_VISIT_STATS_SQL),
    "campaign_traffic_warehouse": (warehouse.campaign_traffic_warehouse,
                                   warehouse.CAMPAIGN_TRAFFIC_WAREHOUSE_SQL),
    "daily_visit_load": (warehouse.daily_visit_load, warehouse.DAILY_VISIT_LOAD_SQL),
    "click_message_rejects": (messages.click_message_rejects, messages.CLICK_MESSAGE_REJECTS_SQL),
    "order_message_rejects": (messages.order_message_rejects, messages.ORDER_MESSAGE_REJECTS_SQL),
    "area_daily_sales": (messages.area_daily_sales, messages.AREA_DAILY_SALES_SQL),
    "word_tokens": (messages.word_tokens, messages.WORD_TOKENS_SQL),
    "word_count_batch": (messages.word_count_batch, messages.WORD_COUNT_BATCH_SQL),
    "click_time_labels": (messages.click_time_labels, messages.CLICK_TIME_LABELS_SQL),
    "click_message_publish": (messages.click_message_publish, messages.CLICK_MESSAGE_PUBLISH_SQL),
    "order_message_publish": (messages.order_message_publish, messages.ORDER_MESSAGE_PUBLISH_SQL),
    "stream_click_landing": (stream_landing.stream_click_landing,
                             stream_landing.STREAM_CLICK_LANDING_SQL),
    "stream_order_landing": (stream_landing.stream_order_landing,
                             stream_landing.STREAM_ORDER_LANDING_SQL),
    "stream_word_count_job": (words.stream_word_count_job, words.STREAM_WORD_COUNT_SQL),
    "stream_area_running_sales_job": (sales.stream_area_running_sales_job,
                                      sales.STREAM_AREA_RUNNING_SALES_SQL),
    "stream_area_window_sales_job": (sales.stream_area_window_sales_job,
                                     sales.STREAM_AREA_WINDOW_SALES_SQL),
    "stream_area_window_sales_arrival": (sales.stream_area_window_sales_arrival,
                                         sales.STREAM_AREA_WINDOW_SALES_ARRIVAL_SQL),
    "stream_area_seeded_total_job": (seeded.stream_area_seeded_total_job,
                                     seeded.STREAM_AREA_SEEDED_TOTAL_SQL),
    "stream_daily_uv_job": (visitors.stream_daily_uv_job, visitors.STREAM_DAILY_UV_SQL),
    "stream_latest_batch_uv_job": (visitors.stream_latest_batch_uv_job,
                                   visitors.STREAM_LATEST_BATCH_UV_SQL),
    "daily_visit_report_landed": (landing.daily_visit_report_landed,
                                  reports.DAILY_VISIT_REPORT_SQL),
    "track_reject_summary": (messages.track_reject_summary, messages.TRACK_REJECT_SUMMARY_SQL),
    "label_traffic_report": (joins.label_traffic_report, joins.LABEL_TRAFFIC_REPORT_SQL),
    "hourly_traffic_report": (reports.hourly_traffic_report, reports.HOURLY_TRAFFIC_REPORT_SQL),
    "area_seeded_totals_batch": (messages.area_seeded_totals_batch,
                                 seeded.STREAM_AREA_SEEDED_TOTAL_SQL),
    "session_length_report": (reports.session_length_report, reports.SESSION_LENGTH_REPORT_SQL),
    "stream_campaign_traffic": (campaigns.stream_campaign_traffic,
                                campaigns.STREAM_CAMPAIGN_TRAFFIC_SQL),
    "stream_city_sales_job": (cities.stream_city_sales_job, cities.STREAM_CITY_SALES_SQL),
    "crawler_traffic_report": (journeys.crawler_traffic_report, journeys.CRAWLER_TRAFFIC_SQL),
    "session_funnel_report": (journeys.session_funnel_report, journeys.SESSION_FUNNEL_SQL),
    "visitor_retention_report": (journeys.visitor_retention_report, journeys.VISITOR_RETENTION_SQL),
    "order_campaign_credit": (journeys.order_campaign_credit, journeys.ORDER_CAMPAIGN_CREDIT_SQL),
    "user_activity_profile": (people.user_activity_profile, people.USER_ACTIVITY_SQL),
    "daily_visit_restatements": (restatements.daily_visit_restatements, restatements.VISIT_RESTATEMENTS_SQL),
    "stream_click_sessions": (visits.stream_click_sessions, visits.CLICK_SESSIONS_SQL),
    "stream_new_visitor_runs": (visits.stream_new_visitor_runs, visits.NEW_VISITOR_RUNS_SQL),
}


@pytest.mark.parametrize("dataset", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
