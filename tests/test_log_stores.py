"""Stores that grow with the log, layout changes of streams, line numbers, and users' own functions."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shopstream.functions.registry import register_python_function, register_table_function
from shopstream.plans import audience, landing, log_stores, sources_of_visits
from shopstream.sources.track_lines import number_lines
from shopstream.streaming import upgrade, visitors
from tests.compare import assert_same_rows, duck
from tests.streams import run_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_active_visitors_match_sql(spark, folder):
    assert_same_rows(audience.active_visitor_report(spark, folder), duck(folder), audience.ACTIVE_VISITORS_SQL)


def test_shared_audiences_are_near_the_exact_ones(spark, folder):
    want = {r[:2]: r[2:] for r in duck(folder).sql(audience.SHARED_VISITORS_SQL).fetchall()}
    got = {(r.campaign_a, r.campaign_b): (r.total_estimate, r.shared_estimate)
           for r in audience.campaign_audience_overlap(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(x - y) <= 0.05 * want[k][0] for k, v in got.items() for x, y in zip(v, want[k]))


def test_summaries_of_large_audiences(spark):
    # Made-up visitors: two campaigns with 60,000 each, a third of them shared.
    views = spark.range(100_000).select(F.lit("2026-03-01").alias("date"), F.col("id").cast("string").alias("guid"), "id")
    views = views.where("id < 60000").withColumn("url", F.lit("/sale/a")).union(views.where("id >= 40000").withColumn("url", F.lit("/sale/b")))
    base = run_dir()
    audience.add_summaries(views, base, "v1")
    row = audience.shared_audiences(spark.read.parquet(f"{base}/summaries")).collect()[0]
    assert abs(row.total_estimate - 100_000) < 5000 and abs(row.shared_estimate - 20_000) < 5000


def write_logs(spark, source, folder, files=None):
    """Write the log table as text files; returns the lines by file."""
    lines = {}
    for row in spark.read.parquet(f"{source}/track_lines.parquet").orderBy("log_file", "line_no").collect():
        lines.setdefault(row.log_file, []).append(row.value)
    for name in sorted(lines)[files] if files else lines:
        path = f"{folder}/track_lines/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.writelines(line + "\n" for line in lines[name])
    return lines


def test_new_log_files_are_added_alone(spark, tiny, monkeypatch):
    folder, opened = run_dir(), []
    read = log_stores.read_track_text
    monkeypatch.setattr(log_stores, "read_track_text", lambda spark, paths: opened.append(len(paths)) or read(spark, paths))
    write_logs(spark, tiny, folder, slice(0, 40))
    first = {r.date: r.uv for r in audience.active_visitor_report(spark, folder).collect()}
    lines = write_logs(spark, tiny, folder, slice(40, None))
    assert_same_rows(audience.active_visitor_report(spark, folder), duck(tiny), audience.ACTIVE_VISITORS_SQL)
    assert opened == [40, len(lines) - 40] and first
    audience.active_visitor_report(spark, folder)
    assert len(opened) == 2
    _, base = log_stores.log_store(spark, folder, "visitor_days")
    exact = duck(tiny).sql(f"SELECT count(DISTINCT guid) FROM ({audience.TRACK_CLICKS_SQL}) c "
                           "WHERE url <> '' AND date BETWEEN '2026-03-03' AND '2026-03-05'").fetchall()[0][0]
    assert audience.visitors_between(spark, base, "2026-03-03", "2026-03-05") == exact


def test_text_lines_are_numbered_across_splits(spark, tiny):
    folder = run_dir()
    lines = write_logs(spark, tiny, folder)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        numbered = number_lines(spark, f"{folder}/track_lines")
        assert numbered.rdd.getNumPartitions() > 20
        got = {(r.log_file.split("/track_lines/")[1], r.line_no): r.value for r in numbered.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {(name, k): line for name, own in lines.items() for k, line in enumerate(own)}
    # The landed table finds every click at its place in the file.
    clicks = landing.track_log_landing(spark, folder).select("log_file", "line_no", "url", "tracktime").collect()
    assert len(clicks) > 500
    for r in clicks:
        pieces = lines[r.log_file.split("/track_lines/")[1]][r.line_no].split("\t")
        assert (pieces[1], pieces[17]) == (r.url, r.tracktime)


def test_layout_upgrade_matches_sql(spark, folder):
    assert_same_rows(upgrade.stream_layout_upgrade(spark, folder), duck(folder), upgrade.LAYOUT_UPGRADE_SQL)


def test_layout_upgrade_keeps_the_old_job(spark):
    from shopstream.sources.messages import parse_click_messages, parse_sourced_click_messages
    from shopstream.sources.topics import read_topic_stream
    from tests.streams import deliver
    t = "2016-09-04 00:00:01"
    # Made-up clicks: b comes under both layouts, c with and without a source.
    first, second = deliver([[f"{t},a,u", f"{t},b,u"]]), deliver([[f"{t},b,u,mail", f"{t},c,u"], [f"{t},c,u,ad", f"{t},a,u"], [f"{t},c,u,ad"]])
    old, base = run_dir(), run_dir()
    start_old = lambda: visitors.start_daily_uv(parse_click_messages(read_topic_stream(spark, first)), old)
    start_old()
    clicks = lambda: parse_sourced_click_messages(read_topic_stream(spark, second, max_files_per_trigger=1))
    for _ in range(2):  # a restart of the new version takes nothing over again
        upgrade.start_sourced_uv(clicks(), old, base)
        assert [tuple(r) for r in upgrade.sourced_uv_result(spark, base).collect()] == [("2016-09-04", 3, 2)]
    start_old()
    assert [r.uv for r in visitors.daily_uv_result(spark, old).collect()] == [2]


def test_traffic_sources_match_sql(spark, folder):
    assert_same_rows(sources_of_visits.traffic_source_report(spark, folder), duck(folder), sources_of_visits.TRAFFIC_SOURCE_SQL)


def test_users_name_sources_themselves(spark, tiny):
    name = register_python_function(spark, "by_length", lambda referer: pc.cast(pc.utf8_length(referer), pa.string()), "string")
    own = sources_of_visits.traffic_source_report(spark, tiny, naming=name)
    hosts = sources_of_visits.traffic_source_report(spark, tiny)
    total = lambda report: sorted(tuple(r) for r in report.groupBy("date").agg(F.sum("visits"), F.sum("pv")).collect())
    assert total(own) == total(hosts) and all(r.source.isdigit() for r in own.collect())


def test_table_functions_take_batches(spark):
    def halves(batch):
        yield pa.table({"half": pc.divide(batch.column("id"), 2)})
    register_table_function(spark, "halves", halves, "half bigint")
    spark.range(10).createOrReplaceTempView("ten")
    assert sorted(r.half for r in spark.sql("SELECT * FROM halves(TABLE(ten))").collect()) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
