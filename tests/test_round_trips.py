"""Encoding and parsing undo each other; strict parsing fails on bad input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopstream.sources import messages as msg
from shopstream.sources.topics import published_messages, publish_messages, read_topic
from shopstream.sources.track_lines import parse_track_lines
from shopstream.sources.warehouse import read_track_log
from tests.streams import run_dir


def _as_feed(df):
    return df.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"), "key", "value")


def test_click_messages_round_trip(spark, odd):
    log = read_track_log(spark, f"{odd}/track_log.parquet")
    folder = run_dir()
    publish_messages(msg.click_messages_from_log(log), "site_clicks", folder=folder)
    sent = published_messages(spark, folder, "site_clicks")
    assert sent.count() == log.count()
    assert sent.where(F.col("key").isNotNull()).count() == 0
    parsed = {(r.event_time, r.guid, r.url) for r in
              msg.parse_click_messages(_as_feed(sent)).collect()}
    clean = log.where(
        ~F.coalesce(F.col("tracktime"), F.lit("")).contains(",")
        & ~F.coalesce(F.col("guid"), F.lit("")).contains(",")
        & ~F.coalesce(F.col("url"), F.lit("")).contains(",")
        & (F.length(F.coalesce(F.col("tracktime"), F.lit(""))) >= 10)
        & (F.coalesce(F.col("url"), F.lit("")) != ""))
    expected = {(r.tracktime, r.guid or "", r.url) for r in clean.collect()}
    assert expected and expected <= parsed


def test_order_messages_republish_as_valid(spark, odd):
    orders = msg.parse_order_messages(read_topic(spark, f"{odd}/order_feed.parquet"))
    again = msg.parse_order_messages(_as_feed(msg.canonical_order_messages(orders)))
    cols = ["area_id", "order_id", "amount", "order_time"]
    first = sorted(tuple(r) for r in orders.select(*cols).collect())
    second = sorted(tuple(r) for r in again.select(*cols).collect())
    assert first == second


def test_strict_track_parse_fails_on_malformed_line(spark):
    good = "\t".join(["-"] * 17 + ["2026-03-01 10:00:00", "1"])
    df = spark.createDataFrame([("f", 1, good), ("f", 2, "truncated\tline"), ("f", 3, "")],
                               "log_file string, line_no bigint, value string")
    assert parse_track_lines(df).count() == 1
    with pytest.raises(PySparkException, match="malformed track-log line"):
        parse_track_lines(df, strict=True).collect()
    assert parse_track_lines(df.where("line_no <> 2"), strict=True).count() == 1


def test_strict_order_parse_names_the_reason(spark):
    # Invented messages: one valid order, one with a decimal amount.
    feed = _as_feed(spark.createDataFrame(
        [(None, "1,2,3,2026-03-01 10:00:00"), (None, "1,2,3.5,2026-03-01 10:00:00")],
        "key string, value string"))
    assert msg.parse_order_messages(feed).count() == 1
    with pytest.raises(PySparkException, match="unreadable order message: bad_amount"):
        msg.parse_order_messages(feed, strict=True).collect()


def test_every_job_is_listed_with_a_description():
    from shopstream.jobs import JOBS
    assert len(JOBS) >= 40
    for name, job in JOBS.items():
        assert (job.__doc__ or "").strip(), name


def test_json_people_always_has_the_corrupt_record_column(spark):
    import tempfile
    from shopstream.sources.formats import query_json_people
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up people, all well-formed.
    with open(f"{folder}/people.json", "w", encoding="utf-8") as f:
        f.write('{"name":"Ann","age":3}\n{"name":"Bo"}\n\n')
    df = query_json_people(spark, folder)
    assert df.columns == ["_corrupt_record", "age", "name"]
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(
        [(None, None, "Bo"), (None, 3, "Ann")], key=repr)


def test_command_line_writes_a_job_result(spark, tiny):
    import tempfile
    from shopstream.__main__ import main
    out = f"{tempfile.mkdtemp(prefix='cli-')}/report"
    assert main(["daily_pv_uv", tiny, "--output", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    from shopstream.plans.reports import daily_pv_uv
    assert written == sorted(tuple(r) for r in daily_pv_uv(spark, tiny).collect())


def test_json_lines_with_a_declared_schema(spark):
    import tempfile
    from shopstream.sources.formats import read_json_lines
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up people; the extra key is not in the declared schema.
    with open(f"{folder}/people.json", "w", encoding="utf-8") as f:
        f.write('{"name":"Ann","age":3,"city":"X"}\n{"name":"Bo"}\n')
    df = read_json_lines(spark, folder, "name string, age bigint")
    assert df.columns == ["name", "age"]
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(
        [("Ann", 3), ("Bo", None)], key=repr)
