"""Streams replayed batch by batch, checking what each batch emits.

Messages are invented for the test.  One batch cannot tell a per-batch count
from a cumulative one, so every case has at least two batches.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopstream.sources.messages import parse_click_messages, parse_order_messages
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming import sales, seeded, visitors, words
from shopstream.streaming.sinks import read_batches
from tests.streams import deliver, run_dir, stages_run

T = "2016-09-04 00:00:01"


def by_batch(spark, path, schema, cols):
    out = {}
    for r in read_batches(spark, path, schema).collect():
        out.setdefault(r.batch_id, []).append(tuple(r[c] for c in cols))
    return {k: sorted(v) for k, v in out.items()}


def test_word_count_per_batch(spark):
    folder = deliver([["a b a", "b  c "], ["a", "", " ", None]])
    base = run_dir()
    words.start_batch_word_count(read_topic_stream(spark, folder, max_files_per_trigger=1), base)
    got = sorted((r.batch_time.second, r.word, r["count"]) for r in
                 words.batch_word_count_result(spark, base).collect())
    assert got == sorted([(0, "a", 2), (0, "b", 2), (0, "c", 1), (0, "", 1),
                          (2, "a", 1), (2, "", 1)])


def test_word_counts_are_shuffled_once_into_one_file(spark):
    import glob
    folder = deliver([[" ".join(f"w{n}" for n in range(40))]] * 2)
    base = run_dir()
    query = words.start_batch_word_count(read_topic_stream(spark, folder, max_files_per_trigger=1), base)
    assert stages_run(spark, query) == 2 * 2  # two batches: each reads and counts within tasks, then adds up and writes
    assert [len(glob.glob(f"{base}/out/batch_id={n}/*/part-*")) for n in (0, 1)] == [1, 1]
    feed = spark.createDataFrame([(T, "a b a"), (None, "a"), (T, None)], "time string, value string")
    counts = words.batch_word_counts(feed.withColumn("timestamp", F.to_timestamp("time")))
    assert sorted((str(r.batch_time), r.word, r["count"]) for r in counts.collect()) == [
        ("2016-09-04 00:00:00", "a", 2), ("2016-09-04 00:00:00", "b", 1)]


def test_word_counts_are_added_up_only_over_several_batches(spark):
    import shutil
    folder = deliver([["a b a", None], ["a", ""]], step_seconds=0)
    growing, base = run_dir(), run_dir()
    for part, expected in enumerate([{"a": 2, "b": 1}, {"a": 3, "b": 1, "": 1}]):
        shutil.copy(f"{folder}/batch-{part:04d}.parquet", growing)
        words.start_batch_word_count(read_topic_stream(spark, growing), base)
        result = words.batch_word_count_result(spark, base)
        assert sorted((r.word, r["count"]) for r in result.collect()) == sorted(expected.items())
        assert ("Exchange" in result._jdf.queryExecution().executedPlan().toString()) == (part > 0)


def test_daily_uv_cumulative_and_latest_batch(spark):
    batches = [[f"{T},a,u", f"{T},b,u", f"{T},a,u"],
               [f"{T},b,u", f"{T},c,u,", f"{T},d,", f"{T},e,u,v"],
               [f"{T},,u"]]
    folder = deliver(batches)
    base = run_dir()
    clicks = parse_click_messages(read_topic_stream(spark, folder, max_files_per_trigger=1))
    visitors.start_daily_uv(clicks, base)
    # Each batch writes the visitors it sees first; the day's count is their sum.
    assert by_batch(spark, f"{base}/out", visitors.NEW_VISITORS_SCHEMA,
                    ["date", "new_visitors"]) == {
        0: [("2016-09-04", 2)], 1: [("2016-09-04", 1)], 2: [("2016-09-04", 1)]}
    assert [tuple(r) for r in visitors.daily_uv_result(spark, base).collect()] == [
        ("2016-09-04", 4)]

    base2 = run_dir()
    clicks = parse_click_messages(read_topic_stream(spark, folder, max_files_per_trigger=1))
    visitors.start_latest_batch_uv(clicks, base2)
    per_batch = by_batch(spark, f"{base2}/out", visitors.BATCH_VISITORS_SCHEMA, ["date", "guid"])
    assert [v for _, v in sorted(per_batch.items())] == [
        [("2016-09-04", "a"), ("2016-09-04", "b")], [("2016-09-04", "b"), ("2016-09-04", "c")],
        [("2016-09-04", "")]]
    latest = visitors.latest_batch_uv_result(spark, base2).collect()
    assert [(r.date, r.batch_time.second, r.uv) for r in latest] == [("2016-09-04", 4, 1)]


def test_daily_uv_restart_resumes(spark):
    folder = deliver([[f"{T},a,u", f"{T},b,u"], [f"{T},b,u", f"{T},c,u"]])
    base = run_dir()
    only_first = f"{folder}/batch-0000.parquet"
    # First run sees one delivery; the restart sees both and must read only the new one.
    first = visitors.run_daily_uv(spark, only_first, base)
    assert [tuple(r) for r in first.collect()] == [("2016-09-04", 2)]
    second = visitors.run_daily_uv(spark, folder, base)
    assert [tuple(r) for r in second.collect()] == [("2016-09-04", 3)]


# Order messages made up for the test.
ORDER_BATCHES = [["1,7,10,2016-09-04 00:00:01", "1,8,5,2016-09-04 00:00:01",
                  "2,9,7,2016-09-04 00:00:01"],
                 ["1,7,20,2016-09-04 00:00:03"]]


def orders_stream(spark, folder):
    return parse_order_messages(read_topic_stream(spark, folder, max_files_per_trigger=1))


def test_running_sales_emit_all_keys(spark):
    folder = deliver(ORDER_BATCHES)
    base = run_dir()
    sales.start_running_sales(orders_stream(spark, folder), base)
    got = by_batch(spark, f"{base}/out", sales.RUNNING_SALES_SCHEMA, ["area_id", "total"])
    assert got == {0: [("1", 15), ("2", 7)], 1: [("1", 35), ("2", 7)]}


def test_seeded_totals_per_message(spark):
    folder = deliver(ORDER_BATCHES)
    base = run_dir()
    seeds = spark.createDataFrame([("2016-09-04_1", 100), ("2016-09-04_9", 1),
                                   ("warmup", None)], "key string, total bigint")
    seeded.start_seeded_totals(orders_stream(spark, folder), seeds, base)
    # What each micro-batch gives, not only the final result.
    assert by_batch(spark, f"{base}/out", seeded.TOTAL_SCHEMA, ["offset", "day_area", "total"]) == {
        0: [(0, "2016-09-04_1", 110), (1, "2016-09-04_1", 115), (2, "2016-09-04_2", 7)], 1: [(3, "2016-09-04_1", 135)]}
    got = [(r.offset, r.day_area, r.total) for r in seeded.seeded_totals_result(spark, base).collect()]
    assert sorted(got) == [(0, "2016-09-04_1", 110), (1, "2016-09-04_1", 115), (2, "2016-09-04_2", 7),
                           (3, "2016-09-04_1", 135)]


def test_seeded_totals_restart_from_stored_totals(spark):
    import os
    import shutil
    # Made-up orders in three deliveries; the job stops after each.
    folder = deliver([["1,1,10," + T], ["1,2,5," + T, "2,3,7," + T], ["1,4,1," + T]])
    growing, base = run_dir(), run_dir()
    seeds = spark.createDataFrame([("2016-09-04_1", 100)], "key string, total bigint")
    for part in range(3):
        name = f"batch-{part:04d}.parquet"
        shutil.copy2(f"{folder}/{name}", f"{growing}/{name}")
        seeded.start_seeded_totals(orders_stream(spark, growing), seeds, base)
        # Neither other seeds nor messages already read count at the next start.
        seeds = spark.createDataFrame([("2016-09-04_1", 9999)], "key string, total bigint")
        os.remove(f"{growing}/{name}")
        shutil.rmtree(f"{base}/out/batch_id={part - 1}", ignore_errors=True)
    last = spark.read.schema(seeded.TOTAL_SCHEMA).parquet(f"{base}/out/batch_id=2").collect()
    assert [r.total for r in last] == [116]


def test_batches_are_merged_in_blocks(spark, monkeypatch):
    import shutil
    from shopstream.streaming import sinks
    monkeypatch.setattr(sinks, "BLOCK", 3)
    schema = visitors.NEW_VISITORS_SCHEMA
    tables = {None: run_dir(), ("date",): run_dir(), (): run_dir()}
    for n in range(8):
        rows = spark.createDataFrame([(f"d{n % 4}", n), ("all", n)], schema)
        for keys, base in tables.items():
            sinks.write_batch(rows, f"{base}/out", n, keys)
            if n == 4:  # the same batch again, as after a failure
                sinks.write_batch(rows, f"{base}/out", n, keys)
        got = sorted((r.batch_id, r.date, r.new_visitors) for r in read_batches(spark, f"{tables[None]}/out", schema).collect())
        assert got == sorted(x for k in range(n + 1) for x in ((k, f"d{k % 4}", k), (k, "all", k)))
        newest = {r.date: r.new_visitors for r in sinks.latest_per_key(spark, f"{tables['date',]}/out", schema, ["date"]).collect()}
        assert newest == {"all": n} | {f"d{k % 4}": k for k in range(n + 1)}
        last = sinks.last_complete_result(spark, f"{tables[()]}/out", schema).collect()
        assert sorted(map(tuple, last)) == sorted([("all", n), (f"d{n % 4}", n)])
    # Readers need no folder of a merged batch.
    for base in tables.values():
        for n in range(6):
            shutil.rmtree(f"{base}/out/batch_id={n}")
    assert read_batches(spark, f"{tables[None]}/out", schema).count() == 16
    assert sinks.latest_per_key(spark, f"{tables['date',]}/out", schema, ["date"]).count() == 5


def test_sliding_windows_on_order_time(spark):
    folder = deliver(ORDER_BATCHES)
    base = run_dir()
    orders = orders_stream(spark, folder).withColumn(
        "order_ts", F.to_timestamp("order_time"))
    sales.start_window_sales(orders, base, "order_ts")
    rows = sales.window_sales_result(spark, base).collect()
    got = sorted((r.area_id, r.window_end.second, r.total) for r in rows)
    expected = [("1", 2, 15)] + [("1", s, 35) for s in (4, 6, 8, 10)] + [("1", 12, 20)]
    expected += [("2", s, 7) for s in (2, 4, 6, 8, 10)]
    assert got == sorted(expected) and len(rows) == 11


def test_sliding_windows_share_one_shuffle_of_panes(spark):
    # Made-up orders around a full hour and midnight, some of one pane in several deliveries, with an empty area,
    # a repeated message and unreadable ones.
    folder = deliver([["1,7,10,2016-09-04 10:59:59", "1,8,5,2016-09-04 11:00:01", ",9,7,2016-09-04 23:59:58"],
                      ["1,7,20,2016-09-04 10:59:58", "1,8,5,2016-09-04 11:00:01", None, "", "1,2,x,2016-09-04 11:00:00"],
                      ["1,7,-4,2016-09-04 11:00:07", ",9,1,2016-09-05 00:00:00", "1,7,1,2016-09-04 11h"]])
    base = run_dir()
    orders = orders_stream(spark, folder).withColumn("order_ts", F.try_to_timestamp("order_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    sales.start_window_sales(orders, base, "order_ts")
    result = sales.window_sales_result(spark, base)
    expected = Counter()
    for area, amount, time in [("1", 10, "04 10:59:59"), ("1", 5, "04 11:00:01"), ("", 7, "04 23:59:58"), ("1", 20, "04 10:59:58"),
                               ("1", 5, "04 11:00:01"), ("1", -4, "04 11:00:07"), ("", 1, "05 00:00:00")]:
        second = int(dt.datetime.fromisoformat(f"2016-09-{time}+00:00").timestamp())
        for start in range(second - second % 2 - 8, second + 1, 2):
            expected[start, start + 10, f"2016-09-{time[:2]}", area] += amount
    seconds = result.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "date", "area_id", "total")
    assert sorted(map(tuple, seconds.collect())) == sorted((*key, total) for key, total in expected.items())
    # Panes are repeated for their windows only after the last shuffle.
    last_stage = result._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert "Expand" in last_stage


def test_pane_sums_are_shuffled_once_into_one_file(spark):
    import glob
    # Made-up orders of 40 areas, so that every shuffle partition has rows.
    folder = deliver([[f"{area},1,{area},{T}" for area in range(40)]] * 2)
    base = run_dir()
    query = sales.start_window_sales(orders_stream(spark, folder), base, "timestamp")
    assert stages_run(spark, query) == 2 * 2  # two batches: each reads and adds up within tasks, then adds up and writes
    assert [len(glob.glob(f"{base}/out/batch_id={n}/*/part-*")) for n in (0, 1)] == [1, 1]


def test_window_sums_are_grouped_by_the_start_alone(spark):
    orders = spark.createDataFrame([(T, "d", "1", 10), (T, "d", "1", 5), (None, "d", "1", 7), (T, "d", None, 3)],
                                   "time string, date string, area_id string, amount bigint")
    sums = sales.window_sales(orders.withColumn("time", F.to_timestamp("time")), "time", "2 seconds")
    got = [(str(r.window_start), str(r.window_end), r.date, r.area_id, r.total) for r in sums.collect()]
    window = ("2016-09-04 00:00:00", "2016-09-04 00:00:02")
    assert sorted(got, key=lambda r: r[-1]) == [(*window, "d", None, 3), (*window, "d", "1", 15)]
    assert "named_struct" not in sums._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("delivery", ["by arrival", "by partition"])
def test_results_do_not_depend_on_batching(spark, tiny, delivery):
    """Topics delivered in parts, one per trigger, end with the same results
    as the single-batch replays, also if one topic partition comes after the other."""
    from tests.compare import assert_same_rows, duck
    from tests.streams import deliver_by_partition, deliver_table
    con = duck(tiny)
    clicks_dir, orders_dir, words_dir = (
        deliver_table(f"{tiny}/{topic}.parquet", 4) if delivery == "by arrival"
        else deliver_by_partition(f"{tiny}/{topic}.parquet")
        for topic in ("click_feed", "order_feed", "word_feed"))

    def clicks():
        return parse_click_messages(read_topic_stream(spark, clicks_dir, max_files_per_trigger=1))

    def orders():
        return orders_stream(spark, orders_dir)

    base = run_dir()
    visitors.start_daily_uv(clicks(), base)
    assert len(read_batches(spark, f"{base}/out", visitors.NEW_VISITORS_SCHEMA)
               .select("batch_id").distinct().collect()) >= 4
    assert_same_rows(visitors.daily_uv_result(spark, base), con, visitors.STREAM_DAILY_UV_SQL)

    base = run_dir()
    visitors.start_latest_batch_uv(clicks(), base)
    assert_same_rows(visitors.latest_batch_uv_result(spark, base), con,
                     visitors.STREAM_LATEST_BATCH_UV_SQL)

    from shopstream.streaming import campaigns
    base = run_dir()
    campaigns.start_campaign_traffic(clicks(), base)
    assert_same_rows(campaigns.campaign_traffic_result(spark, base), con,
                     campaigns.STREAM_CAMPAIGN_TRAFFIC_SQL)

    base = run_dir()
    sales.start_running_sales(orders(), base)
    assert_same_rows(sales.last_complete_result(spark, f"{base}/out", sales.RUNNING_SALES_SCHEMA),
                     con, sales.STREAM_AREA_RUNNING_SALES_SQL)

    base = run_dir()
    sales.start_window_sales(orders(), base, "timestamp")
    assert_same_rows(sales.window_sales_result(spark, base), con,
                     sales.STREAM_AREA_WINDOW_SALES_ARRIVAL_SQL)

    base = run_dir()
    seeds = spark.read.parquet(f"{tiny}/area_seed.parquet")
    seeded.start_seeded_totals(orders(), seeds, base)
    assert_same_rows(seeded.seeded_totals_result(spark, base), con, seeded.STREAM_AREA_SEEDED_TOTAL_SQL)

    base = run_dir()
    words.start_batch_word_count(read_topic_stream(spark, words_dir, max_files_per_trigger=1),
                                 base)
    assert_same_rows(words.batch_word_count_result(spark, base), con, words.STREAM_WORD_COUNT_SQL)


def test_landing_restart_neither_loses_nor_repeats(spark):
    from shopstream.streaming import landing
    # Made-up clicks, one malformed and one NULL message among them.
    folder = deliver([[f"{T},a,u1", "bad", f"{T},b,u2"], [f"{T},c,u3", None]])
    base = run_dir()
    first_only = f"{folder}/batch-0000.parquet"
    landing.start_click_landing(read_topic_stream(spark, first_only), base)
    landing.start_click_landing(read_topic_stream(spark, folder), base)
    clicks = landing.appended_rows(spark, f"{base}/clicks", landing.CLICK_TABLE_SCHEMA)
    rejects = landing.appended_rows(spark, f"{base}/rejects", landing.REJECT_SCHEMA)
    assert sorted(r.guid for r in clicks.collect()) == ["a", "b", "c"]
    assert sorted(r.reason for r in rejects.collect()) == ["field_count", "null"]


def test_replayed_batch_replaces_its_output(spark):
    from shopstream.streaming.sinks import appended_rows, batch_table_sink
    from shopstream.streaming.words import WORD_COUNT_SCHEMA
    path = f"{run_dir()}/out"
    sink = batch_table_sink(path)
    rows = [(dt.datetime(2026, 3, 1), "a", 1)]
    df = spark.createDataFrame(rows, WORD_COUNT_SCHEMA)
    sink(df, 0)
    sink(df, 0)  # the same batch again, as after a failure
    sink(spark.createDataFrame([(dt.datetime(2026, 3, 1), "b", 2)], WORD_COUNT_SCHEMA), 1)
    assert sorted(r.word for r in appended_rows(spark, path, WORD_COUNT_SCHEMA).collect()) == [
        "a", "b"]


def test_unrecorded_attempt_is_not_read(spark):
    import glob
    import shutil
    from shopstream.streaming.sinks import appended_rows, batch_table_sink
    from shopstream.streaming.visitors import NEW_VISITORS_SCHEMA as schema
    path = f"{run_dir()}/out"
    # A first attempt that stopped halfway: some of its files are there, but no record.
    half = f"{run_dir()}/half"
    spark.createDataFrame([("2026-03-01", 1)], schema).write.parquet(half)
    shutil.copytree(half, f"{path}/batch_id=0/attempt=00000000000000000000-dead")
    batch_table_sink(path)(spark.createDataFrame([("2026-03-01", 1), ("2026-03-02", 2)], schema).repartition(8), 0)
    assert sorted(r.date for r in appended_rows(spark, path, schema).collect()) == ["2026-03-01", "2026-03-02"]
    assert len(glob.glob(f"{path}/batch_id=0/attempt=*-*[!d]/part-*")) <= 2


def test_future_dates_close_no_days(spark):
    from shopstream.streaming.quarantine import FUTURE_SCHEMA
    from shopstream.streaming.sinks import appended_rows
    # Made-up clicks and orders; one of each is dated 2099.
    folder = deliver([[f"{T},a,u", "2099-01-01 00:00:00,b,u"], [f"{T},c,u"], [f"{T},d,u"]])
    base = run_dir()
    clicks = parse_click_messages(read_topic_stream(spark, folder, max_files_per_trigger=1))
    visitors.start_daily_uv_watermarked(clicks, base)
    assert {r.date: r.uv for r in visitors.daily_uv_result(spark, base).collect()} == {"2016-09-04": 3}
    assert [r.date for r in appended_rows(spark, f"{base}/rejects", FUTURE_SCHEMA).collect()] == ["2099-01-01"]
    folder = deliver([[f"1,1,10,{T}", "1,2,5,2099-01-01 00:00:00"], [f"1,3,7,{T}"], [f"1,4,1,{T}"]])
    base = run_dir()
    sales.start_watermarked_sales(orders_stream(spark, folder), base)
    got = sales.latest_per_key(spark, f"{base}/out", sales.AREA_SALES_SCHEMA, ["date", "area_id"]).collect()
    assert [tuple(r) for r in got] == [("2016-09-04", "1", 18)]


def test_watermarked_visitors_ignore_very_late_messages(spark):
    # Invented clicks: day 4 arrives first, then a click for 26 August, nine days late.
    late = "2016-08-26 10:00:00"
    fresh = "2016-09-04 10:00:00"
    folder = deliver([[f"{fresh},a,u", f"{fresh},b,u"], [f"{fresh},c,u"],
                      [f"{late},z,u", f"{fresh},d,u"]])
    base = run_dir()
    clicks = parse_click_messages(read_topic_stream(spark, folder, max_files_per_trigger=1))
    visitors.start_daily_uv_watermarked(clicks, base)
    got = {r.date: r.uv for r in visitors.daily_uv_result(spark, base).collect()}
    assert got == {"2016-09-04": 4}

    base = run_dir()
    clicks = parse_click_messages(read_topic_stream(spark, folder, max_files_per_trigger=1))
    visitors.start_daily_uv(clicks, base)
    exact = {r.date: r.uv for r in visitors.daily_uv_result(spark, base).collect()}
    assert exact == {"2016-09-04": 4, "2016-08-26": 1}


def test_running_sales_job_quarantines_invalid_orders(spark, tiny):
    from shopstream.streaming.landing import REJECT_SCHEMA
    from shopstream.streaming.sinks import appended_rows
    from tests.compare import assert_same_rows, duck
    from shopstream.plans.messages import ORDER_MESSAGE_REJECTS_SQL
    from shopstream.session import job_dir
    import glob
    sales.stream_area_running_sales_job(spark, tiny).collect()
    runs = sorted(glob.glob(f"{job_dir(spark, 'stream_area_running_sales_job', tiny)}/run-*"))
    rejects = appended_rows(spark, f"{runs[-1]}/quarantine/rejects", REJECT_SCHEMA)
    assert_same_rows(rejects, duck(tiny), ORDER_MESSAGE_REJECTS_SQL)


def test_landing_streams_account_for_every_message(spark, odd):
    from shopstream.sources.topics import read_topic
    from shopstream.streaming import landing
    from shopstream.streaming.sinks import appended_rows
    for topic, start, table, schema in [
            ("click_feed", landing.start_click_landing, "clicks", landing.CLICK_TABLE_SCHEMA),
            ("order_feed", landing.start_order_landing, "orders", landing.ORDER_TABLE_SCHEMA)]:
        base = run_dir()
        start(read_topic_stream(spark, f"{odd}/{topic}.parquet"), base)
        landed = [(r.partition, r.offset) for r in
                  appended_rows(spark, f"{base}/{table}", schema).collect()]
        rejected = [(r.partition, r.offset) for r in
                    appended_rows(spark, f"{base}/rejects", landing.REJECT_SCHEMA).collect()]
        feed = [(r.partition, r.offset) for r in
                read_topic(spark, f"{odd}/{topic}.parquet").collect()]
        assert sorted(landed + rejected) == sorted(feed), topic


def test_watermarked_sales_ignore_very_late_orders(spark):
    # Made-up orders: day 4 first, then an order for 26 August, nine days late.
    fresh, late = "2016-09-04 10:00:00", "2016-08-26 10:00:00"
    folder = deliver([[f"1,1,10,{fresh}", f"2,2,5,{fresh}"], [f"1,3,7,{fresh}"],
                      [f"1,4,100,{late}", f"1,5,1,{fresh}"]])
    base = run_dir()
    sales.start_watermarked_sales(orders_stream(spark, folder), base)
    got = {(r.date, r.area_id): r.total for r in
           sales.latest_per_key(spark, f"{base}/out", sales.AREA_SALES_SCHEMA,
                                ["date", "area_id"]).collect()}
    assert got == {("2016-09-04", "1"): 18, ("2016-09-04", "2"): 5}


def test_window_sales_late_after_drops_only_with_a_watermark(spark):
    # Made-up orders: the third delivery carries an order an hour behind the others.
    t1, t2, old = "2016-09-04 10:00:01", "2016-09-04 10:00:03", "2016-09-04 09:00:01"
    folder = deliver([[f"1,1,10,{t1}"], [f"1,2,5,{t2}"], [f"1,3,100,{old}"]])
    totals = {}
    for late_after in (None, "1 minute"):
        base = run_dir()
        orders = orders_stream(spark, folder).withColumn("order_ts", F.to_timestamp("order_time"))
        sales.start_window_sales(orders, base, "order_ts", late_after=late_after)
        totals[late_after] = sum(r.total for r in sales.window_sales_result(spark, base).collect())
    assert totals[None] == 5 * (10 + 5 + 100)
    assert totals["1 minute"] == 5 * (10 + 5)


def test_command_line_reads_only_new_messages(spark):
    import shutil
    from shopstream.streaming.__main__ import main
    # Made-up clicks; the second delivery arrives after the first run.
    folder = deliver([[f"{T},a,u", f"{T},b,u"], [f"{T},b,u", f"{T},c,u"]])
    growing, base = run_dir(), run_dir()
    for part, uv in (("batch-0000.parquet", 2), ("batch-0001.parquet", 3)):
        shutil.copy(f"{folder}/{part}", growing)
        assert main(["daily_uv", base, "--messages", growing]) == 0
        assert [r.uv for r in visitors.daily_uv_result(spark, base).collect()] == [uv]
    assert by_batch(spark, f"{base}/out", visitors.NEW_VISITORS_SCHEMA, ["new_visitors"]) == {0: [(2,)], 1: [(1,)]}
