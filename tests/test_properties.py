"""Laws between reports, estimate accuracy, idempotent reruns and plan shape."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import joins, landing, reports, warehouse
from shopstream.streaming import sales, visitors
from shopstream.sources.track_lines import read_track_lines, track_line_rejects
from shopstream.sources.warehouse import read_track_log
from tests.compare import duck


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def test_report_laws(spark, mid):
    dvr = {r.date: r for r in reports.daily_visit_report(spark, mid).collect()}
    pvuv = {r.date: r for r in reports.daily_pv_uv(spark, mid).collect()}
    assert dvr.keys() == pvuv.keys()
    for d, r in dvr.items():
        assert r.second_num <= r.visits <= r.pv
        assert r.uv <= r.visits
        assert r.pv == pvuv[d].pv and r.uv <= pvuv[d].uv
    hourly = {}
    for r in warehouse.hourly_visit_stats(spark, mid).collect():
        hourly[r.date] = hourly.get(r.date, 0) + r.pv
    daily = {r.date: r.pv for r in warehouse.daily_visit_stats_warehouse(spark, mid).collect()}
    assert hourly == daily


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_uv_within_five_percent(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    exact = {r.date: r.uv for r in reports.daily_pv_uv(spark, data_dir).collect()}
    est = {r.date: r.uv_estimate for r in reports.approx_daily_uv(spark, data_dir).collect()}
    assert exact.keys() == est.keys()
    for d, uv in exact.items():
        assert abs(est[d] - uv) <= 0.05 * uv
    camp_exact = {(r.date, r.campaign): (r.uv, r.pv)
                  for r in reports.campaign_traffic_report(spark, data_dir).collect()}
    for r in reports.approx_campaign_uv(spark, data_dir).collect():
        uv, pv = camp_exact[(r.date, r.campaign)]
        assert r.pv == pv and abs(r.uv_estimate - uv) <= 0.05 * uv


def test_stream_estimates_and_watermarked_streams(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    exact = dict(con.sql(f"SELECT date, uv FROM ({visitors.STREAM_DAILY_UV_SQL}) q").fetchall())
    approx = {r.date: r.uv_estimate for r in visitors.approx_stream_daily_uv(spark, data_dir)
              .collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - u) <= 0.05 * u for d, u in exact.items())
    # Replayed in one batch nothing is late, so the watermarked streams agree
    # with the exact results.
    wm = {r.date: r.uv for r in visitors.stream_daily_uv_watermarked(spark, data_dir).collect()}
    parsable = {d: u for d, u in exact.items() if len(d) == 10 and d[:2] == "20"}
    assert {d: u for d, u in wm.items() if d in parsable} == parsable
    totals = {(r.date, r.area_id): r.total
              for r in sales.stream_area_sales_watermarked(spark, data_dir).collect()}
    batch = {(r.date, r.area_id): r.total
             for r in sales.stream_area_running_sales_job(spark, data_dir).collect()}
    assert totals == {k: v for k, v in batch.items() if k[0] in parsable}


def test_landing_rerun_replaces_output(spark, tiny):
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = read_track_lines(spark, f"{tiny}/track_lines.parquet")
    clicks1, _ = landing.land_track_lines(lines, folder)
    first = sorted(tuple(r) for r in landing.read_landed_clicks(spark, clicks1).collect())
    clicks2, rejects2 = landing.land_track_lines(lines, folder)
    second = landing.read_landed_clicks(spark, clicks2)
    assert sorted(tuple(r) for r in second.collect()) == first
    assert second.select("log_file", "line_no").distinct().count() == len(first)
    landed_rejects = sorted(tuple(r) for r in landing.read_landed_rejects(spark, rejects2).collect())
    assert landed_rejects == sorted(tuple(r) for r in track_line_rejects(lines).collect())
    # The earlier version is still there: replacing never deletes.
    assert landing.read_landed_clicks(spark, clicks1).count() == len(first)


def test_daily_load_rerun_is_idempotent(spark, tiny):
    folder = tempfile.mkdtemp(prefix="report-")
    history = spark.read.parquet(f"{tiny}/visit_history.parquet")
    log = read_track_log(spark, f"{tiny}/track_log.parquet", ds="2026-03-01", hour="18")
    results = []
    for attempt, table in enumerate(["report_a", "report_a", "report_b"]):
        # The third load registers the same location under a new name, as a
        # new session would: existing days are recovered, not re-seeded.
        warehouse.create_report_table(spark, table, folder, history)
        warehouse.load_daily_report(spark, table, folder, log, "2026-03-01", "18")
        results.append(sorted(tuple(r) for r in
                              spark.table(table).select(*warehouse.REPORT_COLUMNS).collect()))
    assert results[0] == results[1] == results[2]
    assert len({r[0] for r in results[0]}) == len(results[0])
    others = sorted(tuple(r) for r in history.where(F.col("date") != "2026-03-01")
                    .select(*warehouse.REPORT_COLUMNS).collect())
    assert [r for r in results[0] if r[0] != "2026-03-01"] == others


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_does_not_shuffle_clicks(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = joins.click_user_join_bucketed(spark, tiny)
        df.collect()
        plan = _plan(df).split("== Initial Plan ==")[0]
        # What is shuffled are users alone: once for the buckets, once to find the frequent ones.
        shuffled = [part.split("FileScan", 1)[1].split("\n")[0] for part in plan.split("Exchange hashpartitioning")[1:]]
        assert len(shuffled) == 2 and all("site_users" in scan for scan in shuffled), plan
        assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(reports.daily_visit_report(spark, tiny))
    assert "ReadSchema: struct<value:string>" in plan
    wplan = _plan(warehouse.daily_visit_stats_warehouse(spark, tiny))
    assert "ReadSchema: struct<url:string,guid:string,sessionid:string,ds:string>" in wplan
    assert "PushedFilters: [IsNotNull(url), Not(EqualTo(url,))]" in wplan


def test_daily_load_reads_one_partition(spark, tiny):
    df = read_track_log(spark, f"{tiny}/track_log.parquet", ds="2026-03-01", hour="18")
    plan = _plan(df)
    assert "EqualTo(ds,2026-03-01)" in plan and "EqualTo(hour,18)" in plan


def test_literal_join_broadcasts_small_side(spark, tiny):
    plan = _plan(joins.click_join_literal_users(spark, tiny))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_preview_rows_come_from_join(spark, tiny):
    full = {tuple(r) for r in joins.click_user_join_report(spark, tiny).collect()}
    prev = [tuple(r) for r in joins.join_preview_rows(spark, tiny).collect()]
    assert len(prev) == min(20, len(full)) and set(prev) <= full


def test_count_check(spark, tiny):
    assert reports.daily_visit_report(spark, tiny).where(F.col("pv") < 1).count() == 0


def test_daily_load_of_an_empty_day_removes_its_row(spark, tiny):
    folder = tempfile.mkdtemp(prefix="report-")
    history = spark.read.parquet(f"{tiny}/visit_history.parquet")
    day = sorted(r.date for r in history.collect())[0]
    log = read_track_log(spark, f"{tiny}/track_log.parquet", ds=day)
    assert log.count() == 0
    warehouse.create_report_table(spark, "report_empty_day", folder, history)
    warehouse.load_daily_report(spark, "report_empty_day", folder, log, day)
    dates = {r.date for r in spark.table("report_empty_day").collect()}
    assert day not in dates and len(dates) == history.count() - 1


def test_landed_report_prunes_to_requested_days(spark, tiny):
    folder = tempfile.mkdtemp(prefix="landing-")
    lines = read_track_lines(spark, f"{tiny}/track_lines.parquet")
    clicks, _ = landing.land_track_lines(lines, folder)
    full = {r.date: tuple(r) for r in landing.visit_report_from_landed(spark, clicks).collect()}
    day = sorted(full)[0]
    some = landing.visit_report_from_landed(spark, clicks, [day])
    assert [tuple(r) for r in some.collect()] == [full[day]]
    plan = _plan(some)
    assert re.search(r"PartitionFilters: \[[^\]]*date[^\]]*" + day, plan), plan
    assert "ReadSchema: struct<url:string,guid:string,sessionid:string>" in plan


def test_chunked_running_totals_match_brute_force(spark):
    import datetime as dt
    import random
    from shopstream.operators.sales import running_totals
    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        ts = t0 + dt.timedelta(seconds=rng.randrange(0, 600))  # many equal times
        rows.append((key, ts, rng.randrange(4), i, rng.randrange(-5, 100)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o bigint, v bigint")
    got = {r.o: r.running_total for r in
           running_totals(df, "k", ["ts", "p", "o"], "v", chunk_seconds=7).collect()}
    expected, acc = {}, {}
    for key, ts, p, o, v in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        acc[key] = acc.get(key, 0) + v
        expected[o] = acc[key]
    assert got == expected


def test_bucketed_store_rerun_keeps_old_files(spark, tiny):
    from shopstream.operators.joins import join_bucketed_clicks, store_clicks_bucketed
    folder = tempfile.mkdtemp(prefix="buckets-")
    clicks = reports.track_clicks(spark, tiny)
    users = spark.read.parquet(f"{tiny}/site_users.parquet")
    first = store_clicks_bucketed(clicks, "clicks_rerun_check", folder)
    a = sorted(tuple(r) for r in join_bucketed_clicks(spark.table("clicks_rerun_check"), users).collect())
    second = store_clicks_bucketed(clicks, "clicks_rerun_check", folder)
    b = sorted(tuple(r) for r in join_bucketed_clicks(spark.table("clicks_rerun_check"), users).collect())
    assert first != second and a == b
    assert spark.read.parquet(first).count() == clicks.count()


def test_partitioned_warehouse_log_prunes_to_one_hour(spark, tiny):
    folder = f"{tempfile.mkdtemp(prefix='warehouse-')}/track_log"
    flat = read_track_log(spark, f"{tiny}/track_log.parquet")
    flat.write.partitionBy("ds", "hour").parquet(folder)
    one = read_track_log(spark, folder, ds="2026-03-01", hour="18")
    plan = _plan(one)
    assert re.search(r"PartitionFilters: \[[^\]]*ds[^\]]*2026-03-01", plan), plan
    assert re.search(r"PartitionFilters: \[[^\]]*hour[^\]]*18", plan), plan
    expected = flat.where("ds = '2026-03-01' AND hour = '18'")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, expected.collect()))
    assert one.count() > 0


def test_landing_and_rejects_partition_the_input(spark, odd):
    lines = read_track_lines(spark, f"{odd}/track_lines.parquet")
    clicks, rejects = landing.land_track_lines(lines, tempfile.mkdtemp(prefix="landing-"))
    keys = ([(r.log_file, r.line_no) for r in landing.read_landed_clicks(spark, clicks).collect()]
            + [(r.log_file, r.line_no) for r in landing.read_landed_rejects(spark, rejects).collect()]
            + [(r.log_file, r.line_no) for r in lines.where(F.col("value") == "").collect()])
    assert sorted(keys) == sorted((r.log_file, r.line_no) for r in lines.collect())


def test_latest_batch_visitors_never_exceed_the_day(spark, odd):
    latest = {r.date: r.uv for r in visitors.stream_latest_batch_uv_job(spark, odd).collect()}
    daily = {r.date: r.uv for r in visitors.stream_daily_uv_job(spark, odd).collect()}
    assert latest.keys() == daily.keys()
    assert all(latest[d] <= daily[d] for d in daily)


def test_reports_reuse_the_current_landing(spark, tiny):
    import shutil
    folder = tempfile.mkdtemp(prefix="shop-")
    shutil.copyfile(f"{tiny}/track_lines.parquet", f"{folder}/track_lines.parquet")
    assert landing.current_landing(spark, folder) is None
    report = landing.daily_visit_report_landed(spark, folder).collect()
    first = landing.current_landing(spark, folder)
    assert first and landing.daily_visit_report_landed(spark, folder).collect() == report
    assert landing.current_landing(spark, folder) == first
    landing.track_log_landing(spark, folder)
    second = landing.current_landing(spark, folder)
    assert second > first
    # Another log in the same place makes the landing stale.
    read_track_lines(spark, f"{tiny}/track_lines.parquet").limit(50).toPandas().to_parquet(f"{folder}/track_lines.parquet")
    assert landing.current_landing(spark, folder) is None


def test_reports_read_plain_text_logs(spark, tiny):
    import os
    folder = tempfile.mkdtemp(prefix="logs-")
    os.mkdir(f"{folder}/track_lines")
    lines = [r.value for r in read_track_lines(spark, f"{tiny}/track_lines.parquet").collect()]
    for part in range(2):
        with open(f"{folder}/track_lines/log-{part}.txt", "w", encoding="utf-8", newline="") as out:
            out.writelines(line + "\n" for line in lines[part::2])
    from shopstream.plans.reports import daily_visit_report
    assert sorted(daily_visit_report(spark, folder).collect()) == sorted(daily_visit_report(spark, tiny).collect())
