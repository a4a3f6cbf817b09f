"""Persons behind cookies, stored clicks, and reports that daily loads restate."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopstream.operators.components import connected_components
from shopstream.plans import click_store, people
from shopstream.plans.reports import track_clicks
from shopstream.plans.restatements import daily_visit_restatements
from shopstream.session import path_kind
from shopstream.streaming import visits
from shopstream.streaming.__main__ import main
from tests.streams import deliver_by_partition, run_dir


def smallest_reachable(groups, nodes):
    """Union-find over groups of nodes."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for first, *others in groups:
        for other in others:
            low, high = sorted((root(first), root(other)))
            parent[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_loops(spark):
    edges = [(f"n{k:03}", f"n{k + 1:03}") for k in range(0, 70)] + [("y", "x"), ("x", "y"), ("x", "w")]
    found = connected_components(spark.createDataFrame([*edges, ("z", "z")], "a string, b string"), f"{run_dir()}/new")
    want = smallest_reachable(edges, {n for e in edges for n in e})
    assert {r.node: r.component for r in found.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long"), f"{run_dir()}/new").count() == 0


def test_persons_match_union_find(spark, tiny, odd):
    for data_dir in (tiny, odd):
        groups, guids = {}, set()
        for r in track_clicks(spark, data_dir).where("guid != ''").select("guid", "uid", "sessionid").distinct().collect():
            guids.add(r.guid)
            for key in (("u", r.uid), ("s", r.sessionid)):
                if key[1]:
                    groups.setdefault(key, []).append(r.guid)
        want = smallest_reachable(groups.values(), guids)
        got = people.visitor_identity_groups(spark, data_dir).collect()
        assert len(got) == len(guids) and {r.guid: r.person_id for r in got} == want
        people_of = list(want.values())
        assert all(r.guids == people_of.count(r.person_id) for r in got[:200])


def log_folder(tiny):
    """The log table of ``tiny`` as hourly text files, by load day."""
    files = {}
    for row in pq.read_table(f"{tiny}/track_lines.parquet").to_pylist():
        files.setdefault(row["log_file"], []).append(row["value"])
    days = {}
    for name, lines in files.items():
        days.setdefault(name.rsplit("/", 1)[-1][:8], []).append((name, "\n".join(lines) + "\n"))
    return days


def test_daily_loads_of_text_files_restate_the_report(spark, tiny):
    want = {(r.load_day, r.date): r for r in daily_visit_restatements(spark, tiny).collect()}
    days, folder = log_folder(tiny), tempfile.mkdtemp(prefix="log-")
    order = sorted(days)
    # The third day arrives last, after later ones were loaded.
    for batch in (order[:2], order[3:], order[2:3], []):
        for day in batch:
            for name, text in days[day]:
                os.makedirs(os.path.dirname(f"{folder}/track_lines/{name}"), exist_ok=True)
                with open(f"{folder}/track_lines/{name}", "w", encoding="utf-8", newline="") as f:
                    f.write(text)
        got = {(r.load_day, r.date): r for r in daily_visit_restatements(spark, folder).collect()}
    assert got == want


def test_later_and_longer_files_of_a_loaded_day_count(spark, tiny):
    want = {(r.load_day, r.date): r for r in daily_visit_restatements(spark, tiny).collect()}
    days, folder = log_folder(tiny), tempfile.mkdtemp(prefix="log-")
    files = [file for day in sorted(days) for file in days[day]]
    # First every other file, one of them half written; then all of them.
    for batch in ([(files[0][0], files[0][1][:len(files[0][1]) // 2]), *files[2::2]], [files[0], *files[1::2]]):
        for name, text in batch:
            os.makedirs(os.path.dirname(f"{folder}/track_lines/{name}"), exist_ok=True)
            with open(f"{folder}/track_lines/{name}", "w", encoding="utf-8", newline="") as f:
                f.write(text)
        got = {(r.load_day, r.date): r for r in daily_visit_restatements(spark, folder).collect()}
    assert got == want


def test_stored_clicks_are_found_again_and_renewed(spark, tiny, odd):
    folder = tempfile.mkdtemp(prefix="shop-")
    shutil.copyfile(f"{tiny}/track_lines.parquet", f"{folder}/track_lines.parquet")
    first = click_store.stored_clicks(spark, folder)
    files, rows = set(first.inputFiles()), first.count()
    name = click_store.store_name(spark, folder)
    spark.sql(f"DROP TABLE {name}")  # as in a new session, whose catalog is empty
    again = click_store.stored_clicks(spark, folder)
    assert set(again.inputFiles()) == files and again.count() == rows
    plan = again.where("has_uid").groupBy("uid").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    shutil.copyfile(f"{odd}/track_lines.parquet", f"{folder}/track_lines.parquet")
    renewed = click_store.stored_clicks(spark, folder)
    assert not files & set(renewed.inputFiles())
    assert renewed.count() == track_clicks(spark, odd).count()
    assert path_kind(spark, next(iter(files))) == "file"


def test_streams_do_not_depend_on_delivery(spark, tiny):
    whole = deliver_by_partition(f"{tiny}/click_feed.parquet")
    growing, sessions, runs = run_dir(), run_dir(), run_dir()
    parts = sorted(os.listdir(whole))
    for some in (parts[:3], parts[3:]):  # two starts, each with new files only
        for part in some:
            shutil.copyfile(f"{whole}/{part}", f"{growing}/{part}")
        assert main(["click_sessions", sessions, "--messages", growing]) == 0
        assert main(["visitor_runs", runs, "--messages", growing]) == 0

    def rows(df):
        return sorted(map(tuple, df.collect()))
    assert rows(visits.click_sessions_result(spark, sessions)) == rows(visits.stream_click_sessions(spark, tiny))
    assert rows(visits.visitor_runs_result(spark, runs)) == rows(visits.stream_new_visitor_runs(spark, tiny))


def test_frequent_users_are_stored_apart(spark):
    from shopstream.operators.joins import add_clicks_bucketed, join_bucketed_clicks, join_clicks_users, store_clicks_bucketed
    from tests.streams import run_dir
    # Made-up clicks: user 7 has a third of those with a user id, others have one or two each.
    def clicks(first, last):
        n = spark.range(first, last)
        uid = F.when(F.col("id") % 3 == 0, "7").when(F.col("id") % 5 == 0, "").otherwise((F.col("id") + 100).cast("string"))
        return n.select(uid.alias("uid"), F.lit("2026-03-01").alias("date"), F.col("id").cast("string").alias("guid"), F.lit("u").alias("url"))
    users = spark.createDataFrame([("7", "busy"), ("101", "a"), ("102", None), ("1503", "late"), ("", "none")], "uid string, label string")
    store_clicks_bucketed(clicks(0, 1000), "clicks_split", run_dir())
    old = set(spark.table("clicks_split").inputFiles())
    add_clicks_bucketed(clicks(1000, 1500), "clicks_split")
    stored = spark.table("clicks_split")
    assert old < set(stored.inputFiles())
    assert {r.uid for r in stored.where("is_frequent").select("uid").distinct().collect()} == {"7"}
    joined = join_bucketed_clicks(stored, users)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, join_clicks_users(clicks(0, 1500), users).collect()))
    assert joined.where("uid = '7'").count() == 500
