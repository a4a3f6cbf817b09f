"""Suggestions of items, groups of visitors, and the erasure of deleted users."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.plans import erasure, items, segments
from shopstream.plans.published import publish
from tests.compare import assert_same_rows, duck
from tests.streams import run_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_suggestions_match_sql(spark, folder):
    assert_same_rows(items.item_also_viewed(spark, folder), duck(folder), items.ALSO_VIEWED_SQL)


def test_large_visits_are_compared_in_blocks(spark):
    # Made-up visits: one with 60 items, others with one to three of them.
    visits = {"all": range(60), "few": (3, 5, 58), "two": (5, 3), "one": (7,)}
    rows = [("2026-03-01", name, str(item)) for name, own in visits.items() for item in own]
    seen = spark.createDataFrame(rows, items.VISIT_ITEM_SCHEMA)
    want = {}
    for own in visits.values():
        for pair in combinations(sorted(map(str, own)), 2):
            want[pair] = want.get(pair, 0) + 1
    for block_items in (7, 1000):
        got = items.shared_visits(seen, block_items).collect()
        assert len(got) == len(want) and {(r.a, r.b): r.visits for r in got} == want


def spread(points, labels):
    """Sum of squared distances to the means, and the share of points nearer to another mean than to their own."""
    names = sorted(set(labels))
    means = np.array([points[labels == n].mean(axis=0) for n in names])
    squares = ((points[:, None] - means) ** 2).sum(axis=2)
    own = squares[np.arange(len(points)), np.searchsorted(names, labels)]
    return own.sum(), (own > squares.min(axis=1) + 1e-9).mean()


def best_spread(points, tries=60):
    """The smallest spread of five groups that many random starts find."""
    rng, best = np.random.default_rng(1), math.inf
    for _ in range(tries):
        means = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([points[labels == k].mean(axis=0) if (labels == k).any() else means[k] for k in range(5)])
        best = min(best, spread(points, labels)[0])
    return best


def test_segments_are_near_the_best_division(spark, folder):
    got = segments.visitor_segments(spark, folder)
    assert_same_rows(got.drop("segment"), duck(folder), segments.VIEWS_BY_KIND_SQL)
    rows = got.toPandas()
    counts, labels = rows[segments.KINDS].to_numpy(), rows.segment.to_numpy()
    assert set(labels) == {1, 2, 3, 4, 5}
    assert rows.groupby(segments.KINDS).segment.nunique().max() == 1
    total, misplaced = spread(np.log1p(counts), labels)
    assert misplaced <= 0.01 and total <= 1.05 * best_spread(np.log1p(counts))


def test_few_points_are_a_segment_each(spark):
    schema = "guid string, item_views bigint, sale_views bigint, order_views bigint, other_views bigint"
    rows = [("a", 1, 0, 0, 0), ("b", 1, 0, 0, 0), ("c", 0, 9, 0, 0), ("d", 0, 0, 0, 1)]
    got = {r.guid: r.segment for r in segments.segment_visitors(spark.createDataFrame(rows, schema), run_dir()).collect()}
    assert got["a"] == got["b"] and len(set(got.values())) == 3 and set(got.values()) <= {1, 2, 3, 4, 5}
    assert segments.segment_visitors(spark.createDataFrame([], schema), run_dir()).count() == 0


def test_erased_log_matches_sql(spark, folder):
    cleaned = erasure.deleted_user_erasure(spark, folder)
    assert_same_rows(cleaned, duck(folder), erasure.ERASED_LOG_SQL)


def test_only_days_with_deleted_users_are_written(spark):
    # Made-up clicks: user 9 is deleted and used cookie x, and once y, which belongs to user 1.
    rows = [("f", 0, "t", "u", "x", "s", "9", "2026-03-01"), ("f", 1, "t", "u", "x", "s", "", "2026-03-02"),
            ("f", 2, "t", "u", "y", "s", "1", "2026-03-03"), ("f", 3, "t", "u", "y", "s", "9", "2026-03-04"),
            ("f", 4, "t", "u", "", "s", "9", "2026-03-04"), ("f", 5, "t", "u", "z", "s", "", "2026-03-03")]
    users, path = spark.createDataFrame([("1",), (None,), ("09",)], "uid string"), f"{run_dir()}/log"
    spark.sql(f"CREATE TABLE log_to_clean ({erasure.LOG_DDL}) USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    publish(spark.createDataFrame(rows, erasure.LOG_DDL), "log_to_clean", path)

    def files():
        return {r.date: r.file for r in spark.table("log_to_clean").select("date", F.input_file_name().alias("file")).collect()}
    before, reader = files(), spark.table("log_to_clean").where("uid = '9'")
    assert reader.count() == 3
    assert erasure.erase_deleted_users("log_to_clean", path, users) == ["2026-03-01", "2026-03-02", "2026-03-04"]
    after = files()
    assert {d for d in before if before[d] == after[d]} == {"2026-03-03"}
    got = {r.line_no: (r.guid, r.sessionid, r.uid) for r in spark.table("log_to_clean").collect()}
    assert got == {0: ("", "", ""), 1: ("", "", ""), 2: ("y", "s", "1"), 3: ("y", "s", ""), 4: ("", "s", ""), 5: ("z", "s", "")}
    assert erasure.erase_deleted_users("log_to_clean", path, users) == [] and files() == after
