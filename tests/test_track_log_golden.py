"""Hand-computed reports over a small invented tracking log.

The eight lines cover lower-casing of campaign names, a session shared by two
visitors, an unanchored 'sale' match, a string join key with a leading zero,
an empty URL, upper-case 'SALE', empty session ids and a session crossing
midnight.  Further lines are malformed and must be quarantined.
"""

import pytest
from pyspark.sql import functions as F

from shopstream.operators import joins, traffic
from shopstream.plans.joins import LITERAL_USERS
from shopstream.sources.track_lines import (page_views, parse_track_lines,
                                            track_line_rejects)

D1, D2 = "2015-08-28", "2015-08-29"


def line(url, guid, sessionid, tracktime, uid):
    fields = ["-"] * 20
    fields[1], fields[5], fields[10], fields[17], fields[18] = url, guid, sessionid, tracktime, uid
    return "\t".join(fields)


# Log lines made up for the test.
GOOD = [
    line("/sale/Aa1", "g1", "s1", f"{D1} 18:00:01", "1"),
    line("/sale/aA1?x=1", "g2", "s1", f"{D1} 18:00:02", "1"),
    line("/wholesale/B2-x", "g2", "s2", f"{D1} 18:05:00", "2"),
    line("/presale", "g3", "s3", f"{D1} 19:00:00", "01"),
    line("", "g3", "s3", f"{D1} 19:00:05", "3"),
    line("/SALE/c3", "g4", "", f"{D1} 20:00:00", "8"),
    line("/home", "g5", "", f"{D1} 20:00:01", ""),
    line("/sale/aa1", "g1", "s1", f"{D2} 00:00:01", "7"),
]
# Deliberately malformed lines, made up for the test.
BAD = [
    ("short", "a\tb\tc"),
    ("spaces", "   "),
    ("clock_only", line("/x", "g9", "s9", "18:00:01", "1")),
    ("tabs_only", "\t" * 25),
    ("trailing_tabs_short", "a\tb" + "\t" * 30),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f", i, v) for i, v in enumerate(GOOD)]
    rows += [("f", 100 + i, v) for i, (_, v) in enumerate(BAD)]
    rows.append(("f", 200, ""))
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")


@pytest.fixture(scope="module")
def pv(lines):
    return page_views(parse_track_lines(lines))


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_pv_uv(pv):
    assert collect(traffic.daily_pv_uv(pv), ["date", "uv", "pv"]) == [(D1, 5, 6), (D2, 1, 1)]


def test_session_rollup(pv):
    got = collect(traffic.session_rollup(pv), ["date", "sessionid", "guid", "pv"])
    assert got == sorted([(D1, "s1", "g2", 2), (D1, "s2", "g2", 1), (D1, "s3", "g3", 1),
                          (D1, "", "g5", 2), (D2, "s1", "g1", 1)])


def test_daily_visit_stats(pv):
    got = collect(traffic.daily_visit_stats(pv), ["date", "uv", "pv", "second_num", "visits"])
    assert got == [(D1, 3, 6, 2, 4), (D2, 1, 1, 0, 1)]


def test_campaign_traffic(pv):
    got = traffic.campaign_traffic(pv).collect()
    assert sorted((r.date, r.campaign or "", r.uv, r.pv) for r in got) == sorted(
        [(D1, "aa1", 2, 2), (D1, "b2", 1, 1), (D1, "", 1, 1), (D2, "aa1", 1, 1)])
    assert any(r.campaign is None for r in got)


def test_literal_user_join(spark, lines):
    users = joins.users_from_values(spark, LITERAL_USERS)
    got = collect(joins.join_clicks_users(parse_track_lines(lines), users, small_users=True),
                  ["uid", "guid", "url"])
    assert got == sorted([("1", "g1", "/sale/Aa1"), ("1", "g2", "/sale/aA1?x=1"),
                          ("2", "g2", "/wholesale/B2-x"), ("3", "g3", ""),
                          ("7", "g1", "/sale/aa1")])


def test_rejects_and_partition_of_input(lines):
    rejects = {r.line_no: r.reason for r in track_line_rejects(lines).collect()}
    assert rejects == {100: "too_few_fields", 101: "too_few_fields", 102: "bad_time",
                       103: "too_few_fields", 104: "too_few_fields"}
    parsed = parse_track_lines(lines).count()
    empty = lines.where(F.col("value") == "").count()
    assert parsed + len(rejects) + empty == lines.count()


def test_missing_uid_and_short_hour(spark):
    value = "\t".join(["-"] * 17 + ["2015-08-28"])  # only 18 pieces, date without clock
    df = spark.createDataFrame([("f", 1, value)], "log_file string, line_no bigint, value string")
    row = parse_track_lines(df).first()
    assert (row.uid, row.hour, row.date) == ("", "", "2015-08-28")


def test_text_files_parse_like_the_table(spark, tiny):
    import tempfile
    from shopstream.sources.track_lines import read_track_lines, read_track_text
    table = read_track_lines(spark, f"{tiny}/track_lines.parquet")
    folder = tempfile.mkdtemp(prefix="log-text-")
    # Lines holding a line break cannot be stored one per text line.
    plain = table.where(~F.col("value").contains("\n") & ~F.col("value").contains("\r"))
    plain.select("value").write.mode("overwrite").text(folder)
    cols = ["date", "hour", "tracktime", "url", "guid", "sessionid", "uid"]
    from_text = sorted(tuple(r) for r in parse_track_lines(read_track_text(spark, folder))
                       .select(*cols).collect())
    from_table = sorted(tuple(r) for r in parse_track_lines(plain).select(*cols).collect())
    assert from_text == from_table and len(from_table) > 0


def test_one_pass_classification_agrees(lines):
    from shopstream.sources.track_lines import classify_track_lines
    rows = classify_track_lines(lines)
    cols = ["date", "hour", "tracktime", "url", "guid", "sessionid", "uid"]
    valid = sorted(tuple(r) for r in rows.where("reason IS NULL").select(*cols).collect())
    assert valid == sorted(tuple(r) for r in parse_track_lines(lines).select(*cols).collect())
    bad = {r.line_no: r.reason for r in rows.where("reason IS NOT NULL").collect()}
    assert bad == {r.line_no: r.reason for r in track_line_rejects(lines).collect()}


def test_landing_without_rejects(spark, lines):
    import tempfile
    from shopstream.plans import landing
    good_only = lines.where("line_no < 100")
    clicks, rejects = landing.land_track_lines(good_only, tempfile.mkdtemp(prefix="land-"))
    assert landing.read_landed_rejects(spark, rejects).count() == 0
    assert landing.read_landed_clicks(spark, clicks).count() == len(GOOD)
