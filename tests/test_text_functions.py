"""Splitting, amount validation, campaign naming and time labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions import (campaign_name, encode_message, is_int32_text,
                                  register_campaign_function, split_fields, time_labels,
                                  utc_timestamp_from_text)


def java_split(s: str, sep: str) -> list[str]:
    """Brute-force split keeping empties, then drop trailing empty pieces."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = ["", " ", "   ", "a", "a b", "a  b", " a", "a ", "a b  ", "b  c ", "x\ty z", "é ü\n",
         "a\n ", "  a  b  "]


def test_split_matches_brute_force(spark):
    df = spark.createDataFrame([(c,) for c in CASES] + [(None,)], "v string")
    got = {r.v: r.p for r in df.select("v", split_fields("v", " ").alias("p")).collect()}
    for c in CASES:
        assert got[c] == java_split(c, " "), c
    assert got[None] is None


def test_split_commas(spark):
    df = spark.createDataFrame([("t,g,",), ("t,g,u,",), ("t,g,u,v",), (",,",), (",a",)], "v string")
    got = {r.v: r.p for r in df.select("v", split_fields("v", ",").alias("p")).collect()}
    assert got == {"t,g,": ["t", "g"], "t,g,u,": ["t", "g", "u"], "t,g,u,v": ["t", "g", "u", "v"],
                   ",,": [], ",a": ["", "a"]}


@pytest.mark.parametrize("text,ok", [
    ("0", True), ("-3", True), ("+5", True), ("007", True), ("2147483647", True),
    ("-2147483648", True), ("2147483648", False), ("5000000000", False), ("12.5", False),
    ("", False), ("n/a", False), (" 7", False), ("7 ", False), ("7\n", False), ("١٢", False)])
def test_int32_text(spark, text, ok):
    assert spark.range(1).select(is_int32_text(F.lit(text)).alias("x")).first().x is ok


def test_campaign_names(spark):
    urls = {"shop/sale/Promo3?x=1": "promo3", "x/wholesale/B2-x": "b2", "x/presale": None,
            "x/SALE/abc": None, "x/sale/": None, "x/sale/-a/sale/Zz9": "zz9",
            "x/sale/Über": None, "x/sale/abcÜ": "abc", "": None}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    fn = register_campaign_function(spark)
    rows = df.select("url", campaign_name("url").alias("a"),
                     F.expr(f"{fn}(url)").alias("b")).collect()
    for r in rows:
        assert r.a == urls[r.url] and r.b == urls[r.url], r


def test_exact_time_parse(spark):
    df = spark.createDataFrame([("2026-03-01 07:05:09",), ("7:05 PM",), ("2026-13-01 00:00:00",),
                                ("2026-03-01 07:05:09x",)], "t string")
    got = [r.ts for r in df.select(utc_timestamp_from_text("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 7, 5, 9) and got[1:] == [None, None, None]


def test_time_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 12, 19, 5),),
                                (dt.datetime(2026, 3, 2, 0, 5, 0),)], "ts timestamp")
    rows = df.select(*time_labels("ts")).collect()
    assert [tuple(r) for r in rows] == [("2026-03-01 12:19:05", "0:19 PM", "Sunday, March 1"),
                                        ("2026-03-02 00:05:00", "0:05 AM", "Monday, March 2")]


def test_encode_keeps_positions(spark):
    df = spark.createDataFrame([("t", None, "u")], "a string, b string, c string")
    assert df.select(encode_message(["a", "b", "c"]).alias("m")).first().m == "t,,u"


def test_url_like_filter_is_case_sensitive(spark):
    from shopstream.operators.traffic import filter_url_like
    df = spark.createDataFrame([("/sale/a",), ("/SALE/a",), ("/wholesale",), ("",)], "url string")
    assert sorted(r.url for r in filter_url_like(df).collect()) == ["/sale/a", "/wholesale"]


def test_distinct_estimate_counts_the_empty_value(spark):
    from shopstream.operators.traffic import distinct_estimate
    df = spark.createDataFrame([("d1", ""), ("d1", ""), ("d2", ""), ("d2", "a"), ("d3", "a")],
                               "date string, guid string")
    got = {r.date: r.n for r in df.groupBy("date").agg(distinct_estimate("guid").alias("n"))
           .collect()}
    assert got == {"d1": 1.0, "d2": 2.0, "d3": 1.0}


def test_time_labels_ignore_the_session_zone(spark):
    # 02:09 UTC on 8 March falls in the spring-forward gap of Los Angeles time.
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 9, 58),),
                                (dt.datetime(2026, 3, 8, 10, 30, 0),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = [tuple(r) for r in df.select(*time_labels("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [("2026-03-08 02:09:58", "2:09 AM", "Sunday, March 8"),
                    ("2026-03-08 10:30:00", "10:30 AM", "Sunday, March 8")]


def test_split_property_random_strings(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples: list[str] = []

    @settings(max_examples=400, database=None)
    @given(st.text(alphabet=[" ", ",", "\t", "a", "b", "é", "\n"], max_size=12))
    def collect(s):
        samples.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    rows = df.select("v", split_fields("v", " ").alias("sp"),
                     split_fields("v", ",").alias("cm")).collect()
    for r in rows:
        assert r.sp == java_split(r.v, " "), repr(r.v)
        assert r.cm == java_split(r.v, ","), repr(r.v)


def test_campaign_names_random_urls(spark):
    import re
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["sale/", "SALE/", "sale", "/", "a", "Z", "7", "-", "é", "?x=1",
                              "whole", "pre"])
    samples: list[str] = []

    @settings(max_examples=400, database=None)
    @given(st.lists(pieces, max_size=8).map("".join))
    def collect(url):
        samples.append(url)

    collect()

    def expected(url):
        m = re.search(r"sale/([a-zA-Z0-9]+)", url)
        return m.group(1).lower() if m else None

    df = spark.createDataFrame([(u,) for u in samples], "url string")
    for r in df.select("url", campaign_name("url").alias("c")).collect():
        assert r.c == expected(r.url), r.url


def test_int32_text_random_strings(spark):
    import re
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples: list[str] = []

    @settings(max_examples=400, database=None)
    @given(st.one_of(
        st.text(alphabet=["+", "-", "0", "1", "9", " ", ".", "e"], max_size=12),
        st.integers(min_value=-2**33, max_value=2**33).map(str)))
    def collect(s):
        samples.append(s)

    collect()

    def expected(s):
        return bool(re.fullmatch(r"[+-]?[0-9]+", s)) and -2**31 <= int(s) < 2**31

    df = spark.createDataFrame([(s,) for s in samples], "t string")
    for r in df.select("t", is_int32_text("t").alias("ok")).collect():
        assert r.ok is expected(r.t), repr(r.t)
