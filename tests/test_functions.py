"""Scalar cleaning and parsing expressions on edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from revkit.functions import text as T

CASES = [
    (T.clean_review_text, "<b>Nice</b>&nbsp;cable &amp; plug", "Nice cable & plug"),
    (T.clean_review_text, "&amp;lt;3 &amp;nbsp;", "<3 &nbsp;"),
    (T.clean_review_text, "&lt;b&gt;x", "<b>x"),
    (T.clean_review_text, "a < b and c > d", "a d"),
    (T.clean_review_text, "tab\there\x0bvt nbsp ", "tab here vt nbsp"),
    (T.parse_votes, "1,234", 1234),
    (T.parse_votes, None, 0),
    (T.parse_votes, "many", 0),
    (T.parse_votes, "3.5", 3),
    (T.parse_votes, " 7", 7),
    (T.parse_votes, "-1", -1),
    (T.parse_votes, "", 0),
    (T.parse_price, "$19.99", 19.99),
    (T.parse_price, "", None),
    (T.parse_price, "$1,299.99", None),
    (T.parse_price, "$5.00 - $9.00", None),
    (T.parse_price, "NaN", None),
    (T.clean_title, "<i>TV</i> 32&quot; &lt;new&gt;", 'TV 32" &lt;new&gt;'),
    (T.clean_category, "Camera &amp; Photo", "Camera & Photo"),
    (T.strip_tags, "<td>RAM</td><td>8</td>", "RAM8"),
    (T.clean_rank, '[">#12 in Audio"]', "#12 in Audio"),
    (T.extract_product_ids, "B0ABCDEFG1 0123456789 B0ABCDEFG1", ["B0ABCDEFG1", "B0ABCDEFG1"]),
    (lambda c: T.letters_only(c, "delete"), "Didn't re-charge!", "didnt recharge"),
    (lambda c: T.letters_only(c, "space"), "Didn't re-charge!", "didn t re charge"),
    (T.clamp_rating, 5.7, 5.0),
    (T.clamp_rating, None, None),
]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_scalar(spark, fn, value, expected):
    kind = "double" if isinstance(value, float) else "string"
    df = spark.createDataFrame([(value,)], f"v {kind}")
    got = df.select(fn(F.col("v")).alias("o")).first()["o"]
    assert got == expected


def test_descriptions_keep_empty_and_null(spark):
    df = spark.createDataFrame([(["<p>a&nbsp; b &amp;</p>", "", None],)], "v array<string>")
    assert df.select(T.clean_descriptions(F.col("v"))).first()[0] == ["a b &amp;", "", None]


def test_dates_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1388534399,), (1388534400,)], "e bigint")
        got = [r[0] for r in df.select(T.epoch_to_date(F.col("e"))).collect()]
        assert got == [datetime.date(2013, 12, 31), datetime.date(2014, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
