"""Business-rule helpers: exact ratios, week numbers, month names, channel rules."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.functions import measures as M
from storelens.functions.sql_text import exact_ratio
from pyspark.sql import functions as F


def expected_ratio(n: Decimal, d: Decimal, scale: int):
    if d == 0:
        return None
    q = Fraction(n) / Fraction(d)
    sign = -1 if q < 0 else 1
    step = Fraction(1, 10**scale)
    units = (abs(q) / step + Fraction(1, 2)).__floor__()
    return (Decimal(sign * units) * Decimal(step.numerator) / Decimal(step.denominator)).quantize(
        Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP
    )


money = st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False)
counts = st.integers(min_value=0, max_value=10**12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=30), st.sampled_from([2, 4, 5, 6]))
def test_ratio_is_exact(spark, pairs, scale):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(12,2), d decimal(12,2)")
    got = [r[0] for r in df.select(M.ratio("n", "d", scale)).collect()]
    assert got == [expected_ratio(n, d, scale) for n, d in pairs]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(counts, counts), min_size=1, max_size=30), st.sampled_from([2, 3, 4]))
def test_sql_ratio_is_exact(pairs, scale):
    con = duckdb.connect()
    for n, d in pairs:
        got = con.execute(f"SELECT {exact_ratio(str(n), str(d), scale)}").fetchall()[0][0]
        assert got == expected_ratio(Decimal(n), Decimal(d), scale)


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (None, 2), (4, 3), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(M.percent_text("a", "b")).collect()]
    assert got == ["33.33%", None, None, "133.33%", "0.00%"]


def test_sunday_week_matches_strftime(spark):
    days = [date(1999, 12, 1) + timedelta(days=i) for i in range(3000)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", M.sunday_week(F.col("d").cast("timestamp_ntz")).alias("w")
    )
    for row in df.collect():
        assert row.w == int(row.d.strftime("%U")), row.d


def test_month_name_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int").select(
            M.month_name(F.make_timestamp_ntz(F.lit(2000), "m", F.lit(1), F.lit(0), F.lit(30), F.lit(0)))
        )
        assert [r[0] for r in df.collect()] == list(M.MONTH_NAMES)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_channel_rules_differ_for_untagged_search_visit(spark):
    df = spark.createDataFrame(
        [(None, "https://www.gsearch.example"), (None, None), ("bsearch", None), (None, ""),
         (None, "https://socialbook.example"), ("", "x")],
        "utm_source string, http_referer string",
    )
    rows = df.select(M.resolved_channel(), M.source_channel(), M.raw_channel()).collect()
    assert [tuple(r) for r in rows] == [
        ("gsearch", "Direct", "https://www.gsearch.example"),
        ("Direct", "Direct", "direct"),
        ("bsearch", "bsearch", "bsearch"),
        ("Other", "Direct", ""),
        ("socialbook", "Direct", "https://socialbook.example"),
        ("", "", ""),
    ]


def test_funnel_stage_rules(spark):
    urls = ["/home", "/Home", "/products", "/products/", "/the-otter", "/cart", "/billing-2",
            "/thank-you-for-your-order", None]
    df = spark.createDataFrame([(u,) for u in urls], "pageview_url string")
    rows = df.select(M.is_home(), M.is_product(), M.is_checkout(), M.is_completed()).collect()
    assert [tuple(r) for r in rows] == [
        (True, False, False, False), (False, False, False, False), (False, True, False, False),
        (False, False, False, False), (False, True, False, False), (False, False, True, False),
        (False, False, True, False), (False, False, False, True), (None, None, None, None),
    ]
