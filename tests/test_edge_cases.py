"""Small changes to the golden store that probe the reports' exact semantics."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

from golden import build, golden_rows, ts

from storelens.plans.catalog import EXTRA_REPORTS, REPORTS, report


def run(tables, name):
    return [tuple(r) for r in report(name)(tables).collect()]


def one(tables, name):
    rows = run(tables, name)
    assert len(rows) == 1
    return rows[0]


def with_rows(spark, **changes):
    return build(spark, changes)


def extra_order(oid, sid, at, product=1, price="20.00", cogs="5.00"):
    return (oid, ts(at), sid, None, product, 1, D(price) if price else None, D(cogs) if cogs else None)


def test_second_order_in_a_session_counts_once_by_distinct_and_twice_by_rows(spark):
    rows = golden_rows()
    t = with_rows(spark, store_orders=rows["store_orders"] + [extra_order(9, 1, "2012-01-01 10:20:00")])
    volume = {(r[0], r[1]): r for r in run(t, "channel_device_volume")}
    conversion = {(r[0], r[1]): r for r in run(t, "channel_device_conversion")}
    assert volume[("desktop", "gsearch")][2] == 2
    assert conversion[("desktop", "gsearch")][2] == 3


def test_orders_of_unknown_sessions(spark):
    rows = golden_rows()
    base = build(spark)
    t = with_rows(spark, store_orders=rows["store_orders"] + [extra_order(9, 999, "2013-02-01 10:00:00"),
                                                              extra_order(10, None, "2013-02-01 11:00:00")])
    assert one(t, "total_revenue")[0] == D("250.00")
    assert one(t, "total_orders")[0] == 6
    for name in ("revenue_per_session", "average_order_value", "conversion_rate"):
        assert one(t, name) == one(base, name)


def test_pageview_of_unknown_session(spark):
    rows = golden_rows()
    base = build(spark)
    t = with_rows(spark, website_pageviews=rows["website_pageviews"] + [(99, ts("2013-03-01 00:00:00"), 999, "/zzz")])
    assert ("/zzz", 1) in run(t, "top_pages")
    for name in ("entry_pages", "bounce_rate", "site_funnel", "product_page_conversion"):
        assert sorted(map(str, run(t, name))) == sorted(map(str, run(base, name)))


def test_order_dated_by_session_or_by_itself(spark):
    rows = golden_rows()
    t = with_rows(spark, store_orders=rows["store_orders"] + [extra_order(9, 2, "2013-01-01 00:05:00")])
    by_session = {r[0]: r for r in run(t, "sessions_orders_by_year")}
    by_order = {r[0]: r for r in run(t, "net_margin_by_year")}
    assert by_session["2012"][2] == 2 and by_session["2013"][2] == 1
    assert by_order["2013"][2] == D("70.00")


def test_growth_skips_a_missing_year(spark):
    rows = golden_rows()
    sessions = [s for s in rows["website_sessions"] if s[1].year != 2013]
    t = with_rows(spark, website_sessions=sessions)
    growth = run(t, "yearly_growth")
    assert [r[0] for r in growth] == [2012, 2014]
    assert growth[1][4] == D("-50.00")


def test_ties_break_by_lower_id(spark):
    rows = golden_rows()
    at = ts("2016-01-01 00:00:00")
    t = with_rows(
        spark,
        website_sessions=rows["website_sessions"] + [
            (21, at, 77, 0, None, None, None, "desktop", None),
            (20, at, 77, 1, None, None, None, "desktop", None),
        ],
        website_pageviews=rows["website_pageviews"] + [(51, at, 20, "/second"), (50, at, 20, "/first")],
    )
    gaps = {r[1]: r for r in run(t, "visit_gaps")}
    assert gaps[20][3] == "No Previous"
    assert gaps[21][3] == "2016-01-01 00:00:00" and gaps[21][4] == "0"
    entries = {r[0]: r[2] for r in run(t, "entry_pages")}
    assert entries[20] == "/first"


def test_entry_page_skips_null_url_and_cuts_at_comma(spark):
    rows = golden_rows()
    at = ts("2016-02-01 00:00:00")
    t = with_rows(
        spark,
        website_sessions=rows["website_sessions"] + [
            (30, at, 80, 0, None, None, None, "desktop", None),
            (31, at, 81, 0, None, None, None, "desktop", None),
        ],
        website_pageviews=rows["website_pageviews"] + [
            (60, at, 30, None), (61, at + timedelta(seconds=30), 30, "/next"),
            (62, at, 31, "/a,b"),
        ],
    )
    entries = {r[0]: (r[1], r[2]) for r in run(t, "entry_pages")}
    assert entries[30] == (at, "/next")
    assert entries[31] == (at, "/a")


def test_odd_repeat_flags_give_unlabelled_rows(spark):
    rows = golden_rows()
    at = ts("2016-03-01 00:00:00")
    t = with_rows(spark, website_sessions=rows["website_sessions"] + [
        (40, at, 90, 2, None, None, None, "desktop", None),
        (41, at, 91, None, None, None, None, "desktop", None),
    ])
    labels = [r[0] for r in run(t, "new_vs_repeat")]
    assert sorted(labels, key=str) == sorted(["New Customer", "Repeat Customer", None, None], key=str)


def test_null_cost_adds_to_revenue_not_margin(spark):
    rows = golden_rows()
    t = with_rows(spark, store_orders=rows["store_orders"] + [extra_order(9, None, "2015-02-01 00:00:00", cogs=None)])
    margin = {r[0]: r for r in run(t, "net_margin_by_year")}
    assert margin["2015"][1:3] == (D("30.00"), D("70.00"))


def test_null_refund_amount_counts_in_rates_not_amounts(spark):
    rows = golden_rows()
    t = with_rows(spark, order_item_refunds=rows["order_item_refunds"] + [(9, ts("2013-01-05 00:00:00"), None, 2, None, None)])
    assert one(t, "total_refunds")[0] == D("90.00")
    assert one(t, "store_summary")[5] == "100.00%"


def test_zero_revenue_year_has_null_margin(spark):
    rows = golden_rows()
    orders = [o if o[0] != 4 else (o[0], o[1], o[2], o[3], o[4], o[5], D("0.00"), D("0.00")) for o in rows["store_orders"]]
    margin = {r[0]: r for r in run(with_rows(spark, store_orders=orders), "net_margin_by_year")}
    assert margin["2015"][3] is None


def test_refund_rate_rounds_half_away_from_zero(spark):
    orders = [extra_order(100 + i, None, "2013-05-01 00:00:00", product=7) for i in range(8)]
    refunds = [(1, ts("2013-05-02 00:00:00"), None, 100, D("1.00"), None)]
    rates = dict(run(with_rows(spark, store_orders=orders, order_item_refunds=refunds), "product_refund_rates"))
    assert rates[7] == D("0.13")


def test_huge_channel_revenue_does_not_overflow(spark):
    rows = golden_rows()
    big = [extra_order(200 + i, 4, "2013-01-06 09:10:00", price="9999999999.99") for i in range(3)]
    revenue = {(r[0], r[1]): r for r in run(with_rows(spark, store_orders=rows["store_orders"] + big),
                                             "channel_device_revenue")}
    assert revenue[("desktop", "gsearch")][3] == D("30000000079.97")


def test_source_case_variants_are_separate_channels(spark):
    rows = golden_rows()
    at = ts("2016-04-01 00:00:00")
    t = with_rows(spark, website_sessions=rows["website_sessions"] + [
        (50, at, 95, 0, "GSearch", None, None, "desktop", None)])
    channels = {r[1] for r in run(t, "channel_device_volume")}
    assert {"GSearch", "gsearch"} <= channels


def test_stored_copies(spark):
    rows = golden_rows()
    t = with_rows(spark, website_sessions=rows["website_sessions"] + [rows["website_sessions"][0]],
                  store_orders=rows["store_orders"] + [rows["store_orders"][0]])
    assert one(t, "total_sessions")[0] == 8
    assert one(t, "total_revenue")[0] == D("290.00")
    conversion = {(r[0], r[1]): r for r in run(t, "channel_device_conversion")}
    assert conversion[("desktop", "gsearch")][2:4] == (5, 4)
    volume = {(r[0], r[1]): r for r in run(t, "channel_device_volume")}
    assert volume[("desktop", "gsearch")][2:4] == (2, 1)
    assert len(run(t, "visit_gaps")) == 8


def test_empty_tables(spark):
    empty = {name: [] for name in golden_rows()}
    t = build(spark, empty)
    single_row = {
        "total_revenue": (None,), "total_refunds": (None,), "total_orders": (0,), "total_sessions": (0,),
        "revenue_per_session": (None,), "average_order_value": (None,), "conversion_rate": (None,),
        "net_revenue": (None,), "site_funnel": (0, 0, 0, 0, 0), "product_page_conversion": (0, 0, None),
        "store_summary": (None, 0, None, None, None, None),
    }
    for name, expected in single_row.items():
        assert one(t, name) == expected, name
    for name in REPORTS:
        if name not in single_row:
            assert run(t, name) == [], name
    assert [r[2] for r in run(t, "funnel_dropoff")] == [0, 0, 0, 0]
    for name in EXTRA_REPORTS:
        report(name)(t).collect()


def test_latest_segment_wins_and_ties_take_the_smallest(spark):
    rows = golden_rows()
    user_of = {s[0]: s[2] for s in rows["website_sessions"]}
    orders = [o[:3] + (user_of[o[2]],) + o[4:] for o in rows["store_orders"]]
    start = ts("2012-01-01 00:00:00")
    # Visitor 1 has a long history; two segments share the latest time.
    history = [(1, f"h{n:03d}", start + timedelta(hours=n)) for n in range(300)]
    latest = start + timedelta(days=400)
    segments = history + [(1, "vip", latest), (1, "loyal", latest), (1, "loyal", latest), (2, "new", start)]
    t = with_rows(spark, store_orders=orders, user_segments=segments)
    got = {(r[0], r[1]): r[2:] for r in run(t, "segment_product_metrics")}
    assert got == {
        ("loyal", 1): (1, D("80.00"), D("2.0000")),
        ("loyal", 2): (1, D("30.00"), D("1.0000")),
        ("new", 1): (1, D("50.00"), D("0.0000")),
        (None, 1): (1, D("50.00"), D("0.0000")),
    }
