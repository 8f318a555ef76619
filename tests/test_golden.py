"""Every report on the hand-worked seven-session store.

Expected rows were worked out by hand from each report's definition.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from golden import BLOG, G, THANKS, build

from storelens.plans.catalog import report

N = None

EXPECTED = {
    "product_revenue_share": [(1, "Alpha", D("150.00"), D("0.7143")), (2, "Beta", D("60.00"), D("0.2857"))],
    "revenue_breakdown_orders_once": [
        (2012, D("80.00"), D("80.00"), D("0.00")), (2013, D("50.00"), D("0.00"), D("50.00")),
        (2014, D("30.00"), D("10.00"), D("20.00")), (2015, D("50.00"), D("0.00"), D("50.00")),
    ],
    "product_performance_orders_once": [
        ("Alpha", 3, D("180.00"), D("110.00"), D("60.00"), "66.67%"), ("Beta", 1, D("30.00"), D("20.00"), D("30.00"), "100.00%"),
        ("Gamma", 0, N, N, N, N),
    ],
    "channel_device_revenue_all_sessions": [
        ("desktop", "bsearch", 1, N, N), ("desktop", "gsearch", 2, D("80.00"), D("40.000000")),
        ("desktop", BLOG, 1, D("30.00"), D("30.000000")), ("mobile", "direct", 2, D("50.00"), D("25.000000")),
        ("mobile", G, 1, D("50.00"), D("50.000000")),
    ],
    "hourly_sessions": [
        (date(2012, 1, 1), 10, 1), (date(2012, 12, 31), 23, 1), (date(2013, 1, 1), 0, 1), (date(2013, 1, 6), 9, 1),
        (date(2013, 6, 15), 12, 1), (date(2014, 6, 15), 12, 1), (date(2015, 1, 4), 8, 1),
    ],
    "sessions_orders_by_year_month": [
        (2012, 1, "January", 1, 1), (2012, 12, "December", 1, 0), (2013, 1, "January", 2, 1), (2013, 6, "June", 1, 0),
        (2014, 6, "June", 1, 1), (2015, 1, "January", 1, 1),
    ],
    "total_revenue": [(D("210.00"),)],
    "total_refunds": [(D("90.00"),)],
    "sessions_orders_by_month": [(1, "January", 4, 3), (6, "June", 2, 1), (12, "December", 1, 0)],
    "revenue_per_session": [(D("30.000000"),)],
    "average_order_value": [(D("52.500000"),)],
    "conversion_rate": [(D("57.14"),)],
    "net_revenue": [(D("200.00"),)],
    "total_orders": [(4,)],
    "total_sessions": [(7,)],
    "sessions_orders_by_year": [
        ("2012", 2, 1, D("80.00")), ("2013", 3, 1, D("50.00")),
        ("2014", 1, 1, D("30.00")), ("2015", 1, 1, D("50.00")),
    ],
    "yearly_growth": [
        (2012, 2, 1, D("80.00"), N, N, N),
        (2013, 3, 1, D("50.00"), D("50.00"), D("0.00"), D("-37.50")),
        (2014, 1, 1, D("30.00"), D("-66.67"), D("0.00"), D("-40.00")),
    ],
    "product_revenue": [(1, "Alpha", D("150.00")), (2, "Beta", D("60.00"))],
    "channel_mix": [("gsearch", 2, D("0.5000")), ("Direct", 1, D("0.2500")), ("Other", 1, D("0.2500"))],
    "channel_efficiency": [
        ("bsearch", "desktop", D("0.0000"), N), ("Direct", "desktop", D("1.0000"), D("30.00")),
        ("Direct", "mobile", D("0.6667"), D("33.33")), ("gsearch", "desktop", D("0.5000"), D("40.00")),
    ],
    "net_margin_by_year": [
        ("2012", D("50.00"), D("80.00"), D("0.6250")), ("2013", D("30.00"), D("50.00"), D("0.6000")),
        ("2014", D("20.00"), D("30.00"), D("0.6667")), ("2015", D("30.00"), D("50.00"), D("0.6000")),
    ],
    "revenue_breakdown": [
        (2012, D("160.00"), D("80.00"), D("80.00")), (2013, D("50.00"), D("0.00"), D("50.00")),
        (2014, D("30.00"), D("10.00"), D("20.00")), (2015, D("50.00"), D("0.00"), D("50.00")),
    ],
    "channel_device_volume": [
        ("desktop", "gsearch", 2, 1), ("mobile", "direct", 2, 1), ("desktop", "bsearch", 1, 0),
        ("desktop", BLOG, 1, 1), ("mobile", G, 1, 1),
    ],
    "channel_device_conversion": [
        ("desktop", BLOG, 1, 1, D("100.00000")), ("mobile", G, 1, 1, D("100.00000")),
        ("desktop", "gsearch", 2, 1, D("50.00000")), ("mobile", "direct", 2, 1, D("50.00000")),
        ("desktop", "bsearch", 1, 0, D("0.00000")),
    ],
    "channel_device_revenue": [
        ("desktop", "gsearch", 1, D("80.00"), D("80.000000")), ("desktop", BLOG, 1, D("30.00"), D("30.000000")),
        ("mobile", "direct", 1, D("50.00"), D("50.000000")), ("mobile", G, 1, D("50.00"), D("50.000000")),
    ],
    "new_vs_repeat": [
        ("New Customer", 5, 2, D("130.00"), D("0.400"), D("26.00"), D("26.00")),
        ("Repeat Customer", 2, 2, D("80.00"), D("1.000"), D("40.00"), D("40.00")),
    ],
    "top_pages": [
        (THANKS, 4), ("/cart", 3), ("/home", 3), ("/products", 3), ("/lander-1", 2),
        ("/the-item", 2), ("/billing", 1), ("/billing-2", 1), ("/shipping", 1),
    ],
    "bounce_rate": [
        ("/billing", D("0.00000")), ("/billing-2", D("0.00000")), ("/cart", D("0.00000")),
        ("/home", D("50.00000")), ("/lander-1", D("0.00000")),
    ],
    "site_funnel": [(7, 3, 4, 3, 4)],
    "ab_test_results": [
        (N, N, 4, 3, D("75.00")), ("nonbrand", "ad_a", 2, 1, D("50.00")), ("brand", "ad_b", 1, 0, D("0.00")),
    ],
    "store_summary": [(D("290.00"), 4, D("58.00"), D("180.00"), "62.07%", "75.00%")],
    "product_performance": [
        ("Alpha", 3, D("260.00"), D("160.00"), D("65.00"), "66.67%"),
        ("Beta", 1, D("30.00"), D("20.00"), D("30.00"), "100.00%"),
        ("Gamma", 0, N, N, N, N),
    ],
    "campaign_revenue": [("nonbrand", 1, D("80.00"), D("80.00")), ("brand", 0, N, N)],
    "product_page_conversion": [(3, 4, "133.33%")],
    "order_seasonality": [
        (2012, 1, 1, "monthly"), (2013, 1, 1, "monthly"), (2014, 6, 1, "monthly"), (2015, 1, 1, "monthly"),
        (2012, 1, 1, "weekly"), (2013, 0, 1, "weekly"), (2014, 24, 1, "weekly"), (2015, 1, 1, "weekly"),
    ],
    "product_refund_rates": [(2, D("1.00")), (1, D("0.67"))],
    "hourly_order_sessions": [
        (date(2012, 1, 1), 10, 1), (date(2013, 1, 1), 0, 1), (date(2014, 6, 15), 12, 1), (date(2015, 1, 4), 8, 1),
    ],
    "net_revenue_orders_once": [(D("120.00"),)],
    "store_summary_orders_once": [(D("210.00"), 4, D("52.50"), D("130.00"), "61.90%", "75.00%")],
    "bounce_rate_by_first_page": [
        ("/home", D("33.33333")), ("/lander-1", D("0.00000")), ("/the-item", D("0.00000")),
    ],
    "funnel_dropoff": [
        (1, "home", 3, N), (2, "product", 2, D("33.33")), (3, "checkout", 1, D("50.00")),
        (4, "completed", 1, D("0.00")),
    ],
}


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def tables(spark):
    return build(spark)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_on_golden_store(tables, name):
    got = [tuple(r) for r in report(name)(tables).collect()]
    assert _sorted(got) == _sorted(EXPECTED[name])


def test_visit_gaps(tables):
    rows = {r.website_session_id: r for r in report("visit_gaps")(tables).collect()}
    assert len(rows) == 7
    assert (rows[3].prev_session_date, rows[3].days_between_visits) == ("2012-12-31 23:50:00", "1")
    assert (rows[6].prev_session_date, rows[6].days_between_visits) == ("2012-01-01 10:00:00", "896")
    for sid in (1, 2, 4, 5, 7):
        assert (rows[sid].prev_session_date, rows[sid].days_between_visits) == ("No Previous", "Not Exist")
    assert rows[6].session_date == datetime(2014, 6, 15, 12, 0)


def test_entry_pages(tables):
    got = {r.website_session_id: (r.first_page_time, r.entry_page) for r in report("entry_pages")(tables).collect()}
    starts = {1: "2012-01-01 10:00:00", 2: "2012-12-31 23:50:00", 3: "2013-01-01 00:10:00",
              4: "2013-01-06 09:00:00", 6: "2014-06-15 12:00:00", 7: "2015-01-04 08:00:00"}
    pages = {1: "/home", 2: "/home", 4: "/home", 3: "/lander-1", 7: "/lander-1", 6: "/the-item"}
    assert got == {sid: (datetime.strptime(starts[sid], "%Y-%m-%d %H:%M:%S"), pages[sid]) for sid in starts}


def test_reports_keep_their_row_order(tables):
    top = [r.pageview_url for r in report("top_pages")(tables).collect()]
    assert top[0] == THANKS
    years = [r.year for r in report("sessions_orders_by_year")(tables).collect()]
    assert years == sorted(years)
    rates = [r.refund_rate for r in report("product_refund_rates")(tables).collect()]
    assert rates == sorted(rates, reverse=True)
