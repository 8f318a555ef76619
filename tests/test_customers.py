"""Customer analyses, refund timing and forecasts against plain loops over all rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from golden import build
from table_folders import data_dir

from storelens.plans.customers import segment_at_purchase, visitor_segments
from storelens.plans.products import demand_forecast, refund_timing
from storelens.sources.tables import load_tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def store(request, spark):
    tables = load_tables(spark, data_dir(request.param))
    return tables, {name: list(set(df.collect())) for name, df in tables.items() if name != "website_pageviews"}


def refunds_of(rows):
    amounts = {(r.order_id, r.order_item_refund_id): r.refund_amount_usd or 0 for r in rows["order_item_refunds"]}
    totals = defaultdict(Decimal)
    for (order, _), amount in amounts.items():
        totals[order] += amount
    return totals


def expected_segments(rows):
    refunds = refunds_of(rows)
    history = defaultdict(list)
    for a in rows["user_segments"]:
        history[a.user_id].append((a.assigned_at, a.segment))
    found = set()
    for o in {o.order_id: o for o in rows["store_orders"]}.values():
        held = [a for a in history[o.user_id] if a[0] <= o.created_at] if o.user_id is not None else []
        at = max((a[0] for a in held), default=None)
        segment = min((s for a, s in held if a == at), default=None)
        found.add((o.order_id, o.user_id, o.primary_product_id, o.created_at, o.price_usd, segment, at, refunds[o.order_id]))
    return found


def test_segment_at_purchase(store):
    tables, rows = store
    got = segment_at_purchase(tables).collect()
    assert len(got) == len({r.order_id for r in got})
    assert set(map(tuple, got)) == expected_segments(rows)


def test_segment_of_a_visitor_with_a_long_history(spark):
    """One made-up customer gets a new segment every few hours, at times two at once, and orders in between."""
    start = datetime(2014, 1, 1)
    segments = [(1, f"s{k % 7}", start + timedelta(hours=5 * (k // 2))) for k in range(800)]
    orders = [(k, start + timedelta(hours=7 * k - 50), None, 1, 1, 1, Decimal(5), None) for k in range(300)]
    tables = build(spark, {"user_segments": segments, "store_orders": orders})
    rows = {name: getattr(tables, name).collect() for name in ("store_orders", "user_segments", "order_item_refunds")}
    assert set(map(tuple, segment_at_purchase(tables).collect())) == expected_segments(rows)


def test_visitor_segments(store):
    tables, rows = store
    owner = {s.website_session_id: s.user_id for s in rows["website_sessions"] if s.user_id is not None}
    own = defaultdict(list)
    for o in {o.order_id: o for o in rows["store_orders"]}.values():
        if o.website_session_id in owner:
            own[owner[o.website_session_id]].append(o)
    facts = {u: (max(o.created_at for o in os), len(os), sum(o.price_usd or 0 for o in os)) for u, os in own.items()}
    got = {r.user_id: r for r in visitor_segments(tables).collect()}
    assert {u: (r.last_order, r.orders, r.revenue) for u, r in got.items()} == facts
    for k, name in enumerate(("recency_score", "frequency_score", "value_score")):
        for user, values in facts.items():
            below = sum(v[k] < values[k] for v in facts.values()) / len(facts)
            assert int(5 * max(below - 0.01, 0)) + 1 <= got[user][name] <= int(5 * min(below + 0.01, 0.999)) + 1


def test_refund_timing(store):
    tables, rows = store
    latest = max(r.created_at for name in ("order_items", "order_item_refunds") for r in rows[name]).date()
    refunded = {}
    for r in rows["order_item_refunds"]:
        refunded[r.order_item_id] = min(refunded.get(r.order_item_id, r.created_at), r.created_at)
    ages = defaultdict(list)
    for i in {i.order_item_id: i for i in rows["order_items"]}.values():
        back = refunded.get(i.order_item_id)
        ages[i.product_id].append((max(((back.date() if back else latest) - i.created_at.date()).days, 0), back is not None))
    expected = {}
    for product, items in ages.items():
        kept = 1.0
        for days, same in groupby(sorted(items), key=lambda item: item[0]):
            n = sum(back for _, back in same)
            if n:
                at_risk = sum(age >= days for age, _ in items)
                kept *= 1 - n / at_risk
                expected[product, days] = (n, at_risk, pytest.approx(1 - kept))
    assert {(r.product_id, r.days): (r.refunds, r.at_risk, r.refunded_share) for r in refund_timing(tables).collect()} == expected


def test_demand_forecast(store):
    tables, rows = store
    items = {i.order_item_id: i for i in rows["order_items"]}.values()
    last = max(i.created_at for i in items).date()
    sold = defaultdict(int)
    for i in items:
        sold[i.product_id, (last - i.created_at.date()).days // 7] += 1
    got = demand_forecast(tables).collect()
    assert len(got) == 26 * len(rows["products"]) == len({(r.product_id, r.week_start) for r in got})
    errors = defaultdict(list)
    for r in got:
        week, rest = divmod((last - r.week_start).days - 6, 7)
        assert rest == 0 and r.expected_units >= 0
        assert r.units == (sold[r.product_id, week] if week >= 0 else None)
        assert r.last_year_units == sold[r.product_id, week + 52]
        if week >= 0:
            errors[r.product_id].append((r.expected_units - r.units) ** 2)
    assert all(r.test_error == pytest.approx((sum(errors[r.product_id]) / 13) ** 0.5) for r in got)
    assert sum(map(sum, errors.values())) < sum((r.last_year_units - r.units) ** 2 for r in got if r.units is not None)


def test_forecast_knows_nothing_of_the_test_weeks(spark):
    """Sales of the last quarter, made up in two ways, leave the test forecast as it is."""
    day = datetime(2015, 3, 31)
    old = [(k, day - timedelta(days=91 + k % 500), k, 1 + k % 3, 1, Decimal(5), Decimal(1)) for k in range(900)]
    new = lambda n: [(1000, day, 1000, 1, 1, Decimal(5), Decimal(1))] + [(2000 + k, day - timedelta(days=k % 80), k, 2, 1, Decimal(5), Decimal(1)) for k in range(n)]
    forecast = lambda n: sorted(
        (r.product_id, r.week_start, r.expected_units) for r in demand_forecast(build(spark, {"order_items": old + new(n)})).where("units IS NOT NULL").collect()
    )
    assert forecast(0) == forecast(400)
    assert demand_forecast(build(spark, {"order_items": []})).count() == 0
