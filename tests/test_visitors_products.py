"""Visitor and product analyses against plain Python over a small random store, made up for the test.

It has repeated rows, NULLs, one visitor with a third of all visits and times that tie.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import golden
import pytest

from storelens.plans import products, visitors
from storelens.sources.schemas import STOCK_LEVELS

START = datetime(2012, 11, 1)
PAGES = ["/home", "/Home/", "/home?x=1/", "/", "/cart", None]


def rounded(value: Fraction, places: int) -> float:
    """Half away from zero."""
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(units, value) / 10**places if units else 0.0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    time = lambda: START + timedelta(minutes=20 * rng.randrange(72 * 500))
    user = lambda: rng.choice([1, None, *range(1, 9)]) if rng.random() < 0.7 else 1
    sessions = [
        (i, time(), user(), rng.choice([0, 1, None]), rng.choice(["gsearch", "mail", None]), None,
         rng.choice(["x_a", "x_b", "y_a", "plain", None]), rng.choice(["mobile", "desktop"]), rng.choice([None, "https://bsearch.example"]))
        for i in range(300)
    ]
    orders = [
        (i, s[1] + timedelta(minutes=rng.choice([0, 0, 30])), s[0], s[2], 1, 1, rng.choice([None, golden.Decimal("10.01"), golden.Decimal("7.50")]), None)
        for i, s in enumerate(rng.choices(sessions, k=90))
    ]
    views = [(i, START + timedelta(minutes=rng.randrange(300)), rng.choice([1, 1, rng.randrange(60)]), rng.choice(PAGES)) for i in range(500)]
    items = [(i, time(), rng.randrange(120), rng.randrange(1, 6), 1, golden.Decimal("1.00"), golden.Decimal("0.50")) for i in range(300)]
    stock = [(i, time(), rng.randrange(2), rng.randrange(1, 5), rng.choice([None, 0, 0, 3, 8]), 0) for i in range(60)]
    tables = {"website_sessions": sessions, "store_orders": orders, "website_pageviews": views, "order_items": items, "stock": stock}
    return {name: some + some[:20] for name, some in tables.items()}


@pytest.fixture(scope="module")
def store(spark, rows):
    return golden.build(spark, {k: v for k, v in rows.items() if k != "stock"})


def found(df, keys: int) -> dict:
    return {tuple(r)[:keys]: tuple(None if v is None else float(v) for v in tuple(r)[keys:]) for r in df.collect()}


def channel(s) -> str:
    return s[4] or ("Direct" if s[8] is None else "bsearch")


def test_cohorts(store, rows):
    sessions = [s for s in set(rows["website_sessions"]) if s[2] is not None]
    month = lambda t: t.year * 12 + t.month
    first = {}
    for s in sessions:
        first[s[2]] = min(first.get(s[2], s[1]), s[1])
    seen, orders, revenue = defaultdict(set), Counter(), Counter()
    for s in sessions:
        key = (first[s[2]].date().replace(day=1), month(s[1]) - month(first[s[2]]))
        seen[key].add(s[2])
        for o in set(rows["store_orders"]):
            if o[2] == s[0]:
                orders[key] += 1
                revenue[key] += o[6] or 0
    expected = {
        k: (len(v), rounded(Fraction(100 * len(v), len(seen[k[0], 0])), 2), orders[k], float(revenue[k])) for k, v in seen.items()
    }
    assert found(visitors.visitor_cohorts(store), 2) == expected


def test_attribution(store, rows):
    first, last, shared = Counter(), Counter(), Counter()
    for o in set(rows["store_orders"]):
        visits = sorted((s[1], s[0], channel(s)) for s in set(rows["website_sessions"]) if o[3] is not None and s[2] == o[3] and s[1] <= o[1])
        if o[6] is None or not visits:
            continue
        first[visits[0][2]] += o[6]
        last[visits[-1][2]] += o[6]
        for v in visits:
            shared[v[2]] += float(o[6]) / len(visits)
    expected = {(c,): pytest.approx((float(first[c]), float(last[c]), shared[c])) for c in shared}
    assert found(visitors.channel_attribution(store), 1) == expected


def test_ad_tests(store, rows):
    n, ordering, revenue = Counter(), Counter(), Counter()
    for s in set(rows["website_sessions"]):
        own = [o for o in set(rows["store_orders"]) if o[2] == s[0]]
        n[s[6]] += 1
        ordering[s[6]] += bool(own)
        revenue[s[6]] += sum(Fraction(o[6] or 0) for o in own)
    a, b, oa, ob = n["x_a"], n["x_b"], ordering["x_a"], ordering["x_b"]
    pooled = (oa + ob) / (a + b)
    z = (ob / b - oa / a) / math.sqrt(pooled * (1 - pooled) * (1 / a + 1 / b))
    lift = rounded(100 * (Fraction(ob, b) / Fraction(oa, a) - 1), 2)
    gain = rounded(revenue["x_b"] - b * revenue["x_a"] / a, 2)
    p = pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-6)
    assert found(visitors.test_gains(store), 1) == {("x",): (a, b, oa, ob, lift, p, gain)}


def test_page_flow(store, rows):
    names = {"/home": "/home", "/Home/": "/home", "/home?x=1/": "/home", "/": "/", "/cart": "/cart"}
    per_session = defaultdict(list)
    for v in set(rows["website_pageviews"]):
        if v[3] is not None:
            per_session[v[2]].append((v[1], v[0], names[v[3]]))
    steps = Counter()
    for views in per_session.values():
        pages = [v[2] for v in sorted(views)]
        steps.update(zip(pages, [*pages[1:], None]))
    total = Counter()
    for (page, _), n in steps.items():
        total[page] += n
    assert found(visitors.page_flow(store), 2) == {k: (n, rounded(Fraction(100 * n, total[k[0]]), 2)) for k, n in steps.items()}


def test_page_flow_shuffles_views_once(store):
    flow = visitors.page_flow(store)
    flow.collect()
    plan = flow._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    # All views by session and hour, then one row for each session and hour by session.
    dealt = [line.partition("hashpartitioning(")[2] for line in plan.splitlines() if "- Exchange hashpartitioning(website_session_id" in line]
    assert len(dealt) == 2 and sum("hour" in line for line in dealt) == 1


def test_page_views_drop_copies_only(spark):
    # Made-up views: copies, a repeated id with another page, and views that lack a time or an id.
    at = golden.ts("2014-05-01 10:59:59")
    views = [(1, at, 1, "/home"), (1, at, 1, "/Home/"), (1, at, 1, "/cart"), (2, at, 1, "/home"), (1, at, 2, "/home"), (3, at, 3, None)]
    views += [(None, None, None, "/home"), (None, None, 1, "/home"), (4, None, 1, "/home")]
    pages = visitors.page_views(golden.build(spark, {"website_pageviews": views * 2}))
    expected = {(i, time, session, url.lower().removesuffix("/")) for i, time, session, url in views if url}
    found = [(r.website_pageview_id, r.created_at, r.website_session_id, r.page) for r in pages.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_order_likelihood_is_the_least_loss(store, rows):
    result = visitors.order_likelihood(store).collect()
    assert sum(r.sessions for r in result) == 300
    assert sum(r.ordering_sessions for r in result) == len({o[2] for o in rows["store_orders"]})
    excess = lambda some: sum(r.sessions * r.likelihood - r.ordering_sessions for r in some) / 300
    assert excess(result) == pytest.approx(0, abs=1e-6)
    # At the least loss a value's weight is its lack of likelihood over the penalty; the weights must give the log odds.
    weight = {(k, v): -excess([r for r in result if r[k] == v]) / 0.001 for k in range(3) for v in {r[k] for r in result}}
    intercepts = [math.log(r.likelihood / (1 - r.likelihood)) - sum(weight[k, r[k]] for k in range(3)) for r in result]
    assert max(intercepts) - min(intercepts) < 1e-3


def test_product_pairs(store, rows):
    baskets = defaultdict(set)
    for i in rows["order_items"]:
        baskets[i[2]].add(i[3])
    with_product = Counter(p for b in baskets.values() for p in b)
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
    expected = {
        (a, b): (n, rounded(Fraction(n * len(baskets), with_product[a] * with_product[b]), 4)) for (a, b), n in pairs.items()
    }
    assert found(products.product_pairs(store), 2) == expected


def stock_on(rows, product: int, day: date) -> int | None:
    latest = {}
    for i, at, warehouse, own, units, _ in sorted(set(rows["stock"]), key=lambda r: (r[1], r[0])):
        if own == product and units is not None and at.date() <= day:
            latest[warehouse] = units
    return sum(latest.values()) if latest else None


def test_stock_turnover(spark, store, rows):
    today = max(r[1] for r in rows["stock"]).date()
    days, sold = defaultdict(list), Counter()
    items = {(i[0], i[3], i[1].date()) for i in rows["order_items"]}
    for product in range(1, 5):
        for k in range(510):
            day = START.date() + timedelta(days=k)
            stock = stock_on(rows, product, day)
            if day <= today and stock is not None:
                days[product, day.year].append(stock)
                sold[product, day.year] += sum(i[1:] == (product, day) for i in items)
    expected = {
        k: (rounded(Fraction(sum(v), len(v)), 2), v.count(0), sold[k], rounded(Fraction(sold[k] * len(v), sum(v)), 4) if sum(v) else None)
        for k, v in days.items()
    }
    assert found(products.stock_turnover(store, spark.createDataFrame(rows["stock"], STOCK_LEVELS)), 2) == expected


def test_inventory_plan(spark, store, rows):
    today = max(r[1] for r in rows["stock"]).date()
    year_ago = today.replace(year=today.year - 1)
    items = {(i[0], i[3], i[1].date()) for i in rows["order_items"]}
    sales = lambda last, product=None: sum(
        last - timedelta(days=30) < i[2] <= last and product in (None, i[1]) for i in items
    )
    before, after = sales(year_ago), sales(year_ago + timedelta(days=30))
    expected = {}
    for product in (1, 2, 3):
        stock, sold = stock_on(rows, product, today), sales(today, product)
        units = rounded(Fraction(sold * after, before) if before and after else Fraction(sold), 2)
        cover = rounded(30 * stock / Fraction(str(units)), 1) if units else None
        expected[product,] = (stock, sold, units, max(0, math.ceil(units - stock)), cover)
    assert found(products.inventory_plan(store, spark.createDataFrame(rows["stock"], STOCK_LEVELS)), 1) == expected


def test_empty_tables_give_empty_reports(spark):
    store = golden.build(spark, dict.fromkeys(golden.golden_rows(), []))
    stock = spark.createDataFrame([], STOCK_LEVELS)
    reports = [visitors.visitor_cohorts, visitors.channel_attribution, visitors.test_gains, visitors.page_flow, visitors.order_likelihood]
    assert [r(store).count() for r in [*reports, products.product_pairs]] == [0] * 6
    assert products.inventory_plan(store, stock).count() == products.stock_turnover(store, stock).count() == 0
    sold = products.inventory_plan(golden.build(spark), stock).collect()
    assert [(r.units_on_hand, r.reorder_units, r.days_of_cover) for r in sold] == [(None, None, None)] * 3
