"""A seven-session store small enough to work every report out by hand.

The visits, orders and refunds are made up for the tests. Two orders have
refunds (one of them two), one product never sells, one session has no
pageviews, and visits span four calendar years with a Sunday-week boundary.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

from storelens.sources import schemas
from storelens.sources.tables import StoreTables

THANKS = "/thank-you-for-your-order"
G = "https://gsearch.example"
B = "https://bsearch.example"
BLOG = "https://blog.example"

# id, start, user, repeat, source, campaign, content, device, referer, pages
SESSIONS = [
    (1, "2012-01-01 10:00:00", 1, 0, "gsearch", "nonbrand", "ad_a", "desktop", G,
     ["/home", "/products", "/the-item", "/cart", "/shipping", "/billing", THANKS]),
    (2, "2012-12-31 23:50:00", 2, 0, None, None, None, "mobile", None, ["/home"]),
    (3, "2013-01-01 00:10:00", 2, 1, None, None, None, "mobile", G,
     ["/lander-1", "/products", "/cart", "/billing-2", THANKS]),
    (4, "2013-01-06 09:00:00", 3, 0, "gsearch", "nonbrand", "ad_a", "desktop", G, ["/home", "/products"]),
    (5, "2013-06-15 12:00:00", 4, 0, "bsearch", "brand", "ad_b", "desktop", B, []),
    (6, "2014-06-15 12:00:00", 1, 1, None, None, None, "desktop", BLOG, ["/the-item", "/cart", THANKS]),
    (7, "2015-01-04 08:00:00", 5, 0, None, None, None, "mobile", None, ["/lander-1", THANKS]),
]

# id, session, time, primary product, price, cogs, items (product, price), refunds (id, amount)
ORDERS = [
    (1, 1, "2012-01-01 10:03:00", 1, "80.00", "30.00", [(1, "50.00"), (2, "30.00")], [(1, "50.00"), (2, "30.00")]),
    (2, 3, "2013-01-01 00:13:00", 1, "50.00", "20.00", [(1, "50.00")], []),
    (3, 6, "2014-06-15 12:03:00", 2, "30.00", "10.00", [(2, "30.00")], [(3, "10.00")]),
    (4, 7, "2015-01-04 08:03:00", 1, "50.00", "20.00", [(1, "50.00")], []),
]

PRODUCTS = [(1, "Alpha"), (2, "Beta"), (3, "Gamma")]


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def golden_rows():
    sessions, pageviews, orders, items, refunds = [], [], [], [], []
    pv_id = 0
    for sid, start, user, repeat, source, campaign, content, device, referer, pages in SESSIONS:
        sessions.append((sid, ts(start), user, repeat, source, campaign, content, device, referer))
        for step, url in enumerate(pages):
            pv_id += 1
            pageviews.append((pv_id, ts(start) + timedelta(seconds=30 * step), sid, url))
    item_id = 0
    for oid, sid, at, product, price, cogs, order_items, order_refunds in ORDERS:
        orders.append((oid, ts(at), sid, None, product, len(order_items), Decimal(price), Decimal(cogs)))
        for n, (item_product, item_price) in enumerate(order_items):
            item_id += 1
            share = Decimal(item_price) * Decimal(cogs) / Decimal(price)
            items.append((item_id, ts(at), oid, item_product, int(n == 0), Decimal(item_price),
                          share.quantize(Decimal("0.01"))))
        for rid, amount in order_refunds:
            refunds.append((rid, ts(at) + timedelta(days=3), None, oid, Decimal(amount), "damaged"))
    products = [(pid, ts("2011-01-01 00:00:00"), name, "toys", Decimal("10.00"), Decimal("5.00"))
                for pid, name in PRODUCTS]
    return {
        "website_sessions": sessions,
        "website_pageviews": pageviews,
        "store_orders": orders,
        "order_items": items,
        "order_item_refunds": refunds,
        "products": products,
        "user_segments": [],
    }


def build(spark: SparkSession, rows: dict[str, list] | None = None) -> StoreTables:
    """The golden tables as DataFrames; ``rows`` may replace some tables' rows."""
    data = golden_rows()
    data.update(rows or {})
    return StoreTables(
        **{name: spark.createDataFrame(data[name], schemas.TABLES[name][1]) for name in schemas.TABLES}
    )
