"""Executive KPIs: revenue, refunds, traffic, conversion and their calendar splits.

Reports starting from sessions date an order by its session and drop orders
whose session is unknown; reports starting from orders keep every order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.functions.sql_text import exact_ratio
from storelens.operators import facts
from storelens.sources.tables import StoreTables


def total_revenue(t: StoreTables) -> DataFrame:
    """Sum of every stored order price; copies count, NULL prices are skipped."""
    return t.store_orders.agg(F.sum("price_usd").cast("decimal(22,2)").alias("total_revenue"))


def total_refunds(t: StoreTables) -> DataFrame:
    """Sum of every refund row, a NULL amount counting as 0; NULL on an empty table."""
    amount = F.coalesce(F.col("refund_amount_usd"), F.lit(0))
    return t.order_item_refunds.agg(F.sum(amount).cast("decimal(22,2)").alias("total_refunds"))


def total_orders(t: StoreTables) -> DataFrame:
    """Stored order rows with a non-NULL id, copies included."""
    return t.store_orders.agg(F.count("order_id").alias("total_orders"))


def total_sessions(t: StoreTables) -> DataFrame:
    """Stored session rows with a non-NULL id, copies included."""
    return t.website_sessions.agg(F.count("website_session_id").alias("total_sessions"))


def revenue_per_session(t: StoreTables) -> DataFrame:
    """Revenue over the session-order join divided by distinct sessions, 6 places."""
    f = facts.session_orders(t.website_sessions, t.store_orders)
    return f.agg(
        M.ratio(F.sum(facts.joined_revenue()), F.count(facts.SID), 6).alias("revenue_per_session")
    )


def average_order_value(t: StoreTables) -> DataFrame:
    """Joined-row revenue over distinct orders of known sessions, 6 places."""
    f = facts.session_orders(t.website_sessions, t.store_orders)
    return f.agg(
        M.ratio(F.sum(facts.joined_revenue()), F.sum(facts.distinct_orders()), 6).alias(
            "average_order_value"
        )
    )


def conversion_rate(t: StoreTables) -> DataFrame:
    """Distinct orders per 100 distinct sessions, 2 places."""
    f = facts.session_orders(t.website_sessions, t.store_orders)
    return f.agg(
        M.ratio(F.sum(facts.distinct_orders()) * 100, F.count(facts.SID), 2).alias("conversion_rate")
    )


def _sessions_orders_by(t: StoreTables, keys: dict, with_revenue: bool = False) -> DataFrame:
    f = facts.session_orders(t.website_sessions, t.store_orders, *[c.alias(k) for k, c in keys.items()])
    measures = [
        F.count(facts.SID).alias("total_sessions"),
        F.sum(facts.distinct_orders()).alias("total_orders"),
    ]
    if with_revenue:
        measures.append(F.sum(facts.joined_revenue()).cast("decimal(22,2)").alias("total_revenue"))
    return f.groupBy(*keys).agg(*measures)


def sessions_orders_by_month(t: StoreTables) -> DataFrame:
    """Distinct sessions and orders per month of the session start, years pooled."""
    created = F.col("created_at")
    out = _sessions_orders_by(
        t, {"month_number": F.month(created), "month_name": M.month_name(created)}
    )
    return out.orderBy("month_number")


def sessions_orders_by_year_month(t: StoreTables) -> DataFrame:
    """Distinct sessions and orders per year and month of the session start."""
    created = F.col("created_at")
    out = _sessions_orders_by(
        t,
        {
            "year": F.year(created),
            "month_number": F.month(created),
            "month_name": M.month_name(created),
        },
    )
    return out.orderBy("year", "month_number")


def sessions_orders_by_year(t: StoreTables) -> DataFrame:
    """Distinct sessions, distinct orders and joined-row revenue per session year (text)."""
    out = _sessions_orders_by(t, {"year": M.year_text("created_at")}, with_revenue=True)
    return out.orderBy("year")


def net_revenue(t: StoreTables) -> DataFrame:
    """Revenue minus refunds over orders joined to refund rows.

    An order with k refund rows contributes its price k times, as the joined
    form does.
    """
    f = facts.order_refunds(t.store_orders, t.order_item_refunds, "price_usd")
    return f.agg(
        (F.sum(facts.joined_order_price()) - F.sum(facts.joined_refund_amount()))
        .cast("decimal(23,2)")
        .alias("net_revenue")
    )


def net_revenue_orders_once(t: StoreTables) -> DataFrame:
    """Revenue minus refunds with each stored order row's price counted once."""
    f = facts.order_refunds(t.store_orders, t.order_item_refunds, "price_usd")
    rows = F.col("order_rows")
    return f.agg(
        (F.sum(F.col("price_usd") * rows) - F.sum(facts.joined_refund_amount()))
        .cast("decimal(23,2)")
        .alias("net_revenue")
    )


# Plain SQL statements of the reports above (DuckDB dialect), used as
# independent checks: the literal join-then-aggregate form over raw tables.
_SO = "website_sessions ws LEFT JOIN store_orders o ON ws.website_session_id = o.website_session_id"
_OR = "store_orders o LEFT JOIN order_item_refunds r ON o.order_id = r.order_id"

TOTAL_REVENUE_SQL = "SELECT CAST(SUM(price_usd) AS DECIMAL(22,2)) AS total_revenue FROM store_orders"

TOTAL_REFUNDS_SQL = (
    "SELECT CAST(SUM(COALESCE(refund_amount_usd, 0)) AS DECIMAL(22,2)) AS total_refunds "
    "FROM order_item_refunds"
)

TOTAL_ORDERS_SQL = "SELECT CAST(COUNT(order_id) AS BIGINT) AS total_orders FROM store_orders"

TOTAL_SESSIONS_SQL = (
    "SELECT CAST(COUNT(website_session_id) AS BIGINT) AS total_sessions FROM website_sessions"
)

REVENUE_PER_SESSION_SQL = f"""
SELECT {exact_ratio('SUM(o.price_usd)', 'COUNT(DISTINCT ws.website_session_id)', 6)} AS revenue_per_session
FROM {_SO}
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT {exact_ratio('SUM(o.price_usd)', 'COUNT(DISTINCT o.order_id)', 6)} AS average_order_value
FROM {_SO}
"""

CONVERSION_RATE_SQL = f"""
SELECT {exact_ratio('100 * COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT ws.website_session_id)', 2)}
       AS conversion_rate
FROM {_SO}
"""

SESSIONS_ORDERS_BY_MONTH_SQL = f"""
SELECT CAST(month(ws.created_at) AS INTEGER) AS month_number, monthname(ws.created_at) AS month_name,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS total_sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM {_SO}
GROUP BY 1, 2
"""

SESSIONS_ORDERS_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(ws.created_at) AS INTEGER) AS year,
       CAST(month(ws.created_at) AS INTEGER) AS month_number, monthname(ws.created_at) AS month_name,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS total_sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM {_SO}
GROUP BY 1, 2, 3
"""

SESSIONS_ORDERS_BY_YEAR_SQL = f"""
SELECT strftime(ws.created_at, '%Y') AS year,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS total_sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS total_revenue
FROM {_SO}
GROUP BY 1
"""

NET_REVENUE_SQL = f"""
SELECT CAST(SUM(o.price_usd) - SUM(COALESCE(r.refund_amount_usd, 0)) AS DECIMAL(23,2)) AS net_revenue
FROM {_OR}
"""

NET_REVENUE_ORDERS_ONCE_SQL = """
WITH per_order AS (
  SELECT order_id, SUM(COALESCE(refund_amount_usd, 0)) AS refunded
  FROM order_item_refunds GROUP BY order_id)
SELECT CAST(SUM(o.price_usd) - SUM(COALESCE(p.refunded, 0)) AS DECIMAL(23,2)) AS net_revenue
FROM store_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
"""
