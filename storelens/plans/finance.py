"""Finance reports: store summary, product performance, campaign revenue.

The standard reports sum order prices and costs over ``orders LEFT JOIN
refunds``, so an order with k refund rows weighs k times. The ``*_orders_once``
variants count each stored order row once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.functions.sql_text import exact_ratio, percent_text
from storelens.operators import facts
from storelens.sources.tables import StoreTables


def _order_measures(once: bool) -> list[Column]:
    """Revenue, margin, priced rows and distinct refunds of order facts."""
    rows = F.col("order_rows") if once else facts.refund_multiplier()
    price, cogs = F.col("price_usd"), F.col("cogs_usd")
    return [
        F.count("order_id").alias("orders"),
        F.sum(price * rows).alias("revenue"),
        F.sum((price - cogs) * rows).alias("margin"),
        F.sum(F.when(price.isNotNull(), rows).otherwise(F.lit(0))).alias("priced_rows"),
        F.sum(facts.distinct_refunds()).alias("refunds"),
    ]


def _summary(t: StoreTables, once: bool) -> DataFrame:
    f = facts.order_refunds(t.store_orders, t.order_item_refunds, "price_usd", "cogs_usd")
    totals = f.agg(*_order_measures(once))
    return totals.select(
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        M.ratio(F.col("revenue"), F.col("priced_rows"), 2).alias("average_order_value"),
        F.col("margin").cast("decimal(23,2)").alias("total_gross_margin"),
        M.percent_text(F.col("margin"), F.col("revenue")).alias("gross_margin_percentage"),
        M.percent_text(F.col("refunds"), F.col("orders")).alias("refund_rate"),
    )


def store_summary(t: StoreTables) -> DataFrame:
    """Revenue, orders, mean price, gross margin and refund rate over orders joined to refunds."""
    return _summary(t, once=False)


def store_summary_orders_once(t: StoreTables) -> DataFrame:
    """:func:`store_summary` with each order's price and cost counted once."""
    return _summary(t, once=True)


def _product_performance(t: StoreTables, once: bool) -> DataFrame:
    f = facts.order_refunds(
        t.store_orders, t.order_item_refunds, "primary_product_id", "price_usd", "cogs_usd"
    )
    # Partial aggregation absorbs a product that is primary for half of all orders.
    per_product = f.groupBy(F.col("primary_product_id").alias("product_id")).agg(*_order_measures(once))
    # The catalogue is small and fixed; Spark broadcasts it when its size allows.
    named = t.products.select("product_id", "product_name").join(per_product, "product_id", "left")
    grouped = named.groupBy("product_name").agg(
        F.sum(F.coalesce(F.col("orders"), F.lit(0))).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
        F.sum("priced_rows").alias("priced_rows"),
        F.sum("refunds").alias("refunds"),
    )
    return grouped.select(
        "product_name",
        F.col("orders").alias("total_orders"),
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.col("margin").cast("decimal(23,2)").alias("total_margin"),
        M.ratio(F.col("revenue"), F.col("priced_rows"), 2).alias("avg_order_value"),
        M.percent_text(F.col("refunds"), F.col("orders")).alias("refund_rate"),
    ).orderBy(F.desc_nulls_last("total_revenue"), "product_name")


def product_performance(t: StoreTables) -> DataFrame:
    """Orders, revenue, margin, mean price and refund rate per product name.

    Whole orders are credited to their primary product; products sharing a
    name merge; an unsold name has 0 orders and NULL elsewhere.
    """
    return _product_performance(t, once=False)


def product_performance_orders_once(t: StoreTables) -> DataFrame:
    """:func:`product_performance` with each order's price and cost counted once."""
    return _product_performance(t, once=True)


def campaign_revenue(t: StoreTables) -> DataFrame:
    """Distinct orders, joined-row revenue and mean price per non-NULL campaign."""
    sessions = t.website_sessions.where(F.col("utm_campaign").isNotNull())
    f = facts.session_orders(sessions, t.store_orders, "utm_campaign")
    grouped = f.groupBy("utm_campaign").agg(
        F.sum(facts.distinct_orders()).alias("orders"),
        F.sum(facts.joined_revenue()).alias("revenue"),
        F.sum(facts.joined_price_rows()).alias("priced_rows"),
    )
    return grouped.select(
        "utm_campaign",
        "orders",
        F.col("revenue").cast("decimal(22,2)"),
        M.ratio(F.col("revenue"), F.col("priced_rows"), 2).alias("avg_order_value"),
    ).orderBy(F.desc_nulls_last("revenue"), "utm_campaign")


# Plain SQL statements of the reports above (DuckDB dialect), used as
# independent checks: the literal join-then-aggregate form over raw tables.
_OR = "store_orders o LEFT JOIN order_item_refunds r ON o.order_id = r.order_id"

STORE_SUMMARY_ORDERS_ONCE_SQL = f"""
WITH refunds AS (
  SELECT COUNT(DISTINCT r.order_item_refund_id) AS n
  FROM order_item_refunds r WHERE r.order_id IN (SELECT order_id FROM store_orders))
SELECT CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(o.price_usd)', 2)} AS average_order_value,
       CAST(SUM(o.price_usd - o.cogs_usd) AS DECIMAL(23,2)) AS total_gross_margin,
       {percent_text('SUM(o.price_usd - o.cogs_usd)', 'SUM(o.price_usd)')} AS gross_margin_percentage,
       {percent_text('MIN(refunds.n)', 'COUNT(DISTINCT o.order_id)')} AS refund_rate
FROM store_orders o CROSS JOIN refunds
"""

PRODUCT_PERFORMANCE_ORDERS_ONCE_SQL = f"""
WITH refunds AS (
  SELECT o.primary_product_id, COUNT(DISTINCT r.order_item_refund_id) AS n
  FROM store_orders o JOIN order_item_refunds r ON o.order_id = r.order_id
  GROUP BY o.primary_product_id),
per_product AS (
  SELECT p.product_id, p.product_name,
         COUNT(DISTINCT o.order_id) AS orders, SUM(o.price_usd) AS revenue,
         SUM(o.price_usd - o.cogs_usd) AS margin, COUNT(o.price_usd) AS priced
  FROM products p LEFT JOIN store_orders o ON o.primary_product_id = p.product_id
  GROUP BY p.product_id, p.product_name)
SELECT pp.product_name,
       CAST(SUM(pp.orders) AS BIGINT) AS total_orders,
       CAST(SUM(pp.revenue) AS DECIMAL(22,2)) AS total_revenue,
       CAST(SUM(pp.margin) AS DECIMAL(23,2)) AS total_margin,
       {exact_ratio('SUM(pp.revenue)', 'SUM(pp.priced)', 2)} AS avg_order_value,
       {percent_text('COALESCE(SUM(rf.n), 0)', 'SUM(pp.orders)')} AS refund_rate
FROM per_product pp LEFT JOIN refunds rf ON pp.product_id = rf.primary_product_id
GROUP BY pp.product_name
"""

CAMPAIGN_REVENUE_SQL = f"""
SELECT ws.utm_campaign,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(o.price_usd)', 2)} AS avg_order_value
FROM website_sessions ws LEFT JOIN store_orders o ON ws.website_session_id = o.website_session_id
WHERE ws.utm_campaign IS NOT NULL
GROUP BY ws.utm_campaign
"""
