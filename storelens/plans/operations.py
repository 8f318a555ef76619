"""Operations reports: order seasonality, refund rates, hourly load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.functions.sql_text import exact_ratio
from storelens.operators import facts
from storelens.sources.tables import StoreTables


def order_seasonality(t: StoreTables) -> DataFrame:
    """Order rows per (year, month) stacked on order rows per (year, Sunday-based week).

    Both groupings come from one scan through grouping sets. The week number
    is returned in the ``month`` column, tagged ``weekly``.
    """
    created = F.col("created_at")
    dated = t.store_orders.select(
        F.year(created).alias("year"),
        F.month(created).alias("month_of_year"),
        M.sunday_week(created).alias("week"),
    )
    grouped = dated.groupingSets(
        [["year", "month_of_year"], ["year", "week"]], "year", "month_of_year", "week"
    ).agg(F.count(F.lit(1)).alias("total_orders"), F.grouping("week").alias("_monthly"))
    monthly = F.col("_monthly") == 1
    return grouped.select(
        "year",
        F.when(monthly, F.col("month_of_year")).otherwise(F.col("week")).alias("month"),
        "total_orders",
        F.when(monthly, F.lit("monthly")).otherwise(F.lit("weekly")).alias("period_type"),
    )


def product_refund_rates(t: StoreTables) -> DataFrame:
    """Distinct refunds per distinct order by primary product, as a 2-place fraction."""
    f = facts.order_refunds(t.store_orders, t.order_item_refunds, "primary_product_id")
    return (
        f.groupBy("primary_product_id")
        .agg(M.ratio(F.sum(facts.distinct_refunds()), F.count("order_id"), 2).alias("refund_rate"))
        .orderBy(F.desc_nulls_last("refund_rate"), "primary_product_id")
    )


def hourly_order_sessions(t: StoreTables) -> DataFrame:
    """Distinct ordering sessions per order date and hour; reads orders only."""
    created = F.col("created_at")
    return (
        t.store_orders.groupBy(
            M.calendar_date(created).alias("order_date"), F.hour(created).alias("order_hour")
        )
        .agg(F.count_distinct(facts.SID).alias("total_sessions"))
        .orderBy("order_date", "order_hour")
    )


def hourly_sessions(t: StoreTables) -> DataFrame:
    """Distinct sessions per session start date and hour, whether or not they ordered."""
    created = F.col("created_at")
    return (
        t.website_sessions.groupBy(
            M.calendar_date(created).alias("session_date"), F.hour(created).alias("session_hour")
        )
        .agg(F.count_distinct(facts.SID).alias("total_sessions"))
        .orderBy("session_date", "session_hour")
    )


# Plain SQL statements of the reports above (DuckDB dialect), used as
# independent checks: the literal join-then-aggregate form over raw tables.
ORDER_SEASONALITY_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS total_orders, 'monthly' AS period_type
FROM store_orders GROUP BY 1, 2
UNION ALL
SELECT CAST(year(created_at) AS INTEGER), CAST(strftime(created_at, '%U') AS INTEGER),
       CAST(COUNT(*) AS BIGINT), 'weekly'
FROM store_orders GROUP BY 1, 2
"""

PRODUCT_REFUND_RATES_SQL = f"""
SELECT o.primary_product_id,
       {exact_ratio('COUNT(DISTINCT r.order_item_refund_id)', 'COUNT(DISTINCT o.order_id)', 2)} AS refund_rate
FROM store_orders o LEFT JOIN order_item_refunds r ON o.order_id = r.order_id
GROUP BY o.primary_product_id
"""

HOURLY_ORDER_SESSIONS_SQL = """
SELECT CAST(created_at AS DATE) AS order_date, CAST(hour(created_at) AS INTEGER) AS order_hour,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS total_sessions
FROM store_orders GROUP BY 1, 2
"""

HOURLY_SESSIONS_SQL = """
SELECT CAST(created_at AS DATE) AS session_date, CAST(hour(created_at) AS INTEGER) AS session_hour,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS total_sessions
FROM website_sessions GROUP BY 1, 2
"""
