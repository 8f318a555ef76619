"""Marketing reports: channels by device, new versus repeat visits, visit gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.functions.sql_text import exact_ratio
from storelens.operators import facts
from storelens.operators.ordered import previous_in_group
from storelens.operators.pivot import pivot_report
from storelens.sources.tables import StoreTables


def _by_device_channel(t: StoreTables, sessions: DataFrame | None = None) -> DataFrame:
    return facts.session_orders(
        t.website_sessions if sessions is None else sessions,
        t.store_orders,
        "device_type",
        M.raw_channel().alias("channel"),
    )


def channel_device_volume(t: StoreTables) -> DataFrame:
    """Distinct sessions and orders by device and raw channel."""
    return (
        _by_device_channel(t)
        .groupBy("device_type", "channel")
        .agg(
            F.count(facts.SID).alias("total_sessions"),
            F.sum(facts.distinct_orders()).alias("total_orders"),
        )
        .orderBy(F.desc_nulls_last("total_sessions"), "device_type", "channel")
    )


def channel_device_conversion(t: StoreTables) -> DataFrame:
    """Joined-row sessions and orders, and orders per 100 rows (5 places), by device and raw channel.

    A session with two orders, or stored twice, counts once per joined row.
    """
    grouped = _by_device_channel(t).groupBy("device_type", "channel").agg(
        F.sum(facts.joined_rows()).alias("sessions"),
        F.sum(facts.joined_order_rows()).alias("orders"),
    )
    return grouped.withColumn(
        "conversion_rate", M.ratio(F.col("orders") * 100, F.col("sessions"), 5)
    ).orderBy(F.desc_nulls_last("conversion_rate"), "device_type", "channel")


def _channel_device_revenue(f: DataFrame) -> DataFrame:
    grouped = f.groupBy("device_type", "channel").agg(
        F.count(facts.SID).alias("total_sessions"),
        # Summed as decimal(38,2): a channel above ten billion does not overflow.
        F.sum(facts.joined_revenue()).cast("decimal(22,2)").alias("total_revenue"),
    )
    return grouped.withColumn(
        "rpc", M.ratio(F.col("total_revenue"), F.col("total_sessions"), 6)
    ).orderBy("device_type", "channel")


def channel_device_revenue(t: StoreTables) -> DataFrame:
    """Revenue per distinct ordering session (6 places) by device and raw channel.

    Inner join, so sessions without orders are not in the divisor.
    """
    return _channel_device_revenue(_by_device_channel(t).where(F.col("order_rows").isNotNull()))


def channel_device_revenue_all_sessions(t: StoreTables) -> DataFrame:
    """Revenue per session (6 places) by device and raw channel, dividing by every session."""
    return _channel_device_revenue(_by_device_channel(t))


def channel_device_pivot(
    t: StoreTables, devices: tuple[str, ...] = ("desktop", "mobile", "tablet")
) -> DataFrame:
    """Distinct sessions per raw channel, one column per device.

    Every channel with a session has a row, even when its device is NULL or not
    among ``devices``; such sessions fill no column.
    """
    return pivot_report(channel_device_volume(t), "channel", "device_type", devices, "total_sessions")


def new_vs_repeat(t: StoreTables) -> DataFrame:
    """Sessions, orders, revenue and per-session and per-visitor rates by repeat flag."""
    f = facts.session_orders(t.website_sessions, t.store_orders, "is_repeat_session", "user_id")
    grouped = f.groupBy("is_repeat_session").agg(
        F.count(facts.SID).alias("sessions"),
        F.sum(facts.distinct_orders()).alias("orders"),
        F.sum(facts.joined_revenue()).cast("decimal(22,2)").alias("total_revenue"),
        F.count_distinct("user_id").alias("users"),
    )
    return grouped.select(
        M.customer_type("is_repeat_session").alias("customer_type"),
        "sessions",
        "orders",
        "total_revenue",
        M.ratio(F.col("orders"), F.col("sessions"), 3).alias("cvr"),
        M.ratio(F.col("total_revenue"), F.col("sessions"), 2).alias("rps"),
        M.ratio(F.col("total_revenue"), F.col("users"), 2).alias("rpr"),
    )


def visit_gaps(t: StoreTables) -> DataFrame:
    """Each session row with its visitor's previous session time and the days since, as text.

    Sessions of one visitor are ordered by (start, session id); all NULL
    visitors form one visitor, and a stored copy has its twin as previous.
    Large visitors (a shared kiosk account, the NULL visitor) are spread over tasks.
    """
    s = t.website_sessions.select("user_id", "website_session_id", "created_at")
    with_prev = previous_in_group(
        s,
        group="user_id",
        order_time="created_at",
        order_tiebreak="website_session_id",
        value="created_at",
        out="prev_created_at",
    )
    prev = F.col("prev_created_at")
    return with_prev.select(
        "user_id",
        "website_session_id",
        F.col("created_at").alias("session_date"),
        F.coalesce(
            F.substring(prev.cast("string"), 1, 19), F.lit("No Previous")
        ).alias("prev_session_date"),
        F.coalesce(
            F.datediff(F.to_date("created_at"), F.to_date(prev)).cast("string"), F.lit("Not Exist")
        ).alias("days_between_visits"),
    )


# Plain SQL statements of the reports above (DuckDB dialect), used as
# independent checks: the literal join-then-aggregate form over raw tables.
_SO = "website_sessions ws LEFT JOIN store_orders o ON ws.website_session_id = o.website_session_id"
_RAW = "COALESCE(ws.utm_source, ws.http_referer, 'direct')"

CHANNEL_DEVICE_VOLUME_SQL = f"""
SELECT ws.device_type, {_RAW} AS channel,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS total_sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM {_SO}
GROUP BY 1, 2
"""

CHANNEL_DEVICE_CONVERSION_SQL = f"""
SELECT ws.device_type, {_RAW} AS channel,
       CAST(COUNT(ws.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(o.order_id) AS BIGINT) AS orders,
       {exact_ratio('100 * COUNT(o.order_id)', 'COUNT(ws.website_session_id)', 5)} AS conversion_rate
FROM {_SO}
GROUP BY 1, 2
"""

CHANNEL_DEVICE_REVENUE_SQL = f"""
SELECT ws.device_type, {_RAW} AS channel,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS total_sessions,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS total_revenue,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(DISTINCT ws.website_session_id)', 6)} AS rpc
FROM website_sessions ws JOIN store_orders o ON ws.website_session_id = o.website_session_id
GROUP BY 1, 2
"""

CHANNEL_DEVICE_REVENUE_ALL_SESSIONS_SQL = f"""
SELECT ws.device_type, {_RAW} AS channel,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS total_sessions,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS total_revenue,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(DISTINCT ws.website_session_id)', 6)} AS rpc
FROM {_SO}
GROUP BY 1, 2
"""

CHANNEL_DEVICE_PIVOT_SQL = f"""
WITH v AS ({CHANNEL_DEVICE_VOLUME_SQL})
SELECT channel,
       CAST(SUM(CASE WHEN device_type = 'desktop' THEN total_sessions END) AS BIGINT) AS desktop,
       CAST(SUM(CASE WHEN device_type = 'mobile' THEN total_sessions END) AS BIGINT) AS mobile,
       CAST(SUM(CASE WHEN device_type = 'tablet' THEN total_sessions END) AS BIGINT) AS tablet
FROM v GROUP BY channel
"""

NEW_VS_REPEAT_SQL = f"""
SELECT CASE WHEN ws.is_repeat_session = 0 THEN 'New Customer'
            WHEN ws.is_repeat_session = 1 THEN 'Repeat Customer' END AS customer_type,
       CAST(COUNT(DISTINCT ws.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS total_revenue,
       {exact_ratio('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT ws.website_session_id)', 3)} AS cvr,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(DISTINCT ws.website_session_id)', 2)} AS rps,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(DISTINCT ws.user_id)', 2)} AS rpr
FROM {_SO}
GROUP BY ws.is_repeat_session
"""

VISIT_GAPS_SQL = """
SELECT user_id, website_session_id, created_at AS session_date,
       COALESCE(strftime(LAG(created_at) OVER w, '%Y-%m-%d %H:%M:%S'), 'No Previous') AS prev_session_date,
       COALESCE(CAST(date_diff('day', CAST(LAG(created_at) OVER w AS DATE), CAST(created_at AS DATE))
                     AS VARCHAR), 'Not Exist') AS days_between_visits
FROM website_sessions
WINDOW w AS (PARTITION BY user_id ORDER BY created_at, website_session_id)
"""
