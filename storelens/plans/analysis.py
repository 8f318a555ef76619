"""Analyses beyond the standard reports: customer, product and data-quality views.

These read distinct rows (stored copies count once) unless stated otherwise,
and every per-entity rollup aggregates the large table before joining the
small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.functions.sql_text import exact_ratio
from storelens.operators import facts
from storelens.sources.tables import StoreTables

SID = facts.SID


def session_facts(t: StoreTables) -> DataFrame:
    """One row per distinct session with its channel, pages, bounce, orders and revenue.

    A reusable base for session-level analysis: write it once and run
    further aggregations from it instead of re-joining the raw tables.
    """
    sessions = t.website_sessions.where(F.col(SID).isNotNull())
    # Copies of a session collapse map-side before the shuffle.
    base = (
        sessions.select(SID, "created_at", "user_id", "device_type", M.resolved_channel().alias("channel"))
        .distinct()
    )
    distinct = F.count_distinct("website_pageview_id").alias("distinct_pageviews")
    pages = facts.pageviews_per_session(t.website_pageviews, distinct).select(SID, "distinct_pageviews", "entry_page")
    orders = facts.orders_once_per_session(t.store_orders)
    pageviews = F.coalesce(F.col("distinct_pageviews"), F.lit(0))
    return (
        base.join(pages, SID, "left")
        .join(orders, SID, "left")
        .select(
            SID,
            "created_at",
            "user_id",
            "device_type",
            "channel",
            pageviews.alias("pageviews"),
            "entry_page",
            (pageviews == 1).alias("bounced"),
            F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
            F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )


def user_visit_summary(t: StoreTables) -> DataFrame:
    """Per visitor: sessions, first and last visit, distinct orders and their revenue."""
    sessions = (
        t.website_sessions.where(F.col("user_id").isNotNull() & F.col(SID).isNotNull())
        .select(SID, "user_id", "created_at")
        .distinct()
    )
    per_session = sessions.join(facts.orders_once_per_session(t.store_orders), SID, "left")
    # Partial aggregation per task keeps a shared account from landing in one task.
    return per_session.groupBy("user_id").agg(
        F.count(SID).alias("sessions"),
        F.min("created_at").alias("first_visit"),
        F.max("created_at").alias("last_visit"),
        F.sum(F.coalesce(F.col("orders"), F.lit(0))).alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )


def monthly_kpis(t: StoreTables) -> DataFrame:
    """Monthly sessions, orders, revenue, conversion, order value and refunds over distinct rows."""
    sessions = (
        t.website_sessions.where(F.col(SID).isNotNull())
        .groupBy(SID)
        .agg(F.min("created_at").alias("created_at"))
    )
    refunds = (
        t.order_item_refunds.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "order_item_refund_id")
        .agg(F.max(F.coalesce(F.col("refund_amount_usd"), F.lit(0))).alias("amount"))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("refunded"))
    )
    orders = (
        t.store_orders.where(F.col(SID).isNotNull())
        .groupBy("order_id")
        .agg(F.max(SID).alias(SID), F.max("price_usd").alias("price_usd"))
        .join(refunds, "order_id", "left")
        .groupBy(SID)
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("price_usd").alias("revenue"),
            F.count("price_usd").alias("priced"),
            F.sum("refunded").alias("refunded"),
        )
    )
    created = F.col("created_at")
    monthly = (
        sessions.join(orders, SID, "left")
        .groupBy(F.year(created).alias("year"), F.month(created).alias("month"))
        .agg(
            F.count(SID).alias("sessions"),
            F.sum(F.coalesce(F.col("orders"), F.lit(0))).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.coalesce(F.col("priced"), F.lit(0))).alias("priced"),
            F.sum("refunded").alias("refunds"),
        )
    )
    return monthly.select(
        "year",
        "month",
        "sessions",
        "orders",
        F.col("revenue").cast("decimal(22,2)"),
        M.ratio(F.col("orders") * 100, F.col("sessions"), 2).alias("conversion_rate"),
        M.ratio(F.col("revenue"), F.col("priced"), 2).alias("average_order_value"),
        F.coalesce(F.col("refunds"), F.lit(0)).cast("decimal(22,2)").alias("refunds"),
    ).orderBy("year", "month")


def product_monthly_revenue(t: StoreTables) -> DataFrame:
    """Items sold and item revenue per product and calendar month, over distinct items."""
    items = t.order_items.groupBy("order_item_id", "product_id", "created_at").agg(
        F.max("price_usd").alias("price_usd")
    )
    created = F.col("created_at")
    return (
        items.groupBy("product_id", F.year(created).alias("year"), F.month(created).alias("month"))
        .agg(
            F.count("order_item_id").alias("items"),
            F.sum("price_usd").cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("product_id", "year", "month")
    )


def category_margin(t: StoreTables) -> DataFrame:
    """Item revenue and gross margin per product category, over distinct items of known products."""
    items = t.order_items.groupBy("order_item_id", "product_id").agg(
        F.max("price_usd").alias("price_usd"), F.max("cogs_usd").alias("cogs_usd")
    )
    per_product = items.groupBy("product_id").agg(
        F.count("order_item_id").alias("items"),
        F.sum("price_usd").alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin"),
    )
    per_category = (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"))
    )
    return per_category.select(
        "category",
        "items",
        F.col("revenue").cast("decimal(22,2)"),
        F.col("margin").cast("decimal(23,2)"),
        M.ratio(F.col("margin") * 100, F.col("revenue"), 2).alias("margin_pct"),
    ).orderBy(F.desc_nulls_last("revenue"), "category")


def refunds_by_reason(t: StoreTables) -> DataFrame:
    """Refund count and amount per normalised reason, over distinct refund rows."""
    refunds = t.order_item_refunds.distinct()
    return (
        refunds.groupBy(F.lower(F.trim("refund_reason")).alias("reason"))
        .agg(
            F.count_distinct("order_item_refund_id").alias("refunds"),
            F.sum(F.coalesce(F.col("refund_amount_usd"), F.lit(0))).cast("decimal(22,2)").alias("amount"),
        )
        .orderBy(F.desc("refunds"), "reason")
    )


def latest_segments(t: StoreTables) -> DataFrame:
    """Each visitor's latest segment, the smallest text on a tie.

    Two aggregates instead of a per-visitor window: the smallest segment per
    assignment time, then the one at the latest time. Both combine map-side,
    so a visitor with a huge assignment history never sorts in one task.
    """
    known = t.user_segments.where(F.col("user_id").isNotNull() & F.col("assigned_at").isNotNull())
    per_time = known.groupBy("user_id", "assigned_at").agg(F.min("segment").alias("segment"))
    return per_time.groupBy("user_id").agg(F.max_by("segment", "assigned_at").alias("segment"))


def segment_product_metrics(t: StoreTables) -> DataFrame:
    """Mean order value and refunds per order by customer segment and primary product.

    A visitor's segment is their latest assignment (the smallest segment text
    on a tie); each order counts once.
    """
    latest = latest_segments(t)
    orders = facts.order_refunds(
        t.store_orders, t.order_item_refunds, "user_id", "primary_product_id", "price_usd"
    ).where(F.col("order_id").isNotNull())
    # Summed per visitor and product before meeting the segments, so a shared
    # account or the NULL visitor is one partial row per task, not one join task.
    per_user = orders.groupBy("user_id", "primary_product_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.count("price_usd").alias("priced"),
        F.sum(facts.distinct_refunds()).alias("refunds"),
    )
    grouped = (
        per_user.join(latest, "user_id", "left")
        .groupBy("segment", "primary_product_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("priced").alias("priced"),
            F.sum("refunds").alias("refunds"),
        )
    )
    return grouped.select(
        "segment",
        "primary_product_id",
        "orders",
        M.ratio(F.col("revenue"), F.col("priced"), 2).alias("avg_order_value"),
        M.ratio(F.col("refunds"), F.col("orders"), 4).alias("refund_rate"),
    ).orderBy("segment", "primary_product_id")


# (child table, child column, parent table, parent column) for each reference.
REFERENCES = (
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("store_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_item_refunds", "order_id", "store_orders", "order_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
    ("store_orders", "primary_product_id", "products", "product_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("user_segments", "user_id", "website_sessions", "user_id"),
)


def _reference_check(t: StoreTables, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    # One row per distinct child value first: a hot value costs one partial row per task.
    values = getattr(t, child).groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    known = (
        getattr(t, parent)
        .where(F.col(parent_column).isNotNull())
        .groupBy(F.col(parent_column).alias("v"))
        .agg(F.lit(True).alias("known"))
    )
    v = F.col("v")
    return values.join(known, "v", "left").agg(
        F.lit(f"{child}.{column}->{parent}.{parent_column}").alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_refs"),
        F.coalesce(F.sum(F.when(v.isNotNull() & F.col("known").isNull(), F.col("n"))), F.lit(0)).alias(
            "orphan_rows"
        ),
    )


def referential_check(t: StoreTables) -> DataFrame:
    """Rows, NULL references and dangling references for each of the eight references.

    All eight checks run as one job; identical parent key scans are shared.
    """
    checks = [_reference_check(t, *ref) for ref in REFERENCES]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


def order_item_reconciliation(t: StoreTables) -> DataFrame:
    """Orders whose price, cost or item count disagrees with their distinct items."""
    items = (
        t.order_items.distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("price_usd").alias("items_price"),
            F.sum("cogs_usd").alias("items_cogs"),
            F.count_distinct("order_item_id").alias("item_count"),
        )
    )
    orders = t.store_orders.distinct()
    joined = orders.join(items, "order_id", "left").withColumn(
        "item_count", F.coalesce(F.col("item_count"), F.lit(0))
    )
    price, cogs = F.col("price_usd"), F.col("cogs_usd")
    disagrees = (
        price.isNull()
        | ~price.eqNullSafe(F.col("items_price"))
        | cogs.isNull()
        | ~cogs.eqNullSafe(F.col("items_cogs"))
        | ~F.col("item_count").eqNullSafe(F.col("items_purchased").cast("bigint"))
    )
    return joined.where(disagrees).select(
        "order_id",
        "price_usd",
        F.col("items_price").cast("decimal(22,2)"),
        "cogs_usd",
        F.col("items_cogs").cast("decimal(22,2)"),
        "items_purchased",
        F.col("item_count").cast("bigint"),
    )


def distinct_estimate(column: str, lg_k: int = 14):
    """Estimated distinct non-NULL values of ``column`` from a HyperLogLog sketch.

    ``lg_k`` sets the sketch size (2^lg_k buckets); at 14 the relative
    standard error is about 0.8%. Sketches merge map-side, so there is no
    distinct-value shuffle and no row copying.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0))


def approx_sessions_by_month(t: StoreTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sessions and orders per year and month of the session start.

    Order ids are joined to their session's month, which then has one sketch of
    sessions and one of orders.
    """
    created = F.col("created_at")
    sessions = t.website_sessions.select(
        SID,
        F.year(created).alias("year"),
        F.month(created).alias("month_number"),
        M.month_name(created).alias("month_name"),
    ).distinct()
    orders = t.store_orders.where(F.col(SID).isNotNull()).select(SID, "order_id").distinct()
    return (
        sessions.join(orders, SID, "left")
        .groupBy("year", "month_number", "month_name")
        .agg(
            distinct_estimate(SID, lg_k).alias("total_sessions"),
            F.coalesce(distinct_estimate("order_id", lg_k), F.lit(0)).alias("total_orders"),
        )
        .orderBy("year", "month_number")
    )


def approx_monthly_visitors(t: StoreTables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct visitors per year and month of session start."""
    created = F.col("created_at")
    return (
        t.website_sessions.groupBy(F.year(created).alias("year"), F.month(created).alias("month"))
        .agg(distinct_estimate("user_id", lg_k).alias("visitors"))
        .orderBy("year", "month")
    )


def landing_page_conversion(t: StoreTables) -> DataFrame:
    """Sessions, ordering sessions, orders and revenue per landing page, with conversion percent.

    The landing page is the first page viewed (as in ``entry_pages``); only
    known sessions with pageviews take part, each once, and each order counts
    once. This is the landing-page test read-out: which first page converts.
    """
    pages = facts.pageviews_per_session(t.website_pageviews).select(SID, "entry_page")
    sessions = facts.session_copies(t.website_sessions).join(pages, SID)
    per_session = sessions.join(facts.orders_once_per_session(t.store_orders), SID, "left")
    grouped = per_session.groupBy("entry_page").agg(
        F.count(SID).alias("sessions"),
        F.count_if(F.col("orders") > 0).alias("ordering_sessions"),
        F.sum(F.coalesce(F.col("orders"), F.lit(0))).alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return grouped.select(
        "entry_page",
        "sessions",
        "ordering_sessions",
        "orders",
        F.col("revenue").cast("decimal(22,2)"),
        M.ratio(F.col("ordering_sessions") * 100, F.col("sessions"), 2).alias("conversion_pct"),
    ).orderBy(F.desc("sessions"), "entry_page")


def weekday_hour_orders(t: StoreTables) -> DataFrame:
    """Distinct orders and their revenue per weekday and hour of the order time, for staffing.

    Weekdays run 1 (Sunday) to 7 (Saturday). Stored copies count once.
    """
    orders = t.store_orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("created_at").alias("created_at"), F.max("price_usd").alias("price_usd")
    )
    created = F.col("created_at")
    day = F.dayofweek(created)
    # English weekday names, Sunday first, matching dayofweek's numbering.
    names = F.array(*[F.lit(n) for n in M.WEEKDAY_NAMES])
    return (
        orders.groupBy(day.alias("weekday"), F.element_at(names, day).alias("weekday_name"), F.hour(created).alias("hour"))
        .agg(F.count("order_id").alias("orders"), F.sum("price_usd").cast("decimal(22,2)").alias("revenue"))
        .orderBy("weekday", "hour")
    )


def channel_monthly_trend(t: StoreTables) -> DataFrame:
    """Distinct sessions, orders and order revenue per year, month and resolved channel.

    Shows how the channel mix moves over time; orders are dated by their
    session and each counts once.
    """
    created = F.col("created_at")
    sessions = (
        t.website_sessions.where(F.col(SID).isNotNull())
        .select(
            SID,
            F.year(created).alias("year"),
            F.month(created).alias("month"),
            M.resolved_channel().alias("channel"),
        )
        .distinct()
    )
    per_session = sessions.join(facts.orders_once_per_session(t.store_orders), SID, "left")
    return (
        per_session.groupBy("year", "month", "channel")
        .agg(
            F.count(SID).alias("sessions"),
            F.sum(F.coalesce(F.col("orders"), F.lit(0))).alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
        .orderBy("year", "month", "channel")
    )


def product_refund_reasons(t: StoreTables) -> DataFrame:
    """Distinct refunds and refunded amount per refunded item's product and normalised reason.

    Refunds whose item is unknown fall under a NULL product. Reasons are
    trimmed and lower-cased, as in ``refunds_by_reason``.
    """
    # One row per distinct refund, then per (item, reason): refunds with no
    # item collapse map-side into a few rows before the join on the item id.
    per_item = (
        t.order_item_refunds.distinct()
        .groupBy("order_item_id", F.lower(F.trim("refund_reason")).alias("reason"), "order_item_refund_id")
        .agg(F.sum(F.coalesce(F.col("refund_amount_usd"), F.lit(0))).alias("amount"))
        .groupBy("order_item_id", "reason")
        .agg(F.count("order_item_refund_id").alias("refunds"), F.sum("amount").alias("amount"))
    )
    items = (
        t.order_items.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(F.min("product_id").alias("product_id"))
    )
    return (
        per_item.join(items, "order_item_id", "left")
        .groupBy("product_id", "reason")
        .agg(F.sum("refunds").alias("refunds"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
        .orderBy("product_id", F.desc("refunds"), "reason")
    )


# Plain SQL statements of the analyses above (DuckDB dialect), used as
# independent checks over the raw tables.
SESSION_FACTS_SQL = """
WITH s AS (SELECT DISTINCT website_session_id, created_at, user_id, device_type, utm_source, http_referer
           FROM website_sessions WHERE website_session_id IS NOT NULL),
pv AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pageviews,
              split_part(first(pageview_url ORDER BY created_at, website_pageview_id)
                         FILTER (WHERE pageview_url IS NOT NULL), ',', 1) AS entry_page
       FROM website_pageviews GROUP BY website_session_id),
o AS (SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue
      FROM (SELECT DISTINCT website_session_id, order_id, price_usd FROM store_orders
            WHERE website_session_id IS NOT NULL) GROUP BY website_session_id)
SELECT s.website_session_id, s.created_at, s.user_id, s.device_type,
       CASE WHEN s.utm_source IS NOT NULL THEN s.utm_source
            WHEN s.http_referer IS NULL THEN 'Direct'
            WHEN s.http_referer LIKE '%gsearch%' THEN 'gsearch'
            WHEN s.http_referer LIKE '%bsearch%' THEN 'bsearch'
            WHEN s.http_referer LIKE '%social%' THEN 'socialbook'
            ELSE 'Other' END AS channel,
       CAST(COALESCE(pv.pageviews, 0) AS BIGINT) AS pageviews, pv.entry_page,
       COALESCE(pv.pageviews, 0) = 1 AS bounced,
       CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders, CAST(o.revenue AS DECIMAL(22,2)) AS revenue
FROM s LEFT JOIN pv ON s.website_session_id = pv.website_session_id
LEFT JOIN o ON s.website_session_id = o.website_session_id
"""

USER_VISIT_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT user_id, website_session_id, created_at FROM website_sessions
           WHERE user_id IS NOT NULL AND website_session_id IS NOT NULL),
o AS (SELECT DISTINCT website_session_id, order_id, price_usd FROM store_orders)
SELECT s.user_id, CAST(COUNT(DISTINCT s.website_session_id) AS BIGINT) AS sessions,
       MIN(s.created_at) AS first_visit, MAX(s.created_at) AS last_visit,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY s.user_id
"""

MONTHLY_KPIS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM website_sessions),
o AS (SELECT DISTINCT * FROM store_orders),
r AS (SELECT DISTINCT * FROM order_item_refunds),
so AS (SELECT year(s.created_at) AS y, month(s.created_at) AS m, s.website_session_id, o.order_id, o.price_usd
       FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id),
monthly AS (
  SELECT y, m, COUNT(DISTINCT website_session_id) AS sessions, COUNT(DISTINCT order_id) AS orders,
         SUM(price_usd) AS revenue, COUNT(price_usd) AS priced
  FROM so GROUP BY y, m),
refunded AS (
  SELECT so.y, so.m, SUM(COALESCE(r.refund_amount_usd, 0)) AS refunds
  FROM so JOIN r ON so.order_id = r.order_id GROUP BY so.y, so.m)
SELECT CAST(monthly.y AS INTEGER) AS year, CAST(monthly.m AS INTEGER) AS month,
       CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(22,2)) AS revenue,
       {exact_ratio('100 * orders', 'sessions', 2)} AS conversion_rate,
       {exact_ratio('revenue', 'priced', 2)} AS average_order_value,
       CAST(COALESCE(refunds, 0) AS DECIMAL(22,2)) AS refunds
FROM monthly LEFT JOIN refunded ON monthly.y = refunded.y AND monthly.m = refunded.m
"""

PRODUCT_MONTHLY_REVENUE_SQL = """
SELECT product_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT order_item_id) AS BIGINT) AS items, CAST(SUM(price_usd) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items)
GROUP BY 1, 2, 3
"""

CATEGORY_MARGIN_SQL = f"""
SELECT p.category, CAST(COUNT(DISTINCT i.order_item_id) AS BIGINT) AS items,
       CAST(SUM(i.price_usd) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(i.price_usd - i.cogs_usd) AS DECIMAL(23,2)) AS margin,
       {exact_ratio('100 * SUM(i.price_usd - i.cogs_usd)', 'SUM(i.price_usd)', 2)} AS margin_pct
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
GROUP BY p.category
"""

REFUNDS_BY_REASON_SQL = """
SELECT lower(trim(refund_reason, ' ')) AS reason,
       CAST(COUNT(DISTINCT order_item_refund_id) AS BIGINT) AS refunds,
       CAST(SUM(COALESCE(refund_amount_usd, 0)) AS DECIMAL(22,2)) AS amount
FROM (SELECT DISTINCT * FROM order_item_refunds)
GROUP BY 1
"""

SEGMENT_PRODUCT_METRICS_SQL = f"""
WITH seg AS (
  SELECT user_id, MIN(segment) AS segment FROM (
    SELECT user_id, segment, assigned_at,
           MAX(assigned_at) OVER (PARTITION BY user_id) AS latest
    FROM user_segments WHERE user_id IS NOT NULL)
  WHERE assigned_at = latest GROUP BY user_id),
o AS (SELECT DISTINCT order_id, user_id, primary_product_id, price_usd FROM store_orders
      WHERE order_id IS NOT NULL),
r AS (SELECT order_id, COUNT(DISTINCT order_item_refund_id) AS n FROM order_item_refunds GROUP BY order_id)
SELECT seg.segment, o.primary_product_id, CAST(COUNT(*) AS BIGINT) AS orders,
       {exact_ratio('SUM(o.price_usd)', 'COUNT(o.price_usd)', 2)} AS avg_order_value,
       {exact_ratio('COALESCE(SUM(r.n), 0)', 'COUNT(*)', 4)} AS refund_rate
FROM o LEFT JOIN seg ON o.user_id = seg.user_id LEFT JOIN r ON o.order_id = r.order_id
GROUP BY 1, 2
"""


def _reference_check_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{child}.{column}->{parent}.{parent_column}' AS relation, "
        f"CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (WHERE c.{column} IS NULL) AS BIGINT) AS null_refs, "
        f"CAST(COUNT(*) FILTER (WHERE c.{column} IS NOT NULL AND c.{column} NOT IN "
        f"(SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)) AS BIGINT) AS orphan_rows "
        f"FROM {child} c"
    )


REFERENTIAL_CHECK_SQL = "\nUNION ALL\n".join(_reference_check_sql(*ref) for ref in REFERENCES)

ORDER_ITEM_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, SUM(price_usd) AS items_price, SUM(cogs_usd) AS items_cogs,
                  COUNT(DISTINCT order_item_id) AS item_count
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.price_usd, CAST(i.items_price AS DECIMAL(22,2)) AS items_price,
       o.cogs_usd, CAST(i.items_cogs AS DECIMAL(22,2)) AS items_cogs, o.items_purchased,
       CAST(COALESCE(i.item_count, 0) AS BIGINT) AS item_count
FROM (SELECT DISTINCT * FROM store_orders) o LEFT JOIN i ON o.order_id = i.order_id
WHERE o.price_usd IS NULL OR o.price_usd IS DISTINCT FROM i.items_price
   OR o.cogs_usd IS NULL OR o.cogs_usd IS DISTINCT FROM i.items_cogs
   OR COALESCE(i.item_count, 0) IS DISTINCT FROM o.items_purchased
"""

LANDING_PAGE_CONVERSION_SQL = f"""
WITH first_page AS (
  SELECT website_session_id,
         split_part(first(pageview_url ORDER BY created_at, website_pageview_id)
                    FILTER (WHERE pageview_url IS NOT NULL), ',', 1) AS entry_page
  FROM website_pageviews GROUP BY website_session_id),
s AS (SELECT DISTINCT ws.website_session_id, fp.entry_page
      FROM website_sessions ws JOIN first_page fp ON ws.website_session_id = fp.website_session_id),
o AS (SELECT DISTINCT website_session_id, order_id, price_usd FROM store_orders)
SELECT s.entry_page, CAST(COUNT(DISTINCT s.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT o.website_session_id) AS BIGINT) AS ordering_sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
       {exact_ratio('100 * COUNT(DISTINCT o.website_session_id)', 'COUNT(DISTINCT s.website_session_id)', 2)}
         AS conversion_pct
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY s.entry_page
"""

WEEKDAY_HOUR_ORDERS_SQL = """
SELECT CAST(dayofweek(created_at) + 1 AS INTEGER) AS weekday, dayname(created_at) AS weekday_name,
       CAST(hour(created_at) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(price_usd) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM store_orders WHERE order_id IS NOT NULL)
GROUP BY 1, 2, 3
"""

CHANNEL_MONTHLY_TREND_SQL = """
WITH s AS (
  SELECT DISTINCT website_session_id, CAST(year(created_at) AS INTEGER) AS year,
         CAST(month(created_at) AS INTEGER) AS month,
         CASE WHEN utm_source IS NOT NULL THEN utm_source
              WHEN http_referer IS NULL THEN 'Direct'
              WHEN http_referer LIKE '%gsearch%' THEN 'gsearch'
              WHEN http_referer LIKE '%bsearch%' THEN 'bsearch'
              WHEN http_referer LIKE '%social%' THEN 'socialbook'
              ELSE 'Other' END AS channel
  FROM website_sessions WHERE website_session_id IS NOT NULL),
o AS (SELECT DISTINCT website_session_id, order_id, price_usd FROM store_orders)
SELECT year, month, channel, CAST(COUNT(DISTINCT s.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY 1, 2, 3
"""

PRODUCT_REFUND_REASONS_SQL = """
SELECT i.product_id, lower(trim(r.refund_reason, ' ')) AS reason,
       CAST(COUNT(DISTINCT r.order_item_refund_id) AS BIGINT) AS refunds,
       CAST(SUM(COALESCE(r.refund_amount_usd, 0)) AS DECIMAL(22,2)) AS amount
FROM (SELECT DISTINCT * FROM order_item_refunds) r
LEFT JOIN (SELECT DISTINCT order_item_id, product_id FROM order_items) i ON r.order_item_id = i.order_item_id
GROUP BY 1, 2
"""
