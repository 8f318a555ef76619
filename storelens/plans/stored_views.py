"""The standard reports as permanent SQL views over catalog tables.

A DataFrame can only make views that end with its session. These are stored in
the catalog as SQL text, so any later session or dashboard tool on the same
catalog reads a report by name and sees the rows that the tables then hold.

As in :mod:`storelens.operators.facts`, orders and refunds are summed up per
session or order before they are joined, and joined rows are counted as products.
The views are not sorted; whoever reads one says in which order.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.session import run_concurrently
from storelens.sources.tables import StoreTables

#: The tables that the views read.
STORED_TABLES = ("website_sessions", "website_pageviews", "store_orders", "order_items", "order_item_refunds", "products")

#: Views whose rows are counted in one query. Neighbours share most; all at once would start too many stages for a small driver.
COUNTED_TOGETHER = 11


def _ratio(above: str, below: str, places: int) -> str:
    """A quotient rounded half away from zero; NULL where the divisor is 0 or NULL."""
    exact = f"try_divide(CAST({above} AS DECIMAL(20, 2)), CAST({below} AS DECIMAL(20, 2)))"
    return f"CAST(round({exact}, {places}) AS DECIMAL(38, {places}))"


def _percent_text(above: str, below: str) -> str:
    return f"concat(CAST({_ratio(f'100 * ({above})', below, 2)} AS STRING), '%')"


def _money(value: str, digits: int = 22) -> str:
    return f"CAST({value} AS DECIMAL({digits}, 2))"


#: One row per session with the sums of its orders.
_SESSION_ORDERS = """(
            SELECT website_session_id, sum(order_rows) AS order_rows, count(order_id) AS orders,
                sum(revenue) AS revenue, sum(priced) AS priced
            FROM (SELECT website_session_id, order_id, count(order_id) AS order_rows, sum(price_usd) AS revenue, count(price_usd) AS priced
                  FROM store_orders WHERE website_session_id IS NOT NULL GROUP BY ALL)
            GROUP BY website_session_id
        )"""

#: Every stored row of a session that has orders, with their sums: for totals over joined rows, which need no row per session first.
_ORDERING_VISITS = f"website_sessions JOIN {_SESSION_ORDERS} USING (website_session_id)"


def _visits(columns: str, where: str = "true") -> str:
    """One row per session with ``columns``, the number of its stored copies and the sums of its orders."""
    return f"""
        (SELECT website_session_id, {columns}, count(website_session_id) AS copies
         FROM website_sessions WHERE {where} GROUP BY ALL)
        LEFT JOIN {_SESSION_ORDERS} USING (website_session_id)"""


def _sales(columns: str) -> str:
    """One row per order with ``columns`` and the sums of its refunds; ``weight`` is how often the join would repeat it."""
    return f"""(
        SELECT *, copies * greatest(coalesce(refund_rows, 0), 1) AS weight
        FROM (SELECT order_id, {columns}, count(*) AS copies FROM store_orders GROUP BY ALL)
        LEFT JOIN (
            SELECT order_id, sum(refund_rows) AS refund_rows, count(*) AS refunds, sum(refunded) AS refunded
            FROM (SELECT order_id, order_item_refund_id, count(*) AS refund_rows, sum(coalesce(refund_amount_usd, 0)) AS refunded
                  FROM order_item_refunds WHERE order_id IS NOT NULL GROUP BY ALL)
            GROUP BY order_id
        ) USING (order_id))"""


def _pages(join: str) -> str:
    """One row per session with what its pageviews add up to."""
    product = f"pageview_url = '{M.PRODUCTS_URL}' OR startswith(pageview_url, '{M.PRODUCT_PAGE_PREFIX}')"
    checkout = ", ".join(f"'{url}'" for url in M.CHECKOUT_URLS)
    return f"""
        (SELECT website_session_id, count(*) AS copies FROM website_sessions WHERE website_session_id IS NOT NULL GROUP BY ALL)
        {join} (
            SELECT website_session_id, count(website_pageview_id) AS views, min(pageview_url) AS smallest_url, min(created_at) AS first_time,
                substring_index(min_by(pageview_url, IF(pageview_url IS NULL, NULL, (created_at, website_pageview_id))), ',', 1) AS first_url,
                bool_or(pageview_url = '{M.HOME_URL}') AS home, bool_or({product}) AS product, bool_or(pageview_url IN ({checkout})) AS checkout,
                bool_or(pageview_url = '{M.COMPLETED_URL}') AS completed, bool_or(pageview_url = '{M.PRODUCTS_URL}') AS listing
            FROM website_pageviews WHERE website_session_id IS NOT NULL GROUP BY website_session_id
        ) USING (website_session_id)"""


_MONTH_NAME = f"element_at(array({', '.join(repr(m) for m in M.MONTH_NAMES)}), month(created_at))"
_YEAR_TEXT = "lpad(CAST(year(created_at) AS STRING), 4, '0')"
_RAW_CHANNEL = "device_type, coalesce(utm_source, http_referer, 'direct') AS channel"
_RESOLVED_CHANNEL = """coalesce(utm_source, CASE
    WHEN http_referer IS NULL THEN 'Direct' WHEN contains(http_referer, 'gsearch') THEN 'gsearch'
    WHEN contains(http_referer, 'bsearch') THEN 'bsearch' WHEN contains(http_referer, 'social') THEN 'socialbook' ELSE 'Other' END) AS channel"""
_JOINED_ROWS = "copies * greatest(coalesce(order_rows, 0), 1)"
_REVENUE = "sum(copies * revenue)"
_ORDERS = "coalesce(sum(orders), 0)"
_MARGIN = "sum((price_usd - cogs_usd) * weight)"
_WEIGHTED_PRICE = "sum(price_usd * weight)"
_PRICED = "sum(IF(price_usd IS NULL, 0, weight))"


def _growth(of: str) -> str:
    before = f"lag({of}) OVER (ORDER BY year)"
    return _ratio(f"100 * ({of} - {before})", before, 2)


#: What each view selects; names without a database are those of the tables stored beside the views.
VIEWS = {
    "total_revenue": f"SELECT {_money('sum(price_usd)')} AS total_revenue FROM store_orders",
    "total_refunds": f"SELECT {_money('sum(coalesce(refund_amount_usd, 0))')} AS total_refunds FROM order_item_refunds",
    "sessions_orders_by_month": f"""
        SELECT month_number, month_name, count(website_session_id) AS total_sessions, {_ORDERS} AS total_orders
        FROM {_visits(f"month(created_at) AS month_number, {_MONTH_NAME} AS month_name")} GROUP BY month_number, month_name""",
    "revenue_per_session": f"SELECT {_ratio(_REVENUE, 'count(website_session_id)', 6)} AS revenue_per_session FROM {_visits('1')}",
    "average_order_value": f"SELECT {_ratio(_REVENUE, 'sum(orders)', 6)} AS average_order_value FROM {_visits('1')}",
    "conversion_rate": f"SELECT {_ratio(f'100 * {_ORDERS}', 'count(website_session_id)', 2)} AS conversion_rate FROM {_visits('1')}",
    "net_revenue": f"""
        SELECT {_money(f'{_WEIGHTED_PRICE} - sum(copies * coalesce(refunded, 0))', 23)} AS net_revenue FROM {_sales('price_usd')}""",
    "total_orders": "SELECT count(order_id) AS total_orders FROM store_orders",
    "total_sessions": "SELECT count(website_session_id) AS total_sessions FROM website_sessions",
    "sessions_orders_by_year": f"""
        SELECT year, count(website_session_id) AS total_sessions, {_ORDERS} AS total_orders, {_money(_REVENUE)} AS total_revenue
        FROM {_visits(f'{_YEAR_TEXT} AS year')} GROUP BY year""",
    "yearly_growth": f"""
        SELECT *, {_growth('total_sessions')} AS sessions_growth_pct, {_growth('total_orders')} AS orders_growth_pct,
            {_growth('total_revenue')} AS revenue_growth_pct
        FROM (SELECT year, count(website_session_id) AS total_sessions, {_ORDERS} AS total_orders, {_money(_REVENUE)} AS total_revenue
              FROM {_visits('year(created_at) AS year', where="created_at < TIMESTAMP_NTZ '2015-01-01 00:00:00'")} GROUP BY year)""",
    "product_revenue": f"""
        SELECT product_id, product_name, {_money('revenue')} AS product_revenue
        FROM (SELECT product_id, sum(price_usd) AS revenue FROM order_items GROUP BY product_id) JOIN products USING (product_id)""",
    "channel_mix": f"""
        SELECT channel, total_orders, {_ratio('total_orders', 'sum(total_orders) OVER ()', 4)} AS channel_pct
        FROM (SELECT {_RESOLVED_CHANNEL}, sum(order_rows) AS total_orders FROM {_ORDERING_VISITS} GROUP BY ALL)""",
    "channel_efficiency": f"""
        SELECT channel, device_type, {_ratio('coalesce(sum(copies * order_rows), 0)', f'sum({_JOINED_ROWS})', 4)} AS cvr,
            {_ratio(_REVENUE, f'sum({_JOINED_ROWS})', 2)} AS rps
        FROM {_visits("coalesce(utm_source, 'Direct') AS channel, device_type")} GROUP BY channel, device_type""",
    "net_margin_by_year": f"""
        SELECT year, {_money('profit', 23)} AS net_profit, {_money('revenue')} AS revenue, {_ratio('profit', 'revenue', 4)} AS net_margin
        FROM (SELECT {_YEAR_TEXT} AS year, sum(price_usd - cogs_usd) AS profit, sum(price_usd) AS revenue FROM store_orders GROUP BY ALL)""",
    "revenue_breakdown": f"""
        SELECT year, {_money('revenue')} AS revenue, {_money('refunds')} AS refunds, {_money('revenue - refunds', 23)} AS net_revenue
        FROM (SELECT year, {_WEIGHTED_PRICE} AS revenue, sum(copies * coalesce(refunded, 0)) AS refunds
              FROM {_sales('year(created_at) AS year, price_usd')} GROUP BY year)""",
    "channel_device_volume": f"""
        SELECT device_type, channel, count(website_session_id) AS total_sessions, {_ORDERS} AS total_orders
        FROM {_visits(_RAW_CHANNEL)} GROUP BY device_type, channel""",
    "channel_device_conversion": f"""
        SELECT *, {_ratio('100 * orders', 'sessions', 5)} AS conversion_rate
        FROM (SELECT device_type, channel, sum({_JOINED_ROWS}) AS sessions, coalesce(sum(copies * order_rows), 0) AS orders
              FROM {_visits(_RAW_CHANNEL)} GROUP BY device_type, channel)""",
    "channel_device_revenue": f"""
        SELECT *, {_ratio('total_revenue', 'total_sessions', 6)} AS rpc
        FROM (SELECT {_RAW_CHANNEL}, count(DISTINCT website_session_id) AS total_sessions, {_money('sum(revenue)')} AS total_revenue
              FROM {_ORDERING_VISITS} GROUP BY ALL)""",
    "new_vs_repeat": f"""
        SELECT CASE is_repeat_session WHEN 0 THEN 'New Customer' WHEN 1 THEN 'Repeat Customer' END AS customer_type, sessions, orders,
            total_revenue, {_ratio('orders', 'sessions', 3)} AS cvr, {_ratio('total_revenue', 'sessions', 2)} AS rps,
            {_ratio('total_revenue', 'users', 2)} AS rpr
        FROM (SELECT is_repeat_session, count(website_session_id) AS sessions, {_ORDERS} AS orders, {_money(_REVENUE)} AS total_revenue,
                  count(DISTINCT user_id) AS users
              FROM {_visits('is_repeat_session, user_id')} GROUP BY is_repeat_session)""",
    # Visits of one day are put in order by themselves; the first of a day follows the last of the visitor's previous day.
    "visit_gaps": """
        WITH visits AS (
            SELECT *, lag(created_at) OVER so_far AS earlier_that_day, lag(false, 1, true) OVER so_far AS first_that_day,
                max(created_at) OVER (PARTITION BY user_id, day) AS last_time
            FROM (SELECT user_id, website_session_id, created_at, to_date(created_at) AS day FROM website_sessions)
            WINDOW so_far AS (PARTITION BY user_id, day ORDER BY created_at, website_session_id))
        SELECT user_id, website_session_id, created_at AS session_date,
            coalesce(substring(CAST(previous AS STRING), 1, 19), 'No Previous') AS prev_session_date,
            coalesce(CAST(datediff(to_date(created_at), to_date(previous)) AS STRING), 'Not Exist') AS days_between_visits
        FROM (SELECT user_id, website_session_id, created_at, earlier_that_day AS previous FROM visits WHERE NOT first_that_day
              UNION ALL
              SELECT user_id, website_session_id, created_at, lag(last_time) OVER (PARTITION BY user_id ORDER BY day)
              FROM visits WHERE first_that_day)""",
    "top_pages": "SELECT pageview_url, count(*) AS views FROM website_pageviews GROUP BY pageview_url",
    "entry_pages": f"SELECT website_session_id, first_time AS first_page_time, first_url AS entry_page FROM {_pages('JOIN')}",
    "bounce_rate": f"""
        SELECT smallest_url AS entry_page, {_ratio('100 * count_if(copies * views = 1)', 'count(*)', 5)} AS bounce_rate_percent
        FROM {_pages('JOIN')} GROUP BY smallest_url""",
    "site_funnel": f"""
        SELECT count(website_session_id) AS total_sessions, count_if(home) AS homepage_visits, count_if(product) AS product_visits,
            count_if(checkout) AS checkout_visits, count_if(completed) AS completed_orders
        FROM {_pages('LEFT JOIN')}""",
    "ab_test_results": f"""
        SELECT *, {_ratio('100 * orders', 'sessions', 2)} AS conversion_rate_percent
        FROM (SELECT utm_campaign AS campaign, utm_content AS test_group, count(website_session_id) AS sessions, {_ORDERS} AS orders
              FROM {_visits('utm_campaign, utm_content')} GROUP BY utm_campaign, utm_content)""",
    "store_summary": f"""
        SELECT {_money('revenue')} AS total_revenue, total_orders, {_ratio('revenue', 'priced', 2)} AS average_order_value,
            {_money('margin', 23)} AS total_gross_margin, {_percent_text('margin', 'revenue')} AS gross_margin_percentage,
            {_percent_text('refunds', 'total_orders')} AS refund_rate
        FROM (SELECT {_WEIGHTED_PRICE} AS revenue, {_MARGIN} AS margin, {_PRICED} AS priced, count(order_id) AS total_orders,
                  coalesce(sum(refunds), 0) AS refunds
              FROM {_sales('price_usd, cogs_usd')})""",
    "product_performance": f"""
        SELECT product_name, coalesce(sum(orders), 0) AS total_orders, {_money('sum(revenue)')} AS total_revenue,
            {_money('sum(margin)', 23)} AS total_margin, {_ratio('sum(revenue)', 'sum(priced)', 2)} AS avg_order_value,
            {_percent_text('sum(refunds)', 'sum(orders)')} AS refund_rate
        FROM products LEFT JOIN (
            SELECT primary_product_id, count(order_id) AS orders, {_WEIGHTED_PRICE} AS revenue, {_MARGIN} AS margin, {_PRICED} AS priced,
                coalesce(sum(refunds), 0) AS refunds
            FROM {_sales('primary_product_id, price_usd, cogs_usd')} GROUP BY primary_product_id
        ) ON product_id = primary_product_id
        GROUP BY product_name""",
    "campaign_revenue": f"""
        SELECT utm_campaign, {_ORDERS} AS orders, {_money(_REVENUE)} AS revenue, {_ratio(_REVENUE, 'sum(copies * priced)', 2)} AS avg_order_value
        FROM {_visits('utm_campaign', where='utm_campaign IS NOT NULL')} GROUP BY utm_campaign""",
    "product_page_conversion": f"""
        SELECT *, {_percent_text('order_sessions', 'product_page_sessions')} AS conversion_rate_from_products_page
        FROM (SELECT count_if(listing) AS product_page_sessions, count(ordering) AS order_sessions
              FROM {_pages('LEFT JOIN')}
              LEFT JOIN (SELECT DISTINCT website_session_id, 1 AS ordering FROM store_orders) USING (website_session_id))""",
    "order_seasonality": """
        SELECT year, coalesce(month, week) AS month, count(*) AS total_orders, IF(grouping(week) = 1, 'monthly', 'weekly') AS period_type
        FROM (SELECT year(created_at) AS year, month(created_at) AS month,
                  CAST(floor((dayofyear(created_at) + 7 - dayofweek(created_at)) / 7) AS INT) AS week
              FROM store_orders)
        GROUP BY GROUPING SETS ((year, month), (year, week))""",
    "product_refund_rates": f"""
        SELECT primary_product_id, {_ratio('coalesce(sum(refunds), 0)', 'count(order_id)', 2)} AS refund_rate
        FROM {_sales('primary_product_id')} GROUP BY primary_product_id""",
    "hourly_order_sessions": """
        SELECT to_date(created_at) AS order_date, hour(created_at) AS order_hour, count(DISTINCT website_session_id) AS total_sessions
        FROM store_orders GROUP BY ALL""",
}


def view_rows(spark: SparkSession, database: str, names: Iterable[str]) -> DataFrame:
    """The number of rows of each named view, in one query, so that Spark computes what several views share only once."""
    count = lambda name: spark.table(f"{database}.{name}").agg(F.count("*").alias("rows")).select(F.lit(name).alias("view_name"), "rows")
    return reduce(DataFrame.unionAll, map(count, names))


def create_catalog_views(
    spark: SparkSession, tables: StoreTables, database: str, location: str | None = None, parallelism: int = 8
) -> DataFrame:
    """Store the tables in ``database`` and create every standard report there as a permanent view.

    Tables and views of the same names are replaced, so the job can run again. ``location`` places a
    new database; an existing one keeps its own. Returns ``view_name`` and ``rows``, the number of rows
    that a new session reads from the view.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    store = lambda name: getattr(tables, name).write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{name}")
    run_concurrently([partial(store, name) for name in STORED_TABLES], parallelism)
    within = spark.newSession()  # names in a view are looked up in the database that was current when it was made
    within.sql(f"USE {database}")
    for name, query in VIEWS.items():
        within.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    reader = spark.newSession()
    counts = [row for names in batched(VIEWS, COUNTED_TOGETHER) for row in view_rows(reader, database, names).collect()]
    return spark.createDataFrame(counts, "view_name string, rows bigint")
