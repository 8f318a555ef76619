"""The report catalogue: every report by name, dashboards, and SQL views.

A report is a function from :class:`StoreTables` to a lazy DataFrame. The
catalogue names the 33 standard reports, the corrected variants and the
analyses built on them, groups them into dashboards, and registers them as
temporary views so analysts can query them with SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import analysis, executive, finance, investor, marketing, operations, website
from storelens.session import run_concurrently
from storelens.sources.tables import StoreTables

Report = Callable[[StoreTables], DataFrame]

# The 33 standard reports, in the order the business reviews them.
REPORTS: dict[str, Report] = {
    "total_revenue": executive.total_revenue,
    "total_refunds": executive.total_refunds,
    "sessions_orders_by_month": executive.sessions_orders_by_month,
    "revenue_per_session": executive.revenue_per_session,
    "average_order_value": executive.average_order_value,
    "conversion_rate": executive.conversion_rate,
    "net_revenue": executive.net_revenue,
    "total_orders": executive.total_orders,
    "total_sessions": executive.total_sessions,
    "sessions_orders_by_year": executive.sessions_orders_by_year,
    "yearly_growth": investor.yearly_growth,
    "product_revenue": investor.product_revenue,
    "channel_mix": investor.channel_mix,
    "channel_efficiency": investor.channel_efficiency,
    "net_margin_by_year": investor.net_margin_by_year,
    "revenue_breakdown": investor.revenue_breakdown,
    "channel_device_volume": marketing.channel_device_volume,
    "channel_device_conversion": marketing.channel_device_conversion,
    "channel_device_revenue": marketing.channel_device_revenue,
    "new_vs_repeat": marketing.new_vs_repeat,
    "visit_gaps": marketing.visit_gaps,
    "top_pages": website.top_pages,
    "entry_pages": website.entry_pages,
    "bounce_rate": website.bounce_rate,
    "site_funnel": website.site_funnel,
    "ab_test_results": website.ab_test_results,
    "store_summary": finance.store_summary,
    "product_performance": finance.product_performance,
    "campaign_revenue": finance.campaign_revenue,
    "product_page_conversion": website.product_page_conversion,
    "order_seasonality": operations.order_seasonality,
    "product_refund_rates": operations.product_refund_rates,
    "hourly_order_sessions": operations.hourly_order_sessions,
}

# Corrected readings of standard reports, and analyses built from the same tables.
EXTRA_REPORTS: dict[str, Report] = {
    "net_revenue_orders_once": executive.net_revenue_orders_once,
    "revenue_breakdown_orders_once": investor.revenue_breakdown_orders_once,
    "store_summary_orders_once": finance.store_summary_orders_once,
    "product_performance_orders_once": finance.product_performance_orders_once,
    "bounce_rate_by_first_page": website.bounce_rate_by_first_page,
    "channel_device_revenue_all_sessions": marketing.channel_device_revenue_all_sessions,
    "hourly_sessions": operations.hourly_sessions,
    "sessions_orders_by_year_month": executive.sessions_orders_by_year_month,
    "channel_device_pivot": marketing.channel_device_pivot,
    "funnel_dropoff": website.funnel_dropoff,
    "product_revenue_share": investor.product_revenue_share,
    "segment_product_metrics": analysis.segment_product_metrics,
    "session_facts": analysis.session_facts,
    "monthly_kpis": analysis.monthly_kpis,
    "user_visit_summary": analysis.user_visit_summary,
    "product_monthly_revenue": analysis.product_monthly_revenue,
    "category_margin": analysis.category_margin,
    "refunds_by_reason": analysis.refunds_by_reason,
    "referential_check": analysis.referential_check,
    "order_item_reconciliation": analysis.order_item_reconciliation,
    "approx_sessions_by_month": analysis.approx_sessions_by_month,
    "approx_monthly_visitors": analysis.approx_monthly_visitors,
    "landing_page_conversion": analysis.landing_page_conversion,
    "weekday_hour_orders": analysis.weekday_hour_orders,
    "channel_monthly_trend": analysis.channel_monthly_trend,
    "product_refund_reasons": analysis.product_refund_reasons,
}

# The reports behind each dashboard.
DASHBOARDS: dict[str, tuple[str, ...]] = {
    "customers": ("new_vs_repeat", "visit_gaps"),
    "channels": (
        "channel_mix",
        "channel_efficiency",
        "channel_device_volume",
        "channel_device_conversion",
        "channel_device_revenue",
        "ab_test_results",
        "campaign_revenue",
    ),
    "products": ("product_revenue", "product_performance", "product_refund_rates"),
    "funnel": ("top_pages", "entry_pages", "bounce_rate", "site_funnel", "product_page_conversion"),
    "seasonality": ("sessions_orders_by_month", "order_seasonality", "hourly_order_sessions"),
    "investor": (
        "total_revenue",
        "total_refunds",
        "revenue_per_session",
        "average_order_value",
        "conversion_rate",
        "net_revenue",
        "total_orders",
        "total_sessions",
        "sessions_orders_by_year",
        "yearly_growth",
        "net_margin_by_year",
        "revenue_breakdown",
        "store_summary",
    ),
}


def report(name: str) -> Report:
    """The report function registered under ``name``."""
    if name in REPORTS:
        return REPORTS[name]
    return EXTRA_REPORTS[name]


def register_report_views(
    spark: SparkSession,
    tables: StoreTables,
    names: tuple[str, ...] | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Register reports as temporary views under their names, replacing old ones.

    Returns one row per view with the number of rows a full read of the view
    gives. Counting runs one job per view, reading the view back by name, so
    the count also proves that each view resolves.
    """
    chosen = tuple(REPORTS) if names is None else names
    for name in chosen:
        report(name)(tables).createOrReplaceTempView(name)
    counts = run_concurrently([partial(_count_view, spark, n) for n in chosen], parallelism)
    return spark.createDataFrame(list(zip(chosen, counts)), "view_name string, rows bigint")


def _count_view(spark: SparkSession, name: str) -> int:
    return spark.table(name).count()


def report_counts(spark: SparkSession, rows: list[tuple[str, int]], key: str = "report") -> DataFrame:
    """A small (name, rows) table of per-report row counts."""
    return spark.createDataFrame(rows, f"{key} string, rows bigint").orderBy(F.col(key))
