"""Runnable jobs: each takes a Spark session and the folder holding the extracts.

Every report job loads the seven tables from ``<tables_dir>/<table>.parquet``
with their declared schemas and returns the report as a lazy DataFrame.
Jobs that write (cleaning, publishing, streaming) put their output under the
session's shared working folder (``spark.checkpoint.dir``), in a subfolder
named after the job and the source folder, and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import analysis, catalog, customers, daily, dashboard_model, executive, finance, investor, marketing, operations
from storelens.plans import paths, privacy, products, publish, stored_views, visitors, website
from storelens.session import work_dir
from storelens.sources import bucketed, cleaning
from storelens.sources.schemas import STOCK_LEVELS
from storelens.sources.tables import load_tables
from storelens.streaming import jobs as streams


def _output_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "storelens", job, source)


# Standard reports.
def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.total_revenue(load_tables(spark, tables_dir))


def total_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.total_refunds(load_tables(spark, tables_dir))


def sessions_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.sessions_orders_by_month(load_tables(spark, tables_dir))


def revenue_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.revenue_per_session(load_tables(spark, tables_dir))


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.average_order_value(load_tables(spark, tables_dir))


def conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.conversion_rate(load_tables(spark, tables_dir))


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.net_revenue(load_tables(spark, tables_dir))


def total_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.total_orders(load_tables(spark, tables_dir))


def total_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.total_sessions(load_tables(spark, tables_dir))


def sessions_orders_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.sessions_orders_by_year(load_tables(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.yearly_growth(load_tables(spark, tables_dir))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.product_revenue(load_tables(spark, tables_dir))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.channel_mix(load_tables(spark, tables_dir))


def channel_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.channel_efficiency(load_tables(spark, tables_dir))


def net_margin_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.net_margin_by_year(load_tables(spark, tables_dir))


def revenue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.revenue_breakdown(load_tables(spark, tables_dir))


def channel_device_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.channel_device_volume(load_tables(spark, tables_dir))


def channel_device_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.channel_device_conversion(load_tables(spark, tables_dir))


def channel_device_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.channel_device_revenue(load_tables(spark, tables_dir))


def new_vs_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.new_vs_repeat(load_tables(spark, tables_dir))


def visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.visit_gaps(load_tables(spark, tables_dir))


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.top_pages(load_tables(spark, tables_dir))


def entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.entry_pages(load_tables(spark, tables_dir))


def bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.bounce_rate(load_tables(spark, tables_dir))


def site_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.site_funnel(load_tables(spark, tables_dir))


def ab_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.ab_test_results(load_tables(spark, tables_dir))


def store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.store_summary(load_tables(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.product_performance(load_tables(spark, tables_dir))


def campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.campaign_revenue(load_tables(spark, tables_dir))


def product_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.product_page_conversion(load_tables(spark, tables_dir))


def order_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.order_seasonality(load_tables(spark, tables_dir))


def product_refund_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.product_refund_rates(load_tables(spark, tables_dir))


def hourly_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.hourly_order_sessions(load_tables(spark, tables_dir))


# Corrected readings of standard reports.
def net_revenue_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.net_revenue_orders_once(load_tables(spark, tables_dir))


def revenue_breakdown_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.revenue_breakdown_orders_once(load_tables(spark, tables_dir))


def store_summary_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.store_summary_orders_once(load_tables(spark, tables_dir))


def product_performance_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finance.product_performance_orders_once(load_tables(spark, tables_dir))


def bounce_rate_by_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.bounce_rate_by_first_page(load_tables(spark, tables_dir))


def channel_device_revenue_all_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.channel_device_revenue_all_sessions(load_tables(spark, tables_dir))


def hourly_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.hourly_sessions(load_tables(spark, tables_dir))


def sessions_orders_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return executive.sessions_orders_by_year_month(load_tables(spark, tables_dir))


# Analyses.
def channel_device_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.channel_device_pivot(load_tables(spark, tables_dir))


def funnel_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return website.funnel_dropoff(load_tables(spark, tables_dir))


def product_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investor.product_revenue_share(load_tables(spark, tables_dir))


def segment_product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.segment_product_metrics(load_tables(spark, tables_dir))


def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.session_facts(load_tables(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.monthly_kpis(load_tables(spark, tables_dir))


def user_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.user_visit_summary(load_tables(spark, tables_dir))


def product_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.product_monthly_revenue(load_tables(spark, tables_dir))


def category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.category_margin(load_tables(spark, tables_dir))


def refunds_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.refunds_by_reason(load_tables(spark, tables_dir))


def referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.referential_check(load_tables(spark, tables_dir))


def order_item_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.order_item_reconciliation(load_tables(spark, tables_dir))


def approx_sessions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_sessions_by_month(load_tables(spark, tables_dir))


def approx_monthly_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.approx_monthly_visitors(load_tables(spark, tables_dir))


def landing_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.landing_page_conversion(load_tables(spark, tables_dir))


def weekday_hour_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weekday_hour_orders(load_tables(spark, tables_dir))


def channel_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.channel_monthly_trend(load_tables(spark, tables_dir))


def product_refund_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.product_refund_reasons(load_tables(spark, tables_dir))


def visitor_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_cohorts(load_tables(spark, tables_dir))


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.channel_attribution(load_tables(spark, tables_dir))


def test_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.test_gains(load_tables(spark, tables_dir))


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.page_flow(load_tables(spark, tables_dir))


def order_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.order_likelihood(load_tables(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_pairs(load_tables(spark, tables_dir))


def _stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(STOCK_LEVELS).parquet(f"{tables_dir}/stock_levels.parquet")


def inventory_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.inventory_plan(load_tables(spark, tables_dir), _stock_levels(spark, tables_dir))


def stock_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.stock_turnover(load_tables(spark, tables_dir), _stock_levels(spark, tables_dir))


# Cleaning and loading.
def ingest_store_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.ingest_store_tables(spark, tables_dir, _output_dir(spark, tables_dir, "curated"))


def clean_website_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _output_dir(spark, tables_dir, "curated")
    return cleaning.write_clean_table(spark, tables_dir, target, "website_sessions")[0]


def clean_website_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _output_dir(spark, tables_dir, "curated")
    return cleaning.write_clean_table(spark, tables_dir, target, "website_pageviews")[0]


def clean_store_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _output_dir(spark, tables_dir, "curated")
    return cleaning.write_clean_table(spark, tables_dir, target, "store_orders")[0]


def bucket_store_tables(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Write the tables as catalog tables, session-keyed ones bucketed by session id.

    One row per table: its name, bucket count (NULL when not bucketed) and
    stored rows.
    """
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    database = f"storelens_{source}"
    # A database created by this run gets a fresh folder: a session-scoped
    # catalog forgets its tables, and Spark will not create one over old files.
    location = f"{_output_dir(spark, tables_dir, 'bucketed')}/{uuid.uuid4().hex}"
    written = bucketed.write_bucketed_tables(spark, load_tables(spark, tables_dir), database, buckets, location)
    rows = [
        (name, buckets if name in bucketed.SESSION_KEYED else None, df.count()) for name, df in written.items()
    ]
    return spark.createDataFrame(rows, "table_name string, buckets int, stored_rows bigint")


# Views and publishing.
def register_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.register_report_views(spark, load_tables(spark, tables_dir))


def create_catalog_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every standard report as a permanent view, in a catalog database of its own per folder of extracts."""
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    location = f"{_output_dir(spark, tables_dir, 'catalog_views')}/{uuid.uuid4().hex}"
    return stored_views.create_catalog_views(spark, load_tables(spark, tables_dir), f"storelens_reports_{source}", location)


def build_dashboard_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_model.build_dashboard_model(spark, load_tables(spark, tables_dir), _output_dir(spark, tables_dir, "dashboard_model"))


def publish_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = _output_dir(spark, tables_dir, "reports")
    return publish.publish_all_reports(spark, load_tables(spark, tables_dir), target)


def refresh_daily_kpis(spark: SparkSession, tables_dir: str, first: date = date.min, last: date = date.max) -> DataFrame:
    target = _output_dir(spark, tables_dir, "daily_kpis")
    return daily.refresh_daily_kpis(spark, load_tables(spark, tables_dir), target, first, last)


def _publish_dashboard(spark: SparkSession, tables_dir: str, dashboard: str) -> DataFrame:
    target = _output_dir(spark, tables_dir, f"dashboards/{dashboard}")
    return publish.publish_dashboard(spark, load_tables(spark, tables_dir), dashboard, target)


def publish_customers_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_dashboard(spark, tables_dir, "customers")


def publish_channels_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_dashboard(spark, tables_dir, "channels")


def publish_products_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_dashboard(spark, tables_dir, "products")


def publish_funnel_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_dashboard(spark, tables_dir, "funnel")


def publish_seasonality_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_dashboard(spark, tables_dir, "seasonality")


def publish_investor_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_dashboard(spark, tables_dir, "investor")


# Streaming: each job consumes the files of its table as a stream
# until no input is left, then returns its output table.
def _stream_paths(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    base = _output_dir(spark, tables_dir, f"streams/{job}")
    return f"{base}/output", f"{base}/checkpoint"


def stream_ingest_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, tables_dir, "ingest_pageviews")
    streams.ingest_pageviews(spark, f"{tables_dir}/website_pageviews.parquet", target, checkpoint)
    return spark.read.schema(cleaning.TABLES["website_pageviews"][1]).parquet(target)


def stream_hourly_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, tables_dir, "hourly_sessions")
    streams.hourly_sessions(spark, f"{tables_dir}/website_sessions.parquet", target, checkpoint)
    return streams.read_upsert_log(spark, target, streams.HOURLY_SESSION_KEYS)


def stream_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, tables_dir, "top_pages")
    streams.top_pages(spark, f"{tables_dir}/website_pageviews.parquet", target, checkpoint)
    return streams.read_upsert_log(spark, target, streams.TOP_PAGE_KEYS)


def stream_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, tables_dir, "daily_orders")
    streams.daily_orders(spark, f"{tables_dir}/store_orders.parquet", target, checkpoint)
    return streams.read_upsert_log(spark, target, streams.DAILY_ORDER_KEYS)


def stream_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, tables_dir, "abandoned_carts")
    pageviews, orders = (f"{tables_dir}/{name}.parquet" for name in ("website_pageviews", "store_orders"))
    streams.abandoned_carts(spark, pageviews, orders, target, checkpoint)
    return streams.read_abandoned_carts(spark, target)


def update_report_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    target, checkpoint = _stream_paths(spark, tables_dir, "visitor_base")
    streams.update_visitor_base(spark, f"{tables_dir}/website_sessions.parquet", target, checkpoint)
    return streams.active_visitors(spark, target)


def expire_visitor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{_output_dir(spark, tables_dir, 'expired_ids')}/{uuid.uuid4().hex}"
    return privacy.expire_visitor_ids(spark, load_tables(spark, tables_dir), target)


# Customers and forecasts.
def paths_to_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.paths_to_order(load_tables(spark, tables_dir))


def segment_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.segment_at_purchase(load_tables(spark, tables_dir))


def visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.visitor_segments(load_tables(spark, tables_dir))


def refund_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.refund_timing(load_tables(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.demand_forecast(load_tables(spark, tables_dir))
