"""Fact and dimension tables for dashboards that slice visits, sales and refunds.

Every fact row refers to exactly one row of each of its dimensions: a reference
that is missing or unmatched points to the dimension's ``unknown`` row, so a
dashboard that joins the tables loses and repeats nothing.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.plans.analysis import latest_segments
from storelens.session import run_concurrently
from storelens.sources.tables import StoreTables

#: Key of the row that stands for a missing visitor or product; the store counts its own ids from 1.
UNKNOWN = -1


def _with_unknown(dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Add the unknown row, named so in column ``label`` and NULL in the others."""
    unknown = {key: F.lit(UNKNOWN).cast("long"), label: F.lit("unknown")}
    columns = [unknown.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in dimension.schema]
    return dimension.where(F.col(key) != UNKNOWN).union(dimension.sparkSession.range(1).select(*columns))


def _refer(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` by the unknown key where the dimension lacks it."""
    known = dimension.select(F.col(key), F.lit(True).alias("is_known"))
    matched = F.when(F.col("is_known"), F.col(key)).otherwise(F.lit(UNKNOWN).cast("long")).alias(key)
    return facts.join(known, key, "left").select(*[matched if c == key else F.col(c) for c in facts.columns])


def dimensions(t: StoreTables) -> dict[str, DataFrame]:
    """``dim_date``, ``dim_product`` and ``dim_visitor``."""
    times = [df.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")) for df in (t.website_sessions, t.order_items, t.order_item_refunds)]
    span = reduce(DataFrame.union, times).agg(F.to_date(F.min("first")).alias("first"), F.to_date(F.max("last")).alias("last"))
    days = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    weekday: Column = F.element_at(F.array(*map(F.lit, M.WEEKDAY_NAMES)), F.dayofweek("day"))
    dim_date = days.select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        M.month_name("day").alias("month_name"), M.sunday_week("day").alias("week"), weekday.alias("weekday"),
    )
    visitors = t.website_sessions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.to_date(F.min("created_at")).alias("first_day"))
    visitors = visitors.join(latest_segments(t), "user_id", "left")
    products = t.products.select("product_id", "product_name", "category", "list_price_usd", "unit_cogs_usd")
    return {
        "dim_date": dim_date,
        "dim_product": _with_unknown(products, "product_id", "product_name"),
        "dim_visitor": _with_unknown(visitors, "user_id", "segment"),
    }


def fact_tables(t: StoreTables, dim_product: DataFrame, dim_visitor: DataFrame) -> dict[str, DataFrame]:
    """``fact_sessions``, ``fact_order_items`` and ``fact_refunds``, each stored id once."""
    day = F.to_date("created_at").alias("day")
    sessions = t.website_sessions.dropDuplicates(["website_session_id"]).select(
        "website_session_id", day, "user_id", M.resolved_channel().alias("channel"), "device_type", "utm_campaign", "utm_content", "is_repeat_session"
    )
    buyers = t.store_orders.groupBy("order_id").agg(F.max("user_id").alias("user_id"))
    items = t.order_items.dropDuplicates(["order_item_id"]).join(buyers, "order_id", "left").select(
        "order_item_id", "order_id", day, "user_id", "product_id", "is_primary_item", "price_usd", "cogs_usd"
    )
    refunded = t.order_items.groupBy("order_item_id").agg(F.max("product_id").alias("product_id"))
    refunds = t.order_item_refunds.dropDuplicates(["order_item_refund_id"]).join(buyers, "order_id", "left")
    refunds = refunds.join(refunded, "order_item_id", "left").select(
        "order_item_refund_id", "order_item_id", "order_id", day, "user_id", "product_id", "refund_amount_usd", "refund_reason"
    )
    return {
        "fact_sessions": _refer(sessions, dim_visitor, "user_id"),
        "fact_order_items": _refer(_refer(items, dim_visitor, "user_id"), dim_product, "product_id"),
        "fact_refunds": _refer(_refer(refunds, dim_visitor, "user_id"), dim_product, "product_id"),
    }


def build_dashboard_model(spark: SparkSession, t: StoreTables, target: str) -> DataFrame:
    """Write the six tables under ``target``, replacing earlier ones.

    Facts are stored by day, so that a dashboard over a few months reads only the files of those.
    Returns ``table_name``, ``rows`` and ``unknown_refs``, the number of references to an unknown row.
    """

    def store(name: str, df: DataFrame) -> tuple[str, int, int]:
        path = f"{target.rstrip('/')}/{name}"
        is_fact = name.startswith("fact_")
        (df.repartitionByRange("day", df.columns[0]) if is_fact else df).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        unknown = [F.count_if(F.col(c) == UNKNOWN) for c in ("user_id", "product_id") if is_fact and c in stored.columns]
        rows, refs = stored.agg(F.count("*"), sum(unknown, F.lit(0)).cast("long")).first()
        return name, rows, refs

    found = run_concurrently([partial(store, *item) for item in dimensions(t).items()])
    dim_product, dim_visitor = (spark.read.parquet(f"{target.rstrip('/')}/{name}") for name in ("dim_product", "dim_visitor"))
    found += run_concurrently([partial(store, *item) for item in fact_tables(t, dim_product, dim_visitor).items()])
    return spark.createDataFrame(found, "table_name string, rows bigint, unknown_refs bigint")
