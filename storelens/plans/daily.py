"""The stored table of daily figures, and the nightly job that brings a range of days up to date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.publish import hadoop_path
from storelens.sources.tables import StoreTables


def _within(day: Column, first: date, last: date) -> Column:
    return day.between(*(F.lit(d.isoformat()).cast("date") for d in (first, last)))


def daily_kpis(t: StoreTables, first: date = date.min, last: date = date.max) -> DataFrame:
    """Sessions, orders, revenue and refunds by the day on which each was created; copies count once."""
    day = F.to_date("created_at")

    def per_day(df: DataFrame, key: str, *figures) -> DataFrame:
        own = df.where(_within(day, first, last) & F.col(key).isNotNull())
        return own.groupBy(key, day.alias("day")).agg(*figures).drop(key)

    one = F.first(F.lit(1))
    rows = (
        per_day(t.website_sessions, "website_session_id", one.alias("sessions"))
        .unionByName(per_day(t.store_orders, "order_id", one.alias("orders"), F.max("price_usd").alias("revenue")), True)
        .unionByName(per_day(t.order_item_refunds, "order_item_refund_id", F.max("refund_amount_usd").alias("refunds")), True)
    )
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return (
        rows.groupBy("day")
        .agg(total("sessions", "long"), total("orders", "long"), total("revenue", "decimal(22,2)"), total("refunds", "decimal(22,2)"))
        .withColumn("net_revenue", (F.col("revenue") - F.col("refunds")).cast("decimal(23,2)"))
    )


def refresh_daily_kpis(
    spark: SparkSession, t: StoreTables, target: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Recompute the days from ``first`` to ``last`` in the table under ``target`` and return the whole table.

    Each run writes the table, a row for each day, to a new numbered folder, so
    that readers and stopped runs never meet half a table. The highest folder
    that was finished is the current one.
    """
    fs, folder = hadoop_path(spark, target)
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    finished = [n for n in names if fs.exists(hadoop_path(spark, f"{target}/{n}/_SUCCESS")[1])]
    table = daily_kpis(t, first, last)
    if finished:
        stored = spark.read.schema(table.schema).parquet(f"{target}/{finished[-1]}")
        table = table.unionByName(stored.where(~_within(F.col("day"), first, last)))
    path = f"{target}/{int(names[-1]) + 1 if names else 0:010d}"
    table.repartition(1).write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
