"""Removing the ids of visitors who have not been seen for a long time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import run_concurrently
from storelens.sources.tables import StoreTables


def without_expired_ids(t: StoreTables, months: int = 24) -> dict[str, DataFrame]:
    """Sessions, orders and segments without the ids of visitors last seen over ``months`` months before the latest session.

    Sessions and orders keep their rows and lose the id; segments of such visitors go.
    """
    limit = t.website_sessions.select(F.max("created_at") - F.make_ym_interval(F.lit(0), F.lit(months))).scalar()
    seen = [df.where(F.col("created_at") >= limit).select("user_id") for df in (t.website_sessions, t.store_orders)]
    present = seen[0].union(seen[1]).where("user_id IS NOT NULL").distinct()

    def cleared(df: DataFrame) -> DataFrame:
        # Rows without an id need no look-up, and would all meet in one task.
        known = present.withColumn("is_present", F.lit(True))
        named = df.where("user_id IS NOT NULL").join(known, "user_id", "left").withColumn("user_id", F.when(F.col("is_present"), F.col("user_id")))
        return named.select(df.columns).union(df.where("user_id IS NULL"))

    segments = t.user_segments
    kept = segments.where("user_id IS NOT NULL").join(present, "user_id", "left_semi").select(segments.columns)
    return {
        "website_sessions": cleared(t.website_sessions),
        "store_orders": cleared(t.store_orders),
        "user_segments": kept.union(segments.where("user_id IS NULL")),
    }


def expire_visitor_ids(spark: SparkSession, t: StoreTables, target: str, months: int = 24) -> DataFrame:
    """Write the three tables that name visitors anew under ``target``, a new folder, without expired ids.

    Returns ``table_name``, ``rows_read``, ``rows_changed`` (rows that lost their id or were removed) and ``rows_written``.
    """

    def store(name: str, df: DataFrame) -> tuple[str, int, int, int]:
        path = f"{target.rstrip('/')}/{name}.parquet"
        df.write.parquet(path)
        before, after = (x.agg(F.count("*"), F.count("user_id")).first() for x in (getattr(t, name), spark.read.schema(df.schema).parquet(path)))
        return name, before[0], before[1] - after[1], after[0]

    found = run_concurrently([partial(store, *item) for item in without_expired_ids(t, months).items()])
    return spark.createDataFrame(found, "table_name string, rows_read bigint, rows_changed bigint, rows_written bigint")
