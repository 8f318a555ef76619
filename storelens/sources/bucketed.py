"""Store tables written bucketed by session id, for joins without a shuffle.

Most reports join sessions, pageviews and orders on ``website_session_id``.
Read from plain files, every such report shuffles all three tables on that
key. Written once as catalog tables bucketed by session id into the same
number of buckets, the tables are already laid out by key, so Spark plans the
per-session aggregates and the joins on the stored buckets and skips those
shuffles on every later report.

Each table is hash-partitioned into as many partitions as buckets before
the write, so a bucket is one file. Without this, every writing task would
write a file into every bucket (tasks x buckets files). Spark's adaptive
execution shares a bucket too large for one task among several, each of which
writes a file of it. The other four tables are written as plain catalog tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import run_concurrently
from storelens.sources.schemas import TABLES
from storelens.sources.tables import StoreTables, load_catalog_tables

SESSION_KEY = "website_session_id"
SESSION_KEYED = ("website_sessions", "website_pageviews", "store_orders")


def write_bucketed_tables(
    spark: SparkSession,
    tables: StoreTables,
    database: str,
    buckets: int,
    location: str | None = None,
    parallelism: int = 4,
) -> StoreTables:
    """Write the seven tables into ``database``, session-keyed ones bucketed.

    ``location`` places a new database; an existing database keeps its own.
    Tables are replaced. Returns the bundle read back from the catalog.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")

    def write(name: str, df: DataFrame) -> None:
        table = f"{database}.{TABLES[name][0]}"
        if name in SESSION_KEYED:
            (
                df.hint("rebalance", buckets, F.col(SESSION_KEY))
                .write.mode("overwrite")
                .format("parquet")
                .bucketBy(buckets, SESSION_KEY)
                .saveAsTable(table)
            )
        else:
            df.write.mode("overwrite").format("parquet").saveAsTable(table)

    # The writes are independent; submitting them together keeps executors busy.
    run_concurrently([partial(write, name, df) for name, df in tables.items()], parallelism)
    return load_catalog_tables(spark, database)
