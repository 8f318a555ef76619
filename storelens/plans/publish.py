"""Writing reports as Parquet tables for dashboards.

Each report becomes its own table ``<target>/<report>``. Dashboard publishing
replaces earlier output. Publishing every report is resumable: a report is
marked complete only after its write commits, and a rerun skips completed
reports, so an interrupted run can be finished without rewriting anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from storelens.operators import facts
from storelens.plans.catalog import DASHBOARDS, REPORTS, report, report_counts
from storelens.session import run_concurrently
from storelens.sources.tables import StoreTables

_DONE = "_done"

#: Reports that need no join and read the files, since they use one shuffle twice and Spark repeats it for stored rows.
_UNJOINED = ("visit_gaps",)


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    named = jvm.org.apache.hadoop.fs.Path(path)
    fs = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, named


def input_version(spark: SparkSession, tables: StoreTables) -> str:
    """A digest of the tables' plans and of the names, sizes and times of the files that they read."""
    digest = hashlib.sha256()
    for name, df in tables.items():
        files = sorted(df.inputFiles())
        digest.update(f"{name} {'' if files else df.semanticHash()}\n".encode())
        for file in files:
            fs, path = hadoop_path(spark, file)
            status = fs.getFileStatus(path)
            digest.update(f"{file} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def _is_done(spark: SparkSession, target: str, name: str, version: str) -> bool:
    fs, marker = hadoop_path(spark, f"{target.rstrip('/')}/{_DONE}/{name}/{version}")
    return bool(fs.exists(marker))


def _mark_done(spark: SparkSession, target: str, name: str, version: str) -> None:
    """Replace the markers of earlier versions of the tables by that of this one."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").text(f"{target.rstrip('/')}/{_DONE}/{name}")
    fs, marker = hadoop_path(spark, f"{target.rstrip('/')}/{_DONE}/{name}/{version}")
    fs.create(marker, True).close()


def write_report(spark: SparkSession, tables: StoreTables, name: str, target: str) -> int:
    """Write one report to ``target/<name>``, replacing it; returns the written rows."""
    path = f"{target.rstrip('/')}/{name}"
    report(name)(tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def publish_reports(
    spark: SparkSession, tables: StoreTables, names: tuple[str, ...], target: str, parallelism: int = 8
) -> DataFrame:
    """Write the named reports, replacing earlier output; one (report, rows) row each."""
    counts = run_concurrently([partial(write_report, spark, tables, n, target) for n in names], parallelism)
    return report_counts(spark, list(zip(names, counts)))


def publish_dashboard(spark: SparkSession, tables: StoreTables, dashboard: str, target: str) -> DataFrame:
    """Write the reports behind one dashboard (see ``DASHBOARDS``)."""
    return publish_reports(spark, tables, DASHBOARDS[dashboard], target)


@contextmanager
def joined_once(tables: StoreTables, parallelism: int = 8) -> Iterator[StoreTables]:
    """The tables with the joins that most reports share already made, for as long as the block runs.

    Sessions carry their orders' totals and orders their refunds'. The page
    aggregates of sessions are stored as well, and Spark reads them wherever a
    report asks for the same ones. All three lie on the executors' disks, not in memory.
    """
    sessions = facts.sessions_with_orders(tables.website_sessions, tables.store_orders)
    orders = facts.orders_with_refunds(tables.store_orders, tables.order_item_refunds)
    stored = [df.persist(StorageLevel.DISK_ONLY) for df in (sessions, orders, facts.pageviews_per_session(tables.website_pageviews))]
    try:
        run_concurrently([df.count for df in stored], parallelism)  # reports that start together would each compute them
        yield replace(tables, website_sessions=sessions, store_orders=orders)
    finally:
        for df in stored:
            df.unpersist()


def publish_all_reports(
    spark: SparkSession, tables: StoreTables, target: str, parallelism: int = 8
) -> DataFrame:
    """Write all 33 standard reports, resuming after a stop.

    A report that was completed from the same tables is kept as written; any other is
    (re)written with ``overwrite``, which also clears what an interrupted
    attempt left, and is marked complete only afterwards.
    """

    version = input_version(spark, tables)
    pending = [name for name in REPORTS if not _is_done(spark, target, name, version)]

    def publish_one(joined: StoreTables, name: str) -> int:
        if name not in pending:
            return spark.read.parquet(f"{target.rstrip('/')}/{name}").count()
        rows = write_report(spark, tables if name in _UNJOINED else joined, name, target)
        _mark_done(spark, target, name, version)
        return rows

    with joined_once(tables, parallelism) if len(pending) > 1 else nullcontext(tables) as joined:
        counts = run_concurrently([partial(publish_one, joined, n) for n in REPORTS], parallelism)
    return report_counts(spark, list(zip(REPORTS, counts)))
