"""Bucketed tables give the same reports as plain files, with fewer shuffles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from table_folders import data_dir

from storelens.plans import analysis, marketing
from storelens.sources.bucketed import write_bucketed_tables
from storelens.sources.tables import load_tables


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_bucketed_reports_match_and_skip_shuffles(spark, scratch):
    tables = load_tables(spark, data_dir("odd"))
    location = os.path.join(scratch, "db")
    bucketed = write_bucketed_tables(spark, tables, "storelens_bucketed_test", 4, location)
    for report in (analysis.session_facts, marketing.channel_device_conversion, marketing.new_vs_repeat):
        plain, laid_out = report(tables), report(bucketed)
        assert sorted(map(str, plain.collect())) == sorted(map(str, laid_out.collect()))
        assert _shuffles(laid_out) < _shuffles(plain)
    assert _shuffles(analysis.session_facts(bucketed)) == 0


def test_a_large_bucket_is_shared_among_tasks(spark, scratch):
    """All views are of one made-up session, so they fall into one bucket, which no task should have to sort alone."""
    views = spark.range(0, 200_000, numPartitions=8).select(
        F.col("id").alias("website_pageview_id"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("created_at"),
        F.lit(7).cast("long").alias("website_session_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("pageview_url"),
    )
    tables = load_tables(spark, data_dir("odd")).replace(website_pageviews=views)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "2m")
    try:
        written = write_bucketed_tables(spark, tables, "storelens_large_bucket", 4, os.path.join(scratch, "db"))
    finally:
        spark.conf.unset(size)
    assert len(written.website_pageviews.inputFiles()) > 2
    assert written.website_pageviews.distinct().count() == 200_000
    assert _shuffles(written.website_pageviews.groupBy("website_session_id").count()) == 0


def test_one_file_per_bucket(spark, scratch):
    tables = load_tables(spark, data_dir("sf0.001"))
    location = os.path.join(scratch, "db")
    write_bucketed_tables(spark, tables, "storelens_bucket_files", 4, location)
    files = [f for f in os.listdir(os.path.join(location, "website_pageviews")) if f.endswith(".parquet")]
    assert len(files) <= 4
    again = write_bucketed_tables(spark, tables, "storelens_bucket_files", 4, location)
    assert again.website_pageviews.count() == tables.website_pageviews.count()
