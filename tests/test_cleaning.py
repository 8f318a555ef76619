"""Cleaning and loading raw extracts into curated tables."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from storelens import session
from storelens.sources import cleaning, schemas

AT = datetime(2013, 1, 1, 12, 0)

# Made-up session rows: text with stray spaces, empty and 'NULL' strings,
# rows that become copies only after cleaning, and rows with no key or time.
RAW_SESSIONS = [
    (1, AT, 10, 0, " gsearch ", "nonbrand", "ad_a", "desktop", "https://g.example"),
    (1, AT, 10, 0, "gsearch", "nonbrand ", "ad_a", " desktop", "https://g.example"),
    (2, AT, 11, 1, "", "NULL", " NULL ", "Mobile", ""),
    (3, AT, None, 2, "GSearch", None, None, None, None),
    (3, AT, None, 2, "GSearch", None, None, None, None),
    (None, AT, 12, 0, "gsearch", None, None, "desktop", None),
    (4, None, 12, 0, "gsearch", None, None, "desktop", None),
]


def write_raw(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name][1]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


def test_clean_text(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("NULL",), (" NULL ",), ("null",), (None,), ("A b",)], "s string")
    got = [r[0] for r in df.select(cleaning.clean_text(F.col("s"))).collect()]
    assert got == ["a", None, None, None, "null", None, "A b"]


def test_clean_table_splits_good_and_bad(spark):
    df = spark.createDataFrame(RAW_SESSIONS, schemas.WEBSITE_SESSIONS)
    result = cleaning.clean_table("website_sessions", df)
    good = sorted(tuple(r) for r in result.good.collect())
    assert good == [
        (1, AT, 10, 0, "gsearch", "nonbrand", "ad_a", "desktop", "https://g.example"),
        (2, AT, 11, 1, None, None, None, "Mobile", None),
        (3, AT, None, 2, "GSearch", None, None, None, None),
    ]
    assert result.quarantined.count() == 2


def test_copies_are_dropped_after_rows_are_dealt_out(spark, scratch):
    write_raw(spark, scratch, "website_sessions", RAW_SESSIONS)
    rows = cleaning.distinct_rows(spark.read.parquet(os.path.join(scratch, "website_sessions.parquet")))
    assert rows.count() == 6
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_ingest_counts_and_curated_tables(spark, scratch):
    raw = os.path.join(scratch, "raw")
    empty = {name: [] for name in schemas.TABLES}
    empty["website_sessions"] = RAW_SESSIONS
    for name, rows in empty.items():
        write_raw(spark, raw, name, rows)
    target = os.path.join(scratch, "curated")
    counts = {r.table_name: r for r in cleaning.ingest_store_tables(spark, raw, target).collect()}
    s = counts["website_sessions"]
    assert (s.rows_read, s.rows_quarantined, s.duplicates_dropped, s.rows_written) == (7, 2, 2, 3)
    for r in counts.values():
        assert r.rows_written == r.rows_read - r.rows_quarantined - r.duplicates_dropped
    curated = spark.read.parquet(os.path.join(target, "website_sessions"))
    assert curated.count() == 3
    assert curated.schema == schemas.WEBSITE_SESSIONS
    assert spark.read.parquet(os.path.join(target, "_quarantine", "website_sessions")).count() == 2
    # Loading again replaces the curated tables instead of adding to them.
    cleaning.ingest_store_tables(spark, raw, target)
    assert spark.read.parquet(os.path.join(target, "website_sessions")).count() == 3


def test_large_tables_are_cleaned_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50, raising=False)
    write_raw(spark, scratch, "website_pageviews", [(k // 2, AT, k // 2, f"/{k // 2}") for k in range(2000)])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        curated, counts = cleaning.write_clean_table(spark, scratch, os.path.join(scratch, "curated"), "website_pageviews")
    finally:
        spark.conf.set(coalesce, before)
    assert counts["rows_written"] == counts["duplicates_dropped"] == 1000
    assert len(curated.inputFiles()) > 30


def test_every_large_table_is_loaded_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50, raising=False)
    for name in schemas.TABLES:
        write_raw(spark, scratch, name, [])
    write_raw(spark, scratch, "website_sessions", [(k // 2, AT, k // 2, 0, *[None] * 5) for k in range(2000)])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        counts = {r.table_name: r for r in cleaning.ingest_store_tables(spark, scratch, os.path.join(scratch, "curated")).collect()}
    finally:
        spark.conf.set(coalesce, before)
    assert counts["website_sessions"].rows_written == counts["website_sessions"].duplicates_dropped == 1000
    assert len(spark.read.parquet(os.path.join(scratch, "curated", "website_sessions")).inputFiles()) > 30
