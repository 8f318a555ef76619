"""Estimates stay within 5% of exact counts; reports obey their accounting laws."""

from __future__ import annotations

from decimal import Decimal

import pytest
from table_folders import data_dir

from storelens.plans import analysis, executive, marketing, operations
from storelens.plans.catalog import report
from storelens.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.01"))


def within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


def test_approx_sessions_by_month(tables):
    exact = {(r.year, r.month_number): r for r in executive.sessions_orders_by_year_month(tables).collect()}
    approx = {(r.year, r.month_number): r for r in analysis.approx_sessions_by_month(tables).collect()}
    assert approx.keys() == exact.keys()
    for key, r in approx.items():
        assert r.month_name == exact[key].month_name
        assert within(r.total_sessions, exact[key].total_sessions)
        assert within(r.total_orders, exact[key].total_orders)


def test_approx_monthly_visitors(tables, spark):
    from pyspark.sql import functions as F

    s = tables.website_sessions
    exact = {
        (r.y, r.m): r.n
        for r in s.groupBy(F.year("created_at").alias("y"), F.month("created_at").alias("m"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    approx = {(r.year, r.month): r.visitors for r in analysis.approx_monthly_visitors(tables).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert within(approx[key], n)


def test_session_counts_sum_to_distinct_sessions(tables):
    distinct = tables.website_sessions.select("website_session_id").distinct().count()
    for name in ("sessions_orders_by_month", "sessions_orders_by_year", "channel_device_volume",
                 "new_vs_repeat", "ab_test_results", "hourly_sessions"):
        df = report(name)(tables)
        column = "sessions" if "sessions" in df.columns else "total_sessions"
        assert sum(r[column] for r in df.collect()) == distinct, name


def test_seasonality_halves_sum_to_orders(tables):
    total = executive.total_orders(tables).first()[0]
    rows = operations.order_seasonality(tables).collect()
    for period in ("monthly", "weekly"):
        assert sum(r.total_orders for r in rows if r.period_type == period) == total


def test_pivot_matches_volume(tables):
    volume = {(r.device_type, r.channel): r.total_sessions for r in marketing.channel_device_volume(tables).collect()}
    for row in marketing.channel_device_pivot(tables).collect():
        for device in ("desktop", "mobile", "tablet"):
            assert row[device] == volume.get((device, row.channel))
    assert {c for _, c in volume} == {r.channel for r in marketing.channel_device_pivot(tables).collect()}


def test_repartitioned_input_changes_nothing(spark, tables):
    from storelens.sources.tables import StoreTables

    shuffled = StoreTables(**{name: df.repartition(5) for name, df in tables.items()})
    for name in ("store_summary", "channel_device_conversion", "bounce_rate", "visit_gaps"):
        a = sorted(map(str, report(name)(tables).collect()))
        b = sorted(map(str, report(name)(shuffled).collect()))
        assert a == b, name
