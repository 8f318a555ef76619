"""Publishing reports for dashboards, registering views, resuming an interrupted run."""

from __future__ import annotations

import os
import shutil

import pytest
from golden import build, golden_rows
from sql_check import rows_of

from storelens.plans import publish
from storelens.plans.catalog import DASHBOARDS, REPORTS, register_report_views, report
from storelens.sources import schemas
from storelens.sources.tables import load_tables


def test_dashboard_tables_match_reports(spark, scratch):
    tables = build(spark)
    out = publish.publish_dashboard(spark, tables, "channels", scratch)
    counts = dict(out.collect())
    assert set(counts) == set(DASHBOARDS["channels"])
    for name, rows in counts.items():
        assert rows == report(name)(tables).count()
        assert spark.read.parquet(os.path.join(scratch, name)).count() == rows
    # Publishing again replaces the tables.
    assert dict(publish.publish_dashboard(spark, tables, "channels", scratch).collect()) == counts


def _mtimes(folder):
    return {
        name: max(os.path.getmtime(os.path.join(folder, name, f)) for f in os.listdir(os.path.join(folder, name)))
        for name in REPORTS
    }


def test_publish_all_resumes_without_rewriting(spark, scratch):
    tables = build(spark)
    first = dict(publish.publish_all_reports(spark, tables, scratch).collect())
    assert set(first) == set(REPORTS)
    before = _mtimes(scratch)
    # Simulate a stop: one report was never marked complete, and another was
    # left half-written with no marker.
    for name in ("top_pages", "visit_gaps"):
        shutil.rmtree(os.path.join(scratch, "_done", name))
    for f in os.listdir(os.path.join(scratch, "visit_gaps")):
        if f.endswith(".parquet"):
            os.remove(os.path.join(scratch, "visit_gaps", f))
    second = dict(publish.publish_all_reports(spark, tables, scratch).collect())
    after = _mtimes(scratch)
    assert second == first
    rewritten = {name for name in REPORTS if after[name] != before[name]}
    assert rewritten <= {"top_pages", "visit_gaps"}
    assert "visit_gaps" in rewritten


def test_views_are_registered_and_readable(spark):
    tables = build(spark)
    first = dict(register_report_views(spark, tables).collect())
    assert len(first) == 33
    assert spark.table("site_funnel").count() == 1
    assert spark.sql("SELECT total_sessions FROM site_funnel").first()[0] == 7
    assert dict(register_report_views(spark, tables).collect()) == first


def test_replaced_tables_are_published_anew(spark, scratch):
    folder, target = os.path.join(scratch, "tables"), os.path.join(scratch, "reports")
    for name, df in build(spark).items():
        df.write.parquet(os.path.join(folder, f"{schemas.TABLES[name][0]}.parquet"))
    first = dict(publish.publish_all_reports(spark, load_tables(spark, folder), target).collect())
    sessions = build(spark).website_sessions.limit(1)
    sessions.write.mode("overwrite").parquet(os.path.join(folder, "website_sessions.parquet"))
    second = dict(publish.publish_all_reports(spark, load_tables(spark, folder), target).collect())
    assert second["visit_gaps"] == 1 < first["visit_gaps"]


@pytest.fixture(scope="module")
def odd_tables(spark):
    """Made-up rows with missing values, copies, and a session whose copies disagree."""
    rows = golden_rows()
    sessions, orders, refunds = rows["website_sessions"], rows["store_orders"], rows["order_item_refunds"]
    sessions += [sessions[0], (1, *sessions[3][1:]), (None, *sessions[0][1:]), (8, sessions[0][1], *[None] * 7)]
    orders += [orders[0], (5, orders[1][1], None, *orders[1][3:]), (None, *orders[1][1:]), (6, orders[0][1], 8, *[None] * 5)]
    refunds += [refunds[0], (None, *refunds[0][1:]), (9, *refunds[0][1:3], None, *refunds[0][4:]), (10, *refunds[0][1:3], 6, None, None)]
    rows["website_pageviews"] += [rows["website_pageviews"][0], (99, sessions[0][1], 8, None), (None, sessions[0][1], None, "/home")]
    return build(spark, rows)


def test_reports_over_joined_tables_are_the_same_and_join_nothing_again(spark, odd_tables):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    over_sessions = ("sessions_orders_by_month", "channel_mix", "channel_device_volume", "campaign_revenue", "new_vs_repeat")
    over_orders = ("net_revenue", "revenue_breakdown", "store_summary", "product_refund_rates")
    over_pages = ("bounce_rate", "site_funnel", "entry_pages", "product_page_conversion")
    names = [*over_sessions, *over_orders, *over_pages, "conversion_rate", "yearly_growth", "product_performance", "total_sessions"]
    expected = {name: rows_of(report(name)(odd_tables)) for name in names}
    with publish.joined_once(odd_tables) as joined:
        for name in names:
            assert rows_of(report(name)(joined)) == expected[name], name
        for name in over_sessions + over_orders:
            top = plan(report(name)(joined)).partition("InMemoryRelation")[0]
            assert "InMemoryTableScan" in top and "Join" not in top, name
        assert all("InMemoryTableScan" in plan(report(name)(joined)) for name in over_pages)
    assert "InMemoryTableScan" not in plan(report("site_funnel")(odd_tables))
