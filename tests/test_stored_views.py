"""Permanent views against the reports of the same names."""

from __future__ import annotations

import re

import pytest
from golden import build
from sql_check import rows_of
from table_folders import data_dir

from storelens.plans.catalog import REPORTS
from storelens.plans.stored_views import VIEWS, create_catalog_views, view_rows
from storelens.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["odd", None])
def test_views_equal_reports(spark, scratch, folder):
    tables = load_tables(spark, data_dir(folder)) if folder else build(spark)
    database = f"views_{folder or 'small'}".replace(".", "_")
    counts = {r.view_name: r.rows for r in create_catalog_views(spark, tables, database, scratch).collect()}
    assert list(VIEWS) == list(REPORTS) == list(counts)
    later = spark.newSession()
    for name, report in REPORTS.items():
        view, expected = later.table(f"{database}.{name}"), report(tables)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema], name
        rows = rows_of(view)
        assert rows == rows_of(expected), name
        assert len(rows) == counts[name]


def test_views_show_the_current_rows(spark, scratch):
    tables = build(spark)
    create_catalog_views(spark, tables, "views_current", scratch)
    before = spark.table("views_current.total_orders").first()[0]
    tables.store_orders.limit(1).write.insertInto("views_current.store_orders")
    assert spark.newSession().table("views_current.total_orders").first()[0] == before + 1
    create_catalog_views(spark, tables, "views_current", scratch)
    assert spark.newSession().table("views_current.total_orders").first()[0] == before


def test_views_that_share_a_step_compute_it_once(spark, scratch):
    create_catalog_views(spark, build(spark), "views_shared", scratch)
    final_plan = lambda df: (df.collect(), df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0])[1]
    plan = final_plan(view_rows(spark.newSession(), "views_shared", VIEWS))
    rates = [line for line in plan.splitlines() if "FileScan parquet spark_catalog.views_shared.website_sessions[] " in re.sub(r"#\d+L?", "", line)]
    assert len(rates) == 1  # reports of a single row over all sessions
    gaps = final_plan(spark.table("views_shared.visit_gaps"))
    assert gaps.count("FileScan") == 1 and "ReusedExchange" in gaps and "Join" not in gaps
