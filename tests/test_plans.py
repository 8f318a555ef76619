"""Physical plans: built-in operators only, pruned scans, pushed filters, no row copying."""

from __future__ import annotations

import pytest
from table_folders import data_dir

from storelens.plans.catalog import EXTRA_REPORTS, REPORTS, report
from storelens.sources.tables import load_tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted([*REPORTS, *EXTRA_REPORTS]))
def test_no_python_or_cartesian_operators(tables, name):
    text = plan(report(name)(tables))
    for op in PYTHON_OPERATORS + CARTESIAN:
        assert op not in text, f"{name} uses {op}"


def test_funnel_has_no_row_copying(tables):
    assert "Expand" not in plan(report("site_funnel")(tables))
    assert "Expand" not in plan(report("channel_device_volume")(tables))


def test_year_bound_reaches_the_scan(tables):
    text = plan(report("yearly_growth")(tables))
    assert "LessThan(created_at,2015-01-01T00:00)" in text


def test_scans_read_only_needed_columns(tables):
    text = plan(report("total_revenue")(tables))
    assert "ReadSchema: struct<price_usd:decimal(12,2)>" in text
    text = plan(report("channel_device_volume")(tables))
    assert "ReadSchema: struct<website_session_id:bigint,utm_source:string,device_type:string,http_referer:string>" in text
