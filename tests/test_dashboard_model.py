"""The dashboard's tables join without loss, and missing references are counted as by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from golden import build, golden_rows
from table_folders import data_dir

from storelens.plans.dashboard_model import UNKNOWN, build_dashboard_model
from storelens.sources.tables import load_tables

REFERENCES = {"fact_sessions": ("day", "user_id"), "fact_order_items": ("day", "user_id", "product_id"), "fact_refunds": ("day", "user_id", "product_id")}
DIMENSIONS = {"day": "dim_date", "user_id": "dim_visitor", "product_id": "dim_product"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_reference_finds_one_row(spark, scratch, folder):
    tables = load_tables(spark, data_dir(folder))
    for _ in range(2):  # a second run replaces the tables
        summary = {r.table_name: r for r in build_dashboard_model(spark, tables, scratch).collect()}
    stored = {name: spark.read.parquet(f"{scratch}/{name}") for name in summary}
    for name, keys in REFERENCES.items():
        rows = stored[name].count()
        assert summary[name].rows == rows
        for key in keys:
            assert stored[name].join(stored[DIMENSIONS[key]].select(key), key).count() == rows
    assert {n: s.unknown_refs for n, s in summary.items() if n.startswith("dim_")} == dict.fromkeys(DIMENSIONS.values(), 0)
    assert summary["fact_sessions"].rows == tables.website_sessions.select("website_session_id").distinct().count()
    assert summary["fact_order_items"].rows == tables.order_items.select("order_item_id").distinct().count()
    days = stored["dim_date"].selectExpr("count(*)", "datediff(max(day), min(day)) + 1").first()
    assert days[0] == days[1]


def test_unknown_references_by_hand(spark, scratch):
    """In the made-up store no order names its visitor, and refunds name no item."""
    rows = golden_rows()
    first = list(rows["store_orders"][0])
    first[3] = 1  # order 1, of two items and two refunds, gets a known visitor
    second = list(rows["store_orders"][1])
    second[3] = 99  # order 2, of one item, gets one without a session
    item = list(rows["order_items"][-1])
    item[3] = 77  # the last item is of an unknown product
    session = (8, datetime(2015, 1, 9), None, 0, None, None, None, "mobile", None)
    tables = build(spark, {
        "store_orders": [tuple(first), tuple(second), *rows["store_orders"][2:]],
        "order_items": [*rows["order_items"][:-1], tuple(item)],
        "website_sessions": [*rows["website_sessions"], session, session, (9, datetime(2015, 1, 9), UNKNOWN, 0, None, None, None, None, None)],
    })
    got = {r.table_name: (r.rows, r.unknown_refs) for r in build_dashboard_model(spark, tables, scratch).collect()}
    assert got == {
        "dim_date": (1105, 0), "dim_product": (4, 0), "dim_visitor": (6, 0),
        "fact_sessions": (9, 2), "fact_order_items": (5, 3 + 1), "fact_refunds": (3, 1 + 3),
    }
