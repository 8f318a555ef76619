"""The table of daily figures: its values, and that a run touches only its own days."""

from __future__ import annotations

from datetime import date

import golden

from storelens.plans.daily import refresh_daily_kpis


def test_parts_in_any_order_end_in_the_same_table(spark, scratch):
    rows = golden.golden_rows()
    store = golden.build(spark, {k: v + v[:2] for k, v in rows.items()})
    table = lambda df: sorted(tuple(r) for r in df.collect())
    whole = table(refresh_daily_kpis(spark, store, f"{scratch}/whole"))
    by_day = {r[0]: tuple(map(float, r[1:])) for r in whole}
    assert by_day[date(2012, 1, 1)] == (1, 1, 80, 0, 80)
    assert by_day[date(2012, 1, 4)] == (0, 0, 0, 80, -80)
    assert by_day[date(2013, 1, 1)] == (1, 1, 50, 0, 50)
    assert len(by_day) == 9

    cut = date(2013, 1, 1)
    refresh_daily_kpis(spark, store, f"{scratch}/parts", first=cut)
    refresh_daily_kpis(spark, store, f"{scratch}/parts", last=cut)
    assert table(refresh_daily_kpis(spark, store, f"{scratch}/parts", cut, cut)) == whole

    without = golden.build(spark, {"website_sessions": [], "store_orders": [], "order_item_refunds": []})
    left = table(refresh_daily_kpis(spark, without, f"{scratch}/parts", cut, cut))
    assert left == [r for r in whole if r[0] != cut]
