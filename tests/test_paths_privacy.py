"""Shared paths against a search over all sessions, and the removal of old visitor ids."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from golden import build
from pyspark.sql import functions as F
from table_folders import data_dir

from storelens.plans import paths
from storelens.plans.executive import sessions_orders_by_year
from storelens.plans.paths import paths_to_order
from storelens.plans.privacy import expire_visitor_ids
from storelens.sources.tables import load_tables


def page(url: str) -> str:
    path = url.split("?")[0].lower()
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def expected_paths(views, orders, share: float) -> dict:
    pages = defaultdict(list)
    for v in sorted(set(views), key=lambda v: (v.created_at, v.website_pageview_id)):
        if v.pageview_url is not None and page(v.pageview_url) != "/thank-you-for-your-order":
            pages[v.website_session_id].append(page(v.pageview_url))
    ordering = {o.website_session_id for o in orders}
    sessions, ordered = Counter(), Counter()
    for session, own in pages.items():
        for path in {c for k in range(1, len(own) + 1) for c in combinations(own, k)}:
            sessions[path] += 1
            ordered[path] += session in ordering
    return {" > ".join(p): (n, ordered[p]) for p, n in sessions.items() if n >= share * len(pages)}


@pytest.mark.parametrize("long_session", [200, 3])
def test_paths_equal_a_search_over_all_sessions(spark, monkeypatch, long_session):
    monkeypatch.setattr(paths, "LONG_SESSION", long_session)
    tables = load_tables(spark, data_dir("sf0.001"))
    sizes = Counter(r.website_session_id for r in tables.website_pageviews.collect())
    short = [s for s, n in sizes.items() if n <= 12][:1500]
    views = [r for r in tables.website_pageviews.collect() if r.website_session_id in set(short)]
    orders = tables.store_orders.collect()
    found = paths_to_order(build(spark, {"website_pageviews": views, "store_orders": orders}), 0.02).collect()
    expected = expected_paths(views, orders, 0.02)
    assert {r.path: (r.sessions, r.ordering_sessions) for r in found} == expected and len(found) == len(expected) > 20


def test_a_crawler_has_the_paths_of_its_whole_session(spark):
    """One made-up session views three pages in turn, 3,000 times, and a fourth once at the end."""
    start = datetime(2014, 1, 1)
    urls = ["/a", "/b", "/c"] * 1000 + ["/d"]
    views = [(k, start + timedelta(hours=k), 1, url) for k, url in enumerate(urls)]
    views += [(5000 + 10 * s + k, start, s, url) for s in (2, 3) for k, url in enumerate(["/c", "/c", "/b", "/d"])]
    found = {r.path: r.sessions for r in paths_to_order(build(spark, {"website_pageviews": views}), 0.9).collect()}
    assert found["/c > /c > /b > /d"] == 3 and len(found) == 11


def test_views_are_shuffled_once(spark):
    """Made-up views, a third of them by one crawler: what stays on disk is a small multiple of their own size."""
    session = F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.floor(F.col("id") / 10)).alias("website_session_id")
    at = F.timestamp_seconds(1_400_000_000 + F.col("id")).cast("timestamp_ntz").alias("created_at")
    page_url = F.concat(F.lit("/page-of-the-shop-"), (F.hash("id") % 2).cast("string")).alias("pageview_url")
    views = spark.range(300_000).select(F.col("id").alias("website_pageview_id"), at, session, page_url)
    files = lambda: set(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n"))
    before = files()
    assert paths_to_order(build(spark, {}).replace(website_pageviews=views), 0.9).count() > 1
    assert sum(os.path.getsize(f) for f in files() - before if os.path.exists(f)) < 50 * 300_000


def test_no_views_no_paths(spark):
    assert paths_to_order(build(spark, {"website_pageviews": []})).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_old_ids_are_removed_once(spark, scratch, folder):
    tables = load_tables(spark, data_dir(folder))
    sessions, orders = tables.website_sessions.collect(), tables.store_orders.collect()
    latest = max(r.created_at for r in sessions if r.created_at)
    limit = latest.replace(year=latest.year - 1)
    present = {r.user_id for r in sessions + orders if r.created_at and r.created_at >= limit}
    report = {r.table_name: tuple(r)[1:] for r in expire_visitor_ids(spark, tables, f"{scratch}/1", months=12).collect()}
    new = tables.replace(**{name: spark.read.parquet(f"{scratch}/1/{name}.parquet") for name in report})
    clear = lambda r: tuple(None if k == "user_id" and v not in present else v for k, v in r.asDict().items())
    for name in ("website_sessions", "store_orders"):
        old = getattr(tables, name).collect()
        assert Counter(map(tuple, getattr(new, name).collect())) == Counter(map(clear, old))
        assert report[name] == (len(old), sum(clear(r) != tuple(r) for r in old), len(old))
    old = tables.user_segments.collect()
    kept = [tuple(r) for r in old if r.user_id is None or r.user_id in present]
    assert Counter(map(tuple, new.user_segments.collect())) == Counter(kept)
    assert report["user_segments"] == (len(old), len(old) - len(kept), len(kept)) and report["website_sessions"][1] > 0
    assert sorted(sessions_orders_by_year(new).collect()) == sorted(sessions_orders_by_year(tables).collect())
    again = expire_visitor_ids(spark, new, f"{scratch}/2", months=12).collect()
    assert [r.rows_changed for r in again] == [0, 0, 0]
