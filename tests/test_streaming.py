"""Streaming jobs: files arrive in rounds, the job stops and restarts in between.

The arriving files are the sf0.01 tables split by Spark into several files,
plus a late re-delivery of one file (every row an exact repeat). The final
result must equal the batch report over everything that arrived.
"""

from __future__ import annotations

import os
import shutil
from collections import defaultdict
from datetime import timedelta

import pytest
from table_folders import data_dir
from storelens.plans import operations
from storelens.sources import schemas
from storelens.sources.tables import StoreTables
from storelens.streaming import jobs


def split_into_files(spark, name, folder, parts=6):
    stem = schemas.TABLES[name][0]
    src = os.path.join(data_dir("sf0.01"), f"{stem}.parquet")
    spark.read.schema(schemas.TABLES[name][1]).parquet(src).repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def arrive(files, inbox, tag=""):
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(inbox, f"{tag}{i:03d}-{os.path.basename(f)}"))


def run_in_rounds(spark, scratch, name, job):
    files = split_into_files(spark, name, os.path.join(scratch, "split"))
    inbox, target, checkpoint = (os.path.join(scratch, p) for p in ("inbox", "out", "ck"))
    arrive(files[:3], inbox, "a")
    job(spark, inbox, target, checkpoint)
    arrive(files[3:], inbox, "b")
    arrive(files[:1], inbox, "late")
    job(spark, inbox, target, checkpoint)
    # A restart with no new input changes nothing.
    job(spark, inbox, target, checkpoint)
    return spark.read.schema(schemas.TABLES[name][1]).parquet(inbox), target


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


def bundle_with(spark, **tables):
    empty = {n: spark.createDataFrame([], schemas.TABLES[n][1]) for n in schemas.TABLES}
    empty.update(tables)
    return StoreTables(**empty)


def test_ingest_pageviews(spark, scratch):
    arrived, target = run_in_rounds(spark, scratch, "website_pageviews", jobs.ingest_pageviews)
    curated = spark.read.parquet(target)
    assert as_set(curated) == as_set(arrived.distinct())


def test_hourly_sessions(spark, scratch):
    arrived, target = run_in_rounds(spark, scratch, "website_sessions", jobs.hourly_sessions)
    got = jobs.read_upsert_log(spark, target, jobs.HOURLY_SESSION_KEYS)
    expected = operations.hourly_sessions(bundle_with(spark, website_sessions=arrived))
    assert as_set(got) == as_set(expected)


def test_daily_orders(spark, scratch):
    arrived, target = run_in_rounds(spark, scratch, "store_orders", jobs.daily_orders)
    got = {r.order_date: (r.orders, r.revenue) for r in jobs.read_upsert_log(spark, target, jobs.DAILY_ORDER_KEYS).collect()}
    expected = {}
    for r in arrived.distinct().collect():
        d = r.created_at.date()
        n, rev = expected.get(d, (0, None))
        if r.price_usd is not None:
            rev = r.price_usd if rev is None else rev + r.price_usd
        expected[d] = (n + 1, rev)
    assert got == expected


@pytest.mark.parametrize("name", ["website_pageviews"])
def test_replayed_batch_replaces_its_own_output(spark, scratch, name):
    writer = jobs.upsert_log_writer(os.path.join(scratch, "log"))
    batch = spark.createDataFrame([("/a", 1), ("/b", 2)], "pageview_url string, views bigint")
    writer(batch, 0)
    writer(batch, 0)
    writer(spark.createDataFrame([("/a", 5)], "pageview_url string, views bigint"), 1)
    got = dict(jobs.read_upsert_log(spark, os.path.join(scratch, "log"), ["pageview_url"]).collect())
    assert got == {"/a": 5, "/b": 2}


@pytest.mark.parametrize("orders_first", [False, True])
def test_abandoned_carts(spark, scratch, orders_first):
    """Pages and orders arrive in any order, some twice, with restarts in between."""
    inboxes = {name: os.path.join(scratch, f"in-{name}") for name in ("website_pageviews", "store_orders")}
    files = {name: split_into_files(spark, name, os.path.join(scratch, name)) for name in inboxes}
    for name, inbox in inboxes.items():
        os.makedirs(inbox)
        if orders_first == (name == "store_orders"):
            arrive(files[name], inbox, "early")
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run = lambda: jobs.abandoned_carts(spark, *inboxes.values(), target, checkpoint)
    run()
    before = {r.website_session_id for r in jobs.read_abandoned_carts(spark, target).collect()}
    for name, inbox in inboxes.items():
        if orders_first != (name == "store_orders"):
            arrive(files[name][::-1], inbox, "late")
        arrive(files[name][:2], inbox, "again")
    run()
    run()
    views, orders = (spark.read.schema(schemas.TABLES[n][1]).parquet(inbox).collect() for n, inbox in inboxes.items())
    last = {}
    for v in views:
        if v.pageview_url in ("/cart", "/shipping", "/billing", "/billing-2"):
            last[v.website_session_id] = max(last.get(v.website_session_id, (v.created_at, 0, "")), (v.created_at, v.website_pageview_id, v.pageview_url))
    ordered = {o.website_session_id for o in orders}
    expected = {(session, url, at) for session, (at, _, url) in last.items() if session not in ordered}
    got = jobs.read_abandoned_carts(spark, target).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    after = {r.website_session_id for r in got}
    assert not before if orders_first else before > after  # late orders take sessions off the list


def test_active_visitors(spark, scratch):
    arrived, target = run_in_rounds(spark, scratch, "website_sessions", jobs.update_visitor_base)
    got = {r.day: r for r in jobs.active_visitors(spark, target).collect()}
    rows = [(r.created_at.date(), r.website_session_id, r.user_id) for r in arrived.collect()]
    first, last = min(r[0] for r in rows), max(r[0] for r in rows)
    assert len(got) == (last - first).days + 1
    sessions, visitors = defaultdict(set), defaultdict(set)
    for day, session, user in rows:
        sessions[day].add(session)
        visitors[day].update({user} - {None})
    for day, row in got.items():
        assert row.sessions == pytest.approx(len(sessions[day]), rel=0.05)
        for n in (1, 7, 30):
            exact = set().union(*(visitors[day - timedelta(days=k)] for k in range(n)))
            assert row[f"visitors_{n}d"] == pytest.approx(len(exact), rel=0.05)


def test_base_reads_no_old_files_again(spark, scratch):
    """Files that an earlier run took in can be gone."""
    files = split_into_files(spark, "website_sessions", os.path.join(scratch, "split"))
    inbox, target, checkpoint = (os.path.join(scratch, p) for p in ("inbox", "out", "ck"))
    arrive(files[:5], inbox, "a")
    jobs.update_visitor_base(spark, inbox, target, checkpoint)
    for name in os.listdir(inbox):
        os.truncate(os.path.join(inbox, name), 0)
    arrive(files[5:], inbox, "b")
    jobs.update_visitor_base(spark, inbox, target, checkpoint)
    total = spark.read.schema(schemas.TABLES["website_sessions"][1]).parquet(*files).select("website_session_id").distinct().count()
    assert jobs.active_visitors(spark, target).groupBy().sum("sessions").first()[0] == pytest.approx(total, rel=0.05)
