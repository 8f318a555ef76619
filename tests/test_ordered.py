"""The previous-row lookup gives the plain window's answer when groups are split."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from table_folders import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.ordered import previous_in_group
from storelens.plans.marketing import visit_gaps
from storelens.sources.tables import load_tables


def plain_lag(df):
    w = Window.partitionBy("g").orderBy(F.asc_nulls_first("t"), F.asc_nulls_first("id"))
    return df.withColumn("prev", F.lag("t").over(w))


def rows(df):
    return sorted(((r.g is None, r.g or 0), r.id, r.t, (r.prev is None, r.prev or r.t)) for r in df.collect())


def test_split_groups_match_plain_window(spark):
    rng = random.Random(7)
    start = datetime(2014, 1, 1)
    data = []
    # Group 1 is huge, group None is the NULL group, the rest are small; the
    # times are made up, with repeats and rows that share a time.
    for i in range(3000):
        g = rng.choice([1, 1, 1, None, 2, 3, 4, 5])
        t = start + timedelta(seconds=rng.randrange(0, 20 * 86400, 600))
        data.append((g, i, t))
    data += data[:50]
    df = spark.createDataFrame(data, "g bigint, id bigint, t timestamp_ntz")
    split = previous_in_group(df, "g", "t", "id", "t", "prev")
    assert rows(split) == rows(plain_lag(df))


def test_split_groups_with_clustered_times(spark):
    rng = random.Random(11)
    start = datetime(2014, 1, 1)
    data = []
    # Made-up rows: most of a hot group share a handful of instants, a few are
    # far away, and some times are NULL.
    for i in range(2000):
        g = rng.choice([1, 1, 1, 1, 2, None])
        if rng.random() < 0.05:
            t = None
        elif rng.random() < 0.9:
            t = start + timedelta(seconds=rng.randrange(0, 3))
        else:
            t = start + timedelta(days=rng.randrange(1, 400))
        data.append((g, i, t))
    data += data[:30]
    df = spark.createDataFrame(data, "g bigint, id bigint, t timestamp_ntz")
    split = previous_in_group(df, "g", "t", "id", "t", "prev")
    assert rows(split) == rows(plain_lag(df))


def test_latest_first_gives_the_next_row(spark):
    rng = random.Random(5)
    start = datetime(2014, 1, 1)
    # Made-up rows, some without a group or a time, cut into the days that they come with.
    data = [(rng.choice([1, 1, 2, None]), i, rng.choice([None, *[start + timedelta(hours=rng.randrange(200))] * 9])) for i in range(500)]
    df = spark.createDataFrame(data, "g bigint, id bigint, t timestamp_ntz").withColumn("day", F.to_date("t"))
    found = previous_in_group(df, "g", "t", "id", "id", "next", cut="day", latest_first=True)
    w = Window.partitionBy("g").orderBy(F.asc_nulls_first("t"), F.asc_nulls_first("id"))
    expected = df.withColumn("next", F.lead("id").over(w))
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_visit_gaps_follow_the_plain_window(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    visits = tables.website_sessions.selectExpr("user_id AS g", "website_session_id AS id", "created_at AS t")
    expected = [(r.g, r.id, r.t, str(r.prev or "No Previous")) for r in plain_lag(visits).collect()]
    got = [(r.user_id, r.website_session_id, r.session_date, r.prev_session_date) for r in visit_gaps(tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_table_is_read_once_and_nothing_is_broadcast(spark):
    found = visit_gaps(load_tables(spark, data_dir("sf0.01")))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "ReusedExchange" in plan
    assert plan.count("Scan parquet") == 1 and "Broadcast" not in plan


def test_split_groups_when_clocks_go_forward(spark):
    # Made-up visits every ten minutes around the hour that New York skips in March 2014.
    start = datetime(2014, 3, 9, 0, 5)
    df = spark.createDataFrame([(1, i, start + timedelta(minutes=10 * i)) for i in range(40)], "g bigint, id bigint, t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        split = previous_in_group(df, "g", "t", "id", "t", "prev")
        assert rows(split) == rows(plain_lag(df))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
