"""Ways through the site that many visits share, and how often they end in an order."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.operators import facts
from storelens.plans.visitors import stored_page_views
from storelens.session import work_dir
from storelens.sources.tables import StoreTables

SID = facts.SID
#: Sessions with more views are cut to the views that a shared path can reach.
LONG_SESSION = 200
#: So many sessions are cut at most: the longest, so that their ids fit in every task.
MOST_LONG = 1_000_000


def _longest_path(lengths: DataFrame, least: int) -> int:
    """The length that a path in ``least`` sessions can have at most: so many sessions have that many views."""
    as_long = F.sum("sessions").over(Window.orderBy(F.desc("views")))  # a row for each length that occurs
    lengths = lengths.groupBy("views").agg(F.sum("sessions").alias("sessions")).select("views", as_long.alias("sessions"))
    return lengths.where(F.col("sessions") >= least).agg(F.max("views")).first()[0] or 1


def _cut_long_sessions(theirs: DataFrame, steps: int) -> DataFrame:
    """Leave out views that no path of up to ``steps`` pages needs, so that a crawler's session fits in a row.

    Taking each page of a path as early as possible, its first page is reached once every page of the
    session has occurred, its second once every page that follows has occurred again, and so on.
    """
    reach = None
    for _ in range(steps):
        later = theirs if reach is None else theirs.join(F.broadcast(reach), SID).where(F.col("at") > F.col("reach"))
        reach = later.groupBy(SID, "page").agg(F.min("at").alias("at")).groupBy(SID).agg(F.max("at").alias("reach")).checkpoint()
    # A session that ended before the last step is not in ``reach`` and stays whole.
    return theirs.join(F.broadcast(reach), SID, "left").where(F.col("reach").isNull() | (F.col("at") <= F.col("reach"))).drop("reach")


def paths_to_order(t: StoreTables, least_share: float = 0.01) -> DataFrame:
    """Page sequences in at least ``least_share`` of all sessions, with the share of these that order.

    A session contains a path if it viewed its pages in this order, with or without others between. The
    page after an order is left out. Paths grow page by page: each known path keeps what follows it in every session, and
    sessions that go on alike are one row with a count, so the work depends on the ways that exist, not on the visits.
    Views are shuffled once, to put each session's in order, with numbers for pages.
    """
    spark = t.website_pageviews.sparkSession
    work_dir(spark)  # names the checkpoint folder of a local session
    views = stored_page_views(t).where(F.col("page") != M.COMPLETED_URL)
    lengths = views.groupBy(SID).agg(F.count("*").alias("views"))
    lengths = lengths.groupBy("views", F.when(F.col("views") > LONG_SESSION, F.col(SID)).alias(SID)).agg(F.count("*").alias("sessions"))
    lengths = lengths.checkpoint()  # a row for each length, and for each long session
    total, stored = lengths.agg(F.sum("sessions"), F.sum(F.col("sessions") * F.col("views"))).first()
    least = max(1, math.ceil(Decimal(str(least_share)) * (total or 0)))
    # A page in so many sessions has so many views, so these are few: the mean views of a session over the least share at most.
    pages = [r.page for r in views.groupBy("page").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect()]
    numbers = spark.createDataFrame(list(enumerate(pages)), "number int, page string")
    at = F.struct("created_at", "website_pageview_id").alias("at")
    views = views.join(F.broadcast(numbers), "page").select(SID, at, F.col("number").alias("page"))
    long = lengths.where(F.col("views") > max(LONG_SESSION, (stored or 0) // MOST_LONG)).select(SID)
    theirs = views.join(F.broadcast(long), SID).persist(StorageLevel.DISK_ONLY)
    if not long.isEmpty():
        views = views.join(F.broadcast(long), SID, "left_anti").union(_cut_long_sessions(theirs, _longest_path(lengths, least)))

    ordering = t.store_orders.where(F.col(SID).isNotNull()).select(SID).distinct().withColumn("ordered", F.lit(1))
    in_order = F.transform(F.array_sort(F.collect_set(F.struct("at", "page"))), lambda view: view["page"])
    sessions = views.groupBy(SID).agg(in_order.alias("rest")).join(ordering, SID, "left")
    counts = [F.sum("sessions").alias("sessions"), F.sum("ordering_sessions").alias("ordering_sessions")]
    rest = sessions.groupBy("rest").agg(F.count("*").alias("sessions"), F.count("ordered").alias("ordering_sessions"))
    rest = rest.withColumn("path", F.array().cast("array<int>")).checkpoint()
    theirs.unpersist()
    found = []
    while True:
        longer = rest.select("*", F.explode(F.array_distinct("rest")).alias("page"))
        left = F.slice("rest", F.array_position("rest", F.col("page")).cast("int") + 1, F.size("rest"))
        longer = longer.select(F.array_append("path", F.col("page")).alias("path"), left.alias("rest"), "sessions", "ordering_sessions")
        longer = longer.groupBy("path", "rest").agg(*counts).checkpoint()
        found.append(longer.groupBy("path").agg(*counts).where(F.col("sessions") >= least).checkpoint())
        if found[-1].isEmpty():
            break
        rest = longer.where(F.size("rest") > 0).join(found[-1].select("path"), "path", "left_semi")
    share = M.ratio(F.col("ordering_sessions") * 100, "sessions", 2).alias("order_pct")
    names = F.transform("path", lambda number: F.lit(pages).cast("array<string>")[number])
    return reduce(DataFrame.union, found).select(F.array_join(names, " > ").alias("path"), "sessions", "ordering_sessions", share)
