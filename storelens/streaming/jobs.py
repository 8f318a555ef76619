"""Structured Streaming jobs over arriving extract files.

Each job reads a folder of Parquet files as a stream with the declared schema
and keeps its progress (source offsets and operator state) in a checkpoint
folder, so a stopped job restarts where it left off. State lies on the
executors' disks, as it keeps every key that was ever seen. Exact repeats are
dropped with streaming deduplication on the table key; rows equal in their
key are copies, and no watermark is used because a repeat or a late row may
arrive at any distance.

Running aggregates are written with ``update`` output into an upsert log: each
micro-batch writes the rows it changed into its own ``batch_epoch=<n>`` folder with
``overwrite``, so a batch replayed after a failure replaces its own output.
:func:`read_upsert_log` reads the latest value per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions import measures as M
from storelens.session import stream_session
from storelens.sources.schemas import TABLES

# Partition column of the upsert log; not underscore-prefixed, which readers treat as hidden.
_EPOCH = "batch_epoch"


def read_stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``source``, one Parquet file or a folder in which such files arrive.

    ``files_per_batch`` bounds a micro-batch; by default it takes all files that have arrived.
    """
    reader = spark.readStream.schema(TABLES[name][1])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Streams take a plain path for a folder; written as a pattern, it can name a single file, too.
    folder, _, last = source.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{last}}}")


def upsert_log_writer(target: str):
    """A ``foreachBatch`` function appending each batch's changed rows to an upsert log."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{_EPOCH}={epoch_id}")

    return write


def read_upsert_log(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: the newest row per key."""
    log = spark.read.parquet(target)
    values = [c for c in log.columns if c not in (*keys, _EPOCH)]
    latest = F.max_by(F.struct(*values), F.col(_EPOCH)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _run(query: StreamingQuery, once: bool) -> StreamingQuery:
    if once:
        query.awaitTermination()
    return query


def ingest_pageviews(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append arriving pageviews to a curated Parquet table, each distinct row once.

    Rows without a pageview id or time are dropped. The file sink commits each
    batch through its own metadata log, so replays never duplicate rows.
    """
    rows = read_stream(stream_session(spark), source, "website_pageviews", files_per_batch).where(
        F.col("website_pageview_id").isNotNull() & F.col("created_at").isNotNull()
    )
    writer = (
        rows.dropDuplicates(["website_pageview_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start(target)
    return _run(query, once)


def _running_aggregate(
    aggregated: DataFrame, keys: Sequence[str], target: str, checkpoint: str, once: bool
) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_log_writer(target))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), once)


HOURLY_SESSION_KEYS = ("session_date", "session_hour")
TOP_PAGE_KEYS = ("pageview_url",)
DAILY_ORDER_KEYS = ("order_date",)


def hourly_sessions(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Running distinct sessions per start date and hour; late rows count in their own hour."""
    sessions = read_stream(stream_session(spark), source, "website_sessions", files_per_batch).where(
        F.col("website_session_id").isNotNull()
    )
    created = F.col("created_at")
    counts = (
        sessions.dropDuplicates(["website_session_id"])
        .groupBy(F.to_date(created).alias("session_date"), F.hour(created).alias("session_hour"))
        .agg(F.count(F.lit(1)).alias("total_sessions"))
    )
    return _running_aggregate(counts, HOURLY_SESSION_KEYS, target, checkpoint, once)


def top_pages(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Running pageview counts per URL, every row counted as the batch report does."""
    views = read_stream(stream_session(spark), source, "website_pageviews", files_per_batch)
    counts = views.groupBy("pageview_url").agg(F.count(F.lit(1)).alias("views"))
    return _running_aggregate(counts, TOP_PAGE_KEYS, target, checkpoint, once)


def daily_orders(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Running distinct orders and their revenue per order date."""
    orders = read_stream(stream_session(spark), source, "store_orders", files_per_batch).where(F.col("order_id").isNotNull())
    totals = (
        orders.dropDuplicates(["order_id"])
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(F.count("order_id").alias("orders"), F.sum("price_usd").alias("revenue"))
    )
    return _running_aggregate(totals, DAILY_ORDER_KEYS, target, checkpoint, once)


CART_KEYS = ("website_session_id",)


def abandoned_carts(
    spark: SparkSession, pageviews: str, orders: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Keep, per session, its last checkout page and whether an order names it, from two streams.

    Both facts only ever grow, so repeats and the order of arrival do not matter: an order takes its session
    off the list, also if it arrives long after the page or before it. Read the list with :func:`read_abandoned_carts`.
    """
    session = stream_session(spark)
    page = F.struct("created_at", "website_pageview_id", "pageview_url")
    views = read_stream(session, pageviews, "website_pageviews", files_per_batch).where(M.is_checkout("pageview_url"))
    views = views.select(*CART_KEYS, page.alias("page"), F.lit(False).alias("ordered"))
    bought = read_stream(session, orders, "store_orders", files_per_batch)
    bought = bought.select(*CART_KEYS, F.lit(None).cast(views.schema["page"].dataType).alias("page"), F.lit(True).alias("ordered"))
    events = views.union(bought).where(F.col("website_session_id").isNotNull())
    state = events.groupBy(*CART_KEYS).agg(F.max("page").alias("page"), F.bool_or("ordered").alias("ordered"))
    return _running_aggregate(state, CART_KEYS, target, checkpoint, once)


def read_abandoned_carts(spark: SparkSession, target: str) -> DataFrame:
    """Sessions that reached the checkout and have not ordered so far, with their last checkout page and its time."""
    waiting = read_upsert_log(spark, target, CART_KEYS).where(F.col("page").isNotNull() & ~F.col("ordered"))
    return waiting.select(*CART_KEYS, F.col("page.pageview_url").alias("last_page"), F.col("page.created_at").alias("last_time"))


#: Size of the distinct-count sketches, as a power of two: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def update_visitor_base(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    files_per_batch: int | None = None, once: bool = True,
) -> StreamingQuery:
    """Add the sessions that have arrived since the last run to a stored base of sketches per day.

    Each micro-batch writes one small row per day that it touches, late rows under their own day. Sketches of
    repeated rows merge to the same counts, and a batch that is replayed replaces its own rows.
    """
    sessions = read_stream(stream_session(spark), source, "website_sessions", files_per_batch)

    def add(batch: DataFrame, epoch_id: int) -> None:
        ids = {"sessions": "website_session_id", "visitors": "user_id"}
        sketches = [F.hll_sketch_agg(column, SKETCH_SIZE).alias(name) for name, column in ids.items()]
        upsert_log_writer(target)(batch.groupBy(F.to_date("created_at").alias("day")).agg(*sketches), epoch_id)

    writer = sessions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    if once:
        writer = writer.trigger(availableNow=True)
    return _run(writer.start(), once)


def active_visitors(spark: SparkSession, target: str) -> DataFrame:
    """Sessions of every calendar day, and distinct visitors over the 1, 7 and 30 days that end with it, from the base alone."""
    base = spark.read.parquet(target).where("day IS NOT NULL").groupBy("day")
    base = base.agg(*[F.hll_union_agg(c).alias(c) for c in ("sessions", "visitors")])
    span = base.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(base, "day", "left")
    # One row per calendar day, so a single partition is small however many sessions there are.
    up_to = lambda count: Window.orderBy("day").rowsBetween(1 - count, 0)
    estimate = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")
    visitors = [estimate(F.hll_union_agg("visitors").over(up_to(n))).alias(f"visitors_{n}d") for n in (1, 7, 30)]
    return days.select("day", estimate(F.col("sessions")).alias("sessions"), *visitors)
