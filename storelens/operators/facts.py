"""Shared join facts: sessions with their orders, orders with their refunds.

Most reports are defined over ``sessions LEFT JOIN orders`` or
``orders LEFT JOIN refunds`` and then aggregated. Written literally, the join
multiplies rows (an order with k refunds repeats k times), the many-to-many
keys are shuffled at full width, and every ``COUNT(DISTINCT ...)`` pair adds an
``Expand`` that copies each joined row once per distinct expression.

These helpers reduce each side to one row per join key *before* joining:

* the many side (orders, refunds) is aggregated per key, first per (key, id)
  and then per key, both with map-side partial aggregation;
* the one side keeps one row per distinct stored row and counts its copies.

Every step combines rows map-side before it shuffles, so a hot key, or one
row stored a huge number of times, costs one partial row per task instead of
landing in a single task. The join then meets one row per key on each side.

A joined-row measure is then a product: a session stored twice with three
orders stands for six joined rows. Distinct counts become sums, because an
order id belongs to one session and a refund id to one order (rows equal in
their key are copies). Results are identical to the literal join-then-aggregate
form, which the tests check against SQL written that way.

A run of many reports can join once: :func:`sessions_with_orders` and
:func:`orders_with_refunds` keep every stored row and add the joined aggregates
as columns. Given such a table, :func:`session_orders` and :func:`order_refunds`
take the aggregates from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import measures as M

SID = "website_session_id"

#: What :func:`orders_per_session` and :func:`refunds_per_order` add up for each key.
ORDER_TOTALS = ("order_rows", "order_id_rows", "distinct_orders", "order_price_sum", "order_price_rows")
REFUND_TOTALS = ("refund_rows", "distinct_refunds", "refund_amount")


def _keyed(
    df: DataFrame, key: str, attrs: list[Column | str], rows: Column, rows_alias: str, totals: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct (key, attrs), with ``rows`` counting its stored copies.

    ``totals`` are columns to keep that are the same on all rows of a key.
    """
    return df.groupBy(F.col(key), *attrs).agg(rows.alias(rows_alias), *[F.max(c).alias(c) for c in totals])


def per_key_with_distinct(df: DataFrame, key: str, inner: str, inner_aggs, outer_aggs) -> DataFrame:
    """Aggregate per (key, inner), then per key.

    Every row of one ``inner`` value shares its ``key`` (an order belongs to
    one session, a refund to one order), so counting the first-level groups
    gives the distinct count of ``inner`` per key without a distinct
    aggregate. Both levels combine map-side, so a key with a huge number of
    rows is spread over tasks by ``inner`` at the first shuffle.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key, inner)
        .agg(*inner_aggs)
        .groupBy(key)
        .agg(*outer_aggs)
    )


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Order aggregates per non-NULL session id."""
    return per_key_with_distinct(
        orders,
        SID,
        "order_id",
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum("price_usd").alias("price_sum"),
            F.count("price_usd").alias("price_rows"),
        ],
        [
            F.sum("rows").alias("order_rows"),
            F.sum(F.when(F.col("order_id").isNotNull(), F.col("rows"))).alias("order_id_rows"),
            F.count("order_id").alias("distinct_orders"),
            F.sum("price_sum").alias("order_price_sum"),
            F.sum("price_rows").alias("order_price_rows"),
        ],
    )


def orders_once_per_session(orders: DataFrame) -> DataFrame:
    """Per session: distinct orders and the revenue of those orders, each once."""
    return per_key_with_distinct(
        orders,
        SID,
        "order_id",
        [F.max("price_usd").alias("price_usd")],
        [
            F.count("order_id").alias("orders"),
            F.sum("price_usd").alias("revenue"),
            F.count("price_usd").alias("priced_orders"),
        ],
    )


def sessions_with_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Every stored session row with the order aggregates of its session, NULL without orders."""
    return sessions.join(orders_per_session(orders), SID, "left")


def session_orders(sessions: DataFrame, orders: DataFrame, *attrs: Column | str) -> DataFrame:
    """One row per distinct session with its order aggregates (left join).

    ``attrs`` are session columns or expressions the caller groups by later;
    copies of a session agree on them. Columns added: ``session_rows`` (stored
    copies), and the order aggregates from :func:`orders_per_session`, NULL
    for a session without orders. Use the ``joined_*`` helpers to recover
    measures over the literal joined rows.
    """
    # Session measures count rows with a non-NULL session id, as COUNT(id) does.
    if set(ORDER_TOTALS) <= set(sessions.columns):
        return _keyed(sessions, SID, list(attrs), F.count(SID), "session_rows", ORDER_TOTALS)
    left = _keyed(sessions, SID, list(attrs), F.count(SID), "session_rows")
    return left.join(orders_per_session(orders), SID, "left")


def joined_rows() -> Column:
    """Rows the literal ``sessions LEFT JOIN orders`` has for a fact row."""
    return F.col("session_rows") * F.greatest(F.coalesce(F.col("order_rows"), F.lit(0)), F.lit(1))


def joined_order_rows() -> Column:
    """Joined rows that carry a non-NULL order id."""
    return F.col("session_rows") * F.coalesce(F.col("order_id_rows"), F.lit(0))


def joined_revenue() -> Column:
    """Sum of order prices over the joined rows; NULL without priced orders."""
    return F.col("session_rows") * F.col("order_price_sum")


def joined_price_rows() -> Column:
    """Joined rows with a non-NULL price."""
    return F.col("session_rows") * F.coalesce(F.col("order_price_rows"), F.lit(0))


def distinct_orders() -> Column:
    return F.coalesce(F.col("distinct_orders"), F.lit(0))


def refunds_per_order(refunds: DataFrame) -> DataFrame:
    """Refund aggregates per non-NULL order id."""
    return per_key_with_distinct(
        refunds,
        "order_id",
        "order_item_refund_id",
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.coalesce(F.col("refund_amount_usd"), F.lit(0))).alias("amount"),
        ],
        [
            F.sum("rows").alias("refund_rows"),
            F.count("order_item_refund_id").alias("distinct_refunds"),
            F.sum("amount").alias("refund_amount"),
        ],
    )


def orders_with_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every stored order row with the refund aggregates of its order, NULL without refunds."""
    return orders.join(refunds_per_order(refunds), "order_id", "left")


def order_refunds(orders: DataFrame, refunds: DataFrame, *attrs: Column | str) -> DataFrame:
    """One row per distinct order with its refund aggregates (left join).

    ``attrs`` are order columns the caller needs (price, cost, time, product);
    copies of an order agree on them. Adds ``order_rows`` (stored copies) and
    ``refund_rows``, ``distinct_refunds``, ``refund_amount`` (NULL without
    refunds).
    """
    # Every stored order row joins, so copies are counted whatever their id.
    if set(REFUND_TOTALS) <= set(orders.columns):
        return _keyed(orders, "order_id", list(attrs), F.count(F.lit(1)), "order_rows", REFUND_TOTALS)
    left = _keyed(orders, "order_id", list(attrs), F.count(F.lit(1)), "order_rows")
    return left.join(refunds_per_order(refunds), "order_id", "left")


def refund_multiplier() -> Column:
    """Rows the literal ``orders LEFT JOIN refunds`` has for a fact row."""
    return F.col("order_rows") * F.greatest(F.coalesce(F.col("refund_rows"), F.lit(0)), F.lit(1))


def joined_order_price() -> Column:
    return F.col("price_usd") * refund_multiplier()


def joined_refund_amount() -> Column:
    """Refund amounts summed over the joined rows (a NULL amount counts as 0)."""
    return F.col("order_rows") * F.coalesce(F.col("refund_amount"), F.lit(0))


def distinct_refunds() -> Column:
    return F.coalesce(F.col("distinct_refunds"), F.lit(0))


def pageviews_per_session(pageviews: DataFrame, *more: Column) -> DataFrame:
    """Page aggregates per non-NULL session id, and those of ``more``.

    ``pageview_rows`` counts rows with a non-NULL pageview id, copies
    included; ``first_page_time`` is the earliest view; ``smallest_url`` the
    alphabetically smallest URL; ``entry_page`` the URL of the earliest view
    with a URL, by (time, pageview id), cut before its first comma; the
    ``saw_*`` flags mark the four funnel stages and the exact product listing.
    A crawler session with a huge share of views is reduced map-side before
    the shuffle. Catalyst drops the aggregates a report does not read.
    """
    url = F.col("pageview_url")
    first_key = F.when(url.isNotNull(), F.struct("created_at", "website_pageview_id"))
    return (
        pageviews.where(F.col(SID).isNotNull())
        .groupBy(SID)
        .agg(
            F.count("website_pageview_id").alias("pageview_rows"),
            F.min("created_at").alias("first_page_time"),
            F.min(url).alias("smallest_url"),
            M.entry_url(F.min_by(url, first_key)).alias("entry_page"),
            F.bool_or(M.is_home(url)).alias("saw_home"),
            F.bool_or(M.is_product(url)).alias("saw_product"),
            F.bool_or(M.is_checkout(url)).alias("saw_checkout"),
            F.bool_or(M.is_completed(url)).alias("saw_completed"),
            F.bool_or(url == M.PRODUCTS_URL).alias("saw_products_listing"),
            *more,
        )
    )


def session_copies(sessions: DataFrame) -> DataFrame:
    """One row per non-NULL session id with the number of stored copies."""
    return (
        sessions.where(F.col(SID).isNotNull())
        .groupBy(SID)
        .agg(F.count(F.lit(1)).alias("session_rows"))
    )
