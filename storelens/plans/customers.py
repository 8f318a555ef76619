"""Customers: the segment they were in when they bought, and how much they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.ordered import latest_at, micros
from storelens.sources.tables import StoreTables

#: A score counts how many of these shares of all customers lie below a customer.
FIFTHS = (0.2, 0.4, 0.6, 0.8)
#: The sketch misplaces a value by at most one part in so many.
RANK_ACCURACY = 10_000


def segment_at_purchase(t: StoreTables) -> DataFrame:
    """Each order with the segment its customer had at that time, its value and its refunds.

    Segments assigned after an order do not change its row. An order without a
    customer, or from before the first assignment, has a NULL segment.
    """
    orders = t.store_orders.dropDuplicates(["order_id"]).select("order_id", "user_id", "primary_product_id", "created_at", "price_usd")
    assigned = t.user_segments.where("user_id IS NOT NULL AND assigned_at IS NOT NULL")
    assigned = assigned.groupBy("user_id", "assigned_at").agg(F.min("segment").alias("segment"))
    given = assigned.select("user_id", F.col("assigned_at").alias("created_at"), F.struct("segment", "assigned_at").alias("given"))
    events = orders.where("user_id IS NOT NULL").unionByName(given, allowMissingColumns=True)
    placed = latest_at(events, "user_id", "created_at", "given", "held").where("order_id IS NOT NULL").drop("given")
    placed = placed.unionByName(orders.where("user_id IS NULL"), allowMissingColumns=True)

    refunds = t.order_item_refunds.groupBy("order_id", "order_item_refund_id").agg(F.max("refund_amount_usd").alias("amount"))
    refunds = refunds.groupBy("order_id").agg(F.sum("amount").alias("refunded"))
    return placed.join(refunds, "order_id", "left").select(
        "order_id", "user_id", "primary_product_id", "created_at", "price_usd", "held.segment", "held.assigned_at",
        F.coalesce("refunded", F.lit(0)).cast("decimal(22,2)").alias("refunds_usd"),
    )


def visitor_segments(t: StoreTables) -> DataFrame:
    """Customers scored from 1 to 5 by their last order, number of orders and revenue.

    A score tells in which fifth of all customers one lies; customers with equal values share it. The
    bounds of the fifths come from mergeable quantile sketches, so customers are never sorted as a whole.
    """
    orders = t.store_orders.groupBy("order_id").agg(*[F.max(c).alias(c) for c in ("website_session_id", "created_at", "price_usd")])
    owners = t.website_sessions.where("user_id IS NOT NULL").groupBy("website_session_id").agg(F.max("user_id").alias("user_id"))
    customers = orders.join(owners, "website_session_id").groupBy("user_id").agg(
        F.max("created_at").alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum("price_usd"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    # Whole numbers below 2 ** 53, which the sketches hold exactly.
    values = {"recency": micros("last_order"), "frequency": F.col("orders"), "value": (F.col("revenue") * 100).cast("long")}
    bounds = customers.agg(*[F.percentile_approx(v, list(FIFTHS), RANK_ACCURACY).alias(name) for name, v in values.items()])
    bounds = bounds.select(F.struct(*bounds.columns)).scalar()
    score = lambda name, value: sum(((bounds[name][k] < value).cast("int") for k in range(len(FIFTHS))), F.lit(1))
    return customers.select("*", *[score(name, v).alias(f"{name}_score") for name, v in values.items()])
