"""Visitor analyses: retention, marketing credit, ad tests, page flow and chance of an order.

Copies of a row count once. A shared account or a crawler's session can hold a
large share of a table, so work along a visitor's time is cut into hours
(see :mod:`storelens.operators.ordered`).
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from storelens.functions import measures as M
from storelens.operators import facts
from storelens.operators.ordered import hour_slice, previous_in_group, time_order
from storelens.session import work_dir
from storelens.sources.tables import StoreTables

SID = facts.SID
MONEY_SUM = "decimal(22,2)"


def visitor_cohorts(t: StoreTables) -> DataFrame:
    """How many visitors of each first-visit month return in later months, and what they order then."""
    sessions = t.website_sessions.where(F.col("user_id").isNotNull()).select(SID, "user_id", "created_at").distinct()
    monthly = (
        sessions.join(facts.orders_once_per_session(t.store_orders), SID, "left")
        .groupBy("user_id", F.trunc("created_at", "month").alias("month"))
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    months = lambda day: F.year(day) * 12 + F.month(day)
    grouped = monthly.groupBy("cohort", (months("month") - months("cohort")).alias("months_since")).agg(
        F.count("user_id").alias("visitors"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    starters = F.max(F.when(F.col("months_since") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return grouped.select(
        "cohort", "months_since", "visitors",
        M.ratio(F.col("visitors") * 100, starters, 2).alias("retention_pct"),
        "orders", "revenue",
    )


def channel_attribution(t: StoreTables) -> DataFrame:
    """Revenue per channel when an order is credited to the visitor's first visit, last visit, or all visits equally.

    An order's visits are those of its visitor up to the order's time. Visits
    and orders are put in one order of time, so that running totals give each
    order its number of visits and each visit its share of all later orders,
    without pairing them.
    """
    visits = t.website_sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", "created_at", F.struct("created_at", SID, M.resolved_channel().alias("channel")).alias("visit")
    ).distinct()
    orders = (
        t.store_orders.where(F.col("user_id").isNotNull() & F.col("price_usd").isNotNull())
        .select("order_id", "user_id", "created_at", "price_usd")
        .distinct()
        .drop("order_id")
    )
    events = visits.unionByName(orders, allowMissingColumns=True).withColumn("hour", hour_slice("created_at"))
    is_order = F.col("visit").isNull()

    by_hour = Window.partitionBy("user_id").orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        events.groupBy("user_id", "hour")
        .agg(F.count("visit").alias("n"), F.min("visit").alias("first"), F.max("visit").alias("last"))
        .select(
            "user_id", "hour",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
            F.max("last").over(earlier).alias("last_before"),
            F.min("first").over(Window.partitionBy("user_id")).alias("first_visit"),
        )
    )
    # Visits go before orders of the same instant; rows with equal keys see the same totals.
    in_hour = Window.partitionBy("user_id", "hour")
    so_far = in_hour.orderBy("created_at", is_order)
    n_visits = F.col("n_before") + F.count("visit").over(so_far)
    credited = (
        events.join(hours, ["user_id", "hour"])
        .withColumn("n_visits", n_visits)
        .withColumn("last_visit", F.coalesce(F.max("visit").over(so_far), F.col("last_before")))
        .withColumn("share", F.when(is_order & (F.col("n_visits") > 0), F.col("price_usd").cast("double") / F.col("n_visits")))
    )
    later_hours = (
        credited.groupBy("user_id", "hour")
        .agg(F.sum("share").alias("share"))
        .select("user_id", "hour", F.sum("share").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("share_after"))
    )
    from_now = F.sum("share").over(in_hour.orderBy(F.desc("created_at"), is_order.desc()))
    shared = credited.withColumn("share_in_hour", from_now).join(later_hours, ["user_id", "hour"])

    def credit(channel: str, first=F.lit(0), last=F.lit(0), share=F.lit(0.0)):
        return F.struct(
            F.col(channel).alias("channel"), first.cast(MONEY_SUM).alias("first"), last.cast(MONEY_SUM).alias("last"),
            share.alias("share"),
        )

    price, share_in_hour, share_after = F.col("price_usd"), F.col("share_in_hour"), F.col("share_after")
    credits = F.when(
        F.col("share").isNotNull(), F.array(credit("first_visit.channel", first=price), credit("last_visit.channel", last=price))
    ).when(
        ~is_order & F.coalesce(share_in_hour, share_after).isNotNull(),
        F.array(credit("visit.channel", share=F.coalesce(share_in_hour, F.lit(0.0)) + F.coalesce(share_after, F.lit(0.0)))),
    )
    return (
        shared.select(F.inline(credits))
        .groupBy("channel")
        .agg(
            F.sum("first").cast(MONEY_SUM).alias("first_revenue"),
            F.sum("last").cast(MONEY_SUM).alias("last_revenue"),
            F.sum("share").alias("shared_revenue"),
        )
    )


@F.udf(DoubleType())
def _two_sided_p(z):
    return None if z is None else math.erfc(abs(z) / math.sqrt(2))


def test_gains(t: StoreTables) -> DataFrame:
    """Conversion lift, significance and revenue gain of each ad test's variant ``_b`` over its baseline ``_a``.

    The p-value is that of the two-sided z-test for two proportions with pooled variance.
    """
    content = F.col("utm_content")
    sessions = t.website_sessions.where(content.endswith("_a") | content.endswith("_b")).select(SID, "utm_content").distinct()
    per_session = sessions.join(facts.orders_once_per_session(t.store_orders), SID, "left")
    measures = []
    for arm in "ab":
        own = content.endswith(f"_{arm}")
        measures += [
            F.count(F.when(own, F.lit(1))).alias(f"sessions_{arm}"),
            F.count(F.when(own & (F.col("orders") > 0), F.lit(1))).alias(f"ordering_{arm}"),
            F.coalesce(F.sum(F.when(own, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias(f"revenue_{arm}"),
        ]
    tests = (
        per_session.groupBy(F.left(content, F.length(content) - 2).alias("test"))
        .agg(*measures)
        .where((F.col("sessions_a") > 0) & (F.col("sessions_b") > 0))
    )
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    base = exact("ordering_a") * exact("sessions_b")
    lift = exact("ordering_b") * exact("sessions_a") - base
    gain = F.col("revenue_b") * exact("sessions_a") - F.col("revenue_a") * exact("sessions_b")
    n_a, n_b = F.col("sessions_a").cast("double"), F.col("sessions_b").cast("double")
    pooled = (F.col("ordering_a") + F.col("ordering_b")) / (n_a + n_b)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b))
    z = F.when((pooled > 0) & (pooled < 1), (F.col("ordering_b") / n_b - F.col("ordering_a") / n_a) / error)
    return tests.select(
        "test", "sessions_a", "sessions_b", "ordering_a", "ordering_b",
        M.exact_ratio(lift * 100, base, 2).alias("lift_pct"),
        F.round(_two_sided_p(z), 6).alias("p_value"),
        M.exact_ratio(gain, "sessions_a", 2).alias("revenue_gain"),
    )


def stored_page_views(t: StoreTables) -> DataFrame:
    """Each stored row of a pageview with its ``page``: the URL without parameters, letter case and one closing slash."""
    path = F.lower(F.substring_index("pageview_url", "?", 1))
    page = F.when(path.endswith("/") & (F.length(path) > 1), F.left(path, F.length(path) - 1)).otherwise(path)
    return t.website_pageviews.where(F.col("pageview_url").isNotNull()).select(SID, "created_at", "website_pageview_id", page.alias("page"))


def page_views(t: StoreTables) -> DataFrame:
    """Each pageview once, with its ``page`` and ``hour``.

    Views are dealt out by session and hour and put in order, latest first. Copies then
    stand side by side, and whatever follows a session's views hour by hour needs no other shuffle.
    """
    views = stored_page_views(t).withColumn("hour", hour_slice("created_at"))
    in_order = Window.partitionBy(SID, "hour").orderBy(*time_order("created_at", "website_pageview_id", latest_first=True), "page")
    same = lambda column: F.lag(column).over(in_order).eqNullSafe(F.col(column))
    views = views.withColumn("copy", same("created_at") & same("website_pageview_id") & same("page"))
    return views.where(~F.col("copy")).drop("copy")


def page_flow(t: StoreTables) -> DataFrame:
    """How often each page is followed by each other page of the session, or by none."""
    steps = previous_in_group(
        page_views(t), SID, "created_at", "website_pageview_id", "page", "next_page", cut="hour", latest_first=True
    )
    counts = steps.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("views"))
    of_page = F.sum("views").over(Window.partitionBy("page"))
    return counts.select("page", "next_page", "views", M.ratio(F.col("views") * 100, of_page, 2).alias("share_pct"))


TRAITS = ("device_type", "channel", "is_repeat_session")


def order_likelihood(t: StoreTables, penalty: float = 0.0005) -> DataFrame:
    """The modelled chance that a visit orders, by device, channel and repeat flag.

    A logistic model with an intercept and a weight for each value, fitted to
    all sessions by mean log loss plus ``penalty`` times the sum of squared
    weights. Sessions alike in all three traits are one weighted row of the fit.
    """
    sessions = t.website_sessions.select(SID, "device_type", M.resolved_channel().alias("channel"), "is_repeat_session").distinct()
    ordering = t.store_orders.where(F.col(SID).isNotNull()).select(SID).distinct().withColumn("ordered", F.lit(1))
    work_dir(t.website_sessions.sparkSession)  # names the checkpoint folder of a local session
    grouped = (
        sessions.join(ordering, SID, "left")
        .groupBy(*TRAITS)
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("ordered").alias("ordering_sessions"))
        .checkpoint()
    )
    if grouped.isEmpty():
        return grouped.withColumn("likelihood", F.lit(None).cast("double"))
    # A mark before each value keeps NULL apart from any text.
    named = grouped.withColumns({f"{c}_value": F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("none")) for c in TRAITS})
    numbers, vectors = [f"{c}_number" for c in TRAITS], [f"{c}_vector" for c in TRAITS]
    encoding = Pipeline(stages=[
        StringIndexer(inputCols=[f"{c}_value" for c in TRAITS], outputCols=numbers),
        OneHotEncoder(inputCols=numbers, outputCols=vectors, dropLast=False),
        VectorAssembler(inputCols=vectors, outputCol="features"),
    ])
    encoded = encoding.fit(named).transform(named)
    outcome = lambda label, n: F.struct(F.lit(label).alias("label"), n.alias("weight"))
    ordered = F.col("ordering_sessions")
    outcomes = F.array(outcome(1.0, ordered), outcome(0.0, F.col("sessions") - ordered))
    rows = encoded.select("features", F.inline(outcomes)).where("weight > 0")
    # Spark's penalty is half of regParam times the squared weights.
    model = LogisticRegression(regParam=2 * penalty, standardization=False, weightCol="weight", maxIter=1000, tol=1e-12).fit(rows)
    return model.transform(encoded).select(
        *TRAITS, "sessions", "ordering_sessions", vector_to_array("probability")[1].alias("likelihood")
    )
