"""Product analyses: products bought together, stock to reorder, how fast stock sells, refunds and forecasts.

Repeated rows change nothing. Money and stock figures are rounded once, half
away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import measures as M
from storelens.sources.tables import StoreTables

#: Days of sales that a plan looks back on and ahead to.
PLAN_DAYS = 30
#: Weeks that a forecast reaches ahead, and as many past ones that test it.
TEST_WEEKS = 13


def product_pairs(t: StoreTables) -> DataFrame:
    """Pairs of products by the orders that hold both, and how much more often than by chance that is.

    Orders with the same products are counted as one basket before pairs are made.
    """
    baskets = (
        t.order_items.groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("orders"))
    first = baskets.select(F.posexplode("products").alias("at", "product_a"), "products", "n")
    pairs = (
        first.select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"), "n")
        .groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("orders"))
    )
    with_a = single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    with_b = single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    all_orders = baskets.agg(F.sum("n").cast("decimal(19,0)")).scalar()
    return (
        pairs.join(with_a, "product_a")
        .join(with_b, "product_b")
        .withColumn("all_orders", all_orders)
        .select(
            "product_a", "product_b", "orders",
            M.exact_ratio(exact("orders") * exact("all_orders"), exact("orders_a") * exact("orders_b"), 4).alias("lift"),
        )
    )


def _last_day(stock_levels: DataFrame) -> Column:
    """The date of the latest count, as a literal, so that filters on it reach the scans."""
    return F.lit(stock_levels.agg(F.max(F.to_date("created_at"))).first()[0]).cast("date")


def inventory_plan(t: StoreTables, stock_levels: DataFrame) -> DataFrame:
    """Stock, expected sales of the next 30 days and units to reorder per product.

    Expected sales are those of the last 30 days times the store's season
    factor: how sales changed from the 30 days up to this date a year ago to the 30 after.
    """
    today = _last_day(stock_levels)
    year_ago = F.add_months(today, -12)
    by_warehouse = (
        stock_levels.where(F.col("units_on_hand").isNotNull())
        .groupBy("product_id", "warehouse_id")
        .agg(F.max_by("units_on_hand", F.struct("created_at", "stock_level_id")).alias("units"))
    )
    on_hand = by_warehouse.groupBy("product_id").agg(F.sum("units").alias("units_on_hand"))

    day = F.to_date("created_at")
    recent = day.between(F.date_sub(today, PLAN_DAYS - 1), today)
    before = day.between(F.date_sub(year_ago, PLAN_DAYS - 1), year_ago)
    after = day.between(F.date_add(year_ago, 1), F.date_add(year_ago, PLAN_DAYS))
    sales = (
        t.order_items.where(recent | before | after)
        .select("order_item_id", "product_id", "created_at")
        .distinct()
        .groupBy("product_id")
        .agg(*(F.count(F.when(span, F.lit(1))).alias(name) for name, span in (("sold", recent), ("before", before), ("after", after))))
    )
    season = sales.agg(F.struct(F.sum("before").alias("before"), F.sum("after").alias("after"))).scalar()
    usable = (F.col("season.before") > 0) & (F.col("season.after") > 0)
    sold = F.coalesce(F.col("sold"), F.lit(0))
    expected = F.when(
        usable, M.exact_ratio(sold.cast("decimal(19,0)") * F.col("season.after"), F.col("season.before"), 2)
    ).otherwise(sold.cast("decimal(38,2)"))
    missing = F.ceil(F.col("expected_units").cast("decimal(20,2)") - F.col("units_on_hand"))
    return (
        t.products.select("product_id").distinct()
        .join(on_hand, "product_id", "left")
        .join(sales, "product_id", "left")
        .withColumn("season", season)
        .select("product_id", "units_on_hand", sold.alias("units_sold"), expected.alias("expected_units"))
        .select(
            "*",
            F.when(missing > 0, missing).when(missing.isNotNull(), F.lit(0)).cast("long").alias("reorder_units"),
            M.ratio(F.col("units_on_hand") * PLAN_DAYS, "expected_units", 1).alias("days_of_cover"),
        )
    )


def stock_turnover(t: StoreTables, stock_levels: DataFrame) -> DataFrame:
    """Mean stock, days without stock, units sold and turnover per product and year.

    A count holds until the warehouse's next one. Stock is kept as spans of days
    between counts, which are cut at the turn of a year, not as a row for each day.
    """
    today = _last_day(stock_levels)
    in_warehouse = Window.partitionBy("product_id", "warehouse_id").orderBy("day")
    of_product = Window.partitionBy("product_id").orderBy("day")
    spans = (
        stock_levels.where(F.col("units_on_hand").isNotNull())
        .groupBy("product_id", "warehouse_id", F.to_date("created_at").alias("day"))
        .agg(F.max_by("units_on_hand", F.struct("created_at", "stock_level_id")).cast("long").alias("units"))
        .withColumn("change", F.col("units") - F.coalesce(F.lag("units").over(in_warehouse), F.lit(0)))
        .groupBy("product_id", "day")
        .agg(F.sum("change").alias("change"))
        .select(
            "product_id", "day",
            F.sum("change").over(of_product).alias("stock"),
            F.coalesce(F.date_sub(F.lead("day").over(of_product), 1), today).alias("until"),
        )
    )
    begins = F.greatest("day", F.make_date("year", F.lit(1), F.lit(1)))
    ends = F.least("until", F.make_date("year", F.lit(12), F.lit(31)))
    yearly = (
        spans.withColumn("year", F.explode(F.sequence(F.year("day"), F.year("until"))))
        .withColumn("days", F.datediff(ends, begins) + 1)
        .groupBy("product_id", "year")
        .agg(
            F.sum(F.col("stock") * F.col("days")).alias("stock_days"),
            F.sum("days").alias("days"),
            F.coalesce(F.sum(F.when(F.col("stock") == 0, F.col("days"))), F.lit(0)).alias("empty_days"),
            F.min("day").alias("first_day"),
        )
        .withColumn("first_day", F.min("first_day").over(Window.partitionBy("product_id")))
    )
    sold = (
        t.order_items.select("order_item_id", "product_id", F.to_date("created_at").alias("sold_on"))
        .where(F.col("sold_on") <= today)
        .distinct()
        .groupBy("product_id", "sold_on")
        .agg(F.count(F.lit(1)).alias("units"))
        .withColumn("year", F.year("sold_on"))
    )
    units = F.coalesce(F.sum(F.when(F.col("sold_on") >= F.col("first_day"), F.col("units"))), F.lit(0))
    figures = ["stock_days", "days", "empty_days"]
    return (
        yearly.join(sold, ["product_id", "year"], "left")
        .groupBy("product_id", "year", *figures)
        .agg(units.alias("units_sold"))
        .select(
            "product_id", "year",
            M.exact_ratio("stock_days", "days", 2).alias("average_stock"),
            "empty_days", "units_sold",
            M.exact_ratio(F.col("units_sold").cast("decimal(19,0)") * F.col("days"), "stock_days", 4).alias("turnover"),
        )
    )


def refund_timing(t: StoreTables) -> DataFrame:
    """Share of each product's items that have come back by each age, allowing for items that are still young.

    An item leaves the count when it is refunded, or at its present age. The share is
    the Kaplan-Meier estimate, so items sold yesterday do not make a product look good.
    """
    items = t.order_items.groupBy("order_item_id").agg(F.max("product_id").alias("product_id"), F.to_date(F.max("created_at")).alias("sold"))
    refunds = t.order_item_refunds.groupBy("order_item_id").agg(F.to_date(F.min("created_at")).alias("refunded"))
    latest = t.order_items.select("created_at").union(t.order_item_refunds.select("created_at")).select(F.to_date(F.max("created_at"))).scalar()
    age = F.greatest(F.datediff(F.coalesce("refunded", latest), "sold"), F.lit(0))
    aged = items.join(refunds, "order_item_id", "left").groupBy("product_id", age.alias("days"))
    aged = aged.agg(F.count("refunded").alias("refunds"), F.count("*").alias("items"))
    # One row per product and age in days, so the windows are short.
    at_risk = F.sum("items").over(Window.partitionBy("product_id").orderBy(F.desc("days"))).alias("at_risk")
    seen = aged.select("product_id", "days", "refunds", at_risk).where("refunds > 0")
    kept = F.product(1 - F.col("refunds") / F.col("at_risk")).over(Window.partitionBy("product_id").orderBy("days"))
    return seen.withColumn("refunded_share", 1 - kept)


def _in_weeks(sold: Column, first: Column, last: Column) -> Column:
    """Units in a map from week to units, summed over a range of weeks."""
    return F.aggregate(F.sequence(first, last), F.lit(0).cast("long"), lambda total, week: total + F.coalesce(F.try_element_at(sold, week), F.lit(0)))


def demand_forecast(t: StoreTables) -> DataFrame:
    """Expected weekly units per product for the next quarter, and for the last one as a test.

    Single products sell too few units to show a season of their own. So the whole store's sales of the same
    weeks last year, raised by its growth since, give the week, and a product gets the share of it that it had in
    the half year before the forecast. ``test_error`` is the root mean square error over the last quarter,
    forecast from earlier sales alone. Weeks are counted back from the last sale; weeks to come are negative.
    """
    items = t.order_items.groupBy("order_item_id").agg(F.max("product_id").alias("product_id"), F.to_date(F.max("created_at")).alias("day"))
    last_day = t.order_items.select(F.to_date(F.max("created_at"))).scalar()
    week = F.floor(F.datediff(last_day, "day") / 7).cast("int").alias("week")
    weekly = items.groupBy("product_id", week).agg(F.count("*").alias("units"))
    by_week = F.map_from_entries(F.collect_list(F.struct("week", "units")))  # as long as the store's history in weeks
    store = weekly.groupBy("week").agg(F.sum("units").alias("units")).select(by_week).scalar()
    sold = weekly.groupBy("product_id").agg(by_week.alias("sold"))
    rows = t.products.select("product_id").join(sold, "product_id", "left").withColumn("sold", F.coalesce("sold", F.create_map().cast("map<int,bigint>")))
    rows = rows.select("*", last_day.alias("last_day"), store.alias("store"), F.explode(F.sequence(F.lit(-TEST_WEEKS), F.lit(TEST_WEEKS - 1))).alias("week"))
    rows = rows.where("last_day IS NOT NULL")
    # The last week that the forecast may know.
    known = F.when(F.col("week") >= 0, F.lit(TEST_WEEKS)).otherwise(F.lit(0))

    sold, store, week = F.col("sold"), F.col("store"), F.col("week")
    quarter = lambda first: _in_weeks(store, first, first + (TEST_WEEKS - 1))
    season = _in_weeks(store, week + 51, week + 53) / 3
    grown = season * F.try_divide(quarter(known), quarter(known + 52))
    level = F.when(grown > 0, grown).otherwise(quarter(known) / TEST_WEEKS)
    share = F.try_divide(_in_weeks(sold, known, known + 25), _in_weeks(store, known, known + 25))
    units = F.when(week >= 0, _in_weeks(sold, week, week))
    found = rows.select(
        "product_id", F.date_sub("last_day", week * 7 + 6).alias("week_start"), units.alias("units"),
        _in_weeks(sold, week + 52, week + 52).alias("last_year_units"), F.coalesce(share * level, F.lit(0.0)).alias("expected_units"),
    )
    error = F.avg(F.pow(F.col("expected_units") - F.col("units"), 2)).over(Window.partitionBy("product_id"))
    return found.withColumn("test_error", F.sqrt(error))
