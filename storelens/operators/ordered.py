"""Previous-row and as-of lookups that stay balanced when one group is huge.

``lag(x).over(Window.partitionBy(g).orderBy(t))`` sends every row of a group to
one task. When one group holds a large share of the table (a shared account, or
all rows whose group is NULL), that task sorts it alone. Here, groups are cut
into slices of time: rows are put in order within a slice, and a
second step hands what a slice leaves to the group's next one. That step sees a
row per slice, so its size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros(order_time: str) -> Column:
    """Microseconds by the clock as written; a time zone with changing clocks would reorder rows."""
    time = F.col(order_time)
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def hour_slice(order_time: str) -> Column:
    """The hour of a time, as a number by the clock as written.

    Running totals over a group come from totals per hour and from the rows of
    one hour, so that no task holds more of a group than one hour.
    """
    return F.unix_date(F.to_date(order_time)).cast("long") * 24 + F.hour(order_time)


def time_order(*columns: str, latest_first: bool = False) -> list[Column]:
    """The order of a group's rows in time, NULL counting as earliest."""
    return [F.desc_nulls_last(c) if latest_first else F.asc_nulls_first(c) for c in columns]


def previous_in_group(
    df: DataFrame, group: str, order_time: str, order_tiebreak: str, value: str, out: str,
    cut: str | None = None, latest_first: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``group``.

    Rows are ordered by (``order_time``, ``order_tiebreak``) within a group, NULL
    groups forming one group. With ``latest_first`` the order is reversed, so ``out`` is of
    the next row in time. No task holds more of a group than one minute, or one value of ``cut``,
    a column of ``df`` that grows with time: rows that are already dealt out by it are not shuffled again. Both
    parts of the result come from the same shuffled rows, so the table is read once.
    """
    sliced = df.withColumn("_slice", hour_slice(order_time) * 60 + F.minute(order_time)) if cut is None else df
    cut = cut or "_slice"
    within = Window.partitionBy(group, cut).orderBy(*time_order(order_time, order_tiebreak, latest_first=latest_first))
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = sliced.withColumns(
        {out: F.lag(value).over(within), "_at": F.row_number().over(within), "_left": F.last(value).over(whole)}
    )
    slices = Window.partitionBy(group).orderBy(*time_order(cut, latest_first=latest_first))
    first = placed.where("_at = 1").withColumn(out, F.lag("_left").over(slices))
    return placed.where("_at > 1").select(*df.columns, out).unionByName(first.select(*df.columns, out))


def latest_at(events: DataFrame, group: str, time: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the latest ``value`` of the same ``group`` at or before each row's ``time`` that is not NULL.

    A group and time with a value has one. Groups are cut into hours: within an hour the rows are put
    in order, and each hour starts with the value that the group's earlier hours left.
    """
    sliced = events.withColumn("_hour", hour_slice(time))
    within = Window.partitionBy(group, "_hour").orderBy(time)  # the default frame takes in rows of equal time
    hours = sliced.groupBy(group, "_hour").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time))).alias("_left"))
    earlier = Window.partitionBy(group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(group, "_hour", F.last("_left", ignorenulls=True).over(earlier).alias("_before"))
    found = sliced.withColumn(out, F.last(value, ignorenulls=True).over(within)).join(hours, [group, "_hour"])
    return found.select(*events.columns, F.coalesce(out, "_before").alias(out))
