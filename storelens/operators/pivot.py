"""Cross-tabulation of a report: one row per row key, one column per chosen value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_report(
    report: DataFrame,
    row_key: str,
    column_key: str,
    values: Sequence[str],
    measure: str,
) -> DataFrame:
    """Spread ``measure`` over one column per entry of ``values``.

    Every ``row_key`` present in ``report`` gets a row, even when none of its
    ``column_key`` values is listed; a missing pair is NULL. The values are
    given up front, so Spark plans the pivot without a pass to find them and
    the output schema is fixed. ``measure`` must be additive, because rows
    sharing a (row, column) pair are summed.
    """
    return (
        report.groupBy(row_key)
        .pivot(column_key, list(values))
        .agg(F.sum(measure))
        .select(row_key, *[F.col(f"`{v}`").alias(v) for v in values])
        .orderBy(row_key)
    )
