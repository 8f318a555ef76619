"""Text builders for the plain-SQL statements of the reports.

Each report ships with an independent SQL statement of what it computes,
written as the literal join-then-aggregate form over the raw tables, in the
DuckDB dialect. Tests run those statements in DuckDB and compare them with
the Spark reports. DuckDB divides decimals as doubles, so rounded ratios are
computed here in 128-bit integer arithmetic instead.
"""

from __future__ import annotations


def exact_ratio(numerator: str, denominator: str, scale: int) -> str:
    """SQL for ``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both operands must be integers or decimals with at most two places. They
    are scaled to whole hundredths, divided as integers with the half added
    before flooring, and the sign restored; NULL when the divisor is 0 or NULL.
    """
    n = f"CAST(CAST(({numerator}) AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    d = f"CAST(CAST(({denominator}) AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {10 ** scale} + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) "
        f"* {step} AS DECIMAL(38,{scale})) END)"
    )


def percent_text(numerator: str, denominator: str) -> str:
    """SQL for ``100 * numerator / denominator`` to two places followed by ``%``."""
    return f"(CAST({exact_ratio(f'100 * ({numerator})', denominator, 2)} AS VARCHAR) || '%')"
