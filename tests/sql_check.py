"""Comparing a Spark report with its plain-SQL statement run in DuckDB."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

STORE_TABLES = (
    "website_sessions",
    "website_pageviews",
    "store_orders",
    "order_items",
    "order_item_refunds",
    "products",
    "user_segments",
)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per store table file in ``tables_dir``."""
    con = duckdb.connect()
    for name in STORE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return Decimal(repr(value))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def mismatch(df, con, sql: str) -> str | None:
    """None when the report and the SQL return the same rows and column names."""
    cols, expected = sql_rows(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {cols}"
    got = rows_of(df)
    if got == expected:
        return None
    missing = [r for r in expected if r not in got][:3]
    extra = [r for r in got if r not in expected][:3]
    return f"{len(got)} vs {len(expected)} rows; missing {missing}; unexpected {extra}"
