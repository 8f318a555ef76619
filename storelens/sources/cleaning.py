"""Cleaning raw extracts into curated tables.

A cleaned row has every text column trimmed of surrounding spaces, with empty
text and the literal text ``NULL`` turned into SQL NULL; case is kept. A row
whose key (first column) or time is NULL is bad and goes to a quarantine
table; exact copies among good rows are dropped. Nothing else is corrected:
orphans, case variants and odd flags stay for the reports to see.

Writes go through Spark's file commit protocol with ``overwrite``, so a job
that fails half-way leaves nothing a rerun does not replace.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import loading_session, run_concurrently
from storelens.sources.schemas import TABLES
from storelens.sources.tables import read_table


def clean_text(c: Column) -> Column:
    """Trim spaces; empty text and the text ``NULL`` become NULL."""
    trimmed = F.trim(c)
    return F.when((trimmed == "") | (trimmed == "NULL"), F.lit(None).cast("string")).otherwise(trimmed)


def cleaned_columns(name: str, df: DataFrame) -> DataFrame:
    """Table ``name`` with its declared columns, types and cleaned text."""
    schema = TABLES[name][1]
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = clean_text(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def bad_row(name: str) -> Column:
    """A row is bad when its key (first column) or its time column is NULL."""
    stem, schema, time_column = TABLES[name]
    return F.col(schema.fields[0].name).isNull() | F.col(time_column).isNull()


def distinct_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` without exact copies.

    Rows are dealt out before copies are dropped. A task that reads a file has
    to take a whole row group, however large, and would keep its rows in memory.
    """
    return df.repartition(*df.columns).distinct()


@dataclass(frozen=True)
class CleanResult:
    good: DataFrame
    quarantined: DataFrame


def clean_table(name: str, df: DataFrame) -> CleanResult:
    """Split a cleaned table into distinct good rows and bad rows."""
    cleaned = cleaned_columns(name, df)
    is_bad = bad_row(name)
    return CleanResult(good=distinct_rows(cleaned.where(~is_bad)), quarantined=cleaned.where(is_bad))


def write_clean_table(
    spark: SparkSession, source_path: str, target_path: str, name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Clean one table from ``source_path`` into ``target_path/<name>``.

    Bad rows go to ``target_path/_quarantine/<name>``. Returns the curated
    table read back from storage and the load counts.
    """
    schema = TABLES[name][1]
    raw = read_table(spark, source_path, name)
    # Row counts of Parquet files come from their footers, not from a scan.
    rows_read = raw.count()
    # Dropping copies keeps a task's distinct rows in memory, so large tables get more tasks, not larger ones.
    cleaned = cleaned_columns(name, read_table(loading_session(spark, rows_read), source_path, name))
    is_bad = bad_row(name)
    curated_path = f"{target_path.rstrip('/')}/{name}"
    quarantine_path = f"{target_path.rstrip('/')}/_quarantine/{name}"
    cleaned.where(is_bad).write.mode("overwrite").parquet(quarantine_path)
    distinct_rows(cleaned.where(~is_bad)).write.mode("overwrite").parquet(curated_path)
    quarantined = spark.read.schema(schema).parquet(quarantine_path).count()
    curated = spark.read.schema(schema).parquet(curated_path)
    written = curated.count()
    return curated, {
        "rows_read": rows_read,
        "rows_quarantined": quarantined,
        "duplicates_dropped": rows_read - quarantined - written,
        "rows_written": written,
    }


def ingest_store_tables(
    spark: SparkSession, source_path: str, target_path: str, parallelism: int = 4
) -> DataFrame:
    """Clean all seven extracts into curated tables; one count row per table.

    The tables are independent, so their loads are submitted concurrently.
    """
    names = list(TABLES)
    results = run_concurrently(
        [partial(write_clean_table, spark, source_path, target_path, n) for n in names], parallelism
    )
    rows = [
        (name, c["rows_read"], c["rows_quarantined"], c["duplicates_dropped"], c["rows_written"])
        for name, (_, c) in zip(names, results)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, rows_read bigint, rows_quarantined bigint, "
        "duplicates_dropped bigint, rows_written bigint",
    )
