"""Loading the store's tables into one typed bundle.

Reports are pure functions of a :class:`StoreTables` bundle. The bundle can be
filled from Parquet files in a folder (one ``<table>.parquet`` per table), from
catalog tables in a database, or from any DataFrames a caller already has.
Loading is lazy: nothing is read until a report runs an action, and Catalyst
prunes every scan down to the columns a report touches.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.schemas import TABLES


@dataclass(frozen=True)
class StoreTables:
    """The seven store tables, each conformed to its declared schema."""

    website_sessions: DataFrame
    website_pageviews: DataFrame
    store_orders: DataFrame
    order_items: DataFrame
    order_item_refunds: DataFrame
    products: DataFrame
    user_segments: DataFrame

    def replace(self, **tables: DataFrame) -> "StoreTables":
        """A copy with some tables swapped, for example cleaned ones."""
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update({name: conform(name, df) for name, df in tables.items()})
        return StoreTables(**current)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select the declared columns of table ``name`` and cast them to their types.

    Extra input columns are ignored, so extracts may carry more than the
    reports read.
    """
    schema = TABLES[name][1]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from ``path/<stem>.<fmt>`` with its declared schema."""
    stem, schema, _ = TABLES[name]
    return spark.read.format(fmt).schema(schema).load(f"{path.rstrip('/')}/{stem}.{fmt}")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> StoreTables:
    """Bundle the seven tables stored as files under ``path``."""
    return StoreTables(**{name: read_table(spark, path, name, fmt) for name in TABLES})


def load_catalog_tables(spark: SparkSession, database: str) -> StoreTables:
    """Bundle the seven tables registered in a catalog database."""
    return StoreTables(
        **{name: conform(name, spark.table(f"{database}.{TABLES[name][0]}")) for name in TABLES}
    )
