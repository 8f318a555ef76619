"""Intermediate tables and binary files in the cluster's shared working folder."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from storelens.session import work_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A path below the shared working folder that no other run uses."""
    return f"{work_dir(spark, 'llm').rstrip('/')}/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that later failures never recompute it."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` (a URI or a plain local path) and the path within it."""
    if urlsplit(path).scheme:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
