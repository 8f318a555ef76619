"""Spark session settings and shared working folders.

Jobs that cut lineage or keep progress (publishing, streaming, ingestion)
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage on a cluster; only a local session gets a
private temporary folder when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Streams keep their state on disk, and reserve no space ahead, which would be several MB for each of many partitions.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: What a task of a loading job takes: rows after a shuffle, and bytes of the files or small partitions that it reads.
TASK_ROWS, TASK_BYTES = 1_000_000, "16m"


def local_session(
    app_name: str = "storelens",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    time_zone: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if time_zone:
        builder = builder.config("spark.sql.session.timeZone", time_zone)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for streams with large states, which leaves the settings of ``spark`` as they are."""
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    for key, value in DISK_STATE.items():
        session.conf.set(key, value)
    return session


def loading_session(spark: SparkSession, rows: int) -> SparkSession:
    """A session with the settings of ``spark`` for a pass over ``rows`` rows, in tasks that do not grow with the table."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS))
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        session.conf.set(key, TASK_BYTES)
    return session


def run_concurrently(tasks: Sequence[Callable[[], T]], parallelism: int = 8) -> list[T]:
    """Run independent Spark actions from a few driver threads, keeping their order.

    Small reports leave most executors idle; submitting several jobs at once
    lets the scheduler fill the cluster. Each task is one action.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda task: task(), tasks))


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    return value or None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a fresh temporary folder, registered as its checkpoint
    folder; any other master must name a shared folder, so this raises.
    """
    sc = spark.sparkContext
    base = _configured_checkpoint_dir(spark) or sc.getCheckpointDir()
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage; "
                "cluster jobs keep progress and cut lineage there."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base
