"""Session helpers: a configured local session and the shared work folder.

Jobs that write intermediate output (stream checkpoints, archives, topic and
index stand-ins) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor. Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(app_name: str = "tapeline", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session sized for ``cores`` threads, with AQE and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder as its
    checkpoint folder and keeps it. A cluster session without it is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "")):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tapeline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root (created by whoever writes first)."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def default_parallelism(spark: SparkSession) -> int:
    """The session's default task parallelism (its cores), or its shuffle partitions."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Rows that one task of a large job holds, about.
TASK_ROWS = 1_000_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` rows, so that a task's memory doesn't grow with the table; at least one per core."""
    return max(default_parallelism(spark), -(-rows // TASK_ROWS))


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use ``values`` as session settings inside the block, then restore the session's own."""
    old = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions inside the block, then restore the session's value."""
    return session_settings(spark, {} if n is None else {"spark.sql.shuffle.partitions": str(n)})


#: State that lives on the executors' disks and takes a fixed share of their memory, and input in pieces that a task can sort.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None) -> Iterator[None]:
    """Settings for a stream that is started inside the block; other work in the session keeps its own.

    A stateful stream fixes its number of state partitions and its kind of state
    store when it first starts (both are then kept in the checkpoint).
    """
    with session_settings(spark, STREAM_SETTINGS), shuffle_partitions(spark, state_partitions):
        yield
