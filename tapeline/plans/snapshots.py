"""Incremental metrics: merge a new batch of bars into a stored metrics snapshot.

The snapshot stores the mergeable metric state (sums, extremes, first and
last times and the open keys), so an update reads only the new bars and the
snapshot, never the old bars. Each update writes a new snapshot and returns its
path; the one before stays as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import metrics as M
from tapeline.sinks.index import write_snapshot


def bar_state(bars: DataFrame) -> DataFrame:
    """Metric state of raw bars (non-null ticker and company type only)."""
    return M.metric_state(M.with_bar_time(M.non_null_keys(bars)))


def read_snapshot_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """A stored state as metric rows."""
    return M.finish_state(spark.read.parquet(snapshot))


def upsert_bars(spark: SparkSession, snapshot: str, new_bars: DataFrame, target: str) -> str:
    """Merge ``new_bars`` into ``snapshot``, keyed by (ticker, company type); returns the new snapshot's path.

    Groups only in the new batch are inserted, groups in both are updated,
    the rest carry over unchanged. The new snapshot is written under ``target``.
    """
    return write_snapshot(M.merge_states(spark.read.parquet(snapshot).unionByName(bar_state(new_bars))), target)
