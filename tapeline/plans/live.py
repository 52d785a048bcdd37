"""Streams whose results are corrected as late rows arrive, drained over the stored tables.

Each returns what readers see once the input has ended. ``max_files_per_trigger``
splits the input into several micro-batches, which changes nothing in the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tapeline.schemas import BAR, TICK
from tapeline.session import fresh_dir
from tapeline.sources.streams import file_table_stream
from tapeline.sources.tables import Tables, table_partitions, table_path
from tapeline.plans.sql import BAR_TS, TICK_SECONDS, TICK_TIME_OK
from tapeline.streaming import live
from tapeline.streaming.ingest import await_all


def live_minute_bars(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute bars built from trades while they arrive."""
    root = fresh_dir(spark, "live-bars")
    target = os.path.join(root, "bars")
    ticks = file_table_stream(spark, table_path(data_dir, "ticks"), TICK, max_files_per_trigger=max_files_per_trigger)
    companies = Tables(spark, data_dir).companies()
    await_all([live.start_trade_bars(ticks, companies, target, os.path.join(root, "checkpoint"), state_partitions=table_partitions(spark, data_dir, "ticks"))])
    return live.read_trade_bars(spark, target)


def bar_trade_reconciliation(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Minutes whose archived volume differs from what was traded, found while both stream in."""
    root = fresh_dir(spark, "reconciliation")
    target = os.path.join(root, "minutes")
    bars = file_table_stream(spark, table_path(data_dir, "bar_archive"), BAR, max_files_per_trigger=max_files_per_trigger)
    ticks = file_table_stream(spark, table_path(data_dir, "ticks"), TICK, max_files_per_trigger=max_files_per_trigger)
    await_all([live.start_reconciliation(bars, ticks, target, os.path.join(root, "checkpoint"), state_partitions=table_partitions(spark, data_dir, "bar_archive", "ticks"))])
    return live.read_disagreements(spark, target)


def trading_bursts(spark: SparkSession, data_dir: str, pause: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of trades in one ticker with no pause of over ``pause`` seconds."""
    root = fresh_dir(spark, "bursts")
    target = os.path.join(root, "bursts")
    ticks = file_table_stream(spark, table_path(data_dir, "ticks"), TICK, max_files_per_trigger=max_files_per_trigger)
    await_all([live.start_bursts(ticks, target, os.path.join(root, "checkpoint"), pause, state_partitions=table_partitions(spark, data_dir, "ticks"))])
    return live.read_bursts(spark, target, pause)


# Reference SQL (DuckDB dialect) over the stored tables.
_TRADES = f"""(
  SELECT DISTINCT seq, ticker, volume, averagePrice, CAST(trade_date AS TIMESTAMP) + to_seconds({TICK_SECONDS}) AS traded_at
  FROM ticks WHERE {TICK_TIME_OK}
)"""
LIVE_MINUTE_BARS_SQL = f"""
WITH bars AS (
  SELECT ticker, date_trunc('minute', traded_at) AS minute, arg_min(averagePrice, (traded_at, seq)) AS open, max(averagePrice) AS high,
         min(averagePrice) AS low, arg_max(averagePrice, (traded_at, seq)) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM {_TRADES} GROUP BY ALL
), types AS (
  SELECT ticker, companyType FROM companies QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY profile_id) = 1
)
SELECT strftime(minute, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, ticker, companyType
FROM bars LEFT JOIN types USING (ticker)
"""
BAR_TRADE_RECONCILIATION_SQL = f"""
WITH stated AS (
  SELECT ticker, date_trunc('minute', {BAR_TS}) AS minute, max(volume) AS bar_volume
  FROM bar_archive WHERE ticker IS NOT NULL AND {BAR_TS} IS NOT NULL GROUP BY ALL
), traded AS (
  SELECT ticker, date_trunc('minute', traded_at) AS minute, CAST(sum(volume) AS BIGINT) AS traded_volume FROM {_TRADES} GROUP BY ALL
)
SELECT ticker, minute, bar_volume, traded_volume FROM stated FULL JOIN traded USING (ticker, minute)
WHERE bar_volume IS DISTINCT FROM traded_volume
"""
TRADING_BURSTS_SQL = f"""
WITH marked AS (
  SELECT *, traded_at > lag(traded_at) OVER (PARTITION BY ticker ORDER BY traded_at, seq) + INTERVAL 10 SECOND AS apart FROM {_TRADES}
), numbered AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY ticker ORDER BY traded_at, seq) AS run FROM marked
)
SELECT ticker, min(traded_at) AS started_at, max(traded_at) AS ended_at, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume
FROM numbered GROUP BY ticker, run HAVING count(*) > 1
"""
