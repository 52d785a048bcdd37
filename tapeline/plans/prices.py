"""Price jobs: trades against the market, evenly spaced bars, and activity over ranges of dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import activity, prices
from tapeline.plans.sql import BAR_TS, TICK_SECONDS, TICK_TIME_OK
from tapeline.session import fresh_dir
from tapeline.sources.tables import Tables

#: A week, a month and all stored trading weeks.
RANGES = (("2026-03-09", "2026-03-13"), ("2026-03-01", "2026-03-31"), ("2026-03-02", "2026-04-24"))


def trade_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trade's price is from the close of the last bar before it."""
    t = Tables(spark, data_dir)
    return prices.price_deviation(t.ticks(), t.bar_archive())


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bars of every ticker without holes."""
    return prices.even_bars(Tables(spark, data_dir).bar_archive())


def date_range_activity(spark: SparkSession, data_dir: str, ranges: tuple[tuple[str, str], ...] = RANGES) -> DataFrame:
    """Trades, tickers and trade sizes over ranges of dates, from one stored summary per trading day."""
    path = fresh_dir(spark, "daily-activity")
    activity.daily_activity(Tables(spark, data_dir).ticks()).write.parquet(path)
    asked = [tuple(map(dt.date.fromisoformat, r)) for r in ranges]
    return activity.range_activity(spark.read.parquet(path), spark.createDataFrame(asked, "from_date date, to_date date"))


# Reference SQL (DuckDB dialect) over the stored tables.
TRADE_PRICE_DEVIATION_SQL = f"""
WITH trades AS (
  SELECT DISTINCT seq, ticker, CAST(trade_date AS TIMESTAMP) + to_seconds({TICK_SECONDS}) AS traded_at, averagePrice AS price
  FROM ticks WHERE {TICK_TIME_OK}
), bars AS (
  SELECT ticker, {BAR_TS} AS bar_time, min(close) AS bar_close, {BAR_TS} + INTERVAL 1 MINUTE AS known_at
  FROM bar_archive WHERE close IS NOT NULL AND {BAR_TS} IS NOT NULL GROUP BY ALL
)
SELECT seq, t.ticker, traded_at, price, bar_time, bar_close, (price - bar_close) / nullif(bar_close, 0) * 100 AS deviation_percent
FROM trades t ASOF LEFT JOIN bars b ON t.ticker = b.ticker AND t.traded_at >= b.known_at
"""
FIVE_MINUTE_BARS_SQL = f"""
WITH timed AS (
  SELECT *, date_trunc('minute', {BAR_TS}) AS minute FROM bar_archive WHERE ticker IS NOT NULL
), each AS (
  SELECT ticker, minute, min(open) AS open, max(high) AS high, min(low) AS low, min(close) AS close, max(volume) AS volume
  FROM timed WHERE strftime(minute, '%H:%M') BETWEEN '09:15' AND '11:29' OR strftime(minute, '%H:%M') BETWEEN '13:00' AND '14:44'
  GROUP BY ALL
), made AS (
  SELECT ticker, time_bucket(INTERVAL 5 MINUTE, minute) AS time, arg_min(open, minute) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, minute) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM each GROUP BY ALL
), grid AS (
  SELECT s.ticker, d.day + to_minutes(m.start) AS time
  FROM (SELECT ticker, min(time) AS first, max(time) AS last FROM made GROUP BY ticker) s,
       (SELECT DISTINCT CAST(CAST(time AS DATE) AS TIMESTAMP) AS day FROM made) d,
       (SELECT unnest(range(555, 690, 5) || range(780, 885, 5)) AS start) m
  WHERE d.day + to_minutes(m.start) BETWEEN s.first AND s.last
), filled AS (
  SELECT ticker, time, open, high, low, volume,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY time) AS close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM grid LEFT JOIN made USING (ticker, time)
)
SELECT ticker, time, coalesce(open, before) AS open, coalesce(high, greatest(coalesce(open, before), close)) AS high,
       coalesce(low, least(coalesce(open, before), close)) AS low, close, coalesce(volume, 0) AS volume
FROM filled
"""
