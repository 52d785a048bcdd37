"""Trade jobs: scans, thinning, latest pages, flows, sizes, delays and calendars."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import ticks as K
from tapeline.operators.bars import index_members
from tapeline.session import fresh_dir
from tapeline.sinks.topic import publish, read_published
from tapeline.plans.sql import (
    TICK_MESSAGE_ELEMENT,
    TICK_MINUTE,
    TICK_SECONDS,
    TICK_TIME_NORMALISED,
    TICK_TIME_OK,
)
from tapeline.sources.tables import Tables


def tick_scan(spark: SparkSession, data_dir: str, ticker: str = "KVX") -> DataFrame:
    """All trades of one ticker, every column as stored (exact ticker match)."""
    return Tables(spark, data_dir).ticks().where(F.col("ticker") == F.lit(ticker))


def tick_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades thinned to the latest one per ticker, day and session minute."""
    return K.tick_per_minute(Tables(spark, data_dir).ticks())


def latest_ticks(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """One page of each ticker's most recent trades, newest first."""
    return K.latest_ticks(Tables(spark, data_dir).ticks(), n)


def investor_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trades and volume per ticker, investor segment and order side."""
    return K.investor_flow_daily(Tables(spark, data_dir).ticks())


def tick_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per ticker."""
    return K.volume_quantiles(Tables(spark, data_dir).ticks())


def approx_distinct_tickers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of tickers that traded each day, with the day's trade rows."""
    return K.distinct_tickers_daily(Tables(spark, data_dir).ticks())


def late_tick_report(spark: SparkSession, data_dir: str, allowed_delay_seconds: int = 600) -> DataFrame:
    """Trades stored more than the allowed delay after they happened."""
    return K.late_trades(Tables(spark, data_dir).ticks(), allowed_delay_seconds)


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing price, change, volume, traded value and average price per ticker and day."""
    return K.daily_summary(Tables(spark, data_dir).ticks())


def universe_return_correlation(
    spark: SparkSession, data_dir: str, index_code: str = "LEAD", on_date: str = "2026-04-24"
) -> DataFrame:
    """How closely the daily returns of each two members of an index move together."""
    t = Tables(spark, data_dir)
    return K.return_correlation(t.ticks(), index_members(t.index_members(), index_code, on_date))


def index_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily level of each index universe, following its members as they join and leave."""
    t = Tables(spark, data_dir)
    return K.index_levels(t.ticks(), t.index_members())


def tick_time_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trade time text with its ``HH:mm:ss`` form (null when invalid)."""
    return K.time_text_report(Tables(spark, data_dir).ticks()).select("raw", "normalised")


def session_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trade time text with its minute of the session (null when invalid)."""
    return K.time_text_report(Tables(spark, data_dir).ticks()).select("raw", "total_minutes")


def previous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trading date as an as-of date: the Monday-to-Sunday week before."""
    return K.previous_week_table(K.as_of_weeks(Tables(spark, data_dir).ticks()))


def current_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every trading date as an as-of date: its own week's Monday as a one-day range."""
    return K.current_monday_table(K.as_of_weeks(Tables(spark, data_dir).ticks()))


def encode_tick_messages(spark: SparkSession, data_dir: str, topic: str = "ticks_live") -> DataFrame:
    """Thinned trades encoded as one keyed JSON message per ticker and day, published to the topic.

    Key and value go out as UTF-8 bytes (here to a folder standing in for the
    topic); the result is what the topic holds, with each message's trading
    day read from its payload.
    """
    messages = K.encode_tick_messages(K.tick_per_minute(Tables(spark, data_dir).ticks()))
    topic_dir = os.path.join(fresh_dir(spark, "tick-messages"), "topic")
    publish(messages.select("key", "value"), topic, target=topic_dir, fmt="parquet")
    published = read_published(spark, topic_dir)
    day = F.get_json_object("value", "$[0].trade_date").cast("date")
    return published.select("key", day.alias("trade_date"), "value")


# Reference SQL (DuckDB dialect) for the jobs above, over the stored tables.
_DISTINCT_VALID = f"(SELECT DISTINCT * FROM ticks WHERE {TICK_TIME_OK})"
TICK_SCAN_SQL = "SELECT * FROM ticks WHERE ticker = 'KVX'"
TICK_PER_MINUTE_SQL = f"""
SELECT ticker, trade_date, total_minutes, seq, time, orderType, investorType, volume, averagePrice,
       orderCount, prevPriceChange
FROM (SELECT ticker, trade_date, CAST({TICK_MINUTE} AS INTEGER) AS total_minutes, seq,
             {TICK_TIME_NORMALISED} AS time, orderType, investorType, volume, averagePrice, orderCount,
             prevPriceChange,
             row_number() OVER (PARTITION BY ticker, trade_date, {TICK_MINUTE}
                                ORDER BY {TICK_SECONDS} DESC, seq DESC) AS rn
      FROM {_DISTINCT_VALID})
WHERE rn = 1
"""
LATEST_TICKS_SQL = f"""
SELECT ticker, CAST(rn AS INTEGER) AS rank, seq, trade_date, time, orderType, investorType, volume,
       averagePrice, orderCount, prevPriceChange
FROM (SELECT ticker, seq, trade_date, {TICK_TIME_NORMALISED} AS time, orderType, investorType, volume,
             averagePrice, orderCount, prevPriceChange,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, {TICK_SECONDS} DESC, seq DESC) AS rn
      FROM {_DISTINCT_VALID})
WHERE rn <= 1
"""
INVESTOR_FLOW_DAILY_SQL = """
SELECT ticker, trade_date, investorType, orderType, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume
FROM (SELECT DISTINCT * FROM ticks)
GROUP BY ticker, trade_date, investorType, orderType
"""
LATE_TICK_REPORT_SQL = f"""
SELECT seq, ticker, event_time, received_at, delay_seconds
FROM (SELECT seq, ticker, CAST(trade_date AS TIMESTAMP) + to_seconds({TICK_SECONDS}) AS event_time, received_at,
             CAST(floor((epoch_us(received_at)
                         - epoch_us(CAST(trade_date AS TIMESTAMP) + to_seconds({TICK_SECONDS}) - INTERVAL 7 HOUR))
                        / 1000000) AS BIGINT) AS delay_seconds
      FROM {_DISTINCT_VALID})
WHERE delay_seconds > 600
"""
TICK_TIME_NORMALISE_SQL = (
    f"SELECT DISTINCT time AS raw, {TICK_TIME_NORMALISED} AS normalised FROM ticks WHERE time IS NOT NULL"
)
SESSION_MINUTE_SQL = (
    f"SELECT DISTINCT time AS raw, CAST({TICK_MINUTE} AS INTEGER) AS total_minutes FROM ticks WHERE time IS NOT NULL"
)
PREVIOUS_WEEK_SQL = """
SELECT as_of, CAST(date_trunc('week', as_of) AS DATE) - 7 AS week_start,
       CAST(date_trunc('week', as_of) AS DATE) - 1 AS week_end
FROM (SELECT DISTINCT trade_date AS as_of FROM ticks WHERE trade_date IS NOT NULL)
"""
CURRENT_MONDAY_SQL = """
SELECT as_of, CAST(date_trunc('week', as_of) AS DATE) AS week_start, CAST(date_trunc('week', as_of) AS DATE) AS week_end
FROM (SELECT DISTINCT trade_date AS as_of FROM ticks WHERE trade_date IS NOT NULL)
"""
ENCODE_TICK_MESSAGES_SQL = f"""
SELECT ticker AS key, trade_date,
       CAST(to_json(list({TICK_MESSAGE_ELEMENT} ORDER BY total_minutes DESC)) AS VARCHAR) AS value
FROM ({TICK_PER_MINUTE_SQL}) GROUP BY ticker, trade_date
"""
DAILY_MARKET_SUMMARY_SQL = f"""
WITH trades AS (SELECT DISTINCT * FROM ticks), days AS (
  SELECT ticker, trade_date, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
         sum(averagePrice * volume) AS traded_value,
         sum(volume) FILTER (averagePrice IS NOT NULL) AS valued
  FROM trades GROUP BY ticker, trade_date
), closes AS (
  SELECT ticker, trade_date, averagePrice AS last_price FROM trades WHERE {TICK_TIME_OK} AND averagePrice IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {TICK_SECONDS} DESC, seq DESC) = 1
), priced AS (
  SELECT *, last_value(last_price IGNORE NULLS) OVER (
    PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price
  FROM days LEFT JOIN closes USING (ticker, trade_date)
)
SELECT ticker, trade_date, last_price, previous_price,
       (last_price - previous_price) / nullif(previous_price, 0) * 100 AS change_percent,
       trades, volume, traded_value, traded_value / nullif(valued, 0) AS average_price
FROM priced
"""
UNIVERSE_RETURN_CORRELATION_SQL = f"""
WITH prices AS (
  SELECT ticker, trade_date, averagePrice AS price FROM ticks
  WHERE {TICK_TIME_OK} AND averagePrice > 0 AND ticker IN (
    SELECT ticker FROM index_members WHERE index_code = 'LEAD' AND added_on <= DATE '2026-04-24'
    AND (removed_on IS NULL OR removed_on > DATE '2026-04-24'))
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {TICK_SECONDS} DESC, seq DESC) = 1
), returns AS (
  SELECT ticker, trade_date, price / lag(price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM prices
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
WHERE a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY a.ticker, b.ticker HAVING count(*) >= 2
"""
INDEX_LEVEL_DAILY_SQL = f"""
WITH prices AS (
  SELECT ticker, trade_date, averagePrice AS price FROM ticks WHERE {TICK_TIME_OK} AND averagePrice > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {TICK_SECONDS} DESC, seq DESC) = 1
), returns AS (
  SELECT ticker, trade_date, price / lag(price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM prices
), days AS (
  SELECT index_code, trade_date, count(*) AS members, avg(r) AS r FROM (
    SELECT DISTINCT index_code, r.ticker, trade_date, r FROM returns r JOIN index_members m
      ON r.ticker = m.ticker AND added_on <= trade_date AND (removed_on IS NULL OR removed_on > trade_date)
    WHERE r IS NOT NULL)
  GROUP BY index_code, trade_date
)
SELECT index_code, trade_date, members, 100 * product(1 + r) OVER (PARTITION BY index_code ORDER BY trade_date) AS level FROM days
"""
