"""Metric jobs over the bar archive: the whole archive, a week, a day, a universe.

Each job reads the archive with its declared schema and computes the metrics
in one hash aggregation (see ``tapeline.operators.metrics``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import bar_time, week_monday
from tapeline.operators import bars as B
from tapeline.operators import metrics as M
from tapeline.plans.sql import BAR_TS, metrics_sql
from tapeline.schemas import BAR_FIELDS
from tapeline.session import fresh_dir
from tapeline.sinks.index import write_snapshot
from tapeline.sources.tables import Tables


def _week_before(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    monday = d - dt.timedelta(days=d.weekday())
    start = monday - dt.timedelta(days=7)
    return start, start + dt.timedelta(days=6)


def ticker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (ticker, company type) over the whole archive, every bar counted."""
    return M.ticker_metrics(Tables(spark, data_dir).bar_archive())


def metrics_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics as index documents: fixed field names and types, times as text."""
    return M.metrics_documents(ticker_metrics(spark, data_dir))


def first_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest bar time and the open there, per (ticker, company type), null groups included."""
    return M.first_open(Tables(spark, data_dir).bar_archive())


def last_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar time and the open there, per (ticker, company type), null groups included."""
    return M.last_open(Tables(spark, data_dir).bar_archive())


def ticker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total volume, highest high, lowest low per (ticker, company type), null groups included."""
    return M.ticker_totals(Tables(spark, data_dir).bar_archive())


def growth_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-open growth per (ticker, company type)."""
    return M.growth_percent(Tables(spark, data_dir).bar_archive())


def price_range_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-low range as a percentage of the first open per (ticker, company type)."""
    return M.price_range_percent(Tables(spark, data_dir).bar_archive())


def metrics_preview(spark: SparkSession, data_dir: str, n: int = 35) -> DataFrame:
    """The first ``n`` metric rows in ticker order."""
    return M.metrics_preview(ticker_metrics(spark, data_dir), n)


def top_growth_tickers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (ticker, company type) pairs with the highest growth."""
    return M.top_growth(ticker_metrics(spark, data_dir), k)


def weekly_metrics(spark: SparkSession, data_dir: str, as_of: str = "2026-03-18") -> DataFrame:
    """Metrics over the bars of the Monday-to-Sunday week before ``as_of``."""
    start, end = _week_before(as_of)
    return M.ticker_metrics(B.date_range(Tables(spark, data_dir).bar_archive(), start, end))


def daily_ticker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (ticker, company type, trading day)."""
    bars = Tables(spark, data_dir).bar_archive().withColumn("trade_date", F.to_date(bar_time("time")))
    return M.ticker_metrics(bars.where(F.col("trade_date").isNotNull()), extra_keys=["trade_date"])


def metrics_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (ticker, company type, Monday-to-Sunday week)."""
    bars = Tables(spark, data_dir).bar_archive().withColumn("week_start", week_monday(F.to_date(bar_time("time"))))
    return M.ticker_metrics(bars.where(F.col("week_start").isNotNull()), extra_keys=["week_start"])


def deduplicated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics after dropping bars that repeat another row exactly (republished weeks)."""
    bars = Tables(spark, data_dir).bar_archive().select(*BAR_FIELDS).distinct()
    return M.ticker_metrics(bars)


def universe_metrics(
    spark: SparkSession, data_dir: str, index_code: str = "LEAD", on_date: str = "2026-04-24"
) -> DataFrame:
    """Metrics over the bars of one index universe's members on a date."""
    t = Tables(spark, data_dir)
    members = B.index_members(t.index_members(), index_code, on_date)
    return M.ticker_metrics(B.universe_filter(t.bar_archive(), members))


def metrics_index_snapshot(bars: DataFrame, index_target: str, fmt: str = "parquet", **options) -> str:
    """Compute metric documents over ``bars``, replace the index contents with them and return where they are."""
    return write_snapshot(M.metrics_documents(M.ticker_metrics(bars)), index_target, fmt=fmt, **options)


def ticker_metrics_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the metrics index with the metrics over the whole archive, and return what it then holds."""
    return spark.read.parquet(write_snapshot(ticker_metrics(spark, data_dir), fresh_dir(spark, "ticker-metrics")))


# Reference SQL (DuckDB dialect) for the jobs above, over the stored tables.
TICKER_METRICS_SQL = metrics_sql()
METRICS_DOCUMENTS_SQL = metrics_sql(documents=True)
WEEKLY_METRICS_SQL = metrics_sql(where="ts >= DATE '2026-03-09' AND ts < DATE '2026-03-16'")
DAILY_TICKER_METRICS_SQL = metrics_sql(extra_key="CAST(ts AS DATE)", extra_name="trade_date")
METRICS_BY_WEEK_SQL = metrics_sql(extra_key="CAST(date_trunc('week', ts) AS DATE)", extra_name="week_start")
DEDUPLICATED_METRICS_SQL = metrics_sql(distinct=True)
UNIVERSE_METRICS_SQL = metrics_sql(
    where=(
        "ticker IN (SELECT ticker FROM index_members WHERE index_code = 'LEAD' "
        "AND added_on <= DATE '2026-04-24' AND (removed_on IS NULL OR removed_on > DATE '2026-04-24'))"
    )
)
_TIMED = f"(SELECT *, {BAR_TS} AS ts FROM bar_archive)"
FIRST_OPEN_SQL = f"""
WITH t AS {_TIMED},
g AS (SELECT ticker, companyType, min(ts) AS first_time FROM t GROUP BY ticker, companyType)
SELECT g.ticker, g.companyType, g.first_time,
       (SELECT min(t.open) FROM t WHERE t.ticker IS NOT DISTINCT FROM g.ticker
          AND t.companyType IS NOT DISTINCT FROM g.companyType AND t.ts = g.first_time) AS first_open_value
FROM g
"""
LAST_OPEN_SQL = f"""
WITH t AS {_TIMED},
g AS (SELECT ticker, companyType, max(ts) AS end_time FROM t GROUP BY ticker, companyType)
SELECT g.ticker, g.companyType, g.end_time,
       (SELECT min(t.open) FROM t WHERE t.ticker IS NOT DISTINCT FROM g.ticker
          AND t.companyType IS NOT DISTINCT FROM g.companyType AND t.ts = g.end_time) AS end_open_value
FROM g
"""
TICKER_TOTALS_SQL = """
SELECT ticker, companyType, CAST(sum(volume) AS BIGINT) AS total_volume, max(high) AS max_high, min(low) AS min_low
FROM bar_archive GROUP BY ticker, companyType
"""
GROWTH_PERCENT_SQL = f"SELECT ticker, companyType, first_open_value, end_open_value, growth FROM ({TICKER_METRICS_SQL})"
PRICE_RANGE_PERCENT_SQL = (
    f"SELECT ticker, companyType, max_high, min_low, first_open_value, price_range_percent FROM ({TICKER_METRICS_SQL})"
)
METRICS_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ticker, companyType) AS INTEGER) AS position, * FROM ({TICKER_METRICS_SQL})
) WHERE position <= 35
"""
TOP_GROWTH_TICKERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY growth DESC, ticker, companyType) AS INTEGER) AS rank,
         ticker, companyType, growth
  FROM ({TICKER_METRICS_SQL}) WHERE growth IS NOT NULL
) WHERE rank <= 10
"""
