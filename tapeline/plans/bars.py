"""Bar archive jobs: scans, selections, enrichment, exports and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.operators import bars as B
from tapeline.plans.sql import BAR_TS
from tapeline.schemas import BAR, BAR_FIELDS
from tapeline.session import fresh_dir
from tapeline.sinks.files import export_archive, write_by_trade_date
from tapeline.sources.tables import Tables, read_bar_archive


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole archive with the declared bar schema: no inference pass, values as stored."""
    return Tables(spark, data_dir).bar_archive().select(*BAR_FIELDS)


def ticker_filter(spark: SparkSession, data_dir: str, ticker: str = "KVX") -> DataFrame:
    """All archived bars of one ticker (exact match)."""
    return B.ticker_filter(Tables(spark, data_dir).bar_archive(), ticker).select(*BAR_FIELDS)


def universe_filter(
    spark: SparkSession, data_dir: str, index_code: str = "LEAD", on_date: str = "2026-04-24"
) -> DataFrame:
    """Bars of the tickers that belong to an index on a date."""
    t = Tables(spark, data_dir)
    members = B.index_members(t.index_members(), index_code, on_date)
    return B.universe_filter(t.bar_archive(), members).select(*BAR_FIELDS)


def date_range_filter(
    spark: SparkSession, data_dir: str, start: str = "2026-03-09", end: str = "2026-03-15"
) -> DataFrame:
    """Bars of whole days from ``start`` to ``end``, both inclusive, as stored."""
    return B.date_range(Tables(spark, data_dir).bar_archive(), start, end).select(*BAR_FIELDS)


def bar_history(
    spark: SparkSession, data_dir: str, ticker: str = "KVX", start: str = "2026-03-09", end: str = "2026-03-13"
) -> DataFrame:
    """One ticker's minute bars for a date range, times normalised, as the weekly feed fetches them."""
    return B.bar_history(Tables(spark, data_dir).bar_archive(), ticker, start, end)


def company_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One company type per ticker, from its first profile row."""
    return B.company_types(Tables(spark, data_dir).companies())


def company_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar tagged with its ticker's first-profile company type."""
    t = Tables(spark, data_dir)
    return B.company_enrich(t.bar_archive(), B.company_types(t.companies()))


def bar_preview(spark: SparkSession, data_dir: str, ticker: str = "KVX", n: int = 20) -> DataFrame:
    """The first ``n`` bars of a ticker in time order, numbered."""
    return B.bar_preview(Tables(spark, data_dir).bar_archive(), ticker, n)


def bar_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: rows, distinct rows and repeated rows of the archive."""
    return B.replay_report(Tables(spark, data_dir).bar_archive())


def bar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker minutes archived with disagreeing values."""
    return B.bar_conflicts(Tables(spark, data_dir).bar_archive())


def ticker_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers archived under more than one company type."""
    return B.type_changes(Tables(spark, data_dir).bar_archive())


def bar_archive_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into a clean table and a quarantine with reasons; return the quarantine.

    Both tables are written to new folders under the work folder. Each write
    scans the archive once; at archive scale two scans are cheaper than
    caching the whole archive between them.
    """
    classified = B.classify_bars(Tables(spark, data_dir).bar_archive())
    clean_dir = fresh_dir(spark, "bars-clean")
    quarantine_dir = fresh_dir(spark, "bars-quarantine")
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_dir)
    classified.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def archive_export(spark: SparkSession, data_dir: str, n_files: int = 1) -> DataFrame:
    """Compact the archive into ``n_files`` JSON files in a new folder and read it back."""
    target = fresh_dir(spark, "archive-export")
    export_archive(Tables(spark, data_dir).bar_archive(), target, n_files)
    return read_bar_archive(spark, target, fmt="json")


def archive_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive partitioned by trading date into a new folder and read it back."""
    target = fresh_dir(spark, "archive-by-date")
    write_by_trade_date(Tables(spark, data_dir).bar_archive(), target)
    schema = T.StructType(BAR.fields + [T.StructField("trade_date", T.DateType())])
    return spark.read.schema(schema).parquet(target).select(*BAR_FIELDS, "trade_date")


def bar_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and day: how much of the trading sessions the archive covers."""
    return B.session_coverage(Tables(spark, data_dir).bar_archive())


# Reference SQL (DuckDB dialect) for the jobs above, over the stored tables.
_TIMED = f"(SELECT *, {BAR_TS} AS ts FROM bar_archive)"
_MEMBERS_LEAD = (
    "SELECT ticker FROM index_members WHERE index_code = 'LEAD' AND added_on <= DATE '2026-04-24' "
    "AND (removed_on IS NULL OR removed_on > DATE '2026-04-24')"
)
_FIRST_TYPES = (
    "SELECT ticker, companyType FROM (SELECT ticker, companyType, "
    "row_number() OVER (PARTITION BY ticker ORDER BY profile_id) AS rn FROM companies WHERE ticker IS NOT NULL) "
    "WHERE rn = 1"
)
ARCHIVE_SCAN_SQL = "SELECT time, open, high, low, close, volume, ticker, companyType FROM bar_archive"
TICKER_FILTER_SQL = ARCHIVE_SCAN_SQL + " WHERE ticker = 'KVX'"
UNIVERSE_FILTER_SQL = ARCHIVE_SCAN_SQL + f" WHERE ticker IN ({_MEMBERS_LEAD})"
DATE_RANGE_FILTER_SQL = (
    "SELECT time, open, high, low, close, volume, ticker, companyType FROM "
    f"{_TIMED} WHERE ts >= DATE '2026-03-09' AND ts < DATE '2026-03-16'"
)
BAR_HISTORY_SQL = (
    "SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, ticker, companyType FROM "
    f"{_TIMED} WHERE ticker = 'KVX' AND ts >= DATE '2026-03-09' AND ts < DATE '2026-03-14'"
)
COMPANY_TYPES_SQL = _FIRST_TYPES
COMPANY_ENRICH_SQL = (
    "SELECT b.time, b.open, b.high, b.low, b.close, b.volume, b.ticker, t.companyType "
    f"FROM bar_archive b LEFT JOIN ({_FIRST_TYPES}) t ON b.ticker = t.ticker"
)
BAR_PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ts, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, "
    "close NULLS FIRST, volume NULLS FIRST, companyType NULLS FIRST) AS INTEGER) AS position, "
    "time, open, high, low, close, volume, ticker, companyType "
    f"FROM {_TIMED} WHERE ticker = 'KVX' AND ts IS NOT NULL "
    "ORDER BY position LIMIT 20"
)
BAR_REPLAY_REPORT_SQL = """
SELECT ticker, CAST(sum(n) AS BIGINT) AS bar_rows, count(*) AS distinct_bars,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT time, open, high, low, close, volume, ticker, companyType, count(*) AS n
      FROM bar_archive WHERE ticker IS NOT NULL
      GROUP BY time, open, high, low, close, volume, ticker, companyType)
GROUP BY ticker
"""
BAR_CONFLICTS_SQL = f"""
SELECT ticker, ts AS time, count(*) AS versions
FROM (SELECT DISTINCT time, open, high, low, close, volume, ticker, companyType, ts FROM {_TIMED}
      WHERE ticker IS NOT NULL AND ts IS NOT NULL)
GROUP BY ticker, ts HAVING count(*) >= 2
"""
TICKER_TYPE_CHANGES_SQL = """
SELECT ticker, list_sort(list(DISTINCT companyType)) AS company_types
FROM bar_archive WHERE ticker IS NOT NULL AND companyType IS NOT NULL
GROUP BY ticker HAVING count(DISTINCT companyType) >= 2
"""
BAR_ARCHIVE_VALIDATE_SQL = f"""
SELECT time, open, high, low, close, volume, ticker, companyType,
       CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN ts IS NULL THEN 'bad_time'
            WHEN companyType IS NULL THEN 'no_company_type' END AS reason
FROM {_TIMED}
WHERE ticker IS NULL OR ts IS NULL OR companyType IS NULL
"""
ARCHIVE_EXPORT_SQL = ARCHIVE_SCAN_SQL
ARCHIVE_BY_DATE_SQL = (
    "SELECT time, open, high, low, close, volume, ticker, companyType, CAST(ts AS DATE) AS trade_date "
    f"FROM {_TIMED}"
)
BAR_SESSION_COVERAGE_SQL = f"""
WITH m AS (
  SELECT ticker, CAST(ts AS DATE) AS trade_date, date_trunc('minute', ts) AS minute_ts,
         (hour(ts) * 60 + minute(ts) BETWEEN 555 AND 689)
           OR (hour(ts) * 60 + minute(ts) BETWEEN 780 AND 884) AS in_session
  FROM {_TIMED} WHERE ticker IS NOT NULL AND ts IS NOT NULL
)
SELECT ticker, trade_date, count(*) AS bars,
       count(DISTINCT CASE WHEN in_session THEN minute_ts END) AS session_minutes,
       count(DISTINCT CASE WHEN NOT in_session THEN minute_ts END) AS outside_minutes,
       CAST(240 AS BIGINT) AS expected_minutes,
       round(count(DISTINCT CASE WHEN in_session THEN minute_ts END) / 240.0, 4) AS coverage
FROM m GROUP BY ticker, trade_date
"""
