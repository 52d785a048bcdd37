"""Bar selection, enrichment and archive-quality reports.

All operators take and return DataFrames with the archive's columns (``time``
text, prices and volume as ``bigint``, ``ticker``, ``companyType``), so they
compose with ``df.transform`` and work on batch and streaming input alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.payloads import encode_records
from tapeline.functions.times import bar_time, day_range_predicate, format_bar_time
from tapeline.operators.joins import join_dimension
from tapeline.schemas import BAR_FIELDS

DateLike = str | dt.date


def ticker_filter(bars: DataFrame, ticker: str) -> DataFrame:
    """Bars of one ticker; exact, case-sensitive match (a null ticker never matches)."""
    return bars.where(F.col("ticker") == F.lit(ticker))


def index_members(members: DataFrame, index_code: str, on_date: DateLike) -> DataFrame:
    """Distinct tickers that belong to ``index_code`` on ``on_date``.

    A membership row counts when ``added_on <= on_date`` and ``removed_on`` is
    null or after it; a ticker that left and came back is a member once.
    """
    d = F.lit(on_date).cast("date")
    return (
        members.where(
            (F.col("index_code") == F.lit(index_code))
            & F.col("ticker").isNotNull()
            & (F.col("added_on") <= d)
            & (F.col("removed_on").isNull() | (F.col("removed_on") > d))
        )
        .select("ticker")
        .distinct()
    )


def universe_filter(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Bars of member tickers, each bar once however many membership rows match."""
    return join_dimension(bars, members.select("ticker").distinct(), on="ticker", how="left_semi")


def date_range(bars: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Bars whose parsed time falls on a day from ``start`` to ``end`` (inclusive), as stored.

    On an archive partitioned by ``trade_date`` the same range is also stated
    on the partition column, so the scan lists and reads only those days.
    """
    picked = bars.where(day_range_predicate(bar_time("time"), start, end))
    # Time text begins with the day, so the same range on the text reaches the scan and skips row groups.
    first, after = F.lit(start).cast("date"), F.date_add(F.lit(end).cast("date"), 1)
    picked = picked.where((F.col("time") >= first.cast("string")) & (F.col("time") < after.cast("string")))
    if "trade_date" in bars.columns:
        lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
        picked = picked.where((F.col("trade_date") >= lo) & (F.col("trade_date") <= hi))
    return picked


def bar_history(bars: DataFrame, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    """One ticker's bars for a date range, with time rewritten ``yyyy-MM-dd HH:mm:ss``."""
    picked = date_range(ticker_filter(bars, ticker), start, end)
    return picked.withColumn("time", format_bar_time(bar_time("time"))).select(*BAR_FIELDS)


def company_types(companies: DataFrame) -> DataFrame:
    """One company type per ticker: that of its profile row with the lowest ``profile_id``.

    Repeated profile rows are copies of each other, so ties change nothing.
    """
    return (
        companies.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.min_by("companyType", "profile_id").alias("companyType"))
    )


def company_enrich(bars: DataFrame, types: DataFrame) -> DataFrame:
    """Each bar once, with ``companyType`` replaced by its ticker's first profile type.

    A ticker without a profile, or with a null first type, keeps its bars with
    a null type.
    """
    enriched = join_dimension(
        bars.drop("companyType"), types.select("ticker", F.col("companyType")), on="ticker", how="left"
    )
    return enriched.select(*BAR_FIELDS)


def bar_preview(bars: DataFrame, ticker: str, n: int = 20) -> DataFrame:
    """The first ``n`` bars of a ticker in time order, numbered from 1.

    Order: bar time, then open, high, low, close, volume (nulls first), then
    company type. ``orderBy().limit()`` keeps a top-n per partition, so only
    ``n`` rows per partition cross the network.
    """
    timed = ticker_filter(bars, ticker).withColumn("_ts", bar_time("time")).where(F.col("_ts").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in ["_ts", "open", "high", "low", "close", "volume", "companyType"]]
    top = timed.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *BAR_FIELDS)


def replay_report(bars: DataFrame) -> DataFrame:
    """Per ticker: archived rows, distinct rows and how many rows repeat another.

    The first aggregation groups by the whole row, which spreads a hot ticker
    over many tasks; the second sees one row per distinct bar.
    """
    counted = (
        bars.where(F.col("ticker").isNotNull())
        .groupBy(*BAR_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    report = counted.groupBy("ticker").agg(
        F.sum("copies").alias("bar_rows"), F.count(F.lit(1)).alias("distinct_bars")
    )
    return report.select(
        "ticker", "bar_rows", "distinct_bars", (F.col("bar_rows") - F.col("distinct_bars")).alias("repeated_rows")
    )


def bar_conflicts(bars: DataFrame) -> DataFrame:
    """Ticker minutes archived with disagreeing rows, and how many distinct versions each has.

    Rows are clustered once by (ticker, parsed time); the distinct versions
    and their count per minute are then computed in place, with no second
    shuffle. A minute holds few rows, so the clustering spreads a hot ticker
    over every task.
    """
    timed = bars.withColumn("ts", bar_time("time")).where(F.col("ticker").isNotNull() & F.col("ts").isNotNull())
    versions = timed.repartition("ticker", "ts").select(*BAR_FIELDS, "ts").distinct()
    return (
        versions.groupBy("ticker", F.col("ts").alias("time"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def rejection_reason(bars: DataFrame) -> Column:
    """Why a bar cannot feed the metrics: no ticker, an unparsable time or no company type."""
    return (
        F.when(F.col("ticker").isNull(), F.lit("no_ticker"))
        .when(bar_time("time").isNull(), F.lit("bad_time"))
        .when(F.col("companyType").isNull(), F.lit("no_company_type"))
    )


def classify_bars(bars: DataFrame) -> DataFrame:
    """Archive rows with a ``reason`` column, null for rows usable by the metrics."""
    return bars.select(*BAR_FIELDS, rejection_reason(bars).alias("reason"))


def type_changes(bars: DataFrame) -> DataFrame:
    """Tickers archived under two or more distinct non-null company types, listed in order."""
    pairs = (
        bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull())
        .select("ticker", "companyType")
        .distinct()
    )
    return (
        pairs.groupBy("ticker")
        .agg(F.array_sort(F.collect_list("companyType")).alias("company_types"))
        .where(F.size("company_types") >= 2)
    )


def with_trade_date(bars: DataFrame) -> DataFrame:
    """Add ``trade_date``, the date of the parsed bar time (null for unparsable times)."""
    return bars.withColumn("trade_date", F.to_date(bar_time("time")))


def encode_bar_messages(bars: DataFrame, group_by_day: bool = True) -> DataFrame:
    """One keyed JSON message per ticker (and trading day) holding its bars, oldest first.

    Bars with a null ticker or an unparsable time are left out. Each element
    carries the eight bar fields with time as ``yyyy-MM-dd HH:mm:ss``; ties in
    time are ordered by open, high, low, close, volume and type, nulls first.
    A message holds at most one trading day (or week) of one ticker, so its
    size is bounded by the session length, not by the archive.
    """
    timed = bars.withColumn("_ts", bar_time("time")).where(F.col("ticker").isNotNull() & F.col("_ts").isNotNull())
    timed = timed.withColumn("time", format_bar_time("_ts")).withColumn("trade_date", F.to_date("_ts"))
    element = F.struct(*[F.col(c) for c in ["time", "open", "high", "low", "close", "volume", "companyType", "ticker"]])
    keys = ["ticker", "trade_date"] if group_by_day else ["ticker"]
    grouped = timed.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias("_bars"))
    ordered = F.transform("_bars", lambda b: F.struct(*[b[c].alias(c) for c in BAR_FIELDS]))
    day = ["trade_date"] if group_by_day else []
    return grouped.select(F.col("ticker").alias("key"), *day, encode_records(ordered).alias("value"))


# Trading sessions of the exchange, as (first, last) bar minute of each
# session in minutes after midnight: 09:15-11:29 and 13:00-14:44.
SESSIONS = [(9 * 60 + 15, 11 * 60 + 29), (13 * 60, 14 * 60 + 44)]


def session_coverage(bars: DataFrame, sessions: list[tuple[int, int]] = SESSIONS) -> DataFrame:
    """Per ticker and trading day: archived bars, session minutes covered and minutes outside the sessions.

    ``coverage`` is the share of the day's session minutes that have at least
    one bar. A day holds at most one bar per minute and ticker (plus copies),
    so each group is bounded by the session length.
    """
    expected = sum(last - first + 1 for first, last in sessions)
    timed = bars.withColumn("_ts", bar_time("time")).where(F.col("ticker").isNotNull() & F.col("_ts").isNotNull())
    minute = F.hour("_ts") * 60 + F.minute("_ts")
    in_session = F.lit(False)
    for first, last in sessions:
        in_session = in_session | minute.between(first, last)
    timed = timed.withColumn("_in", in_session).withColumn("trade_date", F.to_date("_ts"))
    minutes = timed.select("ticker", "trade_date", F.date_trunc("minute", "_ts").alias("_m"), "_in")
    per_minute = minutes.groupBy("ticker", "trade_date", "_m", "_in").agg(F.count(F.lit(1)).alias("_rows"))
    out = per_minute.groupBy("ticker", "trade_date").agg(
        F.sum("_rows").alias("bars"),
        F.count(F.when(F.col("_in"), True)).alias("session_minutes"),
        F.count(F.when(~F.col("_in"), True)).alias("outside_minutes"),
    )
    return out.select(
        "ticker",
        "trade_date",
        F.col("bars").cast("long").alias("bars"),
        "session_minutes",
        "outside_minutes",
        F.lit(expected).cast("long").alias("expected_minutes"),
        F.round(F.col("session_minutes") / F.lit(expected), 4).alias("coverage"),
    )
