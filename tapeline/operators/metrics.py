"""Per-ticker metrics over bars: volume, price extremes, first and last open, range and growth.

The metrics are computed by one ``groupBy().agg()``: one scan, one shuffle,
hash aggregation with map-side combining. Every aggregate is decomposable
(sum, min, max and the sortable open keys of ``tapeline.functions.ordering``),
so a hot ticker reaches the shuffle as one partial row per input partition,
and a metric state can be merged with a later batch without reading old bars
again (see ``merge_states``).

Semantics:

* groups are ``(ticker, companyType)`` compared exactly; the published
  metrics leave out groups where either is null;
* ``total_volume``, ``max_high``, ``min_low`` skip nulls and count every bar,
  repeated rows included, whatever its time;
* ``first_time`` / ``end_time`` are the earliest and latest parsed bar time;
  ``first_open_value`` / ``end_open_value`` are the smallest non-null open among
  the bars at that time, else null (a later or earlier open is never used);
* ``price_range_percent`` = (max_high - min_low) / first open * 100 and
  ``growth`` = (end open - first open) / first open * 100, in double, rounded to
  2 places half away from zero; null for a null input or a zero first open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.numbers import percent_of
from tapeline.functions.ordering import (
    end_open_key,
    first_open_key,
    open_from_end_key,
    open_from_first_key,
)
from tapeline.functions.times import bar_time, format_bar_time
from tapeline.schemas import BAR_FIELDS, METRIC_KEYS

TS = "bar_ts"


def with_bar_time(bars: DataFrame, source: str = "time", name: str = TS) -> DataFrame:
    """Add the parsed bar time (``TIMESTAMP_NTZ``, null when unparsable)."""
    return bars.withColumn(name, bar_time(source))


def metric_state(bars: DataFrame, keys: list[str] | None = None, ts: str = TS) -> DataFrame:
    """Mergeable metric state per group of bars that carry a parsed time column ``ts``."""
    keys = list(METRIC_KEYS if keys is None else keys)
    t = F.col(ts)
    return bars.groupBy(*keys).agg(
        F.sum("volume").alias("total_volume"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.min(t).alias("first_time"),
        F.max(t).alias("end_time"),
        F.min(first_open_key(t, F.col("open"))).alias("first_key"),
        F.max(end_open_key(t, F.col("open"))).alias("end_key"),
    )


def merge_states(states: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Combine metric states of the same groups (for example an old snapshot and a new batch)."""
    keys = list(METRIC_KEYS if keys is None else keys)
    return states.groupBy(*keys).agg(
        F.sum("total_volume").alias("total_volume"),
        F.max("max_high").alias("max_high"),
        F.min("min_low").alias("min_low"),
        F.min("first_time").alias("first_time"),
        F.max("end_time").alias("end_time"),
        F.min("first_key").alias("first_key"),
        F.max("end_key").alias("end_key"),
    )


def state_from_metrics(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rebuild a mergeable state from published metric rows.

    A metric row holds the smallest non-null open at its first and last time,
    which is exactly what the open keys order by, so the keys are recovered
    without the bars.
    """
    keys = list(METRIC_KEYS if keys is None else keys)
    return metrics.select(
        *keys,
        F.col("total_volume"),
        F.col("max_high").cast("long").alias("max_high"),
        F.col("min_low").cast("long").alias("min_low"),
        F.col("first_time"),
        F.col("end_time"),
        first_open_key(F.col("first_time"), F.col("first_open_value").cast("long")).alias("first_key"),
        end_open_key(F.col("end_time"), F.col("end_open_value").cast("long")).alias("end_key"),
    )


def finish_state(state: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Turn a metric state into metric rows (opens as double, percentages)."""
    keys = list(METRIC_KEYS if keys is None else keys)
    first_open = open_from_first_key(F.col("first_key")).cast("double")
    end_open = open_from_end_key(F.col("end_key")).cast("double")
    high = F.col("max_high").cast("double")
    low = F.col("min_low").cast("double")
    return state.select(
        *keys,
        F.col("total_volume").cast("long").alias("total_volume"),
        high.alias("max_high"),
        low.alias("min_low"),
        F.col("first_time"),
        first_open.alias("first_open_value"),
        F.col("end_time"),
        end_open.alias("end_open_value"),
        percent_of(high - low, first_open).alias("price_range_percent"),
        percent_of(end_open - first_open, first_open).alias("growth"),
    )


def non_null_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep rows whose group keys are all non-null (metrics leave other groups out)."""
    keys = list(METRIC_KEYS if keys is None else keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def ticker_metrics(bars: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Metrics per non-null ``(ticker, companyType)`` (and any ``extra_keys``) over raw bars.

    ``bars`` has the archive columns; the bar time is parsed here. Extra keys
    (a trading day, a week) split the metrics further and follow the metric
    columns in the output.
    """
    keys = METRIC_KEYS + list(extra_keys or [])
    timed = with_bar_time(non_null_keys(bars))
    metrics = finish_state(metric_state(timed, keys), keys)
    return metrics.select(*[c for c in metrics.columns if c not in (extra_keys or [])], *(extra_keys or []))


def replay_effect(bars: DataFrame) -> DataFrame:
    """Metrics with every bar counted (``deduplicated`` false) and with identical bars counted once (true).

    Copies only change the volume, so both come from one pass over the distinct
    bars and their numbers of copies.
    """
    copies = bars.groupBy(*BAR_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    both = copies.withColumn("deduplicated", F.explode(F.array(F.lit(False), F.lit(True))))
    counted = F.when(F.col("deduplicated"), F.col("volume")).otherwise(F.col("volume") * F.col("copies"))
    metrics = ticker_metrics(both.withColumn("volume", counted), ["deduplicated"])
    return metrics.select(*METRIC_KEYS, "deduplicated", *[c for c in metrics.columns if c not in (*METRIC_KEYS, "deduplicated")])


def metrics_documents(metrics: DataFrame) -> DataFrame:
    """Metric rows conformed to the search-index mapping: eleven fields, times as text."""
    return metrics.select(
        F.col("ticker").cast("string"),
        F.col("companyType").cast("string"),
        F.col("total_volume").cast("long"),
        F.col("max_high").cast("double"),
        F.col("min_low").cast("double"),
        format_bar_time("first_time").alias("first_time"),
        F.col("first_open_value").cast("double"),
        format_bar_time("end_time").alias("end_time"),
        F.col("end_open_value").cast("double"),
        F.col("price_range_percent").cast("double"),
        F.col("growth").cast("double"),
    )


def first_open(bars: DataFrame) -> DataFrame:
    """Earliest bar time and the smallest non-null open there, per group, null groups included."""
    timed = with_bar_time(bars)
    t = F.col(TS)
    return timed.groupBy(*METRIC_KEYS).agg(
        F.min(t).alias("first_time"),
        open_from_first_key(F.min(first_open_key(t, F.col("open")))).alias("first_open_value"),
    )


def last_open(bars: DataFrame) -> DataFrame:
    """Latest bar time and the smallest non-null open there, per group, null groups included."""
    timed = with_bar_time(bars)
    t = F.col(TS)
    return timed.groupBy(*METRIC_KEYS).agg(
        F.max(t).alias("end_time"),
        open_from_end_key(F.max(end_open_key(t, F.col("open")))).alias("end_open_value"),
    )


def ticker_totals(bars: DataFrame) -> DataFrame:
    """Total volume, highest high and lowest low per group, null groups included."""
    return bars.groupBy(*METRIC_KEYS).agg(
        F.sum("volume").alias("total_volume"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
    )


def growth_percent(bars: DataFrame) -> DataFrame:
    """Open-to-open growth per non-null group."""
    m = ticker_metrics(bars)
    return m.select(*METRIC_KEYS, "first_open_value", "end_open_value", "growth")


def price_range_percent(bars: DataFrame) -> DataFrame:
    """High-low range as a percentage of the first open, per non-null group."""
    m = ticker_metrics(bars)
    return m.select(*METRIC_KEYS, "max_high", "min_low", "first_open_value", "price_range_percent")


def top_growth(metrics: DataFrame, k: int) -> DataFrame:
    """The ``k`` groups with the highest growth (ties by ticker, then type), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, never a full sort.
    """
    top = (
        metrics.where(F.col("growth").isNotNull())
        .orderBy(F.col("growth").desc(), F.col("ticker").asc(), F.col("companyType").asc())
        .limit(k)
    )
    return ranked(top, [F.col("growth").desc(), F.col("ticker").asc(), F.col("companyType").asc()], "rank").select(
        "rank", "ticker", "companyType", "growth"
    )


def ranked(small: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of an already limited result from 1 in ``order``.

    The window has no partition key, so it is only used on the handful of rows
    a ``limit`` left.
    """
    return small.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def metrics_preview(metrics: DataFrame, n: int = 35) -> DataFrame:
    """The first ``n`` metric rows by ticker, then company type, numbered from 1."""
    order = [F.col("ticker").asc(), F.col("companyType").asc()]
    top = metrics.orderBy(*order).limit(n)
    out = ranked(top, order)
    return out.select("position", *metrics.columns)
