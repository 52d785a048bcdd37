"""Results that are corrected while trades and bars stream in, however late a row arrives.

The state store holds sums that take a late row at any time: per minute, or per
second. Each micro-batch delivers the rows it changed, and readers take every row
as its latest batch wrote it. The state keeps one small key per trade so that a
copy never counts twice; the RocksDB state store suits it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.ordering import trade_key
from tapeline.functions.times import bar_time, format_bar_time, whole_minute
from tapeline.operators import bars as B
from tapeline.operators.joins import join_dimension
from tapeline.operators.ticks import valid_trades
from tapeline.schemas import BAR_FIELDS
from tapeline.session import stream_settings
from tapeline.sinks.index import read_documents, upsert_documents


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """Trades with a valid time (``_secs``), each ``seq`` once."""
    return valid_trades(ticks).dropDuplicates(["seq"])


def _start(changes: DataFrame, deliver, checkpoint: str, trigger: dict | None, state_partitions: int | None) -> StreamingQuery:
    writer = changes.writeStream.outputMode("update").foreachBatch(deliver).option("checkpointLocation", checkpoint)
    with stream_settings(changes.sparkSession, state_partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def _minute() -> Column:
    return F.timestamp_add("SECOND", F.floor(F.col("_secs") / 60) * 60, F.col("trade_date").cast("timestamp_ntz"))


# Minute bars from trades


def trade_bars(ticks: DataFrame) -> DataFrame:
    """One bar per ticker and minute with a trade: first, highest, lowest and last price, and the volume."""
    price = F.col("averagePrice")
    order = F.when(price.isNotNull(), trade_key(F.col("_secs"), F.col("seq")))
    bars = distinct_trades(ticks).groupBy("ticker", _minute().alias("minute")).agg(
        F.min_by(price, order).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, order).alias("close"), F.sum("volume").alias("volume"),
    )
    return bars.select(format_bar_time("minute").alias("time"), "open", "high", "low", "close", "volume", "ticker")


def start_trade_bars(
    ticks: DataFrame, companies: DataFrame, target: str, checkpoint: str,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Deliver the bars that each micro-batch made or changed, with their ticker's company type."""

    def deliver(changed: DataFrame, batch_id: int) -> None:
        upsert_documents(join_dimension(changed, B.company_types(companies), on="ticker"), target, ["ticker", "time"], batch_id)

    return _start(trade_bars(ticks), deliver, checkpoint, trigger, state_partitions)


def read_trade_bars(spark: SparkSession, target: str) -> DataFrame:
    """The delivered bars as they are now."""
    return read_documents(spark, target, ["ticker", "time"]).select(*BAR_FIELDS)


# Bars against trades


def minute_volumes(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per ticker and minute the volume that its bars state (the highest, as bars are sent again) and that its trades add up to."""
    none = F.lit(None).cast("bigint")
    stated = bars.withColumn("minute", whole_minute(bar_time("time"))).select(
        "ticker", "minute", F.col("volume").alias("bar_volume"), none.alias("trade_volume"))
    traded = distinct_trades(ticks).select("ticker", _minute().alias("minute"), none.alias("bar_volume"), F.col("volume").alias("trade_volume"))
    both = stated.unionByName(traded).where(F.col("ticker").isNotNull() & F.col("minute").isNotNull())
    return both.groupBy("ticker", "minute").agg(F.max("bar_volume").alias("bar_volume"), F.sum("trade_volume").alias("traded_volume"))


def start_reconciliation(
    bars: DataFrame, ticks: DataFrame, target: str, checkpoint: str,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Deliver both volumes of every minute that a micro-batch changed; a minute that agrees again withdraws its report."""

    def deliver(changed: DataFrame, batch_id: int) -> None:
        upsert_documents(changed, target, ["ticker", "minute"], batch_id)

    return _start(minute_volumes(bars, ticks), deliver, checkpoint, trigger, state_partitions)


def read_disagreements(spark: SparkSession, target: str) -> DataFrame:
    """Minutes whose volumes disagree now; a missing volume differs from any number."""
    return read_documents(spark, target, ["ticker", "minute"]).where("not (bar_volume <=> traded_volume)")


# Bursts of trading


def join_runs(runs: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Runs of trades (``first``, ``last`` in epoch seconds, ``trades``, ``volume``) joined where one follows within ``pause`` seconds."""
    order = Window.partitionBy(*keys).orderBy("first")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + pause, F.lit(True))
    numbered = runs.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trades").alias("trades"), F.sum("volume").alias("volume")
    ).drop("_run")


def start_bursts(
    ticks: DataFrame, target: str, checkpoint: str, pause: int = 10,
    trigger: dict | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Deliver each ticker's runs of trades for the days that a micro-batch changed.

    Trades are summed up by second in the state, so a day's runs are made anew from
    at most one row a second, not from its trades.
    """
    day = ["ticker", "trade_date"]
    second = [*day, "first"]
    at = F.unix_date("trade_date").cast("bigint") * 86400 + F.col("_secs")
    seconds = distinct_trades(ticks).groupBy(*day, at.alias("first")).agg(F.count("*").alias("trades"), F.sum("volume").alias("volume"))

    def deliver(changed: DataFrame, batch_id: int) -> None:
        spark, held = changed.sparkSession, os.path.join(target, "seconds")
        upsert_documents(changed, held, second, batch_id)
        written = spark.read.parquet(held)
        days = written.where(F.col("_batch") == batch_id).select(*day).distinct()
        now = read_documents(spark, held, second).join(days, day, "left_semi").withColumn("last", F.col("first"))
        run = F.struct("first", "last", "trades", "volume")
        upsert_documents(join_runs(now, day, pause).groupBy(*day).agg(F.collect_list(run).alias("runs")), os.path.join(target, "runs"), day, batch_id)

    return _start(seconds, deliver, checkpoint, trigger, state_partitions)


def read_bursts(spark: SparkSession, target: str, pause: int = 10) -> DataFrame:
    """Bursts as they are now: runs of two trades or more. Only runs that reach midnight can go on the day after."""
    runs = read_documents(spark, os.path.join(target, "runs"), ["ticker", "trade_date"]).select("ticker", F.inline("runs"))
    at_midnight = (F.pmod("first", F.lit(86400)) < pause) | (F.pmod("last", F.lit(86400)) >= 86400 - pause)
    whole = runs.where(~at_midnight).unionByName(join_runs(runs.where(at_midnight), ["ticker"], pause))
    local = lambda c: F.timestamp_add("SECOND", F.col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return whole.where("trades > 1").select("ticker", local("first").alias("started_at"), local("last").alias("ended_at"), "trades", "volume")
