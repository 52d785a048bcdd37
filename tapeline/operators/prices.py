"""Prices put side by side: trades with the bar before them, and bars on an even grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.ordering import end_open_key, open_from_end_key, time_from_key
from tapeline.functions.times import bar_time, epoch_seconds_ntz, whole_minute
from tapeline.operators.ticks import valid_trades
from tapeline.session import partitions_for

#: Trading sessions as minutes after midnight, the end excluded: 09:15-11:30 and 13:00-14:45.
SESSIONS = ((555, 690), (780, 885))


def price_deviation(ticks: DataFrame, bars: DataFrame, span: int = 3600) -> DataFrame:
    """Each trade with the last bar of its ticker that was complete by then, and how far its price is from the close.

    An as-of join in buckets of ``span`` seconds: trades and bars of one ticker and
    bucket are put in order, and the last bar of the buckets before is carried
    into each. So no task holds a ticker's whole history, however much it trades.
    """
    at = F.unix_date("trade_date").cast("bigint") * 86400 + F.col("_secs")
    trades = valid_trades(ticks).select("seq", "ticker", at.alias("at"), F.col("averagePrice").alias("price"))
    ts = bar_time("time")
    # A bar counts from the end of its minute. The highest key is the latest bar with its lowest close.
    known = bars.where(F.col("close").isNotNull() & F.col("ticker").isNotNull() & ts.isNotNull()).select(
        "ticker", (epoch_seconds_ntz(ts) + 60).alias("at"), end_open_key(ts, F.col("close")).alias("bar")
    )
    both = trades.unionByName(known, allowMissingColumns=True).withColumn("bucket", F.floor(F.col("at") / span))
    earlier = Window.partitionBy("ticker").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("ticker", "bucket").agg(F.max("bar").alias("bar")).select("ticker", "bucket", F.max("bar").over(earlier).alias("carried"))
    # One exchange deals out the buckets; copies are dropped and rows put in order where they then are.
    parts = partitions_for(ticks.sparkSession, ticks.count() + bars.count())
    dealt = both.repartition(parts, "ticker", "bucket").distinct()
    until = Window.partitionBy("ticker", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.join(carried, ["ticker", "bucket"]).withColumn("last", F.coalesce(F.max("bar").over(until), "carried"))
    found = placed.where(F.col("seq").isNotNull()).select(
        "seq", "ticker", F.timestamp_add("SECOND", "at", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("traded_at"),
        "price", time_from_key(F.col("last")).alias("bar_time"), open_from_end_key(F.col("last")).alias("bar_close"),
    )
    return found.withColumn("deviation_percent", F.try_divide(F.col("price") - F.col("bar_close"), F.col("bar_close")) * 100)


def even_bars(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Bars of ``minutes`` without holes, from each ticker's first interval to its last, on days with any bar.

    Repeated and disagreeing minutes count once. An interval without trades
    repeats the close before it, with volume 0.
    """
    ts = whole_minute(bar_time("time"))
    clock = F.hour("minute") * 60 + F.minute("minute")
    trading = F.lit(False)
    for start, end in SESSIONS:
        trading |= (clock >= start) & (clock < end)
    each = bars.withColumn("minute", ts).where(F.col("ticker").isNotNull() & trading).groupBy("ticker", "minute").agg(
        *[f(c).alias(c) for f, c in ((F.min, "open"), (F.max, "high"), (F.min, "low"), (F.min, "close"), (F.max, "volume"))]
    )
    with_value = lambda c: F.when(F.col(c).isNotNull(), F.col("minute"))
    start = F.timestamp_add("MINUTE", -F.pmod(F.minute("minute"), F.lit(minutes)), F.col("minute"))
    made = each.groupBy("ticker", start.alias("time")).agg(
        F.min_by("open", with_value("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", with_value("close")).alias("close"), F.sum("volume").alias("volume"),
    )
    days = made.select(F.to_date("time").alias("day")).distinct()
    starts = F.flatten(F.array(*[F.sequence(F.lit(a), F.lit(b - minutes), F.lit(minutes)) for a, b in SESSIONS]))
    spans = made.groupBy("ticker").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    listed = spans.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.to_date("last")))).join(days, "day", "left_semi")
    grid = listed.withColumn("start", F.explode(starts)).withColumn("time", F.timestamp_add("MINUTE", "start", F.col("day").cast("timestamp_ntz")))
    grid = grid.where("time between first and last").select("ticker", "time")
    order = Window.partitionBy("ticker").orderBy("time")
    last_close = lambda end: F.last("close", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, end))
    filled = grid.join(made, ["ticker", "time"], "left").select(
        "ticker", "time", F.coalesce("open", last_close(-1)).alias("open"), "high", "low", last_close(0).alias("close"), "volume"
    )
    return filled.select(
        "ticker", "time", "open", F.coalesce("high", F.greatest("open", "close")).alias("high"),
        F.coalesce("low", F.least("open", "close")).alias("low"), "close", F.coalesce("volume", F.lit(0)).alias("volume"),
    )
