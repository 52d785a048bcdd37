"""Daily summaries of trading that merge, so that any range of dates is answered without its trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the sketches: tickers are counted within about 1%, volume ranks within about 0.3%.
TICKER_BITS = 14
VOLUME_ITEMS = 1_000


def daily_activity(ticks: DataFrame) -> DataFrame:
    """Per trading day the number of trades and sketches of their tickers and volumes; copies count once."""
    trades = ticks.select("seq", "ticker", "trade_date", "volume").distinct()
    return trades.groupBy("trade_date").agg(
        F.count("*").alias("trades"),
        F.hll_sketch_agg("ticker", TICKER_BITS).alias("tickers"),
        F.kll_sketch_agg_bigint("volume", VOLUME_ITEMS).alias("volumes"),
    )


def range_activity(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range (``from_date``, ``to_date``, both inclusive) its trades, tickers and the median, 90th and 99th percentile volume."""
    asked = ranges.withColumn("trade_date", F.explode(F.sequence("from_date", "to_date")))
    merged = asked.join(days, "trade_date", "left").groupBy("from_date", "to_date").agg(
        F.coalesce(F.sum("trades"), F.lit(0)).alias("trades"),
        F.hll_union_agg("tickers").alias("tickers"),
        F.kll_merge_agg_bigint("volumes").alias("volumes"),
    )
    some = F.kll_sketch_get_n_bigint("volumes") > 0
    at = lambda q: F.when(some, F.kll_sketch_get_quantile_bigint("volumes", F.lit(q)))
    return merged.select(
        "from_date", "to_date", "trades", F.coalesce(F.hll_sketch_estimate("tickers"), F.lit(0)).alias("tickers"),
        at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"),
    )
