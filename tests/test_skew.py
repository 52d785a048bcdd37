"""Results stay exact when one ticker holds most of the rows.

The hot ticker is made up for the test by relabelling a large share of the
stored bars and trades.
"""

import os

from compare import assert_same
from pyspark.sql import functions as F

from tapeline.plans import bars, metrics, ticks
from tapeline.session import fresh_dir


def _hot_copy(spark, src, share=0.6):
    """Copies of the tables in which a share of the rows belong to ticker 'HOT'."""
    root = fresh_dir(spark, "test-skew")
    for name in ("bar_archive", "ticks"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        # Hashing the whole row keeps copies of a row together under one ticker.
        pick = F.pmod(F.xxhash64(*df.columns), F.lit(1000)) < int(share * 1000)
        hot = F.when(pick, F.lit("HOT")).otherwise(F.col("ticker"))
        df.withColumn("ticker", hot).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name in ("companies", "index_members"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_jobs_stay_exact_with_a_hot_ticker(spark, sf001):
    root = _hot_copy(spark, sf001)
    share = spark.read.parquet(os.path.join(root, "ticks.parquet")).where("ticker = 'HOT'").count()
    assert share > spark.read.parquet(os.path.join(root, "ticks.parquet")).count() / 3
    assert_same(metrics.ticker_metrics(spark, root), root, metrics.TICKER_METRICS_SQL)
    assert_same(metrics.daily_ticker_metrics(spark, root), root, metrics.DAILY_TICKER_METRICS_SQL)
    assert_same(bars.bar_conflicts(spark, root), root, bars.BAR_CONFLICTS_SQL)
    assert_same(bars.company_enrich(spark, root), root, bars.COMPANY_ENRICH_SQL)
    assert_same(ticks.tick_per_minute(spark, root), root, ticks.TICK_PER_MINUTE_SQL)
    assert_same(ticks.latest_ticks(spark, root), root, ticks.LATEST_TICKS_SQL)
    assert_same(ticks.investor_flow_daily(spark, root), root, ticks.INVESTOR_FLOW_DAILY_SQL)
