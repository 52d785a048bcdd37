"""Physical plan shapes that keep the jobs cheap at scale."""

import contextlib
import io

import pytest

from tapeline.plans import bars, messages, metrics, ticks


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_ticker_metrics_is_one_scan_one_shuffle_hash_aggregate(spark, sf001):
    p = plan(metrics.ticker_metrics(spark, sf001))
    assert p.count("Exchange") == 1
    assert "HashAggregate" in p and "SortAggregate" not in p
    assert "Join" not in p
    assert p.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(companyType)]" in p
    assert "ReadSchema: struct<time:string,open:bigint,high:bigint,low:bigint,volume:bigint,ticker:string," in p


def test_top_k_jobs_limit_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(ticks.tick_per_minute(spark, sf001))
    assert "WindowGroupLimit" in plan(ticks.latest_ticks(spark, sf001))
    assert "TakeOrderedAndProject" in plan(bars.bar_preview(spark, sf001))
    assert "TakeOrderedAndProject" in plan(metrics.metrics_preview(spark, sf001))


def test_filters_reach_the_scan(spark, sf001):
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,KVX)]" in plan(bars.ticker_filter(spark, sf001))
    assert "EqualTo(ticker,KVX)" in plan(ticks.tick_scan(spark, sf001))


def test_small_dimension_is_broadcast_after_a_size_check(spark, sf001):
    assert "BroadcastHashJoin" in plan(bars.universe_filter(spark, sf001))
    assert "BroadcastHashJoin" in plan(bars.company_enrich(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [
        metrics.ticker_metrics,
        metrics.daily_ticker_metrics,
        bars.company_enrich,
        bars.bar_conflicts,
        ticks.tick_per_minute,
        ticks.investor_flow_daily,
        ticks.tick_volume_quantiles,
        messages.decode_bars,
        messages.decode_ticks_flat,
        messages.message_time,
    ],
)
def test_no_python_in_the_hot_path(spark, sf001, job):
    p = plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_date_range_on_a_day_partitioned_archive_prunes_partitions(spark, sf001):
    import os

    from compare import normalised
    from tapeline.operators import bars as B
    from tapeline.schemas import BAR
    from tapeline.session import fresh_dir
    from tapeline.sinks.files import write_by_trade_date
    from tapeline.sources.tables import Tables
    from pyspark.sql import types as T

    archive = Tables(spark, sf001).bar_archive()
    target = fresh_dir(spark, "test-pruning")
    write_by_trade_date(archive, target)
    schema = T.StructType(BAR.fields + [T.StructField("trade_date", T.DateType())])
    by_day = spark.read.schema(schema).parquet(target)
    picked = B.date_range(by_day, "2026-03-09", "2026-03-15")
    p = plan(picked)
    assert "PartitionFilters: [isnotnull(trade_date" in p and "2026-03-09" in p
    assert os.path.isdir(target)
    got = picked.drop("trade_date").collect()
    assert normalised(got) == normalised(B.date_range(archive, "2026-03-09", "2026-03-15").collect())


def test_dimension_above_the_bound_is_not_broadcast(spark, sf001):
    from compare import normalised
    from tapeline.operators import bars as B
    from tapeline.operators.joins import join_dimension
    from tapeline.sources.tables import Tables

    t = Tables(spark, sf001)
    types = B.company_types(t.companies())
    facts = t.bar_archive().drop("companyType")
    key = "spark.sql.autoBroadcastJoinThreshold"
    saved = spark.conf.get(key)
    spark.conf.set(key, "-1")  # leave the choice to the size check alone
    try:
        shuffled = join_dimension(facts, types, on="ticker", how="left", max_rows=0)
        assert "BroadcastHashJoin" not in plan(shuffled) and "SortMergeJoin" in plan(shuffled)
        broadcast = join_dimension(facts, types, on="ticker", how="left")
        assert "BroadcastHashJoin" in plan(broadcast)
        assert normalised(shuffled.collect()) == normalised(broadcast.collect())
    finally:
        spark.conf.set(key, saved)
