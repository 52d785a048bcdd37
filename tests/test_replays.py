"""Bars that arrive more than once, and metrics that continue after a stop."""

import os

from compare import normalised

from tapeline.operators import metrics as M
from tapeline.schemas import METRIC_KEYS
from tapeline.sources.tables import Tables

SCHEMA = "time string, open long, high long, low long, close long, volume long, ticker string, companyType string"


def test_copies_only_add_volume(spark):
    bar = ("2026-03-09 09:15:00", 100, 120, 90, 110, 7, "AAA", "IND")
    later = ("2026-03-09 09:16:00", 110, 130, 100, 120, None, "AAA", "IND")
    untyped = ("2026-03-09 09:15:00", 100, 120, 90, 110, 7, "BBB", None)
    rows = M.replay_effect(spark.createDataFrame([bar, bar, bar, later, later, untyped], SCHEMA)).collect()
    assert sorted((r["ticker"], r["deduplicated"], r["total_volume"], r["price_range_percent"], r["growth"]) for r in rows) == [
        ("AAA", False, 21, 40.0, 10.0), ("AAA", True, 7, 40.0, 10.0)]
    assert M.replay_effect(spark.createDataFrame([], SCHEMA)).count() == 0


def test_both_counts_equal_separate_runs(spark, data_dir):
    bars = Tables(spark, data_dir).bar_archive()
    both = M.replay_effect(bars.union(bars))
    for once, source in ((False, bars.union(bars)), (True, bars.distinct())):
        got = both.where("deduplicated" if once else "not deduplicated").drop("deduplicated")
        assert normalised(got.collect()) == normalised(M.ticker_metrics(source).collect())
