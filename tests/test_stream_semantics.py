"""Event-time streaming semantics: watermarks across restarts, late rows, failing sinks.

The trades below are made up for the tests: one ticker, one day, values
carried in ``seq``.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tapeline.schemas import TICK
from tapeline.session import fresh_dir
from tapeline.sources.streams import file_messages, file_table_stream
from tapeline.streaming import ingest as S


def _ticks(spark, rows):
    data = [
        (seq, "AAA", dt.date(2024, 1, 8), t, "BUY", "RETAIL", 100, 10.0, 1, 0.0,
         dt.datetime(2024, 1, 8, 3, 0, tzinfo=dt.timezone.utc))
        for t, seq in rows
    ]
    return spark.createDataFrame(data, TICK)


RUN_1 = [("10:00:05", 1), ("10:00:50", 2), ("10:30:00", 3)]
RUN_2 = [("09:59:00", 9), ("10:30:40", 4), ("11:00:00", 5)]


def _two_runs(spark, build):
    root = fresh_dir(spark, "test-watermark")
    src, out, ck = (os.path.join(root, x) for x in ("src", "out", "ck"))
    outputs = []
    for i, rows in enumerate((RUN_1, RUN_2)):
        _ticks(spark, rows).coalesce(1).write.parquet(os.path.join(src, f"run-{i}"))
        stream = file_table_stream(spark, os.path.join(src, "*"), TICK)
        S.await_all([S.start_file_stream(build(stream), out, ck)])
        outputs.append(spark.read.parquet(out))
    return outputs


def test_minute_dedup_across_restarts_and_late_rows(spark):
    first, second = _two_runs(spark, lambda s: S.minute_dedup(s, "10 minutes"))
    minute = F.date_format(F.col("minute_ts") + F.expr("INTERVAL 7 HOURS"), "HH:mm")
    assert sorted(r.m for r in first.select(minute.alias("m")).collect()) == ["10:00", "10:30"]
    assert sorted(r.m for r in second.select(minute.alias("m")).collect()) == ["10:00", "10:30", "11:00"]
    assert 9 not in [r.seq for r in second.collect()]


def test_windowed_thinning_emits_after_the_watermark(spark):
    first, second = _two_runs(spark, lambda s: S.tick_per_minute_windows(s, "10 minutes"))
    assert [(r.time, r.seq) for r in first.collect()] == [("10:00:50", 2)]
    assert sorted((r.time, r.seq) for r in second.collect()) == [("10:00:50", 2), ("10:30:40", 4)]


def test_failing_index_sink_fails_the_query(spark, sf001):
    root = fresh_dir(spark, "test-failing-sink")
    messages = file_messages(spark, os.path.join(sf001, "tick_messages.parquet"))
    query = S.start_tick_fanout(messages, os.path.join(root, "index"), os.path.join(root, "ck"),
                                console_rows=0, index_format="no.such.format")
    with pytest.raises(Exception):
        S.await_all([query])


def test_run_until_any_stops_stops_the_other_query(spark, sf001):
    root = fresh_dir(spark, "test-any-stops")
    bars = file_messages(spark, os.path.join(sf001, "bar_messages.parquet"))
    ticks = file_messages(spark, os.path.join(sf001, "tick_messages.parquet"))
    drained = S.start_tick_fanout(ticks, os.path.join(root, "index"), os.path.join(root, "ck-ticks"), console_rows=0)
    endless = S.start_bar_ingest(bars, os.path.join(root, "archive"), os.path.join(root, "ck-bars"),
                                 trigger={"processingTime": "1 second"})
    S.run_until_any_stops([drained, *endless])
    assert not any(q.isActive for q in [drained, *endless])


def test_redelivery_guard_can_be_skipped(spark, sf001):
    messages = file_messages(spark, os.path.join(sf001, "bar_messages.parquet"))
    assert S.drop_redelivered(messages, dedupe=False) is messages
    assert S.drop_redelivered(messages).isStreaming


def test_state_partitions_do_not_leak_into_the_session(spark, sf001):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    root = fresh_dir(spark, "test-state-partitions")
    messages = file_messages(spark, os.path.join(sf001, "bar_messages.parquet"))
    queries = S.start_bar_ingest(messages, os.path.join(root, "archive"), os.path.join(root, "ck"), state_partitions=3)
    assert spark.conf.get(key) == before
    S.await_all(queries)
    state = os.listdir(os.path.join(root, "ck", "archive", "state", "0"))
    assert sorted(p for p in state if not p.startswith("_")) == ["0", "1", "2"]
