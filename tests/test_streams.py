"""Streaming jobs drained to completion equal the batch form of the same work."""

import datetime as dt

import pytest
from compare import assert_same, normalised
from pyspark.sql import functions as F

from tapeline.functions.times import normalise_bar_time
from tapeline.operators import metrics as M
from tapeline.operators import ticks as K
from tapeline.plans import messages, pipelines, streams
from tapeline.schemas import BAR_FIELDS
from tapeline.session import fresh_dir
from tapeline.sources.tables import Tables, read_bar_archive
from tapeline.streaming import ingest as S


def _batch_bars(spark, data_dir):
    bars = messages.decode_bars(spark, data_dir)
    return bars.withColumn("time", normalise_bar_time("time")).select(*BAR_FIELDS)


def test_bar_ingest_equals_batch_decode(spark, data_dir):
    got = streams.bar_ingest_stream(spark, data_dir).collect()
    assert normalised(got) == normalised(_batch_bars(spark, data_dir).collect())


def test_bar_ingest_parquet_partitions_by_day(spark, sf001):
    got = streams.bar_ingest_parquet(spark, sf001)
    expected = _batch_bars(spark, sf001).withColumn("trade_date", F.to_date("time"))
    assert normalised(got.collect()) == normalised(expected.collect())


def test_tick_fanout_equals_nested_decode(spark, data_dir):
    got = streams.tick_fanout_stream(spark, data_dir).collect()
    assert normalised(got) == normalised(messages.decode_ticks_nested(spark, data_dir).collect())


def test_tick_flat_ingest_equals_flat_decode(spark, sf001):
    got = streams.tick_ingest_flat_stream(spark, sf001).collect()
    assert normalised(got) == normalised(messages.decode_ticks_flat(spark, sf001).collect())


def test_stream_metrics_equal_batch_metrics(spark, data_dir):
    got = streams.stream_bar_metrics(spark, data_dir).collect()
    expected = M.ticker_metrics(_batch_bars(spark, data_dir)).collect()
    assert normalised(got) == normalised(expected)


def test_dual_session_reports_both_sinks(spark, sf001):
    got = {r.sink: r.rows for r in streams.dual_stream_session(spark, sf001).collect()}
    assert got["bar_archive"] == _batch_bars(spark, sf001).count()
    assert got["tick_index"] == messages.decode_ticks_nested(spark, sf001).count()


def test_minute_dedup_keeps_one_trade_per_minute(spark, sf001):
    got = streams.stream_minute_dedup(spark, sf001)
    keys = got.select("ticker", "minute_ts").distinct().count()
    assert got.count() == keys
    assert keys == K.tick_per_minute(Tables(spark, sf001).ticks()).count()


def test_windowed_thinning_matches_batch_thinning(spark, sf001):
    from tapeline.functions.times import exchange_instant, trade_local_time
    from tapeline.streaming.ingest import trade_events

    got = streams.stream_tick_per_minute(spark, sf001)
    ticks = Tables(spark, sf001).ticks()
    watermark = trade_events(ticks).agg(F.max("event_ts")).first()[0] - dt.timedelta(hours=7)
    minute_end = F.date_trunc("minute", exchange_instant(trade_local_time("trade_date", "time"))) + F.expr(
        "INTERVAL 1 MINUTE"
    )
    batch = K.tick_per_minute(ticks).where(minute_end <= F.lit(watermark))
    cols = ["ticker", "trade_date", "seq", "time"]
    assert normalised(got.select(*cols).collect()) == normalised(batch.select(*cols).collect())


def test_live_feed_publishes_thinned_pages(spark, sf001):
    got = streams.live_tick_feed(spark, sf001, ticker="KVX", page_size=50)
    schema = "array<struct<ticker:string,trade_date:date,total_minutes:int,seq:bigint,time:string>>"
    decoded = got.select("key", F.explode(F.from_json("value", schema)).alias("t"))
    assert decoded.where(F.col("key") != "KVX").count() == 0
    ticks = Tables(spark, sf001).ticks().where(F.col("ticker") == "KVX")
    expected = K.tick_per_minute(K.latest_page(ticks, 50))
    cols = ["ticker", "trade_date", "total_minutes", "seq", "time"]
    assert normalised(decoded.select("t.*").select(*cols).collect()) == normalised(expected.select(*cols).collect())


def test_weekly_feed_messages_decode_to_the_week(spark, data_dir):
    feed = pipelines.weekly_bar_feed(spark, data_dir)
    schema = "array<struct<time:string,open:bigint,high:bigint,low:bigint,close:bigint,volume:bigint," \
             "ticker:string,companyType:string>>"
    bars = feed.select("key", F.explode(F.from_json("value", schema)).alias("b")).select("key", "b.*")
    assert bars.where(F.col("key") != F.col("ticker")).count() == 0
    assert_same(bars.select(*BAR_FIELDS), data_dir, pipelines.WEEKLY_FEED_BARS_SQL)
    ordered = feed.select(F.from_json("value", schema).alias("a")).collect()
    for r in ordered:
        times = [b.time for b in r.a]
        assert times == sorted(times)


def test_end_to_end_weekly(spark, data_dir):
    assert_same(pipelines.end_to_end_weekly(spark, data_dir), data_dir, pipelines.END_TO_END_WEEKLY_SQL)


def test_console_sink_prints_every_message(spark, sf001):
    batches = streams.tick_console_sink(spark, sf001).collect()
    assert sum(b.messages for b in batches) == Tables(spark, sf001).tick_messages().count() > 0


def test_console_gets_a_few_rows_of_each_batch(spark, sf001, capfd):
    from tapeline.sources.streams import file_messages

    root, held = fresh_dir(spark, "test-console"), {}
    messages = Tables(spark, sf001).tick_messages()
    messages.repartition(3).write.parquet(f"{root}/topic")
    source = file_messages(spark, f"{root}/topic", max_files_per_trigger=1)
    S.await_all([S.start_tick_console(source, f"{root}/checkpoint", rows=2, report=held.__setitem__)])
    assert sorted(held) == [0, 1, 2] and sum(held.values()) == messages.count()
    assert capfd.readouterr().out.count("only showing top 2 rows") == 3


def test_a_failing_sink_ends_both_streams(spark, sf001):
    from tapeline.sources.streams import file_messages

    def fail(batch, batch_id):
        raise ValueError("no sink")

    root = fresh_dir(spark, "test-failing")
    source = lambda name: file_messages(spark, Tables(spark, sf001).path(name))
    endless = source("bar_messages").writeStream.format("noop").option("checkpointLocation", f"{root}/a").start()
    broken = source("tick_messages").writeStream.foreachBatch(fail).option("checkpointLocation", f"{root}/b").start()
    with pytest.raises(Exception, match="no sink"):
        S.await_all([endless, broken])
    assert not endless.isActive and not broken.isActive


def test_bar_ingest_in_several_batches_equals_one(spark, sf001):
    root = fresh_dir(spark, "test-batches")
    table = Tables(spark, sf001).bar_messages()
    table.repartition(6).write.parquet(f"{root}/topic")
    archive = streams.run_bar_ingest(spark, f"{root}/topic", root, max_files_per_trigger=2)
    got = read_bar_archive(spark, archive, fmt="json").collect()
    assert normalised(got) == normalised(streams.bar_ingest_stream(spark, sf001).collect())


def test_ingest_quarantine_holds_exactly_the_rejects(spark, data_root):
    import os

    from tapeline.session import fresh_dir

    data_dir = os.path.join(data_root, "sf0.1")
    root = fresh_dir(spark, "test-quarantine")
    streams.run_bar_ingest(spark, os.path.join(data_dir, "bar_messages.parquet"), root)
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    expected = messages.bar_message_rejects(spark, data_dir)
    assert expected.count() > 0
    assert normalised(quarantine.collect()) == normalised(expected.collect())
