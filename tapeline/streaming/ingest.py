"""Structured Streaming jobs: bar ingest, tick fan-out, flat tick ingest, live metrics.

Every query takes its sink paths and checkpoint location as arguments, one
checkpoint per query, so a restart continues from the committed offsets.
Sinks are chosen for exactly-once output:

* file sinks (archive, flat trades, quarantine) commit each micro-batch
  through Spark's sink log, so a replayed batch never adds files twice;
* index writes go through ``foreachBatch`` with a document id built from the
  record coordinates, so a replayed batch overwrites its own documents.

A captured topic may deliver one record twice. ``drop_redelivered`` removes
copies however late they arrive, so its state keeps one small key per message
for the life of the checkpoint; the RocksDB state store suits large topics.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.payloads import decode_records, payload_text
from tapeline.functions.times import (
    bar_time,
    clock_seconds,
    exchange_instant,
    format_bar_time,
    tick_time_valid,
)
from tapeline.operators import messages as G
from tapeline.operators import metrics as M
from tapeline.operators import ticks as K
from tapeline.operators.offsets import offset_runs
from tapeline.schemas import BAR, BAR_FIELDS, MESSAGE_ID
from tapeline.sinks.index import upsert_documents
from tapeline.session import stream_settings
from tapeline.sinks.topic import publish


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start(writer, trigger: dict | None, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a query; a stateful one gets ``state_partitions`` state partitions on its first start."""
    with stream_settings(spark, state_partitions):
        return _trigger(writer, trigger).start()


def drop_redelivered(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each (topic, partition, offset) once, however late a copy arrives.

    The state keeps one small key per message for the life of the checkpoint. A
    direct Kafka source delivers every offset once per query, so ``dedupe=False``
    saves the state there; captured or mirrored topics can repeat records.
    """
    return messages.dropDuplicates(MESSAGE_ID) if dedupe else messages


def bar_records(messages: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Flat bars decoded from a bar message stream; time normalised, ``trade_date`` added.

    A record's ticker and type come from the record itself, not the key. ``keep``
    names message columns that each bar carries along.
    """
    decoded = messages.select(*keep, decode_records(payload_text("value"), BAR).alias("_records"))
    flat = decoded.select(*keep, F.explode_outer("_records").alias("_r")).where(F.col("_r").isNotNull()).select(*keep, "_r.*")
    ts = bar_time("time")
    return flat.select(
        format_bar_time(ts).alias("time"), *BAR_FIELDS[1:], *keep, F.to_date(ts).alias("trade_date")
    )


def bar_rejects(messages: DataFrame) -> DataFrame:
    """Records of a message stream whose payload does not decode, for the quarantine."""
    return G.bar_rejects(messages)


def start_bar_ingest(
    messages: DataFrame,
    archive_path: str,
    checkpoint_root: str,
    quarantine_path: str | None = None,
    fmt: str = "json",
    partition_by_date: bool = False,
    trigger: dict | None = None,
    dedupe: bool = True,
    state_partitions: int | None = None,
    received_path: str | None = None,
) -> list[StreamingQuery]:
    """Start the bar ingest: flat bars appended to the archive, rejects to a quarantine.

    The archive and the quarantine are two queries over the same source, each
    with its own checkpoint (``<checkpoint_root>/archive`` and ``/quarantine``)
    and an exactly-once file sink. ``fmt="parquet"`` with
    ``partition_by_date=True`` writes the columnar archive partitioned by
    trading day.

    With ``received_path`` a third query logs the coordinates of every record, and
    archived bars carry those of theirs. ``lost_offsets`` then tells what retention
    removed before it was read; such gaps never stop the ingest.
    """
    bars = bar_records(drop_redelivered(messages, dedupe), keep=MESSAGE_ID if received_path else ())
    if not partition_by_date:
        bars = bars.drop("trade_date")
    writer = (
        bars.writeStream.outputMode("append")
        .format(fmt)
        .option("path", archive_path)
        .option("checkpointLocation", os.path.join(checkpoint_root, "archive"))
    )
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    if partition_by_date:
        writer = writer.partitionBy("trade_date")
    spark = messages.sparkSession
    queries = [_start(writer, trigger, spark, state_partitions)]
    if quarantine_path:
        # Copies are looked for among the few rejects, so no payload is shuffled a second time.
        rejects = drop_redelivered(bar_rejects(messages), dedupe)
        qwriter = (
            rejects.writeStream.outputMode("append")
            .format("parquet")
            .option("path", quarantine_path)
            .option("checkpointLocation", os.path.join(checkpoint_root, "quarantine"))
        )
        queries.append(_start(qwriter, trigger, spark, state_partitions))
    if received_path:
        received = drop_redelivered(messages.select(*MESSAGE_ID), dedupe)
        log = os.path.join(checkpoint_root, "received")
        queries.append(start_file_stream(received, received_path, log, trigger=trigger, state_partitions=state_partitions))
    return queries


def lost_offsets(archive: DataFrame, received: DataFrame) -> DataFrame:
    """Runs of offsets that the ingest read or never got, with the bars archived from each."""
    bars = archive.groupBy(*MESSAGE_ID).agg(F.count("*").alias("bars"))
    return offset_runs(received.join(bars, MESSAGE_ID, "left").withColumn("bars", F.coalesce("bars", F.lit(0))))


def tick_documents(messages: DataFrame) -> DataFrame:
    """One document per tick record: coordinates and the nested decoded trades."""
    return G.decode_ticks_nested_rows(messages)


def index_tick_batch(
    batch: DataFrame,
    batch_id: int,
    index_target: str,
    index_format: str = "parquet",
    console_rows: int = 0,
    write: Callable[..., None] = upsert_documents,
    **index_options,
) -> None:
    """Write one micro-batch of tick documents: print it, then index it by coordinates.

    The batch is persisted so that the console and the index see one
    evaluation of the source; records repeated within the batch are
    collapsed, and the document id makes a retried batch overwrite itself.
    Failures propagate and fail the query.
    """
    docs = tick_documents(batch.select(*MESSAGE_ID, "value").distinct()).persist()
    try:
        if console_rows:
            docs.show(console_rows, truncate=False)
        write(docs, index_target, MESSAGE_ID, batch_id, fmt=index_format, **index_options)
    finally:
        docs.unpersist()


def start_tick_fanout(
    messages: DataFrame,
    index_target: str,
    checkpoint: str,
    console_rows: int = 20,
    index_format: str = "parquet",
    trigger: dict | None = None,
    write: Callable[..., None] = upsert_documents,
    **index_options,
) -> StreamingQuery:
    """One read of the tick topic feeding both the console and the search index.

    ``write`` stores a micro-batch, with the parameters of ``upsert_documents``; its
    errors end the query, and a restart repeats the batch.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        index_tick_batch(batch, batch_id, index_target, index_format, console_rows, write, **index_options)

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_tick_console(
    messages: DataFrame,
    checkpoint: str,
    rows: int = 20,
    trigger: dict | None = None,
    report: Callable[[int, int], None] | None = None,
) -> StreamingQuery:
    """Print the first ``rows`` decoded tick documents of each micro-batch.

    Every message is decoded where it is read; only the printed rows and the
    number of messages, which ``report`` gets with the batch's number, leave the
    executors. The checkpoint only records progress; it lives on shared storage
    like every other checkpoint, never in a machine-local temporary folder.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        docs = tick_documents(batch)
        print(f"Batch: {batch_id}")
        docs.show(rows, truncate=False)
        seen = Observation()
        docs.observe(seen, F.count(F.lit(1)).alias("messages")).write.format("noop").mode("append").save()
        if report:
            report(batch_id, seen.get["messages"])

    writer = messages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_tick_flat_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    dedupe: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append one row per trade element to a table, for later batch work."""
    flat = G.decode_ticks_flat(drop_redelivered(messages, dedupe))
    writer = (
        flat.writeStream.outputMode("append")
        .format(fmt)
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger, messages.sparkSession, state_partitions)


def start_bar_metrics(
    messages: DataFrame,
    publish_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    dedupe: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-ticker metrics current as bar messages arrive.

    The metric state (sums, extremes and the open keys) is kept in the state
    store across micro-batches; after each batch the finished metrics of the
    groups that batch changed go to ``publish_batch`` (update mode), which
    upserts them by (ticker, company type), for example with
    ``upsert_metric_documents``. The state holds one row per group, so it is
    bounded by the number of listed tickers, not by the stream.
    """
    bars = bar_records(drop_redelivered(messages, dedupe)).withColumn(M.TS, bar_time("time"))
    state = M.metric_state(M.non_null_keys(bars))
    metrics = M.finish_state(state)
    writer = metrics.writeStream.outputMode("update").foreachBatch(publish_batch).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, trigger, messages.sparkSession, state_partitions)


def upsert_metric_documents(
    batch: DataFrame, index_target: str, batch_id: int, index_format: str = "parquet", **index_options
) -> None:
    """Write changed metric rows to an index, one document per (ticker, company type)."""
    upsert_documents(batch, index_target, M.METRIC_KEYS, batch_id, fmt=index_format, **index_options)


#: How long after it happened a trade may reach the store; later ones are dropped.
LATEST_TRADE = "7 hours"


def trade_events(ticks: DataFrame) -> DataFrame:
    """Trades with valid times, with their local time and UTC event instant (``event_ts``)."""
    valid = ticks.where(tick_time_valid("time")).withColumn("_secs", clock_seconds("time"))
    local = F.timestamp_add("SECOND", F.col("_secs"), F.col("trade_date").cast("timestamp_ntz"))
    return valid.withColumn("event_time", local).withColumn("event_ts", exchange_instant("event_time"))


def minute_dedup(ticks: DataFrame, watermark: str = LATEST_TRADE) -> DataFrame:
    """Drop trades whose (ticker, minute) was already seen, across micro-batches.

    State per (ticker, minute) is dropped once the event-time watermark
    passes the minute; trades behind the watermark are dropped as late.
    """
    events = trade_events(ticks).withColumn("minute_ts", F.date_trunc("minute", "event_ts"))
    return events.withWatermark("minute_ts", watermark).dropDuplicates(["ticker", "minute_ts"])


def tick_per_minute_windows(ticks: DataFrame, watermark: str = LATEST_TRADE) -> DataFrame:
    """One-minute event-time windows per ticker keeping the latest trade (ties by largest seq).

    In append mode a window is emitted once the watermark passes its end, so the
    last seven hours wait for newer trades.
    """
    events = trade_events(ticks)
    trade = F.struct("seq", "trade_date", "time", "orderType", "investorType", "volume", "averagePrice",
                     "orderCount", "prevPriceChange")
    grouped = (
        events.withWatermark("event_ts", watermark)
        .groupBy("ticker", F.window("event_ts", "1 minute"))
        .agg(F.max_by(trade, F.struct("_secs", "seq")).alias("_t"))
    )
    return grouped.select(
        "ticker",
        F.col("window.start").alias("minute_start"),
        "_t.trade_date",
        "_t.seq",
        F.lpad("_t.time", 8, "0").alias("time"),
        "_t.orderType",
        "_t.investorType",
        "_t.volume",
        "_t.averagePrice",
        "_t.orderCount",
        "_t.prevPriceChange",
    )


def start_file_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a file sink with its own checkpoint."""
    writer = df.writeStream.outputMode("append").format(fmt).option("path", path).option(
        "checkpointLocation", checkpoint
    )
    return _start(writer, trigger, df.sparkSession, state_partitions)


def start_live_tick_feed(
    ticks: DataFrame,
    ticker: str,
    topic: str,
    checkpoint: str,
    page_size: int = 100,
    topic_target: str | None = None,
    topic_format: str = "parquet",
    trigger: dict | None = None,
    **publish_options,
) -> StreamingQuery:
    """Every trigger: the latest page of one ticker's trades, thinned to one per minute, published.

    Use ``trigger={"processingTime": "60 seconds"}`` for the once-a-minute
    feed. Each micro-batch is one poll: its newest ``page_size`` trades get
    session minutes, keep the latest trade per minute and go out as one
    keyed JSON message per trading day.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        page = K.latest_page(batch.where(F.col("ticker") == F.lit(ticker)), page_size)
        messages = K.encode_tick_messages(K.tick_per_minute(page)).select("key", "value")
        publish(messages, topic, target=topic_target, fmt=topic_format, **publish_options)

    writer = ticks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_until_any_stops(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Keep concurrent queries running until one of them stops, then stop the rest.

    For continuously triggered queries sharing a session: a failure or stop
    of either ends the work instead of leaving the other running unobserved.
    Only the given queries are watched (not others in the session); a failure
    is raised after the rest are stopped.
    """
    try:
        while all(q.isActive for q in queries):
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has drained its input; if one fails, stop the others and raise its error.

    A query that is done does not cut the others short.
    """
    try:
        while True:
            active = [q for q in queries if q.isActive]
            for q in queries:
                if q.exception() is not None:
                    raise RuntimeError(str(q.exception()))
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
