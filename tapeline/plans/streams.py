"""Streaming jobs run to completion over a captured topic or table.

Each job reads its input as a stream (a folder of files standing in for the
topic), runs with an ``availableNow`` trigger so it drains what is there and
stops, and returns what its sink holds afterwards. The same start functions
run continuously against Kafka with another trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.plans import ticks as ticks_sql
from tapeline.schemas import BAR, BAR_FIELDS, MESSAGE_ID, METRIC_KEYS, TICK
from tapeline.plans.sql import (
    BAR_JSON_FIELDS,
    BAR_TS,
    TICK_JSON_FIELDS,
    TICK_MESSAGE_ELEMENT,
    TICK_MINUTE,
    TICK_SECONDS,
    TICK_TIME_NORMALISED,
    TICK_TIME_OK,
    decoded_records_sql,
    metrics_sql,
)
from tapeline.session import fresh_dir, partitions_for
from tapeline.sinks.index import read_documents
from tapeline.sources.streams import file_messages, file_table_stream
from tapeline.sources.tables import read_bar_archive, table_partitions, table_path
from tapeline.streaming import ingest as S


def run_bar_ingest(
    spark: SparkSession,
    source: str,
    root: str,
    fmt: str = "json",
    partition_by_date: bool = False,
    max_files_per_trigger: int | None = None,
    dedupe: bool = True,
) -> str:
    """Drain the bar topic at ``source`` into ``<root>/archive``; return the archive path.

    ``max_files_per_trigger`` splits a large backlog into several micro-batches.
    ``dedupe=False`` suits records without offsets, which ``publish`` writes to folders.
    """
    archive = os.path.join(root, "archive")
    queries = S.start_bar_ingest(
        file_messages(spark, source, max_files_per_trigger=max_files_per_trigger),
        archive,
        os.path.join(root, "checkpoints"),
        quarantine_path=os.path.join(root, "quarantine"),
        fmt=fmt,
        partition_by_date=partition_by_date,
        dedupe=dedupe,
        state_partitions=partitions_for(spark, spark.read.parquet(source).count()),
    )
    S.await_all(queries)
    return archive


def bar_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar topic into a JSON-lines archive of flat bars and read the archive back."""
    root = fresh_dir(spark, "bar-ingest")
    archive = run_bar_ingest(spark, table_path(data_dir, "bar_messages"), root)
    return read_bar_archive(spark, archive, fmt="json")


def bar_ingest_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar topic into a Parquet archive partitioned by trading date; read it back."""
    root = fresh_dir(spark, "bar-ingest-parquet")
    archive = run_bar_ingest(spark, table_path(data_dir, "bar_messages"), root, fmt="parquet", partition_by_date=True)
    schema = T.StructType(BAR.fields + [T.StructField("trade_date", T.DateType())])
    return spark.read.schema(schema).parquet(archive).select(*BAR_FIELDS, "trade_date")


def bar_ingest_lost_offsets(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest a topic with gaps and report which offsets were lost, and how many bars came from the rest."""
    root = fresh_dir(spark, "lost-offsets")
    archive, received, report = (os.path.join(root, x) for x in ("archive", "received", "report"))
    S.await_all(S.start_bar_ingest(
        file_messages(spark, table_path(data_dir, "bar_capture"), max_files_per_trigger=max_files_per_trigger),
        archive,
        os.path.join(root, "checkpoints"),
        quarantine_path=os.path.join(root, "quarantine"),
        fmt="parquet",
        state_partitions=table_partitions(spark, data_dir, "bar_capture"),
        received_path=received,
    ))
    S.lost_offsets(spark.read.parquet(archive), spark.read.parquet(received)).write.parquet(report)
    return spark.read.parquet(report)


def run_tick_fanout(
    spark: SparkSession, source: str, root: str, console_rows: int = 20, max_files_per_trigger: int | None = None
) -> str:
    """Drain the tick topic at ``source`` to the console and an index; return the index path."""
    index = os.path.join(root, "index")
    query = S.start_tick_fanout(
        file_messages(spark, source, max_files_per_trigger=max_files_per_trigger),
        index,
        os.path.join(root, "checkpoint"),
        console_rows=console_rows,
    )
    S.await_all([query])
    return index


def tick_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tick messages to the console and a search index; return the index contents."""
    root = fresh_dir(spark, "tick-fanout")
    index = run_tick_fanout(spark, table_path(data_dir, "tick_messages"), root)
    return read_documents(spark, index, MESSAGE_ID)


def tick_console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch of decoded tick messages; return how many messages each held."""
    checkpoint, held = fresh_dir(spark, "tick-console"), {}
    source = file_messages(spark, table_path(data_dir, "tick_messages"))
    S.await_all([S.start_tick_console(source, checkpoint, report=held.__setitem__)])
    batches = [(batch_id, messages) for batch_id, messages in held.items() if messages]
    return spark.createDataFrame(batches, "batch_id bigint, messages bigint")


def tick_ingest_flat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tick messages into a flat trade table and read the table back."""
    root = fresh_dir(spark, "tick-flat")
    table = os.path.join(root, "table")
    query = S.start_tick_flat_ingest(
        file_messages(spark, table_path(data_dir, "tick_messages")),
        table,
        os.path.join(root, "checkpoint"),
        state_partitions=table_partitions(spark, data_dir, "tick_messages"),
    )
    S.await_all([query])
    return spark.read.parquet(table)


def run_bar_metrics(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> str:
    """Drain the bar topic at ``source`` into an index of per-ticker metrics; return the index path.

    Another run with the same ``root`` continues from its checkpoint: it reads
    new messages only and adds them to the metrics so far.
    """
    index = os.path.join(root, "index")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        S.upsert_metric_documents(batch, index, batch_id)

    query = S.start_bar_metrics(
        file_messages(spark, source, max_files_per_trigger=max_files_per_trigger),
        publish_batch,
        os.path.join(root, "checkpoint"),
        state_partitions=partitions_for(spark, spark.read.parquet(source).count()),
    )
    S.await_all([query])
    return index


def stream_bar_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-ticker metrics current while bar messages stream in; return them as they are at the end."""
    source, root = table_path(data_dir, "bar_messages"), fresh_dir(spark, "bar-metrics")
    return read_documents(spark, run_bar_metrics(spark, source, root, max_files_per_trigger), METRIC_KEYS)


def dual_stream_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bar ingest and the tick fan-out together in one session; report what each stored.

    Both queries drain their topic and stop by themselves here, and a failure
    of either ends both. Run continuously, the same queries go to
    ``run_until_any_stops``.
    """
    root = fresh_dir(spark, "dual-stream")
    bar_root = os.path.join(root, "bars")
    tick_root = os.path.join(root, "ticks")
    archive = os.path.join(bar_root, "archive")
    index = os.path.join(tick_root, "index")
    queries = S.start_bar_ingest(
        file_messages(spark, table_path(data_dir, "bar_messages")),
        archive,
        os.path.join(bar_root, "checkpoints"),
        quarantine_path=os.path.join(bar_root, "quarantine"),
        state_partitions=table_partitions(spark, data_dir, "bar_messages"),
    )
    queries.append(
        S.start_tick_fanout(
            file_messages(spark, table_path(data_dir, "tick_messages")),
            index,
            os.path.join(tick_root, "checkpoint"),
        )
    )
    S.await_all(queries)
    bars = read_bar_archive(spark, archive, fmt="json").agg(F.count(F.lit(1)).alias("rows"))
    docs = read_documents(spark, index, MESSAGE_ID).agg(F.count(F.lit(1)).alias("rows"))
    return bars.select(F.lit("bar_archive").alias("sink"), "rows").unionByName(
        docs.select(F.lit("tick_index").alias("sink"), "rows")
    )


def stream_minute_dedup(spark: SparkSession, data_dir: str, watermark: str = S.LATEST_TRADE) -> DataFrame:
    """Trades streamed with a watermark, keeping the first trade seen per ticker and minute."""
    root = fresh_dir(spark, "minute-dedup")
    out = os.path.join(root, "out")
    ticks = file_table_stream(spark, table_path(data_dir, "ticks"), TICK)
    kept = S.minute_dedup(ticks, watermark).select(
        "ticker", "trade_date", "minute_ts", "seq", "time", "orderType", "investorType", "volume",
        "averagePrice", "orderCount", "prevPriceChange",
    )
    checkpoint = os.path.join(root, "checkpoint")
    S.await_all([S.start_file_stream(kept, out, checkpoint, state_partitions=table_partitions(spark, data_dir, "ticks"))])
    return spark.read.parquet(out)


def stream_tick_per_minute(spark: SparkSession, data_dir: str, watermark: str = S.LATEST_TRADE) -> DataFrame:
    """Trades thinned by one-minute event-time windows, emitted as the watermark passes."""
    root = fresh_dir(spark, "tick-windows")
    out = os.path.join(root, "out")
    ticks = file_table_stream(spark, table_path(data_dir, "ticks"), TICK)
    S.await_all(
        [
            S.start_file_stream(
                S.tick_per_minute_windows(ticks, watermark),
                out,
                os.path.join(root, "checkpoint"),
                state_partitions=table_partitions(spark, data_dir, "ticks"),
            )
        ]
    )
    return spark.read.parquet(out)


def live_tick_feed(spark: SparkSession, data_dir: str, ticker: str = "KVX", page_size: int = 100) -> DataFrame:
    """Poll one ticker's latest page of trades per trigger, thin and publish; return the messages."""
    from tapeline.sinks.topic import read_published

    root = fresh_dir(spark, "live-feed")
    topic_dir = os.path.join(root, "topic")
    ticks = file_table_stream(spark, table_path(data_dir, "ticks"), TICK)
    query = S.start_live_tick_feed(
        ticks, ticker, "ticks_live", os.path.join(root, "checkpoint"), page_size=page_size, topic_target=topic_dir
    )
    S.await_all([query])
    return read_published(spark, topic_dir)


# Reference SQL (DuckDB dialect) for what the drained streams hold, over the stored topics.
_DECODED_BARS = decoded_records_sql("bar_messages", BAR_JSON_FIELDS)
_ARCHIVED = f"SELECT *, {BAR_TS} AS ts FROM ({_DECODED_BARS})"
BAR_INGEST_STREAM_SQL = (
    "SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, ticker, companyType "
    f"FROM ({_ARCHIVED})"
)
BAR_INGEST_PARQUET_SQL = (
    "SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, ticker, companyType, "
    f"CAST(ts AS DATE) AS trade_date FROM ({_ARCHIVED})"
)
TICK_INGEST_FLAT_STREAM_SQL = decoded_records_sql("tick_messages", TICK_JSON_FIELDS)
STREAM_BAR_METRICS_SQL = metrics_sql(source=f"({_DECODED_BARS})")
DUAL_STREAM_SESSION_SQL = f"""
SELECT 'bar_archive' AS sink, count(*) AS rows FROM ({_DECODED_BARS})
UNION ALL
SELECT 'tick_index' AS sink, count(*) AS rows FROM (SELECT DISTINCT topic, "partition", "offset" FROM tick_messages)
"""
LIVE_TICK_FEED_SQL = f"""
WITH page AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY trade_date DESC, {TICK_SECONDS} DESC, seq DESC) AS rn
                 FROM (SELECT DISTINCT * FROM ticks WHERE ticker = 'KVX' AND {TICK_TIME_OK}))
  WHERE rn <= 100
), thinned AS (
  SELECT ticker, trade_date, CAST({TICK_MINUTE} AS INTEGER) AS total_minutes, seq, {TICK_TIME_NORMALISED} AS time,
         orderType, investorType, volume, averagePrice, orderCount, prevPriceChange
  FROM (SELECT *, row_number() OVER (PARTITION BY trade_date, {TICK_MINUTE} ORDER BY {TICK_SECONDS} DESC, seq DESC) AS r
        FROM page) WHERE r = 1
)
SELECT ticker AS key, CAST(to_json(list({TICK_MESSAGE_ELEMENT} ORDER BY total_minutes DESC)) AS VARCHAR) AS value
FROM thinned GROUP BY ticker, trade_date
"""
STREAM_TICK_PER_MINUTE_SQL = f"""
WITH thinned AS (
  SELECT *, CAST(trade_date AS TIMESTAMP) + to_seconds((total_minutes + 555) * 60) - INTERVAL 7 HOUR AS minute_start
  FROM ({ticks_sql.TICK_PER_MINUTE_SQL})
), watermark AS (
  SELECT max(CAST(trade_date AS TIMESTAMP) + to_seconds({TICK_SECONDS}) - INTERVAL 7 HOUR) - INTERVAL 7 HOUR AS w
  FROM ticks WHERE {TICK_TIME_OK}
)
SELECT ticker, minute_start, trade_date, seq, time, orderType, investorType, volume, averagePrice, orderCount,
       prevPriceChange
FROM thinned WHERE minute_start + INTERVAL 1 MINUTE <= (SELECT w FROM watermark)
"""
BAR_INGEST_LOST_OFFSETS_SQL = f"""
WITH bars AS (
  SELECT topic, "partition", "offset", count(*) AS bars FROM ({decoded_records_sql("bar_capture", BAR_JSON_FIELDS)}) GROUP BY ALL
), present AS (
  SELECT topic, "partition", "offset", coalesce(bars, 0) AS bars,
         "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run,
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM bar_capture) LEFT JOIN bars USING (topic, "partition", "offset")
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, false AS lost, CAST(sum(bars) AS BIGINT) AS bars
FROM present GROUP BY topic, "partition", run
UNION ALL
SELECT topic, "partition", before + 1, "offset" - 1, true, 0 FROM present WHERE before < "offset" - 1
"""
