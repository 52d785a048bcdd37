"""Message jobs over captured topics: decoding, quarantine, duplicates and time checks.

A captured topic can hold exact copies of a record. Jobs that keep every
record de-duplicate the records before decoding; jobs that keep a few
columns or a few records de-duplicate their output instead. Copies give
identical output rows (the coordinates are part of every row), so the
result is the same, and only the small output crosses the network rather
than every payload.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import normalise_bar_time
from tapeline.operators import bars as B
from tapeline.operators import messages as G
from tapeline.plans.sql import (
    BAR_JSON_FIELDS,
    BAR_MESSAGE_ELEMENT,
    BAR_MESSAGE_ORDER,
    BAR_TS,
    TICK_JSON_FIELDS,
    decoded_payloads,
    decoded_records_sql,
    json_field,
)
from tapeline.schemas import MESSAGE_ID
from tapeline.session import fresh_dir
from tapeline.sources.tables import Tables, read_bar_archive


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat bar rows decoded from the bar topic, with record coordinates and positions."""
    return G.decode_bars(G.distinct_records(Tables(spark, data_dir).bar_messages()))


def bar_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar records whose payload does not decode at all."""
    return G.bar_rejects(Tables(spark, data_dir).bar_messages()).distinct()


def bar_archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bar archive from the topic, so that weeks sent again no longer count twice.

    Decodes every message once into ``published``, then writes ``archive`` (one bar per ticker and minute), ``undecodable`` (messages)
    and ``unusable`` (bars without ticker or time) to a new folder; returns the archive.
    """
    root = fresh_dir(spark, "bar-rebuild")
    messages = Tables(spark, data_dir).bar_messages()
    G.published_bars(messages).write.parquet(os.path.join(root, "published"))
    bars = spark.read.parquet(os.path.join(root, "published"))
    G.bar_rejects(messages).distinct().write.parquet(os.path.join(root, "undecodable"))
    bars.where("ticker is null or time is null").distinct().write.parquet(os.path.join(root, "unusable"))
    G.newest_bars(bars).write.parquet(os.path.join(root, "archive"))
    return read_bar_archive(spark, os.path.join(root, "archive"))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of every bar, with the time span in which it was current."""
    return G.bar_versions(Tables(spark, data_dir).bar_messages())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and types the messages of each topic carry, and since when."""
    t = Tables(spark, data_dir)
    topics = t.bar_messages().unionByName(t.tick_messages()).unionByName(t.bar_capture())
    return G.field_types(topics.select(*MESSAGE_ID, "timestamp", "value").distinct())


def unwrap_double_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars recovered from double-encoded bar payloads."""
    return G.unwrap_double_encoded(Tables(spark, data_dir).bar_messages()).distinct()


def decode_ticks_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tick record holding its decoded trades, kept nested."""
    return G.decode_ticks_nested_rows(G.distinct_records(Tables(spark, data_dir).tick_messages()))


def decode_ticks_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trade element of the tick topic."""
    return G.decode_ticks_flat(G.distinct_records(Tables(spark, data_dir).tick_messages()))


def message_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of the first trade of each tick record."""
    return G.message_time(Tables(spark, data_dir).tick_messages()).distinct()


def tick_minute_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick records whose producer-written session minute disagrees with their time."""
    flat = G.decode_ticks_flat(Tables(spark, data_dir).tick_messages())
    return G.minute_mismatches(flat).distinct()


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once on either topic."""
    t = Tables(spark, data_dir)
    return G.duplicate_deliveries(t.bar_messages(), t.tick_messages())


def bar_time_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct bar time text of the archive and the bar topic, with its normalised form."""
    t = Tables(spark, data_dir)
    archived = t.bar_archive().select("time")
    published = G.decode_bars(t.bar_messages()).select("time")
    raw = archived.unionByName(published).where(F.col("time").isNotNull()).distinct()
    return raw.select(F.col("time").alias("raw"), normalise_bar_time("time").alias("normalised"))


def encode_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived bars encoded as one keyed JSON message per ticker and trading day."""
    return B.encode_bar_messages(Tables(spark, data_dir).bar_archive())


# Reference SQL (DuckDB dialect) for the jobs above, over the stored tables.
DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM (SELECT topic, "partition", "offset" FROM bar_messages
      UNION ALL SELECT topic, "partition", "offset" FROM tick_messages)
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""
_TICK_TIME_OK = "regexp_full_match({x}, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
DECODE_BARS_SQL = decoded_records_sql("bar_messages", BAR_JSON_FIELDS)
DECODE_TICKS_FLAT_SQL = decoded_records_sql("tick_messages", TICK_JSON_FIELDS)
BAR_MESSAGE_REJECTS_SQL = f"""
WITH {decoded_payloads("bar_messages")}
SELECT topic, "partition", "offset", TRY(decode(key)) AS key, t AS value
FROM payloads WHERE jt IS NULL OR jt NOT IN ('ARRAY', 'OBJECT')
"""
_INNER_TEXT = (
    "CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'VARCHAR' "
    "THEN json_extract_string(TRY(decode(value)), '$') END"
)
UNWRAP_DOUBLE_ENCODED_SQL = decoded_records_sql("bar_messages", BAR_JSON_FIELDS, text=_INNER_TEXT)
_FIRST_TIME = json_field("time", "str")
MESSAGE_TIME_SQL = f"""
WITH {decoded_payloads("tick_messages")},
first_elements AS (SELECT topic, "partition", "offset", e FROM elements WHERE position = 1)
SELECT p.topic, p."partition", p."offset",
       CASE WHEN json_type(f.e) = 'OBJECT' AND {_TICK_TIME_OK.format(x=_FIRST_TIME)}
            THEN lpad({_FIRST_TIME}, 8, '0') END AS message_time
FROM payloads p LEFT JOIN first_elements f
  ON p.topic = f.topic AND p."partition" = f."partition" AND p."offset" = f."offset"
"""
TICK_MINUTE_MISMATCH_SQL = f"""
SELECT topic, "partition", "offset", position, time, total_minutes, expected
FROM (SELECT *, CASE WHEN {_TICK_TIME_OK.format(x="time")}
                     THEN CAST(split_part(time, ':', 1) AS INTEGER) * 60
                          + CAST(split_part(time, ':', 2) AS INTEGER) - 555 END AS expected
      FROM ({DECODE_TICKS_FLAT_SQL}))
WHERE total_minutes IS DISTINCT FROM expected
"""
BAR_TIME_NORMALISE_SQL = f"""
WITH {decoded_payloads("bar_messages")},
texts AS (
  SELECT time FROM bar_archive
  UNION SELECT {json_field("time", "str")} AS time FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT time AS raw, strftime({BAR_TS}, '%Y-%m-%d %H:%M:%S') AS normalised
FROM (SELECT DISTINCT time FROM texts WHERE time IS NOT NULL)
"""
_TICK_STRUCT = "{" + ", ".join(f"'{f}': {json_field(f, k)}" for f, k in TICK_JSON_FIELDS) + "}"
DECODE_TICKS_NESTED_SQL = f"""
WITH {decoded_payloads("tick_messages")},
records AS (
  SELECT topic, "partition", "offset", position, {_TICK_STRUCT} AS rec
  FROM elements WHERE json_type(e) = 'OBJECT'
)
SELECT p.topic, p."partition", p."offset",
       CASE WHEN p.jt IN ('ARRAY', 'OBJECT')
            THEN list_filter(list(r.rec ORDER BY r.position), lambda x: x IS NOT NULL) END AS jsonData
FROM payloads p
LEFT JOIN records r ON p.topic = r.topic AND p."partition" = r."partition" AND p."offset" = r."offset"
GROUP BY p.topic, p."partition", p."offset", p.jt
"""
ENCODE_BAR_MESSAGES_SQL = f"""
SELECT ticker AS key, trade_date,
       CAST(to_json(list({BAR_MESSAGE_ELEMENT} ORDER BY {BAR_MESSAGE_ORDER})) AS VARCHAR) AS value
FROM (SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, ticker, companyType,
             CAST(ts AS DATE) AS trade_date
      FROM (SELECT *, {BAR_TS} AS ts FROM bar_archive) WHERE ticker IS NOT NULL AND ts IS NOT NULL)
GROUP BY ticker, trade_date
"""
BAR_ARCHIVE_REBUILD_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume, ticker, companyType
FROM (SELECT *, {BAR_TS} AS ts FROM ({decoded_records_sql("bar_messages", BAR_JSON_FIELDS)}))
JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS published FROM bar_messages)
  USING (topic, "partition", "offset")
WHERE ticker IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY ticker, ts ORDER BY published DESC, "partition" DESC, "offset" DESC, position DESC) = 1
"""
BAR_VERSION_HISTORY_SQL = f"""
WITH sent AS (
  SELECT ts AS time, open, high, low, close, volume, ticker, companyType, published
  FROM (SELECT *, {BAR_TS} AS ts FROM ({decoded_records_sql("bar_messages", BAR_JSON_FIELDS)}))
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS published FROM bar_messages)
    USING (topic, "partition", "offset")
  WHERE ticker IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, ts, published ORDER BY "partition" DESC, "offset" DESC, position DESC) = 1
), changed AS (
  SELECT *, {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 't': companyType}} AS bar FROM sent
  QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, time ORDER BY published)
)
SELECT time, open, high, low, close, volume, ticker, companyType, published AS valid_from,
       lead(published) OVER (PARTITION BY ticker, time ORDER BY published) AS valid_to
FROM changed
"""


def _field_types_sql(table: str) -> str:
    return f"""
SELECT topic, field, type, count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (
  WITH {decoded_payloads(table)},
  fields AS (SELECT topic, "partition", "offset", e, unnest(json_keys(e)) AS field FROM elements WHERE json_type(e) = 'OBJECT'),
  typed AS (SELECT *, e -> field AS value, json_type(e -> field) AS jt FROM fields)
  SELECT topic, "timestamp", field, CASE
    WHEN jt IN ('BIGINT', 'UBIGINT') AND TRY_CAST(CAST(value AS VARCHAR) AS BIGINT) IS NOT NULL THEN 'integer'
    WHEN jt IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
    WHEN jt = 'VARCHAR' THEN 'string' ELSE lower(jt) END AS type
  FROM typed JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM {table}) USING (topic, "partition", "offset")
) GROUP BY ALL
"""


PAYLOAD_SCHEMA_DRIFT_SQL = " UNION ALL ".join(f"({_field_types_sql(t)})" for t in ("bar_messages", "tick_messages", "bar_capture"))
