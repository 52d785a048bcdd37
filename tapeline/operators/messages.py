"""Broker messages: decode bar and tick payloads, quarantine what does not decode.

A captured topic can hold the same record twice (same topic, partition and
offset); such copies are identical, so ``distinct_records`` keeps one. A
message republished under a new offset is a new record and counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.payloads import (
    decode_records,
    decode_ticks_nested,
    payload_text,
    record_fields,
    tick_record,
    unwrap_json_string,
)
from tapeline.functions.times import bar_time, normalise_bar_time, normalise_tick_time, session_minute
from tapeline.schemas import BAR, BAR_FIELDS, MESSAGE_ID, TICK_RECORD, TICK_WIRE

TICK_FIELDS = [f.name for f in TICK_RECORD.fields]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are identical."""
    return messages.select(*MESSAGE_ID, "key", "value").distinct()


def _explode_records(df: DataFrame, records_col: str, fields: list[str]) -> DataFrame:
    """One row per record with its 1-based place in the array; non-object elements skipped.

    ``posexplode_outer`` keeps Catalyst from inferring a filter on the array's
    size, which it would push below the de-duplication and so parse every
    payload twice.
    """
    exploded = df.select(*MESSAGE_ID, F.posexplode_outer(records_col).alias("_pos", "_rec"))
    return exploded.where(F.col("_rec").isNotNull()).select(
        *MESSAGE_ID,
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_rec")[f].alias(f) for f in fields],
    )


def decode_bars(messages: DataFrame) -> DataFrame:
    """Flat bar rows, one per record, with the record's coordinates and position; time as found."""
    decoded = messages.select(*MESSAGE_ID, decode_records(payload_text("value"), BAR).alias("_records"))
    return _explode_records(decoded, "_records", BAR_FIELDS)


def published_bars(messages: DataFrame) -> DataFrame:
    """Decoded bars with ``published``, which orders them: message time, partition, offset and place in the array."""
    place = ["timestamp", "partition", "offset"]
    found = messages.select(*place, F.posexplode_outer(decode_records(payload_text("value"), BAR)).alias("place", "bar"))
    bars = found.where(F.col("bar").isNotNull()).select("bar.*", F.struct(*place, "place").alias("published"))
    return bars.withColumn("time", normalise_bar_time("time"))


def newest_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and time: of those from ``published_bars``, the one published last, nulls included.

    Copies of a message rank alike and give the same bar, so they need no
    separate removal.
    """
    keyed = bars.where(F.col("ticker").isNotNull() & F.col("time").isNotNull())
    newest = F.max_by(F.struct(*[f for f in BAR_FIELDS if f not in ("ticker", "time")]), "published")
    return keyed.groupBy("ticker", "time").agg(newest.alias("bar")).select("time", "ticker", "bar.*").select(*BAR_FIELDS)


def bar_versions(messages: DataFrame) -> DataFrame:
    """Every published version of a bar with the time span in which it was current (``valid_to`` null: still is).

    Of versions published at the same moment the last one counts, and a bar
    sent again unchanged starts no version.
    """
    values = [f for f in BAR_FIELDS if f not in ("ticker", "time")]
    bars = published_bars(messages).where(F.col("ticker").isNotNull() & F.col("time").isNotNull())
    sent = bars.groupBy("ticker", "time", F.col("published.timestamp").alias("valid_from")).agg(
        F.max_by(F.struct(*values), "published").alias("bar")
    )
    order = Window.partitionBy("ticker", "time").orderBy("valid_from")
    new = sent.withColumn("before", F.lag("bar").over(order)).where("not (bar <=> before)")
    ended = new.withColumn("valid_to", F.lead("valid_from").over(order))
    return ended.select(bar_time("time").alias("time"), "bar.*", "ticker", "valid_from", "valid_to").select(
        *BAR_FIELDS, "valid_from", "valid_to")


def field_types(messages: DataFrame) -> DataFrame:
    """Which fields and JSON types the records of each topic carry, how often, and when first and last.

    ``messages`` has each record of a topic once. A whole number beyond 64 bits or
    written with a fraction or an exponent is a ``number``, not an ``integer``.
    """
    found = messages.select("topic", "timestamp", F.explode(record_fields(payload_text("value"))).alias("record"))
    fields = found.select("topic", "timestamp", F.explode("record").alias("field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = {"VOID": "null", "BOOLEAN": "boolean", "BIGINT": "integer", "STRING": "string", "ARRAY": "array", "OBJECT": "object"}
    named = F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[kind], F.lit("number"))
    return fields.groupBy("topic", "field", named.alias("type")).agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def bar_rejects(messages: DataFrame) -> DataFrame:
    """Records whose payload does not decode at all, with key and value as text.

    Null, invalid UTF-8, invalid JSON (truncated, HTML, a leading byte-order
    mark) and JSON that is neither an array nor an object are rejects; an
    empty array, or one without objects, decodes to no bars but is not.
    """
    records = decode_records(payload_text("value"), BAR)
    return messages.where(records.isNull()).select(
        *MESSAGE_ID, F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def unwrap_double_encoded(messages: DataFrame) -> DataFrame:
    """Bars recovered from payloads that are a JSON string holding the bar array."""
    inner = unwrap_json_string(payload_text("value"))
    decoded = messages.select(*MESSAGE_ID, decode_records(inner, BAR).alias("_records")).where(
        F.col("_records").isNotNull()
    )
    return _explode_records(decoded, "_records", BAR_FIELDS)


def decode_ticks_nested_rows(messages: DataFrame) -> DataFrame:
    """One row per record: ``jsonData``, the decoded trades in array order (null if undecodable)."""
    return messages.select(*MESSAGE_ID, decode_ticks_nested(payload_text("value")).alias("jsonData"))


def decode_ticks_flat(messages: DataFrame) -> DataFrame:
    """One row per trade element with coordinates and 1-based position; polls are not merged."""
    wire = decode_records(payload_text("value"), TICK_WIRE)
    typed = F.transform(wire, lambda w: F.when(w.isNotNull(), tick_record(w)))
    decoded = messages.select(*MESSAGE_ID, typed.alias("_records"))
    return _explode_records(decoded, "_records", TICK_FIELDS)


def message_time(messages: DataFrame) -> DataFrame:
    """Time of each message's first element, ``HH:mm:ss``; null if it is no record or its time is invalid."""
    records = decode_records(payload_text("value"), TICK_WIRE)
    first = F.try_element_at(records, F.lit(1))
    return messages.select(*MESSAGE_ID, normalise_tick_time(first["time"]).alias("message_time"))


def minute_mismatches(flat_ticks: DataFrame) -> DataFrame:
    """Trade records whose producer-written session minute disagrees with their time."""
    expected = session_minute("time")
    return flat_ticks.select(
        *MESSAGE_ID, "position", "time", "total_minutes", expected.alias("expected")
    ).where(~F.col("total_minutes").eqNullSafe(F.col("expected")))


def duplicate_deliveries(*topics: DataFrame) -> DataFrame:
    """Records delivered more than once, with how many rows each has."""
    coords = None
    for t in topics:
        c = t.select(*MESSAGE_ID)
        coords = c if coords is None else coords.unionByName(c)
    return coords.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
