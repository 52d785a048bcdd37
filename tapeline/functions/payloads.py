"""Decoding and encoding of message payloads: UTF-8 JSON arrays of records.

A payload decodes when it is valid UTF-8 holding strict JSON (white space
around it is fine, a byte-order mark is not) that is an array or a single
object. Object elements of an array are records; other elements are skipped
but keep their place, so a record's position is its place in the array.
Fields match by exact name; an integer field takes only a JSON integer within
64 bits, a string field takes a number as its text (an integer exactly as
written; a fraction or exponent as Java writes that double, e.g. ``1.0E300``).
Spark's parser stops after one complete value, so a payload is parsed as the
first of two elements. The second is a mark that no payload can contain: text
after the payload's value parts the two or keeps the parser from the mark.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.schemas import TICK_WIRE

# Strict JSON: no single quotes, no NaN or Infinity tokens, no comments.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Encoding keeps null fields, so every record shows every field.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Binary payload as text; null when it is null or not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


#: Drawn anew by every process, so that data can't hold it.
MARK = uuid.uuid4().hex


def _alone(text: Column, mark, parse: Callable[[Column], Column], marked: Callable[[Column], Column]) -> Column:
    """The parsed payload if nothing follows it, else null.

    ``parse`` reads an array of two elements of one type; ``mark`` is the second
    one, of that type and holding ``MARK``, and ``marked`` finds it there. The array is computed once.
    """
    pair = parse(F.concat(F.lit("["), text, F.lit(f",{json.dumps(mark)}]")))
    return F.transform(F.array(pair), lambda found: F.when((F.size(found) == 2) & marked(found[1]), found[0]))[0]


def decode_records(text: Column | str, record: T.StructType) -> Column:
    """``array<record>`` of a payload's elements, or null when it does not decode.

    Elements that are not objects come out as null entries so that positions
    are kept. Most payloads take the single ``from_json`` pass; only an array
    that mixes objects with other values falls back to reading each element
    as a variant and decoding the objects one by one.
    """
    text = _col(text)
    single = text.rlike(r"^[ \t\r\n]*\{")
    name = next(f.name for f in record.fields if f.dataType == T.StringType())

    def parse(kind: T.DataType, mark, marked: Callable[[Column], Column]) -> Column:
        return _alone(text, mark, lambda pair: F.from_json(pair, T.ArrayType(kind), JSON_READ_OPTIONS), marked)

    def elements(kind: T.DataType, mark, marked: Callable[[Column], Column]) -> Column:
        return parse(T.ArrayType(kind), [mark], lambda found: marked(F.get(found, F.lit(0))))

    in_record = {name: MARK}, lambda found: found[name] == MARK
    single_record = parse(record, *in_record)
    one = F.transform(F.array(single_record), lambda found: F.when(found.isNotNull(), F.array(found)))[0]
    # Element texts keep numbers as the parser read them (123.0 stays a
    # fraction); the variant view tells objects from strings that merely
    # look like one.
    variants = elements(T.VariantType(), MARK, lambda found: F.try_variant_get(found, "$", "string") == MARK)
    kinds = F.transform(variants, lambda e: F.schema_of_variant(e))
    per_element = F.transform(
        elements(T.StringType(), MARK, lambda found: found == MARK),
        lambda t, i: F.when(kinds[i].startswith("OBJECT"), F.from_json(t, record, JSON_READ_OPTIONS)),
    )
    return F.when(single, one).otherwise(F.coalesce(elements(record, *in_record), per_element))


def record_fields(text: Column | str) -> Column:
    """``array<map<string,variant>>``: the fields of each record, whatever they are; null or empty when the payload does not decode."""
    text = _col(text)
    value = _alone(
        text, MARK, lambda pair: F.from_json(pair, T.ArrayType(T.VariantType()), JSON_READ_OPTIONS),
        lambda found: F.try_variant_get(found, "$", "string") == MARK,
    )
    single = text.rlike(r"^[ \t\r\n]*\{")
    elements = F.when(single, F.array(value)).otherwise(F.try_variant_get(value, "$", "array<variant>"))
    return records_only(F.transform(elements, lambda e: F.try_variant_get(e, "$", "map<string,variant>")))


def records_only(records: Column) -> Column:
    """The records of a decoded array, dropping the null entries of non-objects."""
    return F.filter(records, lambda r: r.isNotNull())


def unwrap_json_string(text: Column | str) -> Column:
    """Inner text of a payload that is one JSON string literal; null otherwise.

    This recovers double-encoded payloads, where a producer serialised an
    already serialised array.
    """
    value = _alone(
        _col(text), MARK, lambda pair: F.try_variant_get(F.try_parse_json(pair), "$", "array<variant>"),
        lambda found: F.try_variant_get(found, "$", "string") == MARK,
    )
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def strict_int(text: Column) -> Column:
    """An integer written as a JSON integer or as a string holding one; else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` date text as a date; anything else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def tick_record(wire: Column) -> Column:
    """Convert a decoded wire trade into the typed trade record."""
    return F.struct(
        wire["ticker"].alias("ticker"),
        wire["time"].alias("time"),
        wire["orderType"].alias("orderType"),
        wire["investorType"].alias("investorType"),
        wire["volume"].alias("volume"),
        wire["averagePrice"].alias("averagePrice"),
        wire["orderCount"].alias("orderCount"),
        wire["prevPriceChange"].alias("prevPriceChange"),
        strict_int(wire["total_minutes"]).alias("total_minutes"),
        strict_date(wire["trade_date"]).alias("trade_date"),
        wire["seq"].alias("seq"),
    )


def decode_ticks_nested(text: Column | str) -> Column:
    """Decoded trades of a tick payload, in array order; null when it does not decode."""
    records = records_only(decode_records(text, TICK_WIRE))
    return F.transform(records, tick_record)


def encode_records(records: Column) -> Column:
    """A JSON array text of records, nulls written as null."""
    return F.to_json(records, JSON_WRITE_OPTIONS)
