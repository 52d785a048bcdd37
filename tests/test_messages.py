"""Message jobs against a plain-Python decoder over the stored topics."""

import os

import pytest
from bruteforce import BAR_KINDS, TICK_KINDS, decode, distinct_messages, parse_strict, tick_time_ok
from compare import normalised
from pyspark.sql import functions as F

from tapeline.functions.payloads import decode_records, unwrap_json_string
from tapeline.plans import messages
from tapeline.schemas import BAR


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _path(data_dir, name):
    return os.path.join(data_dir, f"{name}.parquet")


def _coords(r):
    return (r["topic"], r["partition"], r["offset"])


def test_decode_bars(spark, data_dir):
    expected = []
    for m in distinct_messages(_path(data_dir, "bar_messages")):
        for pos, rec in decode(m["value"], BAR_KINDS) or []:
            expected.append((*_coords(m), pos, *[rec[k] for k in BAR_KINDS]))
    got = messages.decode_bars(spark, data_dir).collect()
    assert normalised(got) == normalised(expected)


def test_bar_rejects(spark, data_dir):
    expected = []
    for m in distinct_messages(_path(data_dir, "bar_messages")):
        if decode(m["value"], BAR_KINDS) is None:
            expected.append(_coords(m))
    got = messages.bar_message_rejects(spark, data_dir).select("topic", "partition", "offset").collect()
    assert normalised(got) == normalised(expected)


def test_unwrap_double_encoded(spark, data_dir):
    expected = []
    for m in distinct_messages(_path(data_dir, "bar_messages")):
        try:
            doc = parse_strict(bytes(m["value"]).decode("utf-8")) if m["value"] is not None else None
        except (ValueError, UnicodeDecodeError):
            doc = None
        if isinstance(doc, str):
            for pos, rec in decode(doc.encode("utf-8"), BAR_KINDS) or []:
                expected.append((*_coords(m), pos, *[rec[k] for k in BAR_KINDS]))
    got = messages.unwrap_double_encoded(spark, data_dir).collect()
    assert normalised(got) == normalised(expected)


def test_decode_ticks_flat_and_nested(spark, data_dir):
    flat, nested = [], []
    for m in distinct_messages(_path(data_dir, "tick_messages")):
        recs = decode(m["value"], TICK_KINDS)
        nested.append((*_coords(m), None if recs is None else [tuple(r[k] for k in TICK_KINDS) for _, r in recs]))
        for pos, rec in recs or []:
            flat.append((*_coords(m), pos, *[rec[k] for k in TICK_KINDS]))
    assert normalised(messages.decode_ticks_flat(spark, data_dir).collect()) == normalised(flat)
    got_nested = [(r.topic, r.partition, r.offset, None if r.jsonData is None else [tuple(x) for x in r.jsonData])
                  for r in messages.decode_ticks_nested(spark, data_dir).collect()]
    assert normalised(got_nested) == normalised(nested)


def test_message_time_and_minute_mismatch(spark, data_dir):
    times, mismatches = [], []
    for m in distinct_messages(_path(data_dir, "tick_messages")):
        recs = decode(m["value"], TICK_KINDS)
        first = None
        if recs and recs[0][0] == 1 and tick_time_ok(recs[0][1]["time"]):
            first = recs[0][1]["time"].rjust(8, "0")
        times.append((*_coords(m), first))
        for pos, rec in recs or []:
            t = rec["time"]
            expected = None
            if tick_time_ok(t):
                h, mi, _ = (int(x) for x in t.split(":"))
                expected = h * 60 + mi - 555
            if rec["total_minutes"] != expected:
                mismatches.append((*_coords(m), pos, t, rec["total_minutes"], expected))
    assert normalised(messages.message_time(spark, data_dir).collect()) == normalised(times)
    assert normalised(messages.tick_minute_mismatch(spark, data_dir).collect()) == normalised(mismatches)


def test_duplicate_and_time_reports_cover_both_topics(spark, data_dir):
    raw = messages.bar_time_normalise(spark, data_dir)
    assert raw.where("raw IS NULL").count() == 0
    assert raw.count() == raw.select("raw").distinct().count()


def test_text_after_a_json_value_is_rejected(spark):
    """Made-up payloads."""
    good = ['[{"open":1}]', ' {"open":1}\n', '[{"open":1},5]']
    bad = ['[{"open":1}] xyz', '{"open":1} x', '[{"open":1}],[{"open":2}]', '{"open":1},{"open":2}', '[{"open":1}]]',
           '{"open":1}]', '[{"open":1}', '"a" b', ""]
    texts = spark.createDataFrame([(t,) for t in good + bad], "text string")
    opens = F.transform(decode_records("text", BAR), lambda r: r["open"])
    got = {r["text"]: r["opens"] for r in texts.select("text", opens.alias("opens")).collect()}
    assert [got[t] for t in good] == [[1], [1], [1, None]]
    assert all(got[t] is None for t in bad)
    assert texts.where(unwrap_json_string("text").isNotNull()).count() == 0
