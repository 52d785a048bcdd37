"""Randomly generated payloads decode the same in Spark and in the plain-Python decoder.

The payloads are made up for the test: well-formed arrays and objects with
fields of every JSON type, plus truncated, byte-order-marked, double-encoded
and non-JSON variants.
"""

import json
import random

from bruteforce import BAR_KINDS, TICK_KINDS, decode
from pyspark.sql import functions as F

from tapeline.functions.payloads import decode_records, payload_text
from tapeline.schemas import BAR


def _value(rng):
    kind = rng.randrange(12)
    if kind == 0:
        return None
    if kind == 1:
        return rng.randint(-1000, 100000)
    if kind == 2:
        return rng.choice([2**31 + 5, -(2**63), 2**63 - 1, 2**64, 10**20])
    if kind == 3:
        return rng.choice([123.0, 2500.0, -0.5, 1e300, 3.25])
    if kind == 4:
        return rng.choice(["5", "61", "-3", "x", "", "2024-01-08", "2024-02-30", "9:15:00", "1.5"])
    if kind == 5:
        return rng.choice([True, False])
    if kind == 6:
        return {"nested": 1}
    if kind == 7:
        return [1, 2]
    return rng.choice(["2024-01-08 09:15:00", "KVX", "BNK", "10:16:54", 61, "61"])


def _record(rng, fields):
    rec = {}
    for f in fields:
        if rng.random() < 0.85:
            rec[f] = _value(rng)
    if rng.random() < 0.1:
        rec["Extra"] = 1
    return rec


def _payload(rng, fields):
    shape = rng.randrange(10)
    if shape == 0:
        doc = _record(rng, fields)
    elif shape == 1:
        doc = [rng.choice([None, 1, "s", [1], _record(rng, fields)]) for _ in range(rng.randint(0, 4))]
    else:
        doc = [_record(rng, fields) for _ in range(rng.randint(0, 5))]
    text = json.dumps(doc)
    damage = rng.randrange(14)
    if damage == 0 and len(text) > 2:
        text = text[: rng.randint(1, len(text) - 1)]
    elif damage == 1:
        text = "﻿" + text
    elif damage == 2:
        text = json.dumps(text)
    elif damage == 3:
        text = "<html>gateway timeout</html>"
    elif damage == 4:
        text = "  \n" + text + "\n "
    elif damage == 5:
        return None
    elif damage == 6:
        return b"\xff\xfe" + text.encode()
    return text.encode("utf-8")


def _same_field(a, b):
    if a == b:
        return True
    try:
        return isinstance(a, str) and isinstance(b, str) and float(a) == float(b)
    except ValueError:
        return False


def _same_records(got, expected):
    if len(got) != len(expected):
        return False
    for (gp, gv), (ep, ev) in zip(sorted(got, key=lambda x: x[0]), sorted(expected, key=lambda x: x[0])):
        if gp != ep or not all(_same_field(a, b) for a, b in zip(gv, ev)):
            return False
    return True


def _check(spark, kinds, schema, seed):
    rng = random.Random(seed)
    payloads = [_payload(rng, list(kinds)) for _ in range(400)]
    df = spark.createDataFrame([(i, bytearray(p) if p is not None else None) for i, p in enumerate(payloads)],
                               "i int, v binary")
    recs = decode_records(payload_text("v"), schema)
    rows = df.select("i", F.posexplode_outer(recs).alias("pos", "r"))
    got = {}
    undecoded = set()
    for r in rows.collect():
        if r.pos is None:
            if r.r is None and r.i not in got:
                got.setdefault(r.i, [])
            continue
        got.setdefault(r.i, [])
        if r.r is not None:
            got[r.i].append((r.pos + 1, tuple(r.r)))
    nulls = {r.i for r in df.where(recs.isNull()).select("i").collect()}
    for i, p in enumerate(payloads):
        expected = decode(p, kinds)
        if expected is None:
            undecoded.add(i)
            continue
        exp_rows = [(pos, tuple(rec[k] for k in kinds)) for pos, rec in expected]
        assert _same_records(got.get(i, []), exp_rows), (p, got.get(i))
    assert nulls == undecoded


def _tick_check(spark, seed):
    rng = random.Random(seed)
    payloads = [_payload(rng, list(TICK_KINDS)) for _ in range(300)]
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p in payloads], "v binary")
    from tapeline.functions.payloads import decode_ticks_nested

    got = [r.j for r in df.select(decode_ticks_nested(payload_text("v")).alias("j")).collect()]
    for p, g in zip(payloads, got):
        expected = decode(p, TICK_KINDS)
        if expected is None:
            assert g is None, p
        else:
            assert _same_records(list(enumerate(tuple(x) for x in g)),
                                 list(enumerate(tuple(rec[k] for k in TICK_KINDS) for _, rec in expected))), p


def test_bar_payloads_fuzz(spark):
    for seed in (1, 2, 3, 6, 7):
        _check(spark, BAR_KINDS, BAR, seed)


def test_tick_payloads_fuzz(spark):
    for seed in (4, 5):
        _tick_check(spark, seed)
