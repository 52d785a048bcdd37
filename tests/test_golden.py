"""Hand-checked cases for metrics, time handling and payload decoding.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from tapeline.functions import payloads, times
from tapeline.operators import metrics as M
from tapeline.schemas import BAR, TICK_WIRE

BARS = [
    ("2024-01-08 09:17:00", 110, 120, 105, 118, 30, "AAA", "X"),  # out of order
    ("2024-01-08 09:15:00", 100, 104, 95, 102, 10, "AAA", "X"),  # true first bar
    ("2024-01-08 09:16:00", 102, 111, 90, 109, 20, "AAA", "X"),  # lowest low
    (None, 999, 100, 100, 100, 1, "AAA", "X"),  # null time counts in totals only
    ("2024-01-08 09:15:00", 300, 310, 290, 305, 5, "BBB", "Y"),  # single bar
    ("2024-01-08 09:15:00", 300, 310, 290, 305, 5, "BBB", "Y"),  # its replay
    ("2024-01-08 09:15:00", 0, 10, 0, 5, 7, "CCC", "X"),  # zero open
    ("2024-01-08 09:15:00", None, 12, 8, 10, None, "DDD", "X"),  # null first open
    ("2024-01-08 09:16:00", 10, 11, 9, 10, 4, "DDD", "X"),  # a later open is not promoted
    ("2024-01-08 09:15:00", 800, 801, 800, 800, 1, "EEE", "Y"),  # rounding tie
    ("2024-01-08 09:16:00", 799, 800, 799, 799, 1, "EEE", "Y"),  # growth -0.125
    ("2024-01-08 09:15:00", 50, 55, 45, 50, 9, "FFF", None),  # null key, left out
    ("2024-01-08T09:15:00.900", 70, 75, 65, 70, 1, "GGG", "Z"),  # 'T' and a fraction
    ("2024-01-08 09:15:00", 60, 75, 65, 70, 1, "GGG", "Z"),  # same time, smaller open wins
    ("2024-01-08 09:15:00", None, 75, 65, 70, 1, "GGG", "Z"),  # a null open never wins
]

T = dt.datetime


def _metrics(spark, rows):
    out = M.ticker_metrics(spark.createDataFrame(rows, BAR)).collect()
    return {r.ticker: r for r in out}


def test_metric_golden_rows(spark):
    m = _metrics(spark, BARS)
    assert set(m) == {"AAA", "BBB", "CCC", "DDD", "EEE", "GGG"}
    a = m["AAA"]
    assert (a.total_volume, a.max_high, a.min_low) == (61, 120.0, 90.0)
    assert (a.first_time, a.first_open_value, a.end_time, a.end_open_value) == (
        T(2024, 1, 8, 9, 15),
        100.0,
        T(2024, 1, 8, 9, 17),
        110.0,
    )
    assert (a.price_range_percent, a.growth) == (30.0, 10.0)
    b = m["BBB"]
    assert (b.total_volume, b.price_range_percent, b.growth) == (10, 6.67, 0.0)
    c = m["CCC"]
    assert (c.first_open_value, c.price_range_percent, c.growth) == (0.0, None, None)
    d = m["DDD"]
    assert (d.total_volume, d.first_open_value, d.end_open_value, d.growth) == (4, None, 10.0, None)
    e = m["EEE"]
    assert (e.price_range_percent, e.growth) == (0.25, -0.13)
    g = m["GGG"]
    assert (g.first_time, g.first_open_value, g.end_open_value) == (T(2024, 1, 8, 9, 15), 60.0, 60.0)


def test_open_keys_cover_extreme_values(spark):
    big, small = 2**63 - 1, -(2**63)
    rows = [
        ("2024-01-08 09:15:00", big, 1, 1, 1, 1, "A", "X"),
        ("2024-01-08 09:15:00", small, 1, 1, 1, 1, "A", "X"),
        ("2024-01-08 09:16:00", big, 1, 1, 1, 1, "A", "X"),
        ("0001-01-01 00:00:00", 5, 1, 1, 1, 1, "B", "X"),
        ("9999-12-31 23:59:59", 7, 1, 1, 1, 1, "B", "X"),
    ]
    first = {r.ticker: r for r in M.first_open(spark.createDataFrame(rows, BAR)).collect()}
    last = {r.ticker: r for r in M.last_open(spark.createDataFrame(rows, BAR)).collect()}
    assert first["A"].first_open_value == small and last["A"].end_open_value == big
    assert first["B"].first_open_value == 5 and last["B"].end_open_value == 7


def test_bar_time_parsing(spark):
    cases = {
        "2024-01-08T09:15:00.250": "2024-01-08 09:15:00",
        "2024-01-08": "2024-01-08 00:00:00",
        "2024-01-08 09:15:00": "2024-01-08 09:15:00",
        "bad": None,
        "2024-02-30 10:00:00": None,
        "2024-01-08 24:00:00": None,
        "2024-01-08 9:15:00": None,
        " 2024-01-08 09:15:00": None,
        "08/01/2024 09:15": None,
        "2024-01-08 09:15:00\n": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.n for r in df.select("raw", times.normalise_bar_time("raw").alias("n")).collect()}
    assert got == cases


def test_tick_time_and_session_minute(spark):
    cases = {
        "09:00:00": ("09:00:00", -15),
        "09:15:59": ("09:15:59", 0),
        "10:16:54": ("10:16:54", 61),
        "13:00:00": ("13:00:00", 225),
        "9:15:00": ("09:15:00", 0),
        "0:00:00": ("00:00:00", -555),
        "25:00:00": (None, None),
        "": (None, None),
        "--:--:--": (None, None),
        "10:01:02.500": (None, None),
        "10:60:00": (None, None),
        "009:15:00": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    out = df.select("raw", times.normalise_tick_time("raw").alias("n"), times.session_minute("raw").alias("m"))
    assert {r.raw: (r.n, r.m) for r in out.collect()} == cases


def test_previous_week_and_monday(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 15),), (dt.date(2024, 1, 21),), (dt.date(2024, 1, 1),), (dt.date(2024, 3, 6),),
         (dt.date(2024, 1, 17),)],
        "d date",
    )
    start, end = times.previous_week("d")
    got = {r.d: (r.s, r.e, r.m) for r in df.select("d", start.alias("s"), end.alias("e"),
                                                   times.week_monday("d").alias("m")).collect()}
    assert got[dt.date(2024, 1, 15)][:2] == (dt.date(2024, 1, 8), dt.date(2024, 1, 14))
    assert got[dt.date(2024, 1, 21)][:2] == (dt.date(2024, 1, 8), dt.date(2024, 1, 14))
    assert got[dt.date(2024, 1, 1)][:2] == (dt.date(2023, 12, 25), dt.date(2023, 12, 31))
    assert got[dt.date(2024, 3, 6)][:2] == (dt.date(2024, 2, 26), dt.date(2024, 3, 3))
    assert got[dt.date(2024, 1, 17)][2] == dt.date(2024, 1, 15)


def test_payload_decoding_cases(spark):
    cases = [
        ('[{"time":"t","open":1}]', [("t", 1)]),
        ('{"time":"t","open":1}', [("t", 1)]),
        ("[]", []),
        ("[null]", [None]),
        ("[1, 2]", [None, None]),
        ('[1, {"time":"t","open":2}]', [None, ("t", 2)]),
        ('[{"time":61,"open":1.0}]', [("61", None)]),
        ('[{"time":"t","open":"5"}]', [("t", None)]),
        ('[{"time":"t","open":99999999999999999999}]', [("t", None)]),
        ('[{"Time":"t","open":3000000000}]', [(None, 3000000000)]),
        ('  [{"time":"t","open":1}]\n', [("t", 1)]),
        ('"[{\\"time\\":\\"t\\"}]"', None),
        ("﻿[]", None),
        ("[{'time':'t'}]", None),
        ('[{"time":"t"', None),
        ("<html>gateway timeout</html>", None),
        ("5", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    rec = payloads.decode_records(F.col("v"), BAR)
    out = {r.i: r.r for r in df.select("i", rec.alias("r")).collect()}
    for i, (_, expected) in enumerate(cases):
        got = out[i]
        got = None if got is None else [None if x is None else (x.time, x.open) for x in got]
        assert got == expected, cases[i][0]


def test_invalid_utf8_is_not_decoded(spark):
    df = spark.createDataFrame([(bytearray(b"\xff[]"),), (bytearray(b"[]"),)], "v binary")
    got = [r.t for r in df.select(payloads.payload_text("v").alias("t")).collect()]
    assert got == [None, "[]"]


def test_unwrap_and_tick_fields(spark):
    inner = '[{"ticker":"A","time":"9:15:00","total_minutes":"61","trade_date":"2024-01-08","volume":2500.0}]'
    df = spark.createDataFrame([('"' + inner.replace('"', '\\"') + '"',), (inner,)], "v string")
    un = df.select(payloads.unwrap_json_string("v").alias("u")).collect()
    assert un[0].u == inner and un[1].u is None
    nested = spark.createDataFrame([(inner,)], "v string").select(payloads.decode_ticks_nested("v").alias("j"))
    t = nested.first().j[0]
    assert (t.total_minutes, t.trade_date, t.volume) == (61, dt.date(2024, 1, 8), None)
    assert TICK_WIRE["total_minutes"].dataType.simpleString() == "string"


def test_tick_json_array_files(spark, tmp_path_factory):
    from tapeline.session import fresh_dir
    from tapeline.sources.tables import read_tick_json_arrays

    # A pretty-printed poll of made-up trades, newest first, as a vendor dump stores it.
    poll = [
        {"ticker": "ZQA", "time": "13:05:20", "orderType": "BUY", "investorType": "MID", "volume": 640,
         "averagePrice": 1234.5, "orderCount": 3, "prevPriceChange": 7.5, "total_minutes": 230},
        {"ticker": "ZQA", "time": "09:20:01", "orderType": "SELL", "investorType": "RETAIL", "volume": 55,
         "averagePrice": 1227.0, "orderCount": 2, "prevPriceChange": 0.0, "total_minutes": 5},
    ]
    import json
    import os

    folder = fresh_dir(spark, "test-json-arrays")
    os.makedirs(folder)
    with open(os.path.join(folder, "poll.json"), "w") as fh:
        json.dump(poll, fh, indent=2)
    rows = read_tick_json_arrays(spark, folder).select(
        "time", "total_minutes", times.session_minute("time").alias("m")
    ).collect()
    assert sorted((r.time, r.total_minutes, r.m) for r in rows) == [("09:20:01", "5", 5), ("13:05:20", "230", 230)]
