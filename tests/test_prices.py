"""Price jobs against brute-force versions. All trades, bars and messages are made up for the tests."""

import datetime as dt
import json
import random
import statistics
from collections import Counter

import pytest
from compare import normalised
from tapeline.operators import activity, prices
from tapeline.operators import messages as G
from tapeline.operators import ticks as K
from tapeline.schemas import BAR, INDEX_MEMBER, MESSAGE, TICK

DAY = dt.datetime(2026, 3, 6)  # a Friday


def made_bars(seed):
    """Bars of two tickers over a weekend and lunch breaks; minutes repeat, disagree or lack values."""
    chance = random.Random(seed)
    value = lambda: chance.choice([None, 0, *range(50, 90, 10)])
    rows = []
    for _ in range(250):
        minute = DAY + dt.timedelta(days=chance.choice([0, 0, 3]), minutes=chance.choice([555, 689, 780, 884, chance.randrange(540, 900)]))
        rows.append((str(minute), value(), value(), value(), value(), value(), chance.choice(["A", "A", "B", None]), None))
    return [*rows, *rows[:20], ("2026-03-06T10:00:00.5", 1, 2, 1, 2, 3, "A", None), ("junk", 1, 1, 1, 1, 1, "A", None), (None, 1, 1, 1, 1, 1, "A", None)]


def parsed(text):
    try:
        return dt.datetime.fromisoformat(text).replace(microsecond=0)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("span", [60, 3600])
def test_last_bar_before_each_trade(spark, span):
    chance = random.Random(span)
    bars = made_bars(span)
    ticks = []
    for seq in range(300):
        at = DAY + dt.timedelta(days=chance.choice([-1, 0, 0, 3]), seconds=60 * chance.randrange(540, 900) + chance.choice([0, 59, 30]))
        ticks.append((seq, chance.choice("ABC"), at.date(), str(at.time()), None, None, 1, chance.choice([None, 60.0, 75.5]), None, None, None))
    expected = []
    for t in ticks:
        at = dt.datetime.combine(t[2], dt.time.fromisoformat(t[3]))
        seen = [(parsed(b[0]), -b[4]) for b in bars if b[6] == t[1] and b[4] is not None and parsed(b[0]) and parsed(b[0]) + dt.timedelta(minutes=1) <= at]
        time, close = (max(seen)[0], -max(seen)[1]) if seen else (None, None)
        expected.append((t[0], t[1], at, t[7], time, close, (t[7] - close) / close * 100 if close and t[7] is not None else None))
    got = prices.price_deviation(spark.createDataFrame(ticks + ticks[:9], TICK), spark.createDataFrame(bars, BAR), span)
    assert normalised(got.collect()) == normalised(expected)
    assert {type(r[4]) for r in expected} == {dt.datetime, type(None)}


def test_bars_without_holes(spark):
    bars = made_bars(3)
    got = {(r["ticker"], r["time"]): r for r in prices.even_bars(spark.createDataFrame(bars, BAR)).collect()}
    inside = lambda t: 555 <= t.hour * 60 + t.minute < 690 or 780 <= t.hour * 60 + t.minute < 885
    minutes = {}
    for b in bars:
        time = parsed(b[0])
        if b[6] and time and inside(time):
            minutes.setdefault((b[6], time.replace(second=0)), []).append(b)
    days = {t.date() for _, t in minutes}
    for ticker in "AB":
        held = sorted(t for x, t in minutes if x == ticker)
        start = lambda t: t - dt.timedelta(minutes=t.minute % 5)
        grid = [dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=m) for d in sorted(days) for m in (*range(555, 690, 5), *range(780, 885, 5))]
        grid = [t for t in grid if start(held[0]) <= t <= start(held[-1])]
        assert sorted(t for x, t in got if x == ticker) == grid
        before = None
        for t in grid:
            rows = [minutes[ticker, m] for m in held if start(m) == t]
            values = lambda i, pick: [pick(v) for r in rows if (v := [b[i] for b in r if b[i] is not None])]
            opens, highs, lows, closes, volumes = values(1, min), values(2, max), values(3, min), values(4, min), values(5, max)
            close = closes[-1] if closes else before
            open_ = opens[0] if opens else before
            ends = [x for x in (open_, close) if x is not None] or [None]
            r = got[ticker, t]
            assert (r["open"], r["close"], r["volume"]) == (open_, close, sum(volumes))
            assert (r["high"], r["low"]) == (max(highs) if highs else max(ends), min(lows) if lows else min(ends))
            before = close


def test_activity_of_any_range_comes_from_daily_summaries(spark):
    chance = random.Random(2)
    days = [dt.date(2026, 3, 2) + dt.timedelta(days=d) for d in range(9)]
    rows = [(seq, f"T{chance.randrange(300)}", chance.choice(days), None, None, None, chance.choice([None, *range(2000)]), None, None, None, None) for seq in range(20_000)]
    summaries = activity.daily_activity(spark.createDataFrame(rows + rows[:500], TICK))
    assert summaries.count() == len(days)
    asked = [(days[0], days[-1]), (days[2], days[2]), (days[3], days[6]), (dt.date(2020, 1, 1), dt.date(2020, 1, 5))]
    for r in activity.range_activity(summaries, spark.createDataFrame(asked, "from_date date, to_date date")).collect():
        inside = [x for x in rows if r["from_date"] <= x[2] <= r["to_date"]]
        tickers, volumes = len({x[1] for x in inside}), sorted(x[6] for x in inside if x[6] is not None)
        assert r["trades"] == len(inside) and abs(r["tickers"] - tickers) <= max(1, 0.05 * tickers)
        for q, found in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            if not volumes:
                assert found is None
                continue
            ranks = [i for i, v in enumerate(volumes, 1) if v == found]
            off = max(1, 0.01 * len(volumes))
            assert ranks and ranks[0] - off <= q * len(volumes) <= ranks[-1] + off


def message(offset, minute, value, topic="bars"):
    return None, value.encode(), topic, 0, offset, dt.datetime(2026, 3, 2, 10, minute), 0


def test_versions_of_a_bar(spark):
    bar = lambda close, time="2026-03-02 09:15:00": {"time": time, "ticker": "A", "close": close}
    sent = [(1, 0, [bar(1)]), (2, 5, [bar(1), bar(7, "x")]), (3, 9, [bar(2), bar(3)]), (4, 9, [bar(4)]), (5, 20, [bar(None)]), (6, 21, [bar(4)]), (7, 30, bar(4))]
    rows = [message(offset, minute, json.dumps(value)) for offset, minute, value in sent]
    got = G.bar_versions(spark.createDataFrame([*rows, rows[0]], MESSAGE)).orderBy("valid_from").collect()
    assert [(r["close"], r["valid_from"].minute, r["valid_to"] and r["valid_to"].minute) for r in got] == [(1, 0, 9), (4, 9, 20), (None, 20, 21), (4, 21, None)]


def test_text_after_the_value_never_decodes(spark):
    good = ['[{"ticker":"A"}]', ' {"ticker":"A"}\n', '[{"ticker":"A"},null]', '[null,{"ticker":"A"},5]']
    bad = [v + tail for v in ('[{"ticker":"A"}]', '{"ticker":"A"}') for tail in (",null] xyz", ",null]", ",5] x", ",[]]", ',"x":3', "]", " x", ',{"ticker":"B"}', ',[{"ticker":"B"}]]')]
    frame = spark.createDataFrame([message(i, 0, v) for i, v in enumerate(good + bad)], MESSAGE)
    assert Counter(r["offset"] for r in G.decode_bars(frame).collect()) == Counter(range(len(good)))
    assert {r["offset"] for r in G.bar_rejects(frame).collect()} == set(range(len(good), len(good + bad)))
    types = {(r["field"], r["type"], r["records"]) for r in G.field_types(frame).collect()}
    assert types == {("ticker", "string", len(good))}


def test_field_types(spark):
    values = ['[{"a":1,"b":1.0,"c":1e3,"d":99999999999999999999,"e":null,"f":"1","g":[],"h":{"a":1},"i":true}, 7]', '{"a":"x"}', '{"a":2}', "no", "[]"]
    frame = spark.createDataFrame([message(i, i, v) for i, v in enumerate(values)], MESSAGE)
    got = {(r["field"], r["type"]): (r["records"], r["first_seen"].minute, r["last_seen"].minute) for r in G.field_types(frame).collect()}
    once = {("b", "number"), ("c", "number"), ("d", "number"), ("e", "null"), ("f", "string"), ("g", "array"), ("h", "object"), ("i", "boolean")}
    assert got == dict.fromkeys(once, (1, 0, 0)) | {("a", "integer"): (2, 0, 2), ("a", "string"): (1, 1, 1)}


def test_daily_prices_returns_and_index_levels(spark):
    chance = random.Random(11)
    days = [dt.date(2026, 3, d) for d in (2, 3, 4, 5, 6, 9)]
    ticks = []
    for seq in range(400):
        time = chance.choice(["9:15:00", "14:44:59", "10:00:00", "nonsense", None])
        price = chance.choice([None, 0.0, *(100.0 + p for p in range(9))])
        ticks.append((seq, chance.choice("ABCD"), chance.choice(days), time, None, None, chance.choice([None, 10, 20]), price, None, None, None))
    members = [("X", "A", days[0], None), ("X", "B", days[1], days[4]), ("X", "B", days[5], None), ("X", "C", days[2], None), ("X", "C", days[2], None), ("Y", "D", days[3], None)]
    frame = spark.createDataFrame(ticks + ticks[:50], TICK)
    valid = lambda t: t[3] and t[3][0].isdigit()
    clock = lambda t: (t[3].rjust(8, "0"), t[0])

    def price(ticker, day, least):
        held = [t for t in ticks if t[1] == ticker and t[2] == day and valid(t) and t[7] is not None and t[7] >= least]
        return max(held, key=clock)[7] if held else None

    changes = {}
    for ticker in "ABCD":
        before = None
        for day in days:
            now = price(ticker, day, 1)
            if now and before:
                changes[ticker, day] = now / before - 1
            before = now or before
    levels, expected = {"X": 100.0, "Y": 100.0}, []
    for day in days:
        for code in "XY":
            inside = {m[1] for m in members if m[0] == code and m[2] <= day and (m[3] is None or m[3] > day)}
            found = [changes[t, day] for t in inside if (t, day) in changes]
            if found:
                levels[code] *= 1 + sum(found) / len(found)
                expected.append((code, day, len(found), levels[code]))
    listed = spark.createDataFrame(members, INDEX_MEMBER)
    assert normalised(K.index_levels(frame, listed).collect()) == normalised(expected)

    pairs = []
    for a, b in (("A", "B"), ("A", "C"), ("B", "C")):
        both = [(changes[a, d], changes[b, d]) for d in days if (a, d) in changes and (b, d) in changes]
        if len(both) > 1:
            pairs.append((a, b, len(both), statistics.correlation(*zip(*both))))
    got = K.return_correlation(frame, listed.where("index_code = 'X'"))
    assert normalised(got.collect()) == normalised(pairs)

    for r in K.daily_summary(frame).collect():
        held = [t for t in ticks if t[1] == r["ticker"] and t[2] == r["trade_date"]]
        valued = [t for t in held if t[6] is not None and t[7] is not None]
        earlier = [p for d in days if d < r["trade_date"] and (p := price(r["ticker"], d, 0)) is not None]
        assert (r["trades"], r["last_price"], r["previous_price"]) == (len(held), price(r["ticker"], r["trade_date"], 0), earlier[-1] if earlier else None)
        assert r["volume"] == (sum(t[6] or 0 for t in held) or None)
        assert r["traded_value"] == (sum(t[6] * t[7] for t in valued) if valued else None)
