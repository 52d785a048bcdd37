"""Streams that correct what they delivered: any order and number of micro-batches gives the same rows.

All trades, bars and messages are made up for the tests.
"""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from compare import normalised
from pyspark.sql import functions as F

from tapeline import session
from tapeline.operators.offsets import offset_runs
from tapeline.plans import live as jobs
from tapeline.plans import streams
from tapeline.schemas import BAR, COMPANY, TICK
from tapeline.session import fresh_dir

DAY = dt.date(2026, 3, 2)


def made_trades(seed):
    """Trades around midnight and a lunch break, with copies, invalid times and missing values."""
    chance = random.Random(seed)
    rows = []
    for seq in range(500):
        day = DAY + dt.timedelta(days=chance.choice([0, 1, 1, 2]))
        second = chance.choice([chance.randrange(0, 40), 86_399 - chance.randrange(0, 40), 33_300 + chance.randrange(0, 900)])
        clock = f"{second // 3600}:{second // 60 % 60:02}:{second % 60:02}" if chance.random() > 0.05 else chance.choice([None, "", "25:00:00", "09:15:01.5"])
        price = chance.choice([None, *(float(p) for p in range(100, 120))])
        rows.append((seq, chance.choice("AAB"), day, clock, None, None, chance.choice([None, 100, 200]), price, None, None, None))
    rows += chance.sample(rows, 60)
    chance.shuffle(rows)
    return rows


def at(row):
    if row[3] is None or len(row[3]) not in (7, 8) or row[3].startswith("25"):
        return None
    h, m, s = map(int, row[3].split(":"))
    return dt.datetime.combine(row[2], dt.time(h, m, s))


def stored(spark, batches, **tables):
    """A data folder whose tables are written as ``batches`` files each."""
    root = fresh_dir(spark, "test-live")
    for name, (rows, schema) in tables.items():
        for i in range(batches):
            part = rows[i::batches]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("batches", [1, 5])
def test_minute_bars_from_trades(spark, batches):
    rows = made_trades(batches)
    companies = [(2, "A", "LATER", None, None, None, None, None), (1, "A", "FIRST", None, None, None, None, None)]
    root = stored(spark, batches, ticks=(rows, TICK))
    spark.createDataFrame(companies, COMPANY).write.parquet(os.path.join(root, "companies.parquet"))
    minutes = defaultdict(list)
    for row in {r[0]: r for r in rows if at(r)}.values():
        minutes[row[1], at(row).replace(second=0)].append((at(row), row[0], row[7], row[6]))
    expected = []
    for (ticker, minute), trades in minutes.items():
        prices = [t[2] for t in sorted(trades) if t[2] is not None] or [None]
        volumes = [t[3] for t in trades if t[3] is not None]
        high, low = (max(prices), min(prices)) if prices[0] is not None else (None, None)
        expected.append((str(minute), prices[0], high, low, prices[-1], sum(volumes) if volumes else None, ticker, "FIRST" if ticker == "A" else None))
    got = jobs.live_minute_bars(spark, root, max_files_per_trigger=1)
    assert normalised(got.collect()) == normalised(expected)


@pytest.mark.parametrize("batches", [1, 5])
def test_bursts(spark, batches):
    rows = made_trades(10 + batches)
    runs = []
    for ticker in "AB":
        trades = sorted((at(r), r[0], r[6]) for r in {r[0]: r for r in rows if at(r) and r[1] == ticker}.values())
        for i, trade in enumerate(trades):
            if not i or trade[0] - trades[i - 1][0] > dt.timedelta(seconds=10):
                runs.append((ticker, []))
            runs[-1][1].append(trade)
    volume = lambda run: sum(t[2] or 0 for t in run) if any(t[2] for t in run) else None
    expected = [(ticker, run[0][0], run[-1][0], len(run), volume(run)) for ticker, run in runs if len(run) > 1]
    assert any(r[1].date() < r[2].date() for r in expected)
    got = jobs.trading_bursts(spark, stored(spark, batches, ticks=(rows, TICK)), max_files_per_trigger=1)
    assert normalised(got.collect()) == normalised(expected)


@pytest.mark.parametrize("batches", [1, 4])
def test_a_report_is_withdrawn_once_bars_and_trades_agree(spark, batches):
    bar = lambda time, volume, ticker="A": (time, 1, 1, 1, 1, volume, ticker, None)
    trade = lambda seq, time, volume: (seq, "A", DAY, time, None, None, volume, 1.0, None, None, None)
    bars = [bar("2026-03-02 09:15:00", 300), bar("2026-03-02 09:16:00", 100), bar("2026-03-02 09:16:00", 80), bar("junk", 5),
            bar("2026-03-02 09:17:00", 5), bar("2026-03-02 09:18:00", None), bar("2026-03-02 09:19:00", 0), bar("2026-03-02 09:15:00", 1, None)]
    ticks = [trade(1, "9:15:07", 100), trade(2, "09:16:01", 90), trade(2, "09:16:01", 90), trade(3, "09:18:00", None), trade(4, "09:15:59", 200),
             trade(5, "09:20:00", 7), trade(6, "09:19:00", None), trade(7, None, 1)]
    got = jobs.bar_trade_reconciliation(spark, stored(spark, batches, bar_archive=(bars, BAR), ticks=(ticks, TICK)), max_files_per_trigger=1)
    found = {(r["minute"].minute, r["bar_volume"], r["traded_volume"]) for r in got.collect()}
    assert found == {(16, 100, 90), (17, 5, None), (19, 0, None), (20, None, 7)}


@pytest.mark.parametrize("job", [jobs.live_minute_bars, jobs.trading_bursts, jobs.bar_trade_reconciliation, streams.stream_tick_per_minute])
def test_state_is_on_disk_in_partitions_that_do_not_grow(spark, monkeypatch, job):
    made = []
    for module in (jobs, streams):
        monkeypatch.setattr(module, "fresh_dir", lambda *a: made.append(fresh_dir(*a)) or made[-1])
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    rows = made_trades(3)
    root = stored(spark, 1, ticks=(rows, TICK), bar_archive=([], BAR), companies=([], COMPANY))
    job(spark, root)
    state = os.path.join(made[-1].removeprefix("file:"), "checkpoint", "state", "0")
    parts = [p for p in os.listdir(state) if p.isdigit()]
    assert len(parts) == -(-len(rows) // 50)
    assert all(any(f.endswith((".changelog", ".zip")) for f in os.listdir(os.path.join(state, p))) for p in parts)


@pytest.mark.parametrize("piece", [1, 3, 10, 1000])
def test_offset_runs_join_across_pieces(spark, piece):
    present = [0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 19, 20, 29, 30, 31, 50]
    frame = spark.createDataFrame([("t", p, o + p, 2) for p in (0, 1) for o in present], "topic string, partition int, offset long, bars long")
    runs = [(0, 7, 16), (9, 11, 6), (19, 20, 4), (29, 31, 6), (50, 50, 2)]
    gaps = [(8, 8), (12, 18), (21, 28), (32, 49)]
    expected = [("t", p, a + p, b + p, False, n) for p in (0, 1) for a, b, n in runs] + [("t", p, a + p, b + p, True, 0) for p in (0, 1) for a, b in gaps]
    assert normalised(offset_runs(frame, piece).collect()) == normalised(expected)
    assert offset_runs(frame.where(F.col("offset") < 0)).count() == 0
