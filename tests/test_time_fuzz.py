"""Time parsing agrees with a plain-Python reading on generated text.

The strings are made up for the test: well-formed, almost well-formed and
broken date-times and clock times.
"""

import datetime as dt
import random
import re

from tapeline.functions import times


def _bar_reference(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?)?", text)
    if not m:
        return None
    y, mo, d = (int(x) for x in m.group(1, 2, 3))
    h, mi, s = (int(x) for x in m.group(4, 5, 6)) if m.group(4) else (0, 0, 0)
    try:
        t = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return f"{t.year:04d}-{t.month:02d}-{t.day:02d} {t.hour:02d}:{t.minute:02d}:{t.second:02d}"


def _tick_reference(text):
    if text is None:
        return None, None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text)
    if not m:
        return None, None
    h, mi, s = (int(x) for x in m.groups())
    if h > 23 or mi > 59 or s > 59:
        return None, None
    return f"{h:02d}:{mi:02d}:{s:02d}", h * 60 + mi - 555


def _bar_text(rng):
    y = rng.choice(["2026", "2024", "1999", "0001", "9999", "26", "20261"])
    mo = rng.choice(["01", "02", "12", "13", "00", "1"])
    d = rng.choice(["01", "28", "29", "30", "31", "32", "9"])
    text = f"{y}-{mo}-{d}"
    if rng.random() < 0.8:
        sep = rng.choice([" ", "T", "  ", "t", "_"])
        clock = f"{rng.choice(['00', '09', '23', '24', '9'])}:{rng.choice(['00', '15', '59', '60'])}:" \
                f"{rng.choice(['00', '30', '59', '61'])}"
        text += sep + clock + rng.choice(["", "", ".250", ".9", ".", "Z", "+07:00", "\n"])
    return rng.choice([text, text, text, " " + text, text + " ", None, "bad", ""])


def _tick_text(rng):
    h = rng.choice(["0", "9", "09", "10", "23", "24", "25", "009", ""])
    m = rng.choice(["00", "05", "59", "60", "5"])
    s = rng.choice(["00", "07", "59", "60", "5"])
    text = f"{h}:{m}:{s}" + rng.choice(["", "", "", ".500", " ", "\n"])
    return rng.choice([text, text, text, None, "--:--:--", ""])


def test_bar_time_matches_reference(spark):
    rng = random.Random(11)
    texts = [_bar_text(rng) for _ in range(1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.n for r in df.select("i", times.normalise_bar_time("t").alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _bar_reference(t), repr(t)


def test_tick_time_matches_reference(spark):
    rng = random.Random(12)
    texts = [_tick_text(rng) for _ in range(1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", times.normalise_tick_time("t").alias("n"), times.session_minute("t").alias("m"))
    got = {r.i: (r.n, r.m) for r in out.collect()}
    for i, t in enumerate(texts):
        assert got[i] == _tick_reference(t), repr(t)
