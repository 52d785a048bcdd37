"""Columns and values that the corpus jobs promise. All addresses and numbers are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

from tapeline.llm import jobs
from tapeline.session import fresh_dir

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def certain(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_personal_data(spark):
    chance = random.Random(9)
    digits = lambda n: "".join(chance.choices("0123456789", k=n))

    def card():
        start = digits(chance.choice([14, 15, 16, 18]))
        end = next(d for d in "0123456789" if luhn(start + d))
        return chance.choice([" ", "-", ""]).join(re.findall(".{1,4}", start + chance.choice([end, end, digits(1)])))

    parts = [lambda: f"a.{digits(2)}@ex-{digits(1)}.org", lambda: ".".join(str(chance.randrange(300)) for _ in range(chance.choice([4, 4, 5]))),
             card, lambda: f"+{digits(2)} ({digits(3)}) {digits(chance.randrange(1, 9))}-{digits(2)}", lambda: "é日本", lambda: digits(3), lambda: "x@y", lambda: "\n"]
    texts = [chance.choice([" ", ", ", "/"]).join(chance.choice(parts)() for _ in range(12)) for _ in range(400)] + [None, ""]
    root = fresh_dir(spark, "test-personal-data")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(root, "documents.parquet"))
    rows = jobs.personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        spans = {k: [m.span() for m in re.finditer(p, text) if certain(k, m[0])] for k, p in FORMATS.items()}
        assert [r[f"n_{k}"] for k in FORMATS] == [len(s) for s in spans.values()], text
        base = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r["spans"].split(","))


def test_toxicity_split_and_threshold(spark):
    chance = random.Random(2)
    word = lambda: "".join(chance.choices("abcdeghilmnorst", k=5))
    bad = lambda: chance.choice(["grumblefish", "snorkwobble"]) + chance.choice(["", "s", "er", "ing", "y"])
    texts = [" ".join([*(word() for _ in range(20)), *(bad() for _ in range(3 if i % 3 == 0 else 0))]) for i in range(200)] + [None]
    root = fresh_dir(spark, "test-toxicity")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    rows = jobs.toxicity_scores(spark, root).collect()
    assert len(rows) == 201
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 200]
    assert sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in held) > 0.9 * len(held)
