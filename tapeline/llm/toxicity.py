"""Toxicity scores from subword vectors, so that misspelt words resemble the words they hide.

Each word is a bag of character n-grams hashed to vectors, a text is the mean of
its words, and a linear softmax classifies it. Vectors and softmax are trained
together in numpy on a bounded sample of labelled texts. Since the classifier is
linear, each word adds one number to a text's score; workers remember these, so
scoring whole texts is mostly looking up words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters, with any digits and symbols between them that mask others.
WORD = re.compile(r"[^\W\d_]+(?:[\d*@$!#]+[^\W\d_]+)*")

#: Lengths of character n-grams, with < and > marking a word's ends.
SIZES = (4, 5, 6)
BUCKETS = 1 << 17
DIMENSIONS = 2

#: N-grams in fewer distinct words than this are left out: one word says too little about its parts.
RARE = 2

#: Largest numbers of toxic and of other texts to train on, and of characters in such a text.
TRAINING_TOXIC = 2_000
TRAINING_OTHER = 5_000
TRAINING_CHARS = 10_000

#: Distinct words whose share a worker remembers.
REMEMBERED_WORDS = 500_000


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of the words, and for each n-gram the position of its word."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    buckets, owners = [], []
    for n in SIZES:
        if len(codes) < n:
            continue
        value = np.full(len(codes) - n + 1, n, dtype=np.uint64)
        for k in range(n):
            value = (value ^ codes[k : len(codes) - n + 1 + k]) * np.uint64(0x100000001B3)
            value ^= value >> np.uint64(29)
        inside = owner[: len(value)] == owner[n - 1 :]
        buckets.append((value[inside] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[: len(value)][inside])
    return np.concatenate(buckets or [np.zeros(0, np.int64)]), np.concatenate(owners or [np.zeros(0, np.int64)])


class Means:
    """A sparse matrix whose rows average the rows of another: groups of members, some counted repeatedly."""

    def __init__(self, group: np.ndarray, member: np.ndarray, count: np.ndarray, groups: int, members: int):
        total = np.bincount(group, count, minlength=groups)
        weight = (count / total[group]).astype(np.float32)
        self.shape = (groups, members)
        self.there = self._ordered(group, member, weight)
        self.back = self._ordered(member, group, weight)

    @staticmethod
    def _ordered(to: np.ndarray, by: np.ndarray, weight: np.ndarray) -> tuple:
        order = np.argsort(to, kind="stable")
        rows, starts = np.unique(to[order], return_index=True)
        return rows, starts, by[order], weight[order, None]

    @staticmethod
    def _sum(parts: tuple, values: np.ndarray, n: int) -> np.ndarray:
        rows, starts, by, weight = parts
        out = np.zeros((n, values.shape[1]), np.float32)
        if len(rows):
            out[rows] = np.add.reduceat(values[by] * weight, starts, axis=0)
        return out

    def of(self, values: np.ndarray) -> np.ndarray:
        return self._sum(self.there, values, self.shape[0])

    def gradient(self, values: np.ndarray) -> np.ndarray:
        return self._sum(self.back, values, self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram bucket adds to the log-odds of a text, and the log-odds of a text without words."""

    shares: np.ndarray
    start: float

    def word_shares(self, words: list[str]) -> np.ndarray:
        """The log-odds each word would have as a text of its own, less the start value."""
        buckets, owner = ngrams(words)
        total = np.bincount(owner, self.shares[buckets], minlength=len(words))
        return total / np.maximum(np.bincount(owner, minlength=len(words)), 1)

    def scores(self, texts: list[str], known: dict[str, float]) -> np.ndarray:
        """Probability that each text is toxic. ``known`` keeps word shares between calls."""
        words = [WORD.findall(t.lower()) for t in texts]
        every = set().union(*words)
        new = list(every - known.keys())
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(every)
        known.update(zip(new, self.word_shares(new).tolist()))
        share = known.__getitem__
        odds = np.array([self.start + (sum(map(share, w)) / len(w) if w else 0.0) for w in words])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def train(texts: list[str], toxic: list[int], steps: int = 60, rate: float = 3.0, seed: int = 7) -> ToxicityModel:
    """Fit n-gram vectors and the softmax together by full-batch Adam on the log loss.

    Without texts the model says 0 for everything short of certainty; with one
    class only it leans to that class.
    """
    bags = [Counter(WORD.findall(t.lower())) for t in texts]
    index = {w: i for i, w in enumerate(dict.fromkeys(w for bag in bags for w in bag))}
    if not index:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -5.0)
    doc = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    word = np.fromiter((index[w] for bag in bags for w in bag), np.int64)
    count = np.fromiter((n for bag in bags for n in bag.values()), np.float64)
    docs = Means(doc, word, count, len(bags), len(index))
    buckets, owner = ngrams(list(index))
    common = np.bincount(buckets, minlength=BUCKETS)[buckets] >= RARE
    buckets, owner = buckets[common], owner[common]
    words = Means(owner, buckets, np.ones(len(owner)), len(index), BUCKETS)

    random = np.random.default_rng(seed)
    target = np.eye(2, dtype=np.float32)[np.asarray(toxic, dtype=int)]
    values = [random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 1, (DIMENSIONS, 2)), np.zeros((1, 2))]
    values = [v.astype(np.float32) for v in values]
    mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        vectors, softmax, start = values
        means = docs.of(words.of(vectors))
        logits = means @ softmax + start
        likely = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = (likely / likely.sum(axis=1, keepdims=True) - target) / len(bags)
        slopes = [words.gradient(docs.gradient(wrong @ softmax.T)), means.T @ wrong, wrong.sum(axis=0, keepdims=True)]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            fixed = mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-9)
            values[i] = values[i] - rate * fixed
    vectors, softmax, start = values
    shares = np.where(np.bincount(buckets, minlength=BUCKETS) >= RARE, vectors @ (softmax[:, 1] - softmax[:, 0]), 0)
    return ToxicityModel(shares.astype(np.float32), float(start[0, 1] - start[0, 0]))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of labelled documents, picked by hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).
    Toxic texts are rarer than others but the sample takes many of them, so the
    start value is set back to the odds among all labels.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = lambda toxic, most: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    picked = pick(1, TRAINING_TOXIC).union(pick(0, TRAINING_OTHER))
    short = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    rows = short.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
    model = train([r["text"] for r in rows], [r["toxic"] for r in rows])
    toxic = sum(r["toxic"] for r in rows)
    if not 0 < toxic < len(rows):
        return model
    shift = math.log(total[1] / total[0]) - math.log(toxic / (len(rows) - toxic))
    return ToxicityModel(model.shares, model.start + shift)


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is likelier toxic) of each row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = shared.value.scores(part.column("text").to_pylist(), known)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], ["key", "score"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(rate, f"key {kind}, score double").withColumnRenamed("key", key)
