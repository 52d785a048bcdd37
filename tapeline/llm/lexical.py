"""Ranked lexical search over an index of strata: documents whose lengths weigh the same.

A term's part in a score depends only on how often a document holds it and on the
document's stratum, the normaliser m made from its length. So the index keeps
each stratum's postings ordered by term and frequency, works out one impact per
frequency, and knows from each term's highest frequency what a query can score
in the stratum at most. Strata are visited by that bound, best first, until none
can beat the k-th score found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.graphs import stored

#: Byte by byte: A-Z lower-cased, other ASCII letters and digits and all non-ASCII text kept, the rest a space.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)

#: Text bytes split into terms at a time.
PIECE_BYTES = 1 << 20

#: Query terms, counted per item, that are searched for in one pass; more items take more passes.
PASS_TERMS = 50_000

RESULT = "item_id bigint, doc_id bigint, score bigint"


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists that stay small however long the text is."""
    marked, start = text.translate(TERM_BYTES), 0
    while start < len(marked):
        end = marked.find(b" ", start + PIECE_BYTES)
        end = len(marked) if end < 0 else end
        yield marked[start:end].split()
        start = end


@dataclass(frozen=True)
class Queries:
    """Items with the numbers of their terms: those of item i are ``terms[starts[i] : starts[i + 1]]``."""

    ids: list[int]
    starts: np.ndarray
    terms: np.ndarray
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, rows: list) -> Queries:
        numbers: dict[bytes, int] = {}
        terms = [numbers.setdefault(bytes(t), len(numbers)) for row in rows for t in row["terms"]]
        starts = np.cumsum([0, *(len(row["terms"]) for row in rows)])
        return cls([row["item_id"] for row in rows], starts, np.array(terms, np.int64), numbers)


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item_id`` and its different ``terms``; items without any are left out."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({t for part in term_lists(x.as_py()) for t in part}) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])

    rows = items.select(F.col(f"`{key}`").cast("bigint").alias("item_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    found = rows.where("item_id is not null and text is not null").mapInArrow(split, "item_id bigint, terms array<binary>")
    return found.select("item_id", F.explode("terms").alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def matches(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and the numbers and frequencies of those in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                n, held = 0, Counter()
                for part in term_lists(text.as_py()):
                    n += len(part)
                    held.update(map(vocabulary.get, part))
                held.pop(None, None)
                lengths.append(n)
                terms.append(list(held.keys()))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "counts"],
            )

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>").where("n > 0")


class Stratum:
    """Postings of documents with one normaliser, ordered by term and then by frequency."""

    def __init__(self, m: int, docs: np.ndarray, owners: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        order = np.lexsort((counts, terms))
        frequencies, which = np.unique(counts[order], return_inverse=True)
        impacts = 1_000_000_000 * frequencies // (1000 * frequencies + 20 * m)
        self.docs, self.owners = docs, owners[order]
        self.parts = weights[terms[order]] * impacts[which]
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.first))
        self.most = np.zeros(len(weights), np.int64)
        self.most[held] = self.parts[self.first[held + 1] - 1]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The score of every document; sums stay below 2**53, so adding them as doubles is exact."""
        begin, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        places = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owners[places], self.parts[places], len(self.docs)).astype(np.int64)


def strata(batch: pa.RecordBatch, weights: np.ndarray) -> Iterator[Stratum]:
    """The strata of a batch that is ordered by ``m``."""
    m, docs = batch.column("m").to_numpy(), batch.column("doc_id").to_numpy()
    terms, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
    ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(m)) + 1), len(m)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        low, high = (ends[start - 1] if start else 0), ends[end - 1]
        owners = np.repeat(np.arange(end - start), np.diff(ends[start:end], prepend=low))
        yield Stratum(int(m[start]), docs[start:end], owners, terms[low:high], counts[low:high], weights)


def best_of(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by smaller id."""
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Each item's k best documents among those of the batches."""
    none = np.zeros(0, np.int64)
    best = [(none, none) for _ in queries.ids]
    for batch in batches:
        if not batch.num_rows:
            continue
        found = list(strata(batch, weights))
        bounds = np.array([np.add.reduceat(s.most[queries.terms], queries.starts[:-1]) for s in found])
        for i in range(len(queries.ids)):
            terms = queries.terms[queries.starts[i] : queries.starts[i + 1]]
            for s in np.argsort(-bounds[:, i]):
                docs, held = best[i]
                least = max(1, held[-1]) if len(held) == k else 1
                if bounds[s, i] < least:
                    break
                scores = found[s].scores(terms)
                near = scores >= least
                best[i] = best_of(np.append(docs, found[s].docs[near]), np.append(held, scores[near]), k)
    ids = np.repeat(np.array(queries.ids, np.int64), [len(docs) for docs, _ in best])
    docs, scores = (np.concatenate([b[x] for b in best]) for x in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])


def _pass(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    index = stored(matches(docs, queries.vocabulary), "postings")
    documents, length = index.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return docs.sparkSession.createDataFrame([], RESULT)
    held = np.zeros(len(queries.vocabulary))
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], np.int64)
    placed = index.where(F.size("terms") > 0).select("doc_id", F.expr(f"50 + (50 * n * {documents}L) div {length}L").alias("m"), "terms", "counts")
    # The id splits a stratum that is too large for one partition.
    ordered = placed.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    return ordered.mapInArrow(lambda batches: search(batches, queries, weights, k), RESULT)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score`` of each item's k best documents with a score above 0.

    Terms are runs of ASCII letters and digits and of any other non-ASCII
    characters, A-Z lower-cased. A term held by df of N documents with terms
    weighs w = floor(1000 ln((2N + 2) / (2df + 1))) and adds
    w (10^9 tf div (1000 tf + 20 m)) where it occurs tf times;
    m = 50 + 50 n N div L for a document with n of all L terms. Equal scores go
    to the smaller id.

    Keys are whole numbers; rows with a null key or text take no part. Rows that
    share an item's key form one query; repeated documents are ranked each.
    """
    whole = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    whole = whole.where("doc_id is not null and text is not null")
    asked = stored(item_terms(items, item_key, item_text), "query-terms")
    passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    found = docs.sparkSession.createDataFrame([], RESULT)
    for i in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        if rows:
            found = found.union(_pass(whole, Queries.of(rows), k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
