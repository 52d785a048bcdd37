"""Near copies by shared shingles: MinHash signatures propose pairs, whole sets confirm them.

A text's set holds its runs of five words. The minima of many universal hashes
over the set form its signature, of which a sketch keeps one byte per minimum.
Texts that agree on all minima of a band share a bucket, and all that share one
with its first member gather round this centre, once however many buckets they
share. Sketches are compared first: every text's with that of its centre, then
those that this leaves alone with all others round the centre. Only texts with a
close sketch send their whole sets, and a pair counts only if these agree.
Comparisons go by blocks of bounded size, without a row for each pair.
Connected components turn links into groups.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.graphs import components, stored
from tapeline.operators.joins import bounded_broadcast

#: Words in a shingle, and the similarity in percent from which texts are linked.
SHINGLE = 5
SIMILAR = 85

#: Minima in a signature and in a band. Sets that are 85% alike share no band in one of a million cases.
MINIMA = 180
BAND = 6

#: Minima that must agree before sets are compared; sets that are 85% alike agree on fewer in one of ten million cases.
AGREEING = 125

#: Text bytes split into words at a time, and shingles hashed at a time.
PIECE_BYTES = 1 << 20
PIECE_SHINGLES = 2048

#: Shingles, and sketches, on either side of one task's comparisons, about.
BLOCK_SHINGLES = 1_000_000
BLOCK_SKETCHES = 4096

SPACE = re.compile(rb"[ \t-\r]")

_CHANCE = np.random.default_rng(20_190_607)
_ODD = lambda n: _CHANCE.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES, FACTORS, SUMMANDS = _ODD(SHINGLE), _ODD(MINIMA)[:, None], _ODD(MINIMA)[:, None]


class WordHashes(dict):
    """64-bit hashes of words; remembers short words, up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 32:
            if len(self) >= 500_000:
                self.clear()
            self[word] = value
        return value


def word_hashes(text: bytes, known: WordHashes) -> np.ndarray:
    """The hash of each word, A-Z lower-cased; words are separated by ASCII white space."""
    found, start = [np.zeros(0, np.uint64)], 0
    while start < len(text):
        space = SPACE.search(text, start + PIECE_BYTES)
        end = space.start() if space else len(text)
        found.append(np.fromiter(map(known.__getitem__, text[start:end].lower().split()), np.uint64))
        start = end
    return np.concatenate(found)


def shingle_set(text: bytes, known: WordHashes) -> np.ndarray:
    """The different shingles as sorted 64-bit hashes; a text with fewer words has one, a blank text none."""
    words = word_hashes(text, known)
    runs = max(1, len(words) - SHINGLE + 1) if len(words) else 0
    mixed = np.full(runs, len(words) if len(words) < SHINGLE else 0, np.uint64)
    for place in range(min(SHINGLE, len(words))):
        mixed += words[place : place + runs] * PLACES[place]
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def sketch(shingles: np.ndarray) -> bytes:
    """One byte of the minimum of each universal hash over a set; equal minima have equal bytes."""
    least = np.full(MINIMA, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), PIECE_SHINGLES):
        part = shingles[None, start : start + PIECE_SHINGLES]
        np.minimum(least, (part * FACTORS + SUMMANDS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint8).tobytes()


def _buckets(sketches: Column) -> Column:
    """One number per band, made from its place and its bytes."""
    places = F.sequence(F.lit(0), F.lit(MINIMA // BAND - 1))
    return F.transform(places, lambda i: F.xxhash64(i, sketches.substr(i * BAND + 1, F.lit(BAND))))


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))


def marks(rows: DataFrame) -> DataFrame:
    """Per row ``id``, ``n_shingles``, a ``mark`` that equal sets share and the set's ``sketch`` (both null: no words)."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sizes, names, sketches = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), known)
                sizes.append(len(found))
                names.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sketches.append(sketch(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "mark", "sketch"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mark, f"id {kind}, n_shingles bigint, mark binary, sketch binary")


def whole_sets(rows: DataFrame) -> DataFrame:
    """Per row ``id`` with its ``sketch`` and its ``shingles``, both as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), known) for text in batch.column("text")]
            sketches = pa.array([sketch(x) for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sketches, pa.array([x.tobytes() for x in found], pa.binary())], ["id", "sketch", "shingles"])

    return rows.mapInArrow(sets, f"id {rows.schema['id'].dataType.simpleString()}, sketch binary, shingles binary")


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets (sorted, nothing twice) share SIMILAR percent of their union or more."""
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def _agreeing(own: bytes, sketches: np.ndarray) -> np.ndarray:
    """On how many minima each of the sketches (one per row) agrees with one."""
    return (sketches == np.frombuffer(own, np.uint8)).sum(axis=1)


def _stacked(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, MINIMA)


def _close(sketches: Column, others: Column) -> Column:
    """Sketches agree well enough for the sets to be alike."""

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((_stacked(a) == _stacked(b)).sum(axis=1) >= AGREEING)

    return close(sketches, others)


def _confirmed(shingles: Column, others: Column) -> Column:
    """The whole sets are alike."""

    @F.pandas_udf("boolean")
    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)], dtype=bool)

    return confirm(shingles, others)


def _block_partners(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """The texts of two blocks round a centre that have a close sketch in the other one."""
    sketches, ids = _stacked(members["sketch"]), members["id"].to_numpy()
    found, asks = np.zeros(len(ids), bool), np.zeros(len(asking), bool)
    for a, (own, its) in enumerate(zip(asking["id"], asking["sketch"])):
        near = (_agreeing(its, sketches) >= AGREEING) & (ids != own)
        found |= near
        asks[a] = near.any()
    return pd.concat([members[found], asking[asks]])[["centre", "id", "weight"]].drop_duplicates()


def _block_links(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links that connect all linked texts of two blocks; texts of the same ``group`` are known to be connected.

    Each text tries its likeliest partners first, and pairs that are connected by then need no look at their sets.
    """
    root = dict(zip([*asking["id"], *members["id"]], [*asking["group"], *members["group"]]))

    def find(x):
        while root.get(x, x) != x:
            root[x] = x = root.get(root[x], root[x])
        return x

    sketches, ids, links = _stacked(members["sketch"]), members["id"].tolist(), []
    sets = [np.frombuffer(x, np.uint64) for x in members["shingles"]]
    for own, its, shingles in zip(asking["id"].tolist(), asking["sketch"], asking["shingles"]):
        agreeing, own_set = _agreeing(its, sketches), np.frombuffer(shingles, np.uint64)
        near = np.flatnonzero(agreeing >= AGREEING)
        for b in near[np.argsort(-agreeing[near], kind="stable")].tolist():
            one, other = find(own), find(ids[b])
            if one != other and alike(own_set, sets[b]):
                root[one] = other
                links.append((own, ids[b]))
    return pd.DataFrame(links, columns=["a", "b"])


def _gathered(firsts: DataFrame) -> DataFrame:
    """``id`` and ``centre`` (the smallest id of a bucket) for all texts that share a bucket, the centres included.

    Near copies share many buckets, mostly with the same few centres; a text is listed once for each of these.
    """
    # Dealt out by bucket once, for the smallest members and for all members.
    placed = firsts.select("id", F.explode(_buckets(F.col("sketch"))).alias("bucket")).repartition("bucket")
    shared = placed.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    return placed.join(shared, "bucket").select("id", "centre").distinct()


def _meet(members: DataFrame, data: DataFrame | None, most: int, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], result: str) -> DataFrame:
    """What ``compare`` finds between the texts round a centre that ask and all texts round it.

    ``members`` has ``centre``, ``id``, ``asks`` and a ``size``, of which a block holds about ``most``;
    ``data`` has more to compare, by ``id``. It is added before texts are repeated for several blocks.
    """
    blocks = lambda n: F.ceil(F.coalesce(F.sum(n), F.lit(0)) / most).cast("int")
    open_ = members.groupBy("centre").agg(
        blocks(F.when(F.col("asks"), F.col("size"))).alias("asking"), blocks(F.col("size")).alias("all"), F.count("*").alias("texts")
    ).where("asking > 0 and texts > 1").drop("texts")
    spread = members.join(open_, "centre")
    spread = spread.join(data, "id") if data else spread
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    block = lambda i, j, asks: F.struct(i.alias("i"), j.alias("j"), F.lit(asks).alias("asking"))
    asks = F.transform(F.when(F.col("asks"), every("all")).otherwise(F.array().cast("array<int>")), lambda j: block(own("asking"), j, True))
    answers = F.transform(every("asking"), lambda i: block(i, own("all"), False))
    dealt = spread.withColumn("block", F.explode(F.concat(asks, answers))).drop("asks", "size", "asking", "all").select("*", "block.*").drop("block")
    both = lambda texts: compare(texts[texts["asking"]], texts[~texts["asking"]])
    return dealt.groupBy("centre", "i", "j").applyInPandas(both, result)


def links(firsts: DataFrame, rows: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ids that connect all texts whose sets are alike.

    ``firsts`` has one row per different set (``id``, ``n_shingles``, ``sketch``), ``rows`` the texts.
    """
    kind = firsts.schema["id"].dataType.simpleString()
    members = stored(_gathered(firsts), "bucket-members")
    sketches = firsts.select("id", F.col("n_shingles").alias("weight"), "sketch").join(bounded_broadcast(members.select("id").distinct()), "id", "left_semi")
    sketches = stored(sketches, "sketches")

    others = members.where("id != centre").join(sketches, "id")  # all are compared with the centre here
    others = others.join(sketches.select(F.col("id").alias("centre"), F.col("sketch").alias("its")), "centre")
    others = stored(others.select("centre", "id", "weight", "sketch", _close(F.col("sketch"), F.col("its")).alias("close")), "compared")
    close = others.where("close").select("centre", "id", "weight")
    asking = others.select("centre", "id", "weight", "sketch", (~F.col("close")).alias("asks"), F.lit(1).alias("size"))
    partners = _meet(asking, None, BLOCK_SKETCHES, _block_partners, f"centre {kind}, id {kind}, weight bigint")
    partners = stored(partners.union(close).distinct(), "partners")

    wanted = partners.select("id").union(close.select("centre")).distinct()
    sets = stored(whole_sets(rows.join(bounded_broadcast(wanted), "id", "left_semi")), "sets")
    centres = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("its"))
    starred = close.join(sets.select("id", "shingles"), "id").join(centres, "centre").where(_confirmed(F.col("shingles"), F.col("its")))
    roots = components(starred.select(F.col("id").alias("a"), F.col("centre").alias("b")))

    grouped = partners.join(roots, "id", "left").withColumn("group", F.coalesce("root", "id")).drop("root")
    grouped = grouped.join(roots.select(F.col("id").alias("centre"), "root"), "centre", "left")
    grouped = grouped.select("centre", "id", "group", (F.col("group") != F.coalesce("root", "centre")).alias("asks"), F.col("weight").alias("size"))
    rest = _meet(grouped, sets, BLOCK_SHINGLES, _block_links, f"a {kind}, b {kind}")
    return roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(rest)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when the five-word shingles they share are 85% or more of
    those of both; a text of fewer words is one shingle. ``component_id`` is the
    smallest key reachable over links, the row's own included, and ``kept`` marks
    the row that has it. A null, empty or blank text has no shingles and links
    nothing. Where rows repeat a key, each goes by its own text. Rows with a null
    key get the component of equal texts, or null, and are kept only then.
    """
    rows = _rows(docs, key, text)
    marked = stored(marks(rows), "marks")
    named = marked.where("id is not null and mark is not null").groupBy("mark")
    firsts = stored(named.agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "different-sets")
    roots = components(links(firsts, rows))
    groups = firsts.join(roots, "id", "left").select("mark", F.coalesce("root", "id").alias("group"))
    grouped = marked.select("id", "n_shingles", "mark").join(groups, "mark", "left").withColumn("group", F.coalesce("group", "id"))
    return grouped.select(
        F.col("id").alias(key), "n_shingles", F.col("group").alias("component_id"),
        F.coalesce(F.col("id") == F.col("group"), F.col("group").isNull()).alias("kept"),
    )
