"""Token counts of whole texts under a public tokenizer, without keeping the tokens.

Texts reach the tokenizer in Arrow batches cut by bytes, not by rows. Texts are
split where no token can span the cut, each distinct piece of a batch is encoded
once, and only lengths come back, so a batch's memory does not depend on how
long single texts are or how many there are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes handed to the tokenizer at a time.
BATCH_BYTES = 4 << 20

#: Distinct pieces whose counts a worker remembers between batches, and characters in such a piece at most.
REMEMBERED_PIECES = 200_000
REMEMBERED_CHARS = 64

#: All characters that Unicode counts as white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A run of white space with the word after it. Byte-level vocabularies never merge
#: a word with white space behind it, so texts can be cut before such a run.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class PieceCounter:
    """Counts tokens of texts with a ``tokenizers`` file, remembering pieces seen before.

    ``splits`` says that the vocabulary is byte-level with words split before
    white space; other tokenizer files get whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splits = "ByteLevel" in type(self.tokenizer.pre_tokenizer).__name__
        self.known: dict[str, int] = {}

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        pieces = [PIECE.findall(t) if self.splits else [t] for t in texts]
        new = list(set().union(*pieces) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known = {}
            new = list(set().union(*pieces))
        self.known.update(zip(new, self.encoded_lengths(new)))
        known = self.known.__getitem__
        counts = [sum(map(known, p)) for p in pieces]
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                del self.known[piece]
        return counts


@lru_cache(maxsize=4)
def piece_counter(path: str) -> PieceCounter:
    """One counter per tokenizer file and Python worker."""
    return PieceCounter(path)


def by_bytes(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose ``column`` holds about ``most`` bytes each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per row.

    ``tokenizer`` is the path of a ``tokenizers`` file on every executor. No
    begin, end or other special tokens are added; special strings inside a text
    count as the library's default takes them. A null text counts as empty;
    repeated rows give repeated rows. Only ``key`` and ``text`` are read, so other columns
    never clash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                n = pa.array(counter.count(part.column("text").to_pylist()), pa.int64())
                size = pc.cast(pc.binary_length(part.column("text")), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), size, n, pc.greater(n, limit)], ["key", "n_bytes", "n_tokens", "over_limit"]
                )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
    return counted.withColumnRenamed("key", key)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
