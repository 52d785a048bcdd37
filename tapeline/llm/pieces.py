"""SentencePiece ids of whole texts by a streaming Viterbi search, and texts from ids.

For every boundary in a text there is exactly one piece that ends there in the
encoding of the text so far: the one that the vocabulary's merges leave standing
next to the piece before it. Going from left to right, each boundary therefore
needs one backpointer, and only the boundaries within the longest piece's length
can still matter. Whenever the paths from all of these meet in one boundary, the
ids up to it are final and leave the window, so memory does not grow with the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

#: Words with the white space before them. No piece continues behind a word, so they are encoded one by one.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

#: Units and pairs of pieces that a worker remembers, and the longest unit it does so for.
REMEMBERED = 800_000
SHORT = 64

#: Texts encoded between two results handed back to Spark.
TEXTS = 500


class Pieces:
    """A SentencePiece BPE vocabulary with byte fallback, read from a model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.id_of = {model.id_to_piece(i): i for i in ids if i not in special and not model.is_byte(i)}
        self.text_of = {i: piece for piece, i in self.id_of.items()}
        self.score = {piece: model.get_score(i) for piece, i in self.id_of.items()}
        self.value = [self.text_of.get(i, "").replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.value[i] = bytes([value])
        self.longest = max(map(len, self.id_of))
        self.whole = any(SPACE in piece.lstrip(SPACE) for piece in self.id_of)
        self.units: dict[str, array] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its characters, the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stand(self, left: int, right: int) -> bool:
        """Whether two neighbouring pieces stay as they are when their text is merged."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            a, b = self.text_of[left], self.text_of[right]
            known = self.pairs[left, right] = self.merged(a + b) == [a, b]
        return known

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text in order, each as soon as it is final.

        Boundaries are counted from ``base``, the last final one. ``last[i]`` is
        the piece that ends at boundary i and ``back[i]`` where it begins.
        """
        base, last, back = 0, [-1], [0]
        for end in range(1, len(text) + 1):
            if text[end - 1] not in self.id_of:
                # No piece crosses an unknown character: all before it is final.
                yield from self._path(last, back, end - 1 - base)
                yield from (self.bytes[b] for b in text[end - 1].encode("utf-8", "surrogatepass"))
                base, last, back = end, [-1], [0]
                continue
            for start in range(max(base, end - self.longest), end):
                piece = self.id_of.get(text[start:end])
                if piece is not None and (start == base and last[0] < 0 or self.stand(last[start - base], piece)):
                    last.append(piece)
                    back.append(start - base)
                    break
            if len(last) > 4 * self.longest:
                meet = self._meeting(back)
                if meet:
                    yield from self._path(last, back, meet)
                    base += meet
                    last, back = last[meet:], [max(0, b - meet) for b in back[meet:]]
        yield from self._path(last, back, len(last) - 1)

    def _meeting(self, back: list[int]) -> int:
        """The boundary where the paths from all boundaries that still matter meet."""
        heads = set(range(len(back) - self.longest, len(back)))
        while len(heads) > 1:
            furthest = max(heads)
            heads.remove(furthest)
            heads.add(back[furthest])
        return heads.pop()

    @staticmethod
    def _path(last: list[int], back: list[int], end: int) -> list[int]:
        ids = []
        while end > 0:
            ids.append(last[end])
            end = back[end]
        return ids[::-1]

    def encode(self, text: str) -> array:
        """Ids of a text as the SentencePiece library gives them, without begin or end marks."""
        out = array("i")
        if not text:
            return out
        marked = SPACE + text.replace(" ", SPACE)
        for unit in [marked] if self.whole else UNIT.findall(marked):
            ids = self.units.get(unit)
            if ids is None:
                ids = array("i", self.stream(unit))
                if len(unit) <= SHORT:
                    if len(self.units) >= REMEMBERED:
                        self.units.clear()
                    self.units[unit] = ids
            out.extend(ids)
        return out

    def decode(self, ids: array | list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        value = self.value
        text = b"".join([value[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_LOADED: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The vocabulary at ``path``, read once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = Pieces(path)
    return _LOADED[path]


def encode(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (array of int), ``n_pieces`` and ``restored`` of each row.

    ``restored`` says whether decoding the ids gives the text again. It is false
    only where a text itself holds the vocabulary's space mark. A null text
    counts as empty and has no ids; repeated rows give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                texts = part.column("text").to_pylist()
                ids = [vocabulary.encode(t) for t in texts]
                sizes = np.array([len(i) for i in ids], dtype=np.int64)
                joined = np.concatenate([np.frombuffer(i, np.int32) for i in ids])
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                restored = pa.array([vocabulary.decode(i) == t for i, t in zip(ids, texts)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.ListArray.from_arrays(offsets, pa.array(joined)), pa.array(sizes), restored],
                    ["key", "ids", "n_pieces", "restored"],
                )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, n_pieces bigint, restored boolean").withColumnRenamed("key", key)
