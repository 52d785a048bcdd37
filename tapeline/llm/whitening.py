"""Whitening of vectors: centred, turned onto their principal components and scaled to variance 1.

Spark sums up the mean and the covariance; only that one matrix, whose size does not
depend on the number of vectors, reaches the driver. Its leading eigenvalues are
found by slicing the spectrum: the signs in an LDL' factorisation of the matrix less
a shift tell how many eigenvalues lie above the shift. Bisection by these counts
isolates each eigenvalue, Rayleigh quotient iteration then converges cubically,
and two more counts prove that the eigenvalue found has the number asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.graphs import stored

#: From this quotient on a 1 x 1 pivot keeps the factors small; (1 + sqrt 17) / 8.
PIVOT = 0.6403882032022076

#: Eigenvalues closer than this share of the matrix's size count as one repeated eigenvalue.
CLOSE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above ``shift``: the positive pivots of an LDL' factorisation.

    A pivot is one diagonal entry, or two rows at once where the diagonal is too
    small; such a pair has one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        apart = np.abs(rest - np.diag(np.diag(rest)))
        p = int(np.argmax(diagonal))
        i, j = np.unravel_index(np.argmax(apart), apart.shape)
        if max(diagonal[p], apart[i, j]) == 0:
            break
        chosen = [p] if diagonal[p] >= PIVOT * apart[i, j] else [int(i), int(j)]
        above += 1 if len(chosen) == 2 else int(rest[p, p] > 0)
        others = np.delete(np.arange(len(rest)), chosen)
        block, side = rest[np.ix_(chosen, chosen)], rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return above


def _refined(matrix: np.ndarray, value: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, kept at right angles to the eigenvectors found before."""
    square = lambda v: v - found.T @ (found @ v)
    size, vector = np.abs(matrix).max(), start
    for _ in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 4e-16 * size) * np.eye(len(matrix)), vector)
        vector = square(square(vector / np.linalg.norm(vector)))
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * size * len(matrix):
            break
    return value, vector


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that are 0 but for rounding are left out, since nothing varies along them.
    """
    size = np.trace(matrix)
    gap = CLOSE * size
    values, vectors = [], np.zeros((0, len(matrix)))
    chance = np.random.default_rng(0)
    for number in range(1, min(k, count_above(matrix, gap)) + 1):
        low, high, over_low, over_high = 0.0, 2 * size, len(matrix), 0
        while True:
            if over_low - over_high == 1 or high - low <= gap:
                value, vector = _refined(matrix, (low + high) / 2, vectors, chance.standard_normal(len(matrix)))
                if count_above(matrix, value - 2 * gap) >= number > count_above(matrix, value + 2 * gap):
                    break
            middle = (low + high) / 2
            if not low < middle < high:
                raise ArithmeticError(f"eigenvalue {number} can't be told from its neighbours")
            over = count_above(matrix, middle)
            if over >= number:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def covariance(rows: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """Covariance (divisor: the number of rows) of an array column, centred before multiplying.

    Each task sums up its own rows, so Spark adds one small matrix a task.
    """
    size = len(mean)
    i, j = (x.astype(np.int32) for x in np.triu_indices(size))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((size, size)), 0
        for batch in batches:
            centred = batch.column(0).flatten().to_numpy().reshape(-1, size) - mean
            total, count = total + centred.T @ centred, count + len(centred)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j]), pa.array(np.full(len(i), count))], ["i", "j", "s", "n"])

    sums = rows.select(column).mapInArrow(products, "i int, j int, s double, n bigint").groupBy("i", "j").agg(F.sum("s") / F.sum("n"))
    matrix = np.zeros((size, size))
    for a, b, value in sums.collect():
        matrix[a, b] = matrix[b, a] = value
    return matrix


@dataclass(frozen=True)
class Whitening:
    """What fitting found: ``n`` vectors with per-dimension ``sums``, eigenvalues, eigenvectors and the trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows with a vector without nulls, of the length that most vectors have (of equals the longer)."""
    whole = vectors.where(F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull()) & (F.size(f"`{vector}`") > 0))
    length = whole.groupBy(F.size(f"`{vector}`").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(f"`{vector}`") == (length[0] if length else 0))


def fit(vectors: DataFrame, k: int = 8, vector: str = "vector") -> Whitening | None:
    """The k leading components of a column of whole-number vectors; None without vectors."""
    sums = vectors.select(F.posexplode(f"`{vector}`").alias("i", "x")).groupBy("i").agg(F.sum("x"), F.count("*")).orderBy("i").collect()
    if not sums:
        return None
    n, totals = sums[0][2], [row[1] for row in sums]
    matrix = covariance(vectors.select(F.col(f"`{vector}`").alias("x")), "x", np.array([s / n for s in totals]))
    return Whitening(n, totals, *leading_components(matrix, k), float(np.trace(matrix)))


def _squares(model: Whitening) -> Callable[[np.ndarray], list[int]]:
    """Sums over dimensions of (n x - s)^2, exact: only small numbers are multiplied in 64 bits."""
    whole, left = (np.array(x, np.int64) for x in zip(*(divmod(s, model.n) for s in model.sums)))
    constant = sum(int(r) ** 2 for r in left)

    def squares(x: np.ndarray) -> list[int]:
        y = x - whole
        return [model.n**2 * int(a) - 2 * model.n * int(b) + constant for a, b in zip((y * y).sum(axis=1), y @ left)]

    return squares


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", k: int = 8) -> DataFrame:
    """Per row and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Vectors hold whole numbers (bigint). ``deviation`` is the sum over dimensions
    of (n x - s)^2 with s the dimension's sum, as an exact decimal; ``explained``
    is the component's share of the variance; ``identity_error`` tells how far the
    covariance of all whitened rows is from the identity at most. Components
    along which nothing varies are left out, so equal vectors give no rows.

    Null vectors, and those that hold a null or have an unusual length, take no
    part. Repeated rows count and are returned each; null keys stay.
    """
    rows = stored(usable(vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("x")), "x"), "vectors")
    kind = rows.schema["key"].dataType.simpleString()
    model = fit(rows, k, "x")
    if model is None or not len(model.values):
        empty = f"`{key}` {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], empty)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares, turned = _squares(model), (model.vectors / np.sqrt(model.values)[:, None]).T
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(model.sums))
            white = pa.array(list((x - model.mean) @ turned), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(map(str, squares(x)), pa.string()), white], ["key", "deviation", "white"])

    white = stored(rows.mapInArrow(project, f"key {kind}, deviation string, white array<double>"), "whitened")
    found = covariance(white, "white", np.zeros(len(model.values)))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return white.select("key", "deviation", F.posexplode("white").alias("i", "whitened")).select(
        F.col("key").alias(key), (F.col("i") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", F.get(shares, F.col("i")).alias("explained"),
        F.lit(float(np.abs(found - np.eye(len(found))).max())).alias("identity_error"),
    )
