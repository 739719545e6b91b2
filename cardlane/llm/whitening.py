"""Principal components of embeddings, and the embeddings whitened by them.

Golub-Kahan-Lanczos bidiagonalisation. With X as the centred vectors, products Xv and Xᵀu take turns,
and each new direction is made orthogonal to all before it. They leave a small matrix with two
diagonals, whose singular values and vectors give the deviations and components of X.

A left vector u has an entry for every row of X, but it is always X times a short vector. So only the
short ones are kept: tasks compute u where they hold the rows, and both products need one visit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlane.llm.storage import stored
from cardlane.session import table_path

COMPONENTS = 16
#: Steps and origin of the grid that vectors are put on, so that equal ones and sums are exact.
STEPS, ORIGIN = 64, 1_000_000
#: Vectors in a block, which a task multiplies at once.
BLOCK_ROWS = 4096
#: A direction is spent once its length is under this share of the largest one.
SPENT = 1e-13


def grid_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``x``, the vector in ``column`` on the grid; those with a null vector, entry or
    value that isn't finite, or with no entry, are left out."""
    sound = f"size({column}) > 0 and forall({column}, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    place = F.transform(column, lambda c: F.floor(F.lit(STEPS) * c.cast("double")) + F.lit(ORIGIN))
    return rows.where(f"{column} is not null").where(sound).withColumn("x", place)


def blocks(vectors: DataFrame) -> DataFrame:
    """Each distinct vector once, many to a row as a matrix of whole numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = matrix(batch.column(0).slice(at, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.tobytes()], pa.binary())], names=["n", "x"])

    return stored(vectors.select("x").distinct().mapInArrow(pack, "n long, x binary"), "vector-blocks")


def matrix(column: pa.Array) -> np.ndarray:
    """A list column, whose lists are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), -1)


def summed(table: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``part`` makes of every block. Tasks send one small array each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                made = part(np.frombuffer(x.as_buffer(), np.int64).reshape(n, -1))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], names=["sum", "kind"])

    parts = table.mapInArrow(run, "sum binary, kind string").collect()
    return np.sum([np.frombuffer(p["sum"], p["kind"]) for p in parts], axis=0)


@dataclass(frozen=True)
class Whitening:
    """What maps vectors on the grid to whitened ones: their number ``n`` and sums per dimension, and
    per component (a column) its direction, variance and share of the total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``others``; twice, as the first time leaves rounding."""
    for _ in range(2 if others else 0):
        basis = np.stack(others)
        vector = vector - (basis @ vector) @ basis
    return vector


def bidiagonal(multiply: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions (rows) and the matrix with two diagonals that X has along them.

    ``multiply(w)`` gives Xᵀ(Xw). A left vector u = Xw is known by w and by Xᵀu, with which products
    of two left vectors are short: (Xw)ᵀ(Xz) = wᵀ(XᵀXz).
    """
    right, left, back, diagonal, above = [start / np.linalg.norm(start)], [], [], [], []
    while True:
        w = right[-1]
        seen = multiply(w)
        for _ in range(2 if left else 0):  # make Xw orthogonal to all left vectors before
            along = np.stack(back) @ w
            w, seen = w - along @ np.stack(left), seen - along @ np.stack(back)
        length = np.sqrt(max(w @ seen, 0.0))
        if length <= SPENT * max(diagonal, default=0.0):
            break  # the last direction has no left vector of its own, but the one before leads to it
        diagonal.append(length)
        left.append(w / length)
        back.append(seen / length)
        after = orthogonal(back[-1], right)
        step = np.linalg.norm(after)
        if len(right) == len(start) or step <= SPENT * max(diagonal):
            break
        above.append(step)
        right.append(after / step)
    small = np.zeros((len(diagonal), len(right)))
    np.fill_diagonal(small, diagonal)
    np.fill_diagonal(small[:, 1:], above)
    return np.stack(right), small


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector (array column ``x`` of whole numbers) once; None without any
    variance. Directions without variance are no components, so there may be fewer than asked for."""
    table = blocks(vectors)
    totals = summed(table, lambda x: np.concatenate([[len(x)], x.sum(0)]))
    if not totals.ndim or totals[0] < 2:
        return None
    n, sums = int(totals[0]), totals[1:]
    mean = sums / n

    def multiply(w: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ w)

        return summed(table, both)

    # Any start with a part along every component will do.
    total = summed(table, lambda x: np.square(x - mean).sum(0))
    directions, small = bidiagonal(multiply, np.random.default_rng(1).standard_normal(len(sums)))
    if not len(small):
        return None
    _, deviations, turned = np.linalg.svd(small, full_matrices=False)
    found = deviations > SPENT ** 0.5 * deviations[0]
    variances, axes = np.square(deviations[found][:components]) / n, (turned @ directions)[found][:components].T
    made = Whitening(n, sums, axes, variances, variances / (total.sum() / n), 0.0)
    covariance = summed(table, lambda x: (lambda z: (z.T @ z).ravel())(made.apply(x))) / n
    error = np.abs(covariance - np.eye(len(variances)).ravel()).max()
    return Whitening(n, sums, axes, variances, made.shares, float(error))


def whiten(rows: DataFrame, made: Whitening) -> DataFrame:
    """Per row (vec_id, x) and component: vec_id, component (from 1), n, deviation, whitened, explained,
    identity_error. ``deviation`` is the squared distance from the mean times n², a whole number; null
    where that is too large for a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(made.variances)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = matrix(part.column(1))
                away = x * made.n - made.sums
                fits = np.square(away.astype(float)).sum(1) < 2.0**63 * 0.999
                deviation = pa.array(np.square(away).sum(1), mask=~fits)
                each = np.repeat(np.arange(len(x)), k)
                columns = [part.column(0).take(each), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(each), made.n), deviation.take(each), made.apply(x).ravel(), np.tile(made.shares, len(x)), np.full(len(each), made.identity_error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.select("vec_id", "x").mapInArrow(run, WHITENED)


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_embeddings(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten the vectors of ``column``; see ``whiten`` for the result, which is empty without variance.

    Rows whose vector is null, empty or holds null or non-finite entries are left out. The rest must be
    of one length, or the job fails. Repeated vectors count once in the fit, and each row gets its own.
    """
    vectors = grid_vectors(rows, column)
    made = fit(vectors, components)
    return whiten(vectors, made) if made else rows.sparkSession.createDataFrame([], WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings along their 16 components of the largest variance."""
    return whiten_embeddings(spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding"))
