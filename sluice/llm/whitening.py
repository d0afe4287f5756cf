"""Whitening of embeddings: directions of largest variance, scaled to variance one, without a covariance matrix's loss of digits.

The centred vectors are a tall matrix A.  A pass over them gives the small matrix A'A, whose Cholesky
factor R makes the columns of A R^-1 nearly orthogonal.  The first pass adds a small shift, so that the
factor exists even where dimensions depend on each other; two more passes remove what is left.  The
singular values and vectors of the product of all factors are those of A.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
#: Entries beyond this many steps count as this many, so that sums of a batch fit 64 bits.
_MOST_STEPS = 1 << 40
_PASSES = 3
#: Directions with a smaller share of the largest deviation are rounding, not variance.
_LEAST_DEVIATION = 1e-12
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: sums per dimension, components as columns, their variances and all variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable(table: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the rows whose vector is not null and holds finite entries only.

    Vectors of another length than most (of equally frequent lengths: than the longest) are left out too.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (lengths["size"] if lengths else 0))


def _steps(column: pa.Array, size: int) -> np.ndarray:
    """One row of whole steps per vector, before the offset, which centring removes anyway."""
    values = np.asarray(column.flatten()).reshape(len(column), size)
    return np.clip(np.floor(STEPS_PER_UNIT * values), -_MOST_STEPS, _MOST_STEPS).astype(np.int64)


def _from_mean(steps: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times the distance of each entry from its dimension's mean, exact; as Python integers where 64 bits are too few."""
    if n * int(np.abs(steps).max(initial=0)) + max(map(abs, sums), default=0) >= 1 << 62:
        steps, sums = steps.astype(object), np.array(sums, object)
    return n * steps - np.asarray(sums)


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _orthogonalised(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(_solved, factors, rows)


def _projected(fit: Whitening, rows: np.ndarray) -> np.ndarray:
    return rows @ fit.components / np.sqrt(fit.variances)


def _sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of steps per dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _steps(batch.column(0), size).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([batch.num_rows] * size, pa.int64()), pa.array(found)], ["d", "n", "s"])

    parts = vectors.select("vector").mapInArrow(run, "d int, n long, s long")
    rows = parts.groupBy("d").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("d").collect()
    return (rows[0]["n"], [int(r["s"]) for r in rows]) if rows else (0, [])


def _gram(vectors: DataFrame, n: int, sums: list[int], change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """B'B for the centred vectors changed row by row into B, which has ``width`` columns.

    Each task sums its own rows.  The tasks' matrices are added in about the square root of as many
    groups, so the driver adds few small matrices however many tasks there are.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = change((_from_mean(_steps(batch.column(0), len(sums)), n, sums) / n).astype(float))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["gram"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            for gram in batch.column(0):
                total += np.frombuffer(gram.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["gram"])

    parts = vectors.select("vector").mapInArrow(multiply, "gram binary")
    groups = int(np.ceil(np.sqrt(parts.rdd.getNumPartitions())))
    if groups > 4:
        parts = parts.repartition(groups).mapInArrow(add, "gram binary")
    return sum(np.frombuffer(r["gram"]) for r in parts.collect()).reshape(width, width)


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular Cholesky factor, with a shift of the size of rounding where asked or needed."""
    size = len(gram)
    shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(size)).T


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Learn up to ``most`` components from all ``vectors`` (vec_id, vector); None without a vector or any variance."""
    first = vectors.first()
    n, sums = _sums(vectors, len(first["vector"])) if first else (0, [])
    if not sums:
        return None
    factors: list[np.ndarray] = []
    for i in range(_PASSES):
        gram = _gram(vectors, n, sums, partial(_orthogonalised, list(factors)), len(sums))
        if not i and not np.trace(gram) > 0:
            return None
        factors.append(_factor(gram, shifted=not i))
    _, deviations, directions = np.linalg.svd(reduce(lambda below, above: above @ below, factors))
    keep = min(most, int((deviations > _LEAST_DEVIATION * deviations[0]).sum()))
    variances = deviations**2 / n
    return Whitening(n, sums, directions[:keep].T, variances[:keep], float(variances.sum()))


def identity_error(vectors: DataFrame, learned: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    width = len(learned.variances)
    # A column of ones gives the sums beside the products.
    with_ones = lambda rows: np.hstack([_projected(learned, rows), np.ones((len(rows), 1))])
    gram = _gram(vectors, learned.n, learned.sums, with_ones, width + 1) / learned.n
    return float(np.abs(gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) - np.eye(width)).max())


def _exact_deviation(distances: np.ndarray) -> list[int | None]:
    """Sum of squares per row; null where it exceeds a 64-bit integer."""
    if distances.dtype != object and float(np.abs(distances).max(initial=0)) ** 2 * distances.shape[1] < 2**62:
        return (distances * distances).sum(1).tolist()
    return [s if (s := sum(int(x) ** 2 for x in row)) < 1 << 63 else None for row in distances]


def whiten(vectors: DataFrame, learned: Whitening, error: float) -> DataFrame:
    """One row per vector and component, with what holds for the whole table in every row."""
    width = len(learned.variances)
    explained = learned.variances / learned.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _from_mean(_steps(batch.column(1), len(learned.sums)), learned.n, learned.sums)
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), width))),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * width, learned.n)),
                pa.array(_exact_deviation(distances), pa.int64()).take(pa.array(np.repeat(np.arange(rows), width))),
                pa.array(_projected(learned, (distances / learned.n).astype(float)).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * width, error)),
            ], [c.split()[0] for c in _RESULT.split(", ")])

    return vectors.mapInArrow(run, _RESULT)


def whitened_table(table: DataFrame, most: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector of ``table`` (vec_id, embedding).

    Rows that ``usable`` leaves out take no part.  Components without variance can't be scaled to one and
    are left out, so a table of equal vectors gives no rows, and neither does an empty one.  Repeated rows
    count as often as they occur, and null vec_ids stay null.  Other columns are ignored.
    """
    vectors = usable(table)
    learned = fit(vectors, most)
    if learned is None:
        return table.sparkSession.createDataFrame([], _RESULT)
    return whiten(vectors, learned, identity_error(vectors, learned))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder, whitened to at most 32 components."""
    return whitened_table(spark.read.parquet(f"{folder}/embeddings.parquet"))
