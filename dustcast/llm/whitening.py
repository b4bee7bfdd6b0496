"""Whitening of embeddings: uncorrelated components of variance 1, by falling variance.

The centred vectors Y are factored into orthonormal columns and a small triangular matrix, Y = QR.  A pass
over the vectors sums up the Gram matrix of the columns so far; its Cholesky factor, found on the driver, makes them
more orthonormal.  The first factor comes from a slightly shifted matrix, which keeps it defined for vectors
that hardly vary in some direction; two more passes take the shift's effect away.  The product of the factors
has the singular values and right vectors of Y, which give the variances and components.  What reaches the
driver has the size of the dimensions squared, however many vectors there are.

Vectors that are null, hold null or non-finite entries, or have another length than most are left out.  Entries are
used in steps of 1/64, so that sums over all vectors are exact.  Directions without variance have no component; with
no vectors, or only equal ones, the result is empty.  Repeated rows and ids count and return as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustcast.llm.text import read_table
from dustcast.session import stored

COMPONENTS = 32
STEPS, OFFSET = 64, 1_000_000
# Entries beyond so many steps count as so many.
MOST_STEPS = 1 << 40
# Variances below this share of the largest are rounding.
ROUNDING = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the matrix that ``part`` makes of some: a task sums its own, Spark those of the tasks."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch.column(0)))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["total"])

    sums = (vectors.select("x").mapInArrow(totals, f"total array<{kind}>").select(F.posexplode("total"))
            .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return np.array([row.total for row in sums])


def _orthonormal(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` after a triangular solve with each factor."""
    for factor in factors:
        solved = np.empty_like(rows)
        for j in range(rows.shape[1]):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
        rows = solved
    return rows


@dataclass
class Whitening:
    """The components (columns of ``axes``, scaled to variance 1) of ``n`` vectors in steps, with their ``sums``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n @ self.axes


def in_steps(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x) of the usable vectors, with each entry as a number of steps above a fixed offset."""
    usable = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    steps = lambda c: F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(MOST_STEPS))), F.lit(-float(MOST_STEPS)))
    rows = stored(usable.select("id", F.transform("v", lambda c: F.floor(steps(c)) + OFFSET).alias("x")), "vectors-in-steps")
    usual = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (usual.length if usual else -1))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors`` (x as from in_steps); None without vectors that differ."""
    totals = _summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)]), "bigint")
    if not len(totals):
        return None
    n, sums = int(totals[0]), totals[1:]
    d = len(sums)
    factors: list[np.ndarray] = []
    for _ in range(3):
        def gram(x: np.ndarray, factors=tuple(factors)) -> np.ndarray:
            q = _orthonormal((n * x - sums) / n, factors)
            return q.T @ q

        total = _summed(vectors, gram, "double").reshape(d, d)
        if not factors and not np.trace(total):
            return None
        factors.append(_cholesky(total, n, shifted=not factors))
    r = np.linalg.multi_dot(factors[::-1])
    _, values, axes = np.linalg.svd(r)
    variances = values**2 / n
    kept = min(components, int((variances > ROUNDING * variances[0]).sum()))
    axes = axes[:kept] * np.sign(axes[np.arange(kept), np.abs(axes[:kept]).argmax(1)])[:, None]  # the same signs each time
    return Whitening(n, sums, axes.T / np.sqrt(variances[:kept]), variances[:kept] / variances.sum())


def _cholesky(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper factor of a Gram matrix of n rows, shifted by its rounding error if asked for or needed."""
    d = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            n = 1
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    def products(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(x)), whitening.whiten(x)])
        return rows.T @ rows

    k = whitening.axes.shape[1]
    means = _summed(vectors, products, "double").reshape(k + 1, k + 1) / whitening.n
    return float(np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(k)).max())


def whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """(id, component, deviation, whitened, explained), a row for each vector and component.

    ``deviation`` is n squared times the vector's squared distance from the mean, exactly; null beyond 64 bits.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(whitening.explained)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            apart = whitening.n * x - whitening.sums
            too_far = (apart.astype(float) ** 2).sum(1) > 2.0**62
            deviation = pa.array(np.repeat((apart**2).sum(1), k), mask=np.repeat(too_far, k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), deviation,
                pa.array(whitening.whiten(x).ravel()), pa.array(np.tile(whitening.explained, len(x)))], names)

    names = ["id", "component", "deviation", "whitened", "explained"]
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(rows, f"id {kind}, component int, deviation bigint, whitened double, explained double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first components of every usable embedding, with how well they are whitened."""
    vectors = in_steps(read_table(spark, folder, "embeddings"))
    whitening = fit(vectors)
    if whitening is None:
        whitening, error = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0)), 0.0
        vectors = vectors.limit(0)
    else:
        error = identity_error(vectors, whitening)
    return whitened(vectors, whitening).select(
        F.col("id").alias("vec_id"), "component", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))
