"""Whitening of embeddings: leading principal components by the Jacobi-Davidson method.

The covariance matrix is never formed. Its product with a few directions is one pass over the
vectors, centred before anything is multiplied, and yields one small partial sum per task.
A subspace is grown by corrections to the wanted eigenvectors: each solves its projected
correction equation by a few MINRES steps, in step with the others so that they share
passes. Eigenpairs are locked, largest first, once their residual is down to rounding error.

Vectors are put on a whole-numbered grid first, which makes their sum, and so the centring, exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.storage import fresh_dir

#: A residual this small against the largest eigenvalue is rounding error of the passes.
RESIDUAL = 64 * np.finfo(float).eps
INNER_STEPS = 2


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 0,
                       max_steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the symmetric ``size`` x ``size`` matrix, which has no negative
    eigenvalues, by a block of columns.
    """
    count = min(count, size)
    room = max(6 * count, 48)  # columns of the subspace before it is restarted
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(2 * count, size))))[0]
    images = product(basis)
    for _ in range(max_steps):
        small = basis.T @ images
        ritz, mix = np.linalg.eigh((small + small.T) / 2)
        ritz, mix = ritz[::-1], mix[:, ::-1]
        basis, images = basis @ mix, images @ mix
        wanted = count - len(values)
        left = images[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        left -= locked @ (locked.T @ left)
        scale = max(ritz[0], *values, 0.0)
        done = np.linalg.norm(left, axis=0) <= RESIDUAL * scale
        ready = wanted if done.all() else int(done.argmin())  # the largest first, without gaps
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
        basis, images, ritz, left = basis[:, ready:], images[:, ready:], ritz[ready:], left[:, ready:]
        if len(values) == count:
            return values, locked
        wanted -= ready
        open_ = ~done[ready:]
        if basis.shape[1] > room:
            basis, images = basis[:, : 2 * count], images[:, : 2 * count]
        fresh = _corrections(product, np.hstack([locked, basis[:, :wanted]]), ritz[:wanted][open_], left[:, open_])
        for _ in range(2):
            fresh -= locked @ (locked.T @ fresh)
            fresh -= basis @ (basis.T @ fresh)
            directions, sizes, _ = np.linalg.svd(fresh, full_matrices=False)
            fresh = directions[:, sizes > 1e-10 * max(sizes[0], 1e-300)]
        fresh = fresh[:, : size - basis.shape[1] - len(values)]
        basis, images = np.hstack([basis, fresh]), np.hstack([images, product(fresh)])
    raise ArithmeticError(f"{count - len(values)} eigenpairs did not converge in {max_steps} steps")


def _corrections(product: Callable, known: np.ndarray, shifts: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """MINRES for ``(I - QQ')(A - shift)(I - QQ') t = -residual``, one column per equation, all in step."""
    def outside(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    start = outside(-residuals)
    length = np.linalg.norm(start, axis=0)
    length[length == 0] = 1.0
    krylov, steps = [start / length], INNER_STEPS
    reduced = np.zeros((residuals.shape[1], steps + 1, steps))
    for j in range(steps):
        ahead = outside(product(krylov[j]) - krylov[j] * shifts)
        for i, before in enumerate(krylov):
            reduced[:, i, j] = (before * ahead).sum(0)
            ahead = ahead - before * reduced[:, i, j]
        reduced[:, j + 1, j] = size = np.linalg.norm(ahead, axis=0)
        krylov.append(ahead / np.where(size > 0, size, 1.0))
    first = np.zeros(steps + 1)
    first[0] = 1.0
    weights = np.array([np.linalg.lstsq(r, first, rcond=None)[0] for r in reduced])
    return sum(krylov[j] * weights[:, j] for j in range(steps)) * length


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``directions`` has one unit eigenvector per column, ``values`` their eigenvalues."""

    count: int
    sums: np.ndarray  # per dimension, exact
    trace: float
    values: np.ndarray
    directions: np.ndarray
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity

    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.values)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all vectors; each task sends one array of its result's size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            found = part(_matrix(batch.column(0)))
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    sums = table.select("x").mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sorted(sums.collect(), key=lambda r: r["place"])])


def fit(table: DataFrame, components: int = 8, seed: int = 0) -> Whitening | None:
    """Fit on ``table(x array<long>)``, all vectors of one size; None if they don't differ at all.

    Components without any variance can't be whitened and are left out.
    """
    n = table.count()
    if not n:
        return None
    sums = _add_up(table, lambda x: x.sum(0), "long")
    size = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # whole numbers up to the division

    trace = float(_add_up(table, lambda x: np.array([(centred(x) ** 2).sum()]))[0]) / n
    if not size or not trace:
        return None

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ columns)
        return _add_up(table, part).reshape(columns.shape) / n

    values, directions = leading_eigenpairs(product, size, components, seed)
    real = values > 16 * size * np.finfo(float).eps * trace
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ scaled  # centred already: the centred vectors add up to nothing
        return white.T @ white

    error = np.abs(_add_up(table, squares).reshape(len(values), -1) / n - np.eye(len(values))).max()
    return Whitening(n, sums, trace, values, directions, float(error))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "x", components: int = 8,
           seed: int = 0) -> tuple[DataFrame, Whitening | None]:
    """``(key, deviation, whitened)`` per vector, and the whitening, fitted on all of them.

    ``vector`` holds whole numbers (put others on a grid first). ``deviation`` is the squared
    distance from the mean times the squared number of vectors, exact; null where that exceeds a
    long. ``whitened`` has one double per component. Null vectors and vectors of another size than
    most are left out. Repeated rows count as often as they occur. Without any variance, as in an empty table
    or one of equal vectors, no row is returned.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<long>").alias("x")).where("x is not null")
    # Every pass reads the vectors again: as Parquet they take a few bits per component.
    folder = fresh_dir(spark, "whitening")
    rows.write.parquet(folder)
    rows = spark.read.parquet(folder)
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    model = fit(rows, components, seed)
    schema = T.StructType([T.StructField(key, rows.schema["key"].dataType), T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    if model is None:
        return spark.createDataFrame([], schema), None
    scaled = model.scaled()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = model.count * _matrix(batch.column(1)) - model.sums
            fits = (off.astype(float) ** 2).sum(1) < 2.0 ** 63
            white = off / model.count @ scaled
            ends = np.arange(len(off) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((off * off).sum(1), mask=~fits), pa.ListArray.from_arrays(ends, white.ravel())],
                names=schema.names)

    return rows.mapInArrow(run, schema), model
