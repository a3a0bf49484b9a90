"""Embeddings whitened along their leading principal components.

The covariance matrix is never formed.  Its product with a block of directions is one pass over the
distributed, centred vectors, and the leading eigenvectors come from subspace iteration over such
passes.  Between two projections (Rayleigh-Ritz) a Chebyshev polynomial of the covariance, built by its
three-term recurrence, damps the part of the spectrum below the block and lets the part above grow.
It ends when the residuals certify the leading components, and widens the block where they fall
too slowly.

Vectors are taken in whole numbers (see ``vectors``).  The fit uses each distinct vector once, so copies
don't pull the components towards them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routenet.llm.vectors import integer_vectors, matrix
from routenet.session import materialize

#: Residuals of certified components, relative to the largest eigenvalue.
CERTIFIED = 1e-12
#: The filter's degree at most, and how far it may let the largest component outgrow the damped ones.
DEGREE, GROWTH = 10, 1e7
#: Components with a smaller share of the largest eigenvalue have no scale to whiten by.
NO_VARIANCE = 1e-10


@dataclass
class Whitening:
    """What the fit learnt: ``components`` are columns, by falling eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> tuple[DataFrame, Whitening]:
    """``id, deviation, whitened`` of every row with a vector, and the fit.

    ``whitened`` holds the centred vector's coordinates on the components, each divided by its standard
    deviation.  ``deviation`` is n squared times the squared distance to the mean, exact, and NULL
    beyond 64 bits.  Components without variance are left out: one distinct vector gives
    empty coordinates.  Repeated rows all stay, and a table without vectors gives no rows.
    """
    vectors = materialize(integer_vectors(rows, id_col, vector_col), "vectors")
    distinct = materialize(vectors.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    return _transformed(vectors, fitted), fitted


def fit(distinct: DataFrame, components: int) -> Whitening:
    n, sums, squares = _moments(distinct)
    if not n:
        return Whitening(0, [], np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    trace = sum(n * q - s * s for s, q in zip(sums, squares, strict=True)) / n**2
    mean = np.array([s / n for s in sums])
    values, directions, images = leading_components(lambda q: _covariance_times(distinct, n, mean, q), len(mean), components)
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ (images / np.sqrt(values)) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, directions, values, trace, float(error))


def _moments(distinct: DataFrame) -> tuple[int, list[int], list[int]]:
    """Number of vectors, and per dimension the exact sums of the components and of their squares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                n, sums, squares = n + len(x), sums + x.sum(axis=0), squares + (x * x).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(sums))), pa.array(np.full(len(sums), n)), pa.array(sums), pa.array(squares)],
                names=["dim", "n", "s", "q"])

    totals = distinct.mapInArrow(run, "dim long, n long, s long, q long").groupBy("dim").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum(F.col("q").cast("decimal(38,0)")).alias("q")).orderBy("dim").collect()
    return (totals[0].n if totals else 0), [r.s for r in totals], [int(r.q) for r in totals]


def _covariance_times(distinct: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The covariance matrix times a block of columns, summed over the centred vectors in Spark."""
    names = [f"c{k}" for k in range(block.shape[1])]
    schema = T.StructType([T.StructField("dim", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column("x")) - mean
                total += centred.T @ (centred @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], names=schema.names)

    sums = distinct.mapInArrow(run, schema).groupBy("dim").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    order = np.argsort(sums.column("dim").to_numpy())
    return np.column_stack([sums.column(c).to_numpy() for c in names])[order] / n


def leading_components(
    times: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues, eigenvectors and their images of a covariance matrix known only by ``times``."""
    count, random = min(count, size), np.random.default_rng(0)
    width, last = min(size, 4 * count + 16), np.inf
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    images = times(block)
    while True:
        projected = block.T @ images
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, images = block @ turn, images @ turn
        residual = np.linalg.norm(images[:, :count] - block[:, :count] * values[:count], axis=0).max()
        if residual <= CERTIFIED * values[0] or width == size or values[0] <= 0:
            kept = np.flatnonzero(values[:count] > NO_VARIANCE * max(values[0], 0))
            return values[kept], block[:, kept], images[:, kept]
        block = _filtered(times, block, images, values)
        if residual > last / 10:
            width = min(size, 2 * width)
            block = np.column_stack([block, random.standard_normal((size, width - block.shape[1]))])
        last = residual
        block = np.linalg.qr(block)[0]
        images = times(block)


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to the block.

    It stays small on the eigenvalues from 0 to the block's smallest and grows above them.  It is scaled
    by its value at the largest eigenvalue, so nothing overflows.
    """
    half = max(values[-1], 1e-6 * values[0]) / 2
    reach = max(values[0] / half - 1, 1.0 + 1e-9)
    degree = int(np.clip(np.log(GROWTH) / np.log(reach + np.sqrt(reach**2 - 1)), 2, DEGREE))
    scale = 1 / reach
    before, now = block, (images - half * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 * reach - scale)
        before, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def _transformed(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    schema = T.StructType([vectors.schema["id"], T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    n, sums = fitted.n, np.array(fitted.sums, object)
    mean, scaled = np.array([s / n for s in fitted.sums]), fitted.components / np.sqrt(fitted.eigenvalues)
    own = int((sums * sums).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                pairs = zip((x * x).sum(axis=1).tolist(), x.astype(object) @ sums, strict=True)
                deviations = [n * n * square - 2 * n * product + own for square, product in pairs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([d if d < 1 << 63 else None for d in deviations], pa.int64()),
                     pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))], names=schema.names)

    return vectors.mapInArrow(run, schema)
