"""Vectors compressed to one codebook index per part.

Every vector is cut into equal parts, and each part place has a codebook of its own, which starts as
the parts of the vectors with the smallest ids and moves to the means of its parts for some rounds.
All arithmetic is on whole numbers (see ``vectors``), so the codes are the same on every cluster.

The nearest entry is found as LAESA does it: the distance of every part to a few fixed pivots is
computed once and stored.  Each round adds the distances between pivots and entries.  By the triangle
inequality the difference of the two is a lower bound for the distance of part and entry.  Entries are
tried in the order of their bounds, with exact integer distances, until no bound is below the best.
Of equally near entries the one with the lower index wins.

Only sums per part place and entry leave the tasks, never more than the codebooks have entries, so a
vector that fills a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routenet.llm.vectors import integer_vectors, matrix
from routenet.session import materialize

PIVOTS = 3


def compress(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """``id, code, error`` of every row with a vector, and the codebooks ``[part, entry, place]``.

    ``code`` has one byte per part and ``error`` is the squared distance to the coded vector.  With fewer
    vectors than ``entries`` the codebooks are shorter.  Repeated rows are all coded, and a table
    without vectors gives no rows and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part: entries is 1 to 256")
    vectors = integer_vectors(rows, id_col, vector_col)
    first = vectors.orderBy("id", "x").limit(entries).toArrow()
    if not first.num_rows:
        return rows.sparkSession.createDataFrame([], _coded_schema(vectors)), np.empty((parts, 0, 0), np.int64)
    start = matrix(first.column("x").combine_chunks())
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    pivots = np.stack([_far_apart(book, PIVOTS) for book in books])
    measured = materialize(_with_pivot_distances(vectors, pivots), "vector-parts")
    for _ in range(rounds):
        books = _moved(measured, books, pivots)
    return _coded(measured, books, pivots), books


def _far_apart(book: np.ndarray, count: int) -> np.ndarray:
    """Entries far from one another: each next one has the largest distance to those before."""
    chosen = [0]
    while len(chosen) < min(count, len(book)):
        chosen.append(int(_squares(book[:, None], book[chosen]).min(axis=1).argmax()))
    return book[chosen]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    schema = T.StructType([*vectors.schema, T.StructField("to_pivots", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x")).reshape(batch.num_rows, len(pivots), 1, -1)
                distances = np.sqrt(_squares(x, pivots)).astype("<f4")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([d.tobytes() for d in distances], pa.binary())], names=schema.names)

    return vectors.mapInArrow(run, schema)


def nearest(x: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each row of ``x``."""
    pivot_entry = np.sqrt(_squares(pivots[:, None], book)).astype(np.float32)
    # Distances are rounded to 32 bits; lowering the bounds by more than that keeps them below the truth.
    rounding = np.float32(1e-6) * max(to_pivots.max(), pivot_entry.max())
    bounds = np.zeros((len(x), len(book)), np.float32)
    for place in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, place, None] - pivot_entry[place]) - rounding, out=bounds)
    best, index = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
    rows = np.arange(len(x))
    while len(rows):
        entry = bounds.argmin(axis=1)
        bound = bounds[np.arange(len(rows)), entry].astype(np.float64)
        hopeful = bound * bound <= best[rows]
        if not hopeful.all():
            rows, bounds, entry = rows[hopeful], bounds[hopeful], entry[hopeful]
        found = _squares(x[rows], book[entry])
        nearer = (found < best[rows]) | ((found == best[rows]) & (entry < index[rows]))
        best[rows[nearer]], index[rows[nearer]] = found[nearer], entry[nearer]
        bounds[np.arange(len(rows)), entry] = np.inf
    return index, best


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part place the parts, their entries and squared distances."""
    x = matrix(batch.column("x")).reshape(batch.num_rows, len(books), -1)
    to_pivots = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), "<f4").reshape(batch.num_rows, len(books), -1)
    for part, book in enumerate(books):
        yield x[:, part], *nearest(x[:, part], to_pivots[:, part], book, pivots[part])


def _moved(measured: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay."""
    places = [f"s{k}" for k in range(books.shape[2])]
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("part", "entry", "n", *places)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                for part, (x, entry, _) in enumerate(_assigned(batch, books, pivots)):
                    counts[part] += np.bincount(entry, minlength=books.shape[1])
                    np.add.at(sums[part], entry, x)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=schema.names)

    totals = measured.mapInArrow(run, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *places)])
    moved = books.copy()
    for part, entry, n, *sums in totals.collect():  # one row per entry of the codebooks at most
        moved[part, entry] = [s // n for s in sums]
    return moved


def _coded_schema(vectors: DataFrame) -> T.StructType:
    return T.StructType([vectors.schema["id"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])


def _coded(measured: DataFrame, books: np.ndarray, pivots: np.ndarray) -> DataFrame:
    schema = _coded_schema(measured)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, entries, errors = zip(*_assigned(batch, books, pivots), strict=True)
                codes = np.stack(entries, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(errors))],
                    names=schema.names)

    return measured.mapInArrow(run, schema)
