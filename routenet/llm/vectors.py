"""Embedding vectors as whole numbers, for results that don't depend on the order of sums.

A component ``c`` becomes ``floor(256 * c)``.  Rows whose vector is NULL, empty, or holds a NULL,
NaN or infinite component are left out, and so are vectors of another length than the one with the
smallest id.  Components beyond 65,536 either way are refused, as squared distances must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE, LARGEST = 256, 1 << 24


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the vector as packed 32-bit integers, of every row that has one."""
    narrow = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("size(vector) > 0")
    schema = T.StructType([narrow.schema["id"], T.StructField("x", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, whole = _packed(batch.column("vector"))
                yield pa.RecordBatch.from_arrays([batch.column("id"), x], names=schema.names).filter(whole)

    found = narrow.mapInArrow(run, schema)
    first = found.orderBy("id").select(F.octet_length("x")).first()
    return found.where(F.octet_length("x") == (first[0] if first else 0))


def _packed(vectors: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """The vectors in whole numbers, and whether all their components are finite."""
    ends = np.cumsum(pc.list_value_length(vectors).to_numpy())
    starts = np.append(0, ends[:-1])
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    finite = np.isfinite(flat)
    x = np.floor(np.where(finite, flat, 0.0) * SCALE)
    if np.abs(x).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of 0")
    offsets = np.append(0, 4 * ends).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(), len(vectors), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(x.astype("<i4").tobytes())])
    return packed, pa.array(np.logical_and.reduceat(finite, starts))


def matrix(packed: pa.Array) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix of 64-bit integers."""
    data = b"".join(packed.to_pylist())
    return np.frombuffer(data, "<i4").reshape(len(packed), -1).astype(np.int64)
