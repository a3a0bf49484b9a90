"""Exact duplicates by content sort.

Rows are range-partitioned at sampled splitters of their normalised text and sorted inside
each partition, which puts equal texts next to each other; neighbours are then compared in
full.  The sort key is the first bytes of the normalised text, its SHA-256 and the
identifier.  The short head keeps the sample that Spark draws small, and the identifier lets
one text with very many copies spread over several partitions.  Runs of equal texts that
cross a partition border are joined afterwards from one or two summary rows per partition.

Two texts are equal when they are identical after lower-casing A-Z only; NULL counts as the
empty text.  Of a group one row stays: that with the largest (or smallest) identifier, a
NULL identifier only if there is no other, and one row of those repeated with the same
identifier.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routenet.llm.text import fresh_names, give_back_memory, slices
from routenet.session import materialize

HEAD_BYTES = 32
#: Bytes of text that a task compares at a time.
SLICE_BYTES = 4 << 20
FIRST_RUN, LAST_RUN = 1, 2


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = materialize(_runs(rows, "id", "text", keep, winners_only=False), "text-runs")
    fixes = _crossing_runs(runs, "run", "edge", "digest", "size", "keep_id", "winner")
    if fixes:
        schema = T.StructType([
            T.StructField("run", T.LongType()), T.StructField("all_keep", runs.schema["keep_id"].dataType),
            T.StructField("all_size", T.LongType()), T.StructField("final", T.BooleanType()),
        ])
        # At most two rows per partition.
        joined = runs.join(F.broadcast(runs.sparkSession.createDataFrame(fixes, schema)), "run", "left")
        crossing = F.col("final").isNotNull()
        runs = joined.withColumns({
            "keep_id": F.when(crossing, F.col("all_keep")).otherwise(F.col("keep_id")),
            "size": F.coalesce("all_size", "size"),
            "winner": F.col("winner") & F.coalesce("final", F.lit(True)),
        })
    return runs.select(
        "id", "keep_id", F.col("size").alias("group_size"), F.col("winner").alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The rows that stay, with all their columns unchanged."""
    run, edge, digest, size, keep_id, winner = names = fresh_names(
        docs, "run", "edge", "digest", "size", "keep_id", "winner")
    runs = materialize(_runs(docs, id_col, text_col, keep, True, names), "text-winners")
    beaten = [(f[0],) for f in _crossing_runs(runs, run, edge, digest, size, keep_id, winner) if not f[3]]
    if beaten:
        runs = runs.join(F.broadcast(docs.sparkSession.createDataFrame(beaten, f"`{run}` long")), run, "left_anti")
    return runs.select(*docs.columns)


def _runs(
    rows: DataFrame, id_col: str, text_col: str, keep: str, winners_only: bool,
    names: Iterable[str] = ("run", "edge", "digest", "size", "keep_id", "winner"),
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    run, edge, digest, size, keep_id, winner = names
    (head,) = fresh_names(rows, "head")
    keyed_schema = T.StructType([*rows.schema, T.StructField(head, T.BinaryType()), T.StructField(digest, T.StringType())])
    out_schema = T.StructType([
        *(f for f in rows.schema if winners_only or f.name == id_col),
        T.StructField(digest, T.StringType()), T.StructField(run, T.LongType()),
        T.StructField(size, T.LongType()), T.StructField(keep_id, rows.schema[id_col].dataType),
        T.StructField(winner, T.BooleanType()), T.StructField(edge, T.IntegerType()),
    ])
    names_out = [f.name for f in out_schema]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col, SLICE_BYTES)):
            low = _normalised(batch, text_col).to_pylist()
            data = [t.encode("utf-8", "surrogatepass") for t in low]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([d[:HEAD_BYTES] for d in data], pa.binary()),
                 pa.array([hashlib.sha256(d).hexdigest() for d in data], pa.string())],
                names=keyed_schema.names)
            give_back_memory()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the runs of equal neighbours; the last row of a run is the one that stays."""
        first, number, held, last = TaskContext.get().partitionId() << 40, 0, [], None

        def closed(parts: list[pa.RecordBatch], starts: np.ndarray, at_end: bool) -> pa.RecordBatch:
            table = pa.concat_batches(parts)
            sizes = np.diff(np.append(starts, table.num_rows))
            of = np.repeat(np.arange(len(starts)), sizes)
            tail = (starts + sizes - 1)[of]
            edges = np.where(of + number == 0, FIRST_RUN, 0) | (LAST_RUN if at_end else 0)
            more = {
                run: pa.array(first + number + of), size: pa.array(sizes[of].astype(np.int64)),
                keep_id: table.column(id_col).take(pa.array(tail)), winner: pa.array(tail == np.arange(len(of))),
                edge: pa.array(edges.astype(np.int32)),
            }
            out = pa.RecordBatch.from_arrays([more[n] if n in more else table.column(n) for n in names_out], names=names_out)
            return out.filter(out.column(winner)) if winners_only else out

        for batch in (part for whole in batches for part in slices(whole, text_col, SLICE_BYTES)):
            low = _normalised(batch, text_col)
            same = np.empty(len(low), bool)
            same[0] = last is not None and low[0].as_py() == last
            same[1:] = pc.equal(low[1:], low[:-1]).to_numpy(zero_copy_only=False)
            last = low[-1].as_py()
            small = batch if winners_only else batch.select([id_col, digest])
            starts = np.flatnonzero(~same)
            if len(starts):
                before = sum(b.num_rows for b in held)
                parts = [*held, small.slice(0, starts[-1])]
                if sum(b.num_rows for b in parts):
                    begins = starts[:-1] + before
                    begins = begins if len(begins) and begins[0] == 0 else np.append(0, begins)
                    yield closed(parts, begins, False)
                    number += len(begins)
                held = [small.slice(starts[-1])]
            else:
                held.append(small)
            if winners_only:  # one whole row of the open run is enough, and its size isn't asked for
                held = [small.slice(small.num_rows - 1)]
            give_back_memory()
        if held:
            yield closed(held, np.array([0]), True)

    order = F.col(id_col).asc_nulls_first() if keep == "largest" else F.col(id_col).desc_nulls_first()
    return (
        rows.mapInArrow(add_keys, keyed_schema)
        .repartitionByRange(head, digest, order)
        .sortWithinPartitions(head, digest, order)
        .mapInArrow(label, out_schema)
    )


def _normalised(batch: pa.RecordBatch, text_col: str) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(batch.column(text_col), ""))


def _crossing_runs(
    runs: DataFrame, run: str, edge: str, digest: str, size: str, keep_id: str, winner: str
) -> list[tuple]:
    """``(run, keep_id, size, final)`` of every run that continues over a partition border."""
    ends = (
        runs.where(F.col(winner) & (F.col(edge) > 0))
        .select(run, edge, digest, size, keep_id).orderBy(run).collect()
    )
    chains: list[list] = []
    for r in ends:
        prior = chains[-1][-1] if chains else None
        if prior is not None and prior[1] & LAST_RUN and r[1] & FIRST_RUN and prior[2] == r[2]:
            chains[-1].append(r)
        else:
            chains.append([r])
    return [
        (r[0], chain[-1][4], sum(x[3] for x in chain), r is chain[-1])
        for chain in chains if len(chain) > 1 for r in chain
    ]
