"""Token ids as files of length-delimited binary records, with an index for reads in any order.

``register(spark)`` makes the format ``token_records`` known.  A record is framed as

    length of the data     64 bits
    masked CRC-32C of it   32 bits
    data                   the sequence's id (64 bits) and its token ids (16 or 32 bits each)
    masked CRC-32C of it   32 bits

all little-endian.  Beside every file lies ``<file>.index`` with the byte offset of each record.
``_files.json`` lists the files in order with their numbers of records and tokens.  Each attempt of
a task writes files of its own and only those that count are listed, so a lost executor leaves
nothing half-written in the result.

Sequences are kept in the order of the written rows.  Reading gives ``id``, ``start`` (tokens of all
sequences before it), ``n_tokens`` and ``token_ids`` (packed 32-bit integers).  With the option
``shuffle_seed`` blocks of records are dealt to the partitions at random, and the records of the blocks
that are held together are mixed; the same seed gives the same order.  A record whose
checksum fails stops the read.  NULL ids stay NULL (stored as the smallest 64-bit integer), NULL
``token_ids`` are an empty sequence, repeated rows are all kept, and an empty table gives no files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from routenet.llm.crc32c import checksums, masked
from routenet.llm.text import slices

SCHEMA = "id long, start long, n_tokens long, token_ids binary"
MANIFEST = "_files.json"
NO_ID = -(1 << 63)
#: Bytes of a record besides its tokens: length, two checksums and the sequence's id.
FRAME = 8 + 4 + 4 + 8
BATCH_BYTES, BLOCK_BYTES = 4 << 20, 1 << 20


# ---------------------------------------------------------------- writing

@dataclass
class WrittenFiles(WriterCommitMessage):
    partition: int
    files: list[dict]


def _frames(ids: list[int | None], tokens: list[bytes | None], width: int) -> list[bytes]:
    """The records of some sequences, given as packed 32-bit token ids."""
    keys = np.array([NO_ID if i is None else i for i in ids], "<i8")
    data = []
    for key, packed in zip(keys, tokens, strict=True):
        values = np.frombuffer(packed or b"", "<u4")
        if width == 2 and len(values) and values.max() > 0xFFFF:
            raise ValueError("a token id needs more than 16 bits: write with token_bytes=4")
        data.append(key.tobytes() + values.astype(f"<u{width}").tobytes())
    lengths = [n.tobytes() for n in np.fromiter(map(len, data), "<u8", len(data))]
    heads, tails = (masked(checksums(x)).astype("<u4") for x in (lengths, data))
    return [n + h.tobytes() + d + t.tobytes() for n, h, d, t in zip(lengths, heads, data, tails, strict=True)]


class TokenWriter(DataSourceArrowWriter):
    def __init__(self, path: str, width: int, file_bytes: int):
        self.path, self.width, self.file_bytes = path, width, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        files, out, sizes = [], None, []

        def close() -> None:
            out.close()
            ends = np.cumsum(np.array(sizes, "<u8"))
            with store.open_output_stream(f"{root}/{files[-1]['name']}.index", compression=None) as index:
                index.write((ends - np.array(sizes, "<u8")).tobytes())
            total = int(ends[-1])
            files[-1] |= {"records": len(sizes), "bytes": total, "tokens": (total - FRAME * len(sizes)) // self.width}

        for batch in iterator:
            for part in slices(batch, "token_ids", BATCH_BYTES):
                if out and sum(sizes) >= self.file_bytes:
                    close()
                    out = None
                if out is None:
                    files.append({"name": f"part-{uuid.uuid4().hex}.tokens", "width": self.width})
                    out, sizes = store.open_output_stream(f"{root}/{files[-1]['name']}", compression=None), []
                records = _frames(part.column("id").to_pylist(), part.column("token_ids").to_pylist(), self.width)
                out.write(b"".join(records))
                sizes.extend(map(len, records))
        if out:
            close()
        return WrittenFiles(TaskContext.get().partitionId(), files)

    def commit(self, messages: Sequence[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        done = sorted((m for m in messages if m), key=lambda m: m.partition)
        with store.open_output_stream(f"{root}/{MANIFEST}", compression=None) as out:
            out.write(json.dumps([f for m in done for f in m.files]).encode())

    def abort(self, messages: Sequence[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for f in (f for m in messages if m for f in m.files):
            store.delete_file(f"{root}/{f['name']}")
            store.delete_file(f"{root}/{f['name']}.index")


# ---------------------------------------------------------------- reading

@dataclass
class Span:
    """Records ``first`` to ``last`` (exclusive) of one file, which ``before`` tokens precede."""

    name: str
    width: int
    before: int
    first: int
    last: int


@dataclass
class Spans(InputPartition):
    spans: list[Span]
    number: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str, partition_bytes: int, seed: int | None):
        self.path, self.partition_bytes, self.seed = path, partition_bytes, seed

    def partitions(self) -> list[Spans]:
        """Spans of records of about equal size; a few to a partition if they are shuffled."""
        store, root = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{root}/{MANIFEST}") as f:
            files = json.loads(f.read())
        size = self.partition_bytes if self.seed is None else min(BLOCK_BYTES, self.partition_bytes)
        spans, before = [], 0
        for f in files:
            parts = min(f["records"], -(-f["bytes"] // size))
            cuts = [f["records"] * k // parts for k in range(parts + 1)]
            spans += [Span(f["name"], f["width"], before, a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
            before += f["tokens"]
        if self.seed is None:
            return [Spans([s], k) for k, s in enumerate(spans)] or [Spans([], 0)]
        order = np.random.default_rng(self.seed).permutation(len(spans))
        each = max(1, self.partition_bytes // size)
        dealt = [order[k:k + each] for k in range(0, len(order), each)]
        return [Spans([spans[i] for i in some], k) for k, some in enumerate(dealt)] or [Spans([], 0)]

    def read(self, partition: Spans) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(self.path)
        if self.seed is None:
            for span in partition.spans:
                yield from self._batches(store, root, span)
            return
        random, held, size = np.random.default_rng([self.seed, partition.number]), [], 0
        for k, span in enumerate(partition.spans):
            for batch in self._batches(store, root, span):
                held.append(batch)
                size += batch.nbytes
            if size >= 4 * BATCH_BYTES or k == len(partition.spans) - 1:
                mixed = pa.concat_batches(held)
                yield mixed.take(pa.array(random.permutation(mixed.num_rows)))
                held, size = [], 0

    def _batches(self, store: fs.FileSystem, root: str, span: Span) -> Iterator[pa.RecordBatch]:
        """The records of a span in order, a few megabytes at a time, after their checksums hold."""
        with store.open_input_file(f"{root}/{span.name}.index") as index:
            index.seek(8 * span.first)
            offsets = np.frombuffer(index.read(8 * (span.last - span.first + 1)), "<u8").astype(np.int64)
        with store.open_input_file(f"{root}/{span.name}") as source:
            if len(offsets) == span.last - span.first:  # the last record of the file
                offsets = np.append(offsets, source.size())
            at = 0
            while at < span.last - span.first:
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1)
                source.seek(int(offsets[at]))
                raw = source.read(int(offsets[end] - offsets[at]))
                yield _batch(raw, offsets[at:end + 1], span, span.first + at)
                at = end


def _batch(raw: bytes, offsets: np.ndarray, span: Span, number: int) -> pa.RecordBatch:
    cuts = (offsets - offsets[0]).tolist()
    records = [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    lengths, data = [r[:8] for r in records], [r[12:-4] for r in records]
    stored = np.frombuffer(b"".join(r[8:12] + r[-4:] for r in records), "<u4").reshape(-1, 2)
    whole = [int.from_bytes(n, "little") == len(d) for n, d in zip(lengths, data, strict=True)]
    right = np.array(whole) & (stored[:, 0] == masked(checksums(lengths))) & (stored[:, 1] == masked(checksums(data)))
    if not right.all():
        raise ValueError(f"{span.name}: record {number + int(right.argmin())} is damaged")
    ids = [int.from_bytes(d[:8], "little", signed=True) for d in data]
    places = number + np.arange(len(data))
    starts = span.before + (offsets[:-1] - FRAME * places) // span.width
    tokens = [np.frombuffer(d, f"<u{span.width}", offset=8).astype("<u4").tobytes() for d in data]
    return pa.RecordBatch.from_arrays(
        [pa.array([None if i == NO_ID else i for i in ids], pa.int64()), pa.array(starts),
         pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())],
        names=["id", "start", "n_tokens", "token_ids"])


class TokenSource(DataSource):
    """The format ``token_records``; options: path, token_bytes, file_bytes, partition_bytes, shuffle_seed."""

    @classmethod
    def name(cls) -> str:
        return "token_records"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> TokenReader:
        seed = self.options.get("shuffle_seed")
        return TokenReader(self.options["path"], int(self.options.get("partition_bytes", 32 << 20)),
                           None if seed is None else int(seed))

    def writer(self, schema: StructType, overwrite: bool) -> TokenWriter:
        if overwrite:
            raise ValueError("token files are written to a new folder: use mode('append')")
        width = int(self.options.get("token_bytes", 4))
        if width not in (2, 4):
            raise ValueError("token_bytes is 2 or 4")
        return TokenWriter(self.options["path"], width, int(self.options.get("file_bytes", 1 << 30)))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(TokenSource)


def write_sequences(rows: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "token_ids", token_bytes: int = 4) -> None:
    """Write sequences in the order of the rows; partitions follow one another."""
    register(rows.sparkSession)
    rows.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("token_ids")).write.format(
        "token_records").option("token_bytes", token_bytes).mode("append").save(path)


def read_sequences(spark: SparkSession, path: str, **options) -> DataFrame:
    register(spark)
    return spark.read.format("token_records").options(**options).load(path)
