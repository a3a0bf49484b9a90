"""WARC archives as a Spark data source.

``register(spark)`` makes the format ``warc`` known.  Reading plans partitions of whole files
up to ``partition_bytes``, pushes conditions on header columns into the reader, parses the
headers of a record first and steps over payloads that a condition rejects or that
``payload=false`` leaves out.  Records are written as one gzip member each, with the length
field that the WARC standard defines for it, so stepping over one doesn't decompress it.
Archives without that field, and uncompressed ones, are read as well.

A response holds an HTTP header block and the payload; a revisit has the header block only and
names the response with the same payload.  The payload of a record that isn't of the type
``application/http`` is its whole block, whatever stands in it.  Writers give every attempt of a task its own files
and list those that count in ``_files.json`` at the end, so a lost executor leaves no half
archive in the result.  Paths are opened with pyarrow, which knows local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: WARC header of each text column.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
MANIFEST = "_files.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PROBE_BYTES, BATCH_BYTES, BATCH_ROWS = 4096, 8 << 20, 2000


# ---------------------------------------------------------------- writing

def _record(row: dict) -> bytes:
    """The bytes of one record, before compression."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    length = row["payload_length"] if revisit else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", *(f"{h}: {row[c]}" for c, h in HEADERS.items() if row[c] is not None)]
    if revisit:
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """One gzip member whose header states its compressed and plain length (subfield ``sl``)."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    total = 12 + 12 + len(body) + 8
    known = total < 1 << 32 and len(data) < 1 << 32
    sizes = struct.pack("<II", total, len(data)) if known else bytes(8)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8) + sizes
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > self.file_bytes:
                    if out:
                        out.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                data = _member(_record(row))
                out.write(data)
                size += len(data)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: Sequence[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}") as out:
            out.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())

    def abort(self, messages: Sequence[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{root}/{name}")


# ---------------------------------------------------------------- reading

class _Record:
    """One record of an open archive: its first bytes, and the rest only when asked for."""

    def __init__(self, source: io.BufferedReader, start: int, zipped: bool):
        self.source, self.start, self.zipped = source, start, zipped
        source.seek(start)
        raw = source.read(PROBE_BYTES)
        self.skip = None
        if zipped:
            if raw[3:4] == b"\x04" and raw[12:14] == b"sl":
                self.skip = struct.unpack("<I", raw[16:20])[0] or None
            self.inflate = zlib.decompressobj(31)
            raw = self.inflate.decompress(raw)
        self.data = bytearray(raw)
        while (end := self.data.find(b"\r\n\r\n")) < 0 and self._more():
            pass
        self.head_end = end + 4
        self.headers = _headers(bytes(self.data[:max(end, 0)]))
        self.length = int(self.headers.get("content-length", 0))

    def _more(self, keep: bool = True) -> bool:
        if self.zipped and self.inflate.eof:
            return False
        raw = self.source.read(1 << 16)
        if raw:
            data = self.inflate.decompress(raw) if self.zipped else raw
            self.data += data if keep else b""
        return bool(raw)

    def http_headers(self) -> dict[str, str]:
        """The headers of an HTTP message in the record; other records are payload from their first byte."""
        self.body_start, last = self.head_end, self.head_end + self.length
        if not self.headers.get("content-type", "").lower().startswith("application/http"):
            return {}
        while (end := self.data.find(b"\r\n\r\n", self.head_end, last)) < 0 and len(self.data) < last and self._more():
            pass
        self.body_start = end + 4 if end >= 0 else last
        return _headers(bytes(self.data[self.head_end:self.body_start]))

    def payload(self) -> bytes:
        end = self.head_end + self.length
        while len(self.data) < end and self._more():
            pass
        return bytes(self.data[self.body_start:end])

    def next_start(self) -> int:
        if not self.zipped:
            return self.start + self.head_end + self.length + 4
        if self.skip:
            return self.start + self.skip
        while self._more(keep=False):
            pass
        return self.source.tell() - len(self.inflate.unused_data)


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}


@dataclass
class Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool, partition_bytes: int):
        self.path, self.with_payload, self.partition_bytes = path, with_payload, partition_bytes
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take conditions on header columns; Spark evaluates the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In | IsNotNull | StringStartsWith) else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, EqualTo):
                self.tests.append((column, "in", (f.value,)))
            elif isinstance(f, In):
                self.tests.append((column, "in", tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.tests.append((column, "starts", f.value))
            else:
                self.tests.append((column, "known", None))

    def wanted(self, headers: dict[str, str]) -> bool:
        def holds(column: str, kind: str, value) -> bool:
            x = headers.get(HEADERS[column].lower())
            return x is not None and (kind == "known" or (x in value if kind == "in" else x.startswith(value)))

        return all(holds(*t) for t in self.tests)

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        if found.type == fs.FileType.Directory:
            inside = {x.base_name: x for x in store.get_file_info(fs.FileSelector(root))}
            if MANIFEST in inside:
                with store.open_input_stream(inside[MANIFEST].path) as f:
                    infos = [inside[n] for n in json.loads(f.read())]
            else:
                infos = [x for n, x in sorted(inside.items()) if n.endswith((".warc", ".warc.gz"))]
        elif found.type == fs.FileType.File:
            infos = [found]
        else:
            raise FileNotFoundError(self.path)
        parts, size = [Files([])], 0
        for x in infos:
            if parts[-1].names and size + x.size > self.partition_bytes:
                parts.append(Files([]))
                size = 0
            parts[-1].names.append(x.path)
            size += x.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for name in partition.names:
            with io.BufferedReader(store.open_input_file(name), 1 << 20) as source:
                for row in self.records(source, name.endswith(".gz")):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)

    def records(self, source: io.BufferedReader, zipped: bool) -> Iterator[tuple]:
        size, start = source.seek(0, io.SEEK_END), 0
        while start < size:
            record = _Record(source, start, zipped)
            if not record.headers:
                raise ValueError(f"no WARC record at byte {start}")
            if self.wanted(record.headers):
                http = record.http_headers()
                length = http.get("content-length")
                body = record.payload() if self.with_payload and record.headers.get("warc-type") != "revisit" else None
                if not http:
                    length = str(record.length)
                yield (*(record.headers.get(h.lower()) for h in HEADERS.values()),
                       int(length) if length and length.isdigit() else None, body)
            start = record.next_start()


_ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_length", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)


class WarcSource(DataSource):
    """The format ``warc``; options: path, payload, partition_bytes, file_bytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false",
                          int(self.options.get("partition_bytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are written to a new folder: use mode('append')")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", 1 << 30)))


def register(spark: SparkSession) -> None:
    """Make the format known and let Spark hand conditions to Python data sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


# ---------------------------------------------------------------- pages

def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """One WARC record per page, in the columns of the format.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id
    is the response and the others revisit it.  NULL html is an empty payload.  A page without
    an id is always a response, under a record id made from its row's hash.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "length": F.octet_length("payload").cast("long")})
    large = rows.where((F.col("length") >= least_bytes) & F.col("id").isNotNull()).select("id", "digest")
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(firsts, "digest").where("id > first").select("id", "first").distinct()
    urn = F.concat(F.lit("<urn:page:"), F.coalesce("page", F.concat(F.lit("none-"), "digest")), F.lit(">"))
    revisit = F.col("first").isNotNull()
    return rows.join(revisits, "id", "left").select(
        urn.alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        _escaped("url").alias("target_uri"), F.lit(date).alias("date"),
        F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.col("length").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _escaped(url: str) -> Column:
    """The address with white space and control characters, which a header line can't hold, percent-encoded."""
    codes = [*range(0x21), 0x7F]
    return reduce(lambda x, c: F.replace(x, F.lit(chr(c)), F.lit(quote(chr(c)))), codes, F.col(url))


def page_number(record_id: str) -> Column:
    """The page id in a record id; NULL for a page without one."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
