"""Archives that other programs wrote, as the WARC reader sees them."""

from __future__ import annotations

import gzip

from routenet.llm import warc


def record(kind, content_type, block):
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\n"
    head += f"Content-Type: {content_type}\r\n" if content_type else ""
    return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


# Made-up records; the blank line in the second and the missing one in the last are on purpose.
BLOCKS = {
    "resource": ("text/plain", b"plain"), "conversion": ("text/plain", b"first: part\r\n\r\nsecond part" + b"x" * 9000),
    "metadata": (None, b""), "response": ("application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody"),
    "request": ("application/http; msgtype=request", b"GET / HTTP/1.0\r\nHost: a"),
}
PAYLOADS = {"resource": b"plain", "conversion": BLOCKS["conversion"][1], "metadata": b"", "response": b"body", "request": b""}


def test_records_of_all_kinds(spark, tmp_path):
    data = [record(kind, *rest) for kind, rest in BLOCKS.items()]
    (tmp_path / "plain.warc").write_bytes(b"".join(data))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, data)))
    warc.register(spark)
    for name in ("plain.warc", "members.warc.gz"):
        rows = spark.read.format("warc").load(f"{tmp_path}/{name}").collect()
        assert {r.record_type: bytes(r.payload) for r in rows} == PAYLOADS
        assert {r.record_type: r.payload_length for r in rows if r.record_type != "request"} == {
            k: len(v) for k, v in PAYLOADS.items() if k != "request"}
        some = spark.read.format("warc").option("payload", "false").load(f"{tmp_path}/{name}").where("record_type = 'conversion'")
        assert [(r.payload, r.payload_length) for r in some.collect()] == [(None, len(PAYLOADS["conversion"]))]


def test_pages_of_odd_tables(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "<p>" * 60), (1, "u", "<p>" * 60), (2, None, "<p>" * 60), (2, None, "<p>" * 60)],
                                  "page_id long, url string, html string")
    warc.register(spark)
    for rows, name in ((pages, "a"), (pages.limit(0), "b")):
        warc.page_records(rows).write.format("warc").mode("append").save(f"{tmp_path}/{name}")
    kinds = sorted((r.record_type, r.refers_to) for r in spark.read.format("warc").load(f"{tmp_path}/a").collect() if r.record_type == "revisit")
    assert kinds == [("revisit", "<urn:page:1>")] * 2
    assert spark.read.format("warc").load(f"{tmp_path}/b").isEmpty()
