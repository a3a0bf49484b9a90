"""Personal data: fixed patterns, extended by contexts that the corpus itself teaches.

E-mail addresses, IP addresses, card and phone numbers are found by fixed patterns.  These
entities are the seeds of a bootstrap: the words around them are lexical patterns, and every
other identifier-like token (with four digits or more, or an ``@``) is a candidate.  Spark
scores the graph of patterns and instances in turn.  A pattern is trusted by the share of its
labelled instances that are of one kind, and an instance by the patterns it occurs with.  Labelled
are the known entities and tokens that clearly are none, such as years, dates, amounts and codes;
a candidate counts neither for nor against a pattern until it is labelled, however common
it is.  Candidates above ``confidence`` join the known ones and are reported as entities of their
pattern's kind.

Positions are counted in code points, the end exclusive.  NULL counts as the empty text; rows
with a NULL or repeated id are each reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routenet.session import materialize

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"  # the label of tokens that are no entity
CONTEXT_CHARS = 60

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PLAIN_NUMBER = re.compile(
    r"1[0-9]{3}|20[0-9]{2}"  # years
    r"|[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?:T[0-9:.]+Z?)?|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4}"  # dates
    r"|(?:1[0-9]{3}|20[0-9]{2})[-/–](?:[0-9]{2}|1[0-9]{3}|20[0-9]{2})"  # spans of years
    r"|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{1,2}|[0-9]+\.[0-9]{1,2}")  # amounts
_DOMAIN_END = re.compile(r"\.[A-Za-z]{2,}$")
_WORD = re.compile(r"[^\W\d_]+|[=:#]")

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost non-overlapping matches of each fixed pattern that pass its test.

    Matches are tried only at an ``@``, a ``+`` or the start of a run of digits, so long texts
    without entities take one pass.
    """
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    at, end = text.find("@"), 0
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                found["email"].append((start, end))
        at = text.find("@", max(at + 1, end))
    ip_end = card_end = 0
    for run in _DIGITS.finditer(text):
        if run.start() >= ip_end and (m := _IP.match(text, run.start())):
            ip_end = m.end()
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found["ip"].append(m.span())
        if run.start() >= card_end and (m := _CARD.match(text, run.start())):
            card_end = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found["phone"].append(m.span())
    return found


def _tokens(text: str) -> Iterator[Span]:
    """Identifier-like tokens: with four digits or more, or an ``@``."""
    last = 0
    for m in re.finditer(r"[0-9@]", text):
        if m.start() < last:
            continue
        start, end = m.start(), m.end()
        while start > last and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        last = end
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        token = text[start:end]
        if "@" in token or sum(c.isdigit() for c in token) >= 4:
            yield start, end


def _no_entity(text: str, start: int, end: int) -> bool:
    """Whether a token is a year, date or amount, or a code with letters that can't be an address."""
    token = text[start:end]
    if any(c.isalpha() for c in token) and not _PLAIN_NUMBER.fullmatch(token):
        return "@" not in token and not _DOMAIN_END.search(token)
    return bool(_PLAIN_NUMBER.fullmatch(token)) or text[max(0, start - 1):start] in ("$", "€", "£") or text[end:end + 1] == "%"


def _contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a mention: the word before, the two before, and the words on both sides."""
    kind = "word" if any(c.isalpha() for c in text[start:end]) else "number"
    before = _WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-2:]
    after = _WORD.findall(text[end:end + CONTEXT_CHARS].lower())[:1]
    out = []
    if before:
        out.append(f"{kind}|{before[-1]}|")
        if after:
            out.append(f"{kind}|{before[-1]}|{after[0]}")
    if len(before) == 2:
        out.append(f"{kind}|{' '.join(before)}|")
    return out


_MENTION = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("value", pa.int64()), ("contexts", pa.list_(pa.string()))])


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        out = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = [(k, *s) for k, own in base_spans(text).items() for s in own]
            taken = sorted((s, e) for _, s, e in spans)
            i = 0
            for start, end in _tokens(text):
                while i < len(taken) and taken[i][1] <= start:
                    i += 1
                if i == len(taken) or taken[i][0] >= end:
                    spans.append((OTHER if _no_entity(text, start, end) else None, start, end))
            values = pd.util.hash_array(pd.array([text[s:e].lower() for _, s, e in spans], dtype=object).to_numpy(), categorize=False)
            out.append([{"kind": k, "start": s, "end": e, "value": v, "contexts": _contexts(text, s, e)}
                        for (k, s, e), v in zip(spans, values.view("int64").tolist(), strict=True)])
        rows = pa.array(range(row, row + len(out)), pa.int64())
        row += len(out)
        yield pa.RecordBatch.from_arrays(
            [rows, batch.column("id"), pa.array(out, pa.list_(_MENTION))], names=["row", "id", "mentions"])


def find_entities(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, confidence: float = 0.8, support: int = 3,
) -> DataFrame:
    """``id, base, spans`` of every row: arrays of ``(kind, start, end)`` in the order of ``KINDS``, then start."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    mention = "struct<kind: string, start: int, end: int, value: long, contexts: array<string>>"
    found = materialize(rows.mapInArrow(_mentions, f"row long, id {id_type}, mentions array<{mention}>"), "mentions")
    single = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    known = _bootstrap(materialize(
        single.select("value", "kind", F.explode("contexts").alias("context")).distinct(), "contexts"), rounds, confidence, support)
    new = (
        single.where("kind is null").drop("kind").join(known, "value")
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))  # bounded by one text
    )
    base = F.transform(F.filter("mentions", lambda m: m["kind"] != OTHER),
                       lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    every = F.concat("base", F.coalesce("new", F.slice("base", 1, 0)))
    return found.withColumn("base", base).join(new, "row", "left").select(
        "id", _ordered(F.col("base")).alias("base"), _ordered(every).alias("spans"))


def _ordered(spans: Column) -> Column:
    place = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    keyed = F.transform(spans, lambda s: F.struct(place[s["kind"]].alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _bootstrap(edges: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """``value, kind`` of the candidates that trusted patterns find."""
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    links = edges.select("value", "context").distinct()
    found = seeds.limit(0)
    for _ in range(rounds):
        labelled = seeds.unionByName(found)
        sizes = links.join(labelled.select("value").distinct(), "value").groupBy("context").agg(F.count("*").alias("all"))
        trusted = (
            links.join(labelled, "value").groupBy("context", "kind")
            .agg(F.sum("score").alias("sum"), F.count("*").alias("n")).where(F.col("n") >= support)
            .join(sizes, "context").select("context", "kind", (F.col("sum") / (F.col("all") + 1)).alias("trust"))
        )
        scored = links.join(trusted, "context").groupBy("value", "kind").agg(F.max("trust").alias("score"))
        best = scored.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("b")).select("value", "b.kind", "b.score")
        found = materialize(
            best.where(F.col("score") >= confidence).join(seeds, "value", "left_anti"), "entities")
    return found.where(F.col("kind") != OTHER).select("value", "kind")


def count_of(column: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")


def span_text(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
