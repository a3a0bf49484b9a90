"""Language-model scores by logistic context mixing.

A text is read as its bytes with A-Z lower-cased, then one end symbol.  Each symbol is a row of
yes-or-no choices along a binary code built from the corpus' symbol counts, so common symbols take
few.  Several predictors give each choice a probability: their contexts are the last one,
three, four and six symbols and the word so far, hashed to tables of fixed size.  The tables hold how
often each answer came up in the training texts, summed by Spark over all of them.

The predictions are mixed in the logistic domain by weights that depend on how much the
longest context has been seen.  While a text is read, its weights are refined after every block
of choices; they start again every ``SEGMENT`` choices, which lets all segments of a batch be
scored side by side.  The product of the mixed probabilities is the probability of the text.

Beside it stands the base score: a word model with add-one smoothing.  The most frequent words
(a fixed number of table places) are looked up where the text is read, and all others by a join.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routenet.llm.text import BLOCK_BYTES, word_hashes
from routenet.session import materialize

END = 255  # never a byte of UTF-8
#: Symbols that each context looks back; the last one is the word so far.
ORDERS = (1, 3, 4, 6, "word")
PLACE_BITS = (16, 19, 20, 20, 20)
SEGMENT, BLOCK = 4096, 256
GATES, RATE = 8, 0.1
#: Texts after which the first weights are brought up to date while they are learnt.
WEIGHT_TEXTS = 64
GATE_OF = ORDERS.index(6)  # the predictor whose gate chooses the weights
FREQUENT_WORDS = 1 << 19
END_WORD = 0x0E4D

_OFFSETS = np.cumsum([0, *(1 << b for b in PLACE_BITS)])
_TABLE = int(_OFFSETS[-1])
_CHUNK = 1 << 14
#: Places whose counts become log odds at a time.
_PART = 1 << 16
#: Symbols of history at most, nine bits each, and the masks that keep the last k of them.
LOOK_BACK = 7
_KEEP = (np.uint64(1) << np.arange(0, 9 * LOOK_BACK + 1, 9, dtype=np.uint64)) - np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class SymbolCode:
    """The choices of all symbols in one row: inner nodes passed, their offsets and the answers.

    Those of a symbol begin at its place in ``starts``.  Offsets tell the choices within a context
    apart.  Five in a row differ in the last five bits only, so they lie side by side in a table.
    """

    nodes: np.ndarray
    offsets: np.ndarray
    answers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def build_code(counts: np.ndarray) -> SymbolCode:
    """The Huffman code of 256 symbol counts, each raised by one."""
    heap = [(int(c) + 1, i, (i,)) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(len(counts) - 1):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        for answer, side in enumerate((a, b)):
            for symbol in side[2]:
                paths[symbol].append((node, answer))
        heapq.heappush(heap, (a[0] + b[0], len(counts) + node, a[2] + b[2]))
    lengths = np.array([len(p) for p in paths])
    nodes, answers = np.array([choice for p in paths for choice in p[::-1]]).T
    offsets = []
    for path in paths:
        for depth, (node, answer) in enumerate(path[::-1]):
            if depth % 5 == 0:
                group, number = (node * 0x9E3779B1 >> 7 << 5 if depth else 0), 1
            offsets.append(group | number)
            number = 2 * number + answer
    return SymbolCode(
        nodes.copy(), np.array(offsets), answers.astype(np.uint8), np.cumsum(lengths) - lengths, lengths)


def _symbols(text: str | None) -> Iterator[tuple[np.ndarray, int]]:
    """The text's symbols in blocks with the number of leading ones that are only context."""
    data = (text or "").encode("utf-8", "surrogatepass").lower() + bytes([END])
    for start in range(0, len(data), BLOCK_BYTES):
        before = min(start, 64)
        yield np.frombuffer(data, np.uint8)[start - before:start + BLOCK_BYTES], before


def _choices(symbols: np.ndarray, skip: int, code: SymbolCode) -> tuple[np.ndarray, np.ndarray]:
    """Table places (one row per predictor) and answers of all choices of a block."""
    s = symbols.astype(np.uint64) + np.uint64(1)
    past = np.zeros(len(s), np.uint64)
    for k in range(1, LOOK_BACK + 1):
        past[k:] |= s[:-k] << np.uint64(9 * (k - 1))
    # How many symbols stand between the last white space and each place.
    at = np.arange(len(s))
    since = np.zeros(len(s), np.int64)
    since[1:] = (at - np.maximum.accumulate(np.where((symbols == 32) | (symbols == 10), at, -1)))[:-1]
    own, past = symbols[skip:], past[skip:]
    lengths = code.lengths[own]
    ends = np.cumsum(lengths)
    choice = np.repeat(code.starts[own] - ends + lengths, lengths)
    choice += np.arange(len(choice))
    offsets = code.offsets.take(choice)
    places = np.empty((len(ORDERS), len(choice)), np.int64)
    places[0] = np.repeat((past & np.uint64(0xFF)).astype(np.int64) << 8, lengths)
    places[0] |= code.nodes.take(choice)
    for k, order in enumerate(ORDERS[1:], 1):
        mixed = (past & _KEEP[np.minimum(since[skip:], LOOK_BACK) if order == "word" else order]) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
        place = np.repeat((mixed >> np.uint64(64 - PLACE_BITS[k])).astype(np.int64), lengths)
        place ^= offsets & (1 << PLACE_BITS[k]) - 1
        np.add(place, _OFFSETS[k], out=places[k])
    return places, code.answers.take(choice)


@dataclass
class ContextModel:
    """Everything that scoring needs; its size doesn't depend on the corpus."""

    code: SymbolCode
    table: np.ndarray  # per place: log odds of the answer 1 in units of 1/256, times 8, plus the gate
    weights: np.ndarray

    def log2(self, texts: list[str | None], learnt: np.ndarray | None = None) -> np.ndarray:
        """Base-2 log probability of each text.  ``learnt`` gathers the final weights and their number."""
        out = np.zeros(len(texts))
        held: list[tuple[int, np.ndarray, np.ndarray]] = []
        size = 0
        for i, text in enumerate(texts):
            for symbols, skip in _symbols(text):
                for start in range(skip, len(symbols), _CHUNK):
                    before = min(start, 64)
                    places, answers = _choices(symbols[start - before:start + _CHUNK], before, self.code)
                    found = self.table.take(places)
                    for k in range(0, len(answers), SEGMENT):
                        held.append((i, found[:, k:k + SEGMENT], answers[k:k + SEGMENT]))
                        size += 1
                    if size >= 128:
                        self._mix(held, out, learnt)
                        held, size = [], 0
        if held:
            self._mix(held, out, learnt)
        return out

    def _mix(self, segments: list[tuple[int, np.ndarray, np.ndarray]], out: np.ndarray, learnt: np.ndarray | None) -> None:
        segments.sort(key=lambda s: -len(s[2]))
        sizes = np.array([len(s[2]) for s in segments])
        weights = np.tile(self.weights.T, (1, len(segments)))  # a column for each segment and gate
        bits = np.zeros(len(segments))
        for start in range(0, int(sizes[0]), BLOCK):
            live = int((sizes > start).sum())
            here = np.minimum(sizes[:live] - start, BLOCK)
            found = np.concatenate([s[1][:, start:start + BLOCK] for s in segments[:live]], axis=1)
            answers = np.concatenate([s[2][start:start + BLOCK] for s in segments[:live]])
            inputs = (found >> 3) * np.float32(1 / 256)
            cell = np.repeat(np.arange(live) * GATES, here)
            cell += found[GATE_OF] & GATES - 1
            score = sum(x * w.take(cell) for x, w in zip(inputs, weights, strict=True))
            side = answers.astype(np.float32) * 2 - 1
            p = 1 / (1 + np.exp(-np.clip(score * side, -16, 16)))  # of the answer given
            bits[:live] += np.add.reduceat(np.log2(p), np.cumsum(here) - here)
            error = side * (1 - p)
            for x, w in zip(inputs, weights, strict=True):
                w[:live * GATES] += RATE * np.bincount(cell, error * x, live * GATES) / 8
        np.add.at(out, [s[0] for s in segments], bits)
        if learnt is not None:
            learnt[0] += weights.reshape(len(ORDERS), -1, GATES).sum(axis=1).T
            learnt[1] += len(segments)


def _sum_tables(parts: DataFrame, dtype, size: int, block_bits: int) -> np.ndarray:
    """Add up ``(block, counts)`` rows of all tasks; the result has a fixed size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, width, own in zip(*(batch.column(c).to_pylist() for c in ("block", "width", "counts")), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(own, f"u{width}").astype(dtype)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*total], pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
            names=["block", "counts"])

    out = np.zeros((size - 1 >> block_bits) + 1 << block_bits, dtype)
    for block, own in parts.repartition("block").mapInArrow(add, "block int, counts binary").collect():
        out[block << block_bits:block + 1 << block_bits] = np.frombuffer(own, dtype)
    return out[:size]


def _table_rows(counts: np.ndarray, block_bits: int) -> pa.RecordBatch:
    """The blocks that aren't all zero, each in the smallest integer type that holds it."""
    padded = np.zeros((len(counts) - 1 >> block_bits) + 1 << block_bits, counts.dtype)
    padded[:len(counts)] = counts
    blocks = padded.reshape(-1, 1 << block_bits)
    used = np.flatnonzero(blocks.any(axis=1))
    widths = [np.min_scalar_type(int(blocks[i].max())).itemsize for i in used]
    data = [blocks[i].astype(f"u{w}").tobytes() for i, w in zip(used, widths, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array(widths, pa.int32()), pa.array(data, pa.binary())],
        names=["block", "width", "counts"])


_TABLE_SCHEMA = "block int, width int, counts binary"


def _table_entries(counts: np.ndarray) -> np.ndarray:
    """Log odds and gate of places, from how often each answer came up there."""
    # The gate says how often a place was met, in powers of four.
    gate = np.minimum(np.log2(counts.sum(axis=1) + 1) / 2, GATES - 1).astype(np.int16)
    odds = np.log((counts[:, 1] + 0.4) / (counts[:, 0] + 0.4))
    return np.clip(np.rint(256 * odds), -4096, 4095).astype(np.int16) * np.int16(GATES) + gate


def train(texts: DataFrame) -> ContextModel:
    """Learn the tables and the first weights from the column ``text`` of all ``texts``."""

    def count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for symbols, skip in _symbols(text):
                    counts += np.bincount(symbols[skip:], minlength=256)
        yield _table_rows(counts, 8)

    code = build_code(_sum_tables(texts.mapInArrow(count_symbols, _TABLE_SCHEMA), np.int64, 256, 8))

    def count_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size = np.zeros(2 * _TABLE, np.int64), [], 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for symbols, skip in _symbols(text):
                    for start in range(skip, len(symbols), _CHUNK):
                        before = min(start, 64)
                        places, answers = _choices(symbols[start - before:start + _CHUNK], before, code)
                        held.append((2 * places + answers).ravel())
                        size += held[-1].size
                        if size > 1 << 23:
                            counts += np.bincount(np.concatenate(held), minlength=2 * _TABLE)
                            held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=2 * _TABLE)
        yield _table_rows(counts, 14)

    counts = _sum_tables(texts.mapInArrow(count_answers, _TABLE_SCHEMA), np.int64, 2 * _TABLE, 14).reshape(-1, 2)
    table = np.concatenate([_table_entries(counts[k:k + _PART]) for k in range(0, _TABLE, _PART)])
    del counts
    model = ContextModel(code, table, np.full((GATES, len(ORDERS)), 0.3, np.float32))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task carries its weights on from text to text, so one pass over all texts is enough.
        own, segments = shared.value, 0
        for batch in batches:
            for start in range(0, batch.num_rows, WEIGHT_TEXTS):
                learnt = np.zeros((2, GATES, len(ORDERS)))
                own.log2(batch.column("text").slice(start, WEIGHT_TEXTS).to_pylist(), learnt)
                own = replace(own, weights=(learnt[0] / learnt[1]).astype(np.float32))
                segments += int(learnt[1, 0, 0])
        yield pa.RecordBatch.from_arrays([pa.array([own.weights.tobytes()], pa.binary()), pa.array([segments])], names=["w", "n"])

    learnt = [(np.frombuffer(w, np.float32), n) for w, n in texts.mapInArrow(refine, "w binary, n long").collect() if n]
    if learnt:
        weights = np.average([w for w, _ in learnt], axis=0, weights=[n for _, n in learnt])
        model = replace(model, weights=weights.reshape(GATES, len(ORDERS)).astype(np.float32))
    return model


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Scores of every row: ``id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    The model learns from all rows that meet the condition ``training``.  NULL counts as the
    empty text, which is the end symbol alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("used"))
    texts = rows.where("used").select("text")
    model = train(texts)

    words = materialize(
        texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    all_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sizes = words.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, taken = 1 << 62, 0
    for power, n in sizes:
        if (taken := taken + n) > FREQUENT_WORDS:
            break
        least = 1 << power
    frequent = words.where(F.col("n") >= least).toArrow()
    word, times_seen = (frequent.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(word)
    sc = docs.sparkSession.sparkContext
    shared, table = sc.broadcast(model), sc.broadcast((word[order], times_seen[order]))
    bottom = float(np.log10(all_tokens + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, (known, counts) = TaskContext.get().partitionId() << 40, table.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = {c: [] for c in ("n_tokens", "n_known", "part", "words", "times")}
            for text in texts:
                own, times = np.unique(_tokens(text), return_counts=True)
                at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                hit = known[at] == own if len(known) else np.zeros(len(own), bool)
                found["n_tokens"].append(int(times.sum()))
                found["n_known"].append(int(times[hit].sum()))
                found["part"].append(float((times[hit] * np.log10(counts[at[hit]] + 1)).sum()) if hit.any() else 0.0)
                found["words"].append(own[~hit])
                found["times"].append(times[~hit])
            bits = shared.value.log2(texts)
            size = [len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(texts)), pa.int64()), batch.column("id"),
                 pa.array(found["n_tokens"], pa.int64()), pa.array(found["n_known"], pa.int64()), pa.array(found["part"], pa.float64()),
                 pa.array(found["words"], pa.list_(pa.int64())), pa.array(found["times"], pa.list_(pa.int64())),
                 pa.array(bits * np.log10(2)), pa.array(-bits / size)],
                names=[f.split()[0] for f in columns.split(", ")])
            row += len(texts)

    columns = (f"row long, id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, part double, "
               "words array<long>, times array<long>, score double, bits_per_byte double")
    scored = materialize(rows.select("id", "text").mapInArrow(score, columns), "text-scores")
    rare = (
        scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
        .join(words.where(F.col("n") < least), "word").groupBy("row")
        .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rest"))
    )
    return scored.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * F.lit(bottom)).alias("base_score"),
        "score", "bits_per_byte")


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of the words and of one end token."""
    return np.append(word_hashes(text), np.uint64(END_WORD)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [_tokens(t) for t in batch.column("text").to_pylist()]
        if held:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])
