"""Benchmark decontamination: spaced seeds find passages, and their words are then compared.

A seed is the hash of the words that a fixed mask selects from a short window; the words at
its other positions are ignored.  A passage in which single words were replaced therefore
still shares seeds with its source.  The seeds of all benchmark items are joined with those of
all documents.  Each shared seed lines an item up with a place of a document, and there all words
of the item are compared with those of the document.  Where words were added or left out, the
seeds around them lie up to ``SLACK`` words apart and count as one passage.

A passage is reported when it equals ``percent`` of the item's words or ``enough_words`` of them.
For the second limit, equal words count only in stretches of ``LEAST`` or more with at most
``GAP`` differing words between neighbours: a long item has single words in common with any text.

A filter of fixed size drops nearly all document seeds that no item has before the join, and of
the documents only the words around the others are kept.  An item shorter than the shortest mask
(five words) is found only where it is a document's whole text.  Items and texts without words, NULL
texts among them, match nothing.  Equal items are reported each.

In a repetitive text or item the same seed stands at many places.  Places of a seed that are less than
64 words apart travel as one row with a bit for each, which keeps the join of such texts small.  Where a
passage repeats itself, up to ``SLACK`` of its words may count twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.llm.bit_filter import key_filter, may_match
from routenet.llm.text import mix, word_hashes
from routenet.session import materialize

#: Next to each other, around one ignored word, and around every third.
MASKS = ("11111", "1110111", "11011011")
SLACK, GAP, LEAST = 3, 3, 5
#: Offsets that are compared together; it bounds the words that one comparison needs.
SPAN = 64
#: Words of a document whose seeds are kept together, or the longest item's length if that is more.
PASSAGE_WORDS = 4096


def _seeds(words: np.ndarray, mask: int) -> np.ndarray:
    """The seed at every position where the mask fits; the first mask takes a shorter text as a whole."""
    pattern = MASKS[mask]
    if mask == 0:
        pattern = pattern[:len(words)] or pattern
    n = len(words) - len(pattern) + 1
    if n <= 0:
        return np.empty(0, np.int64)
    h = np.full(n, 8 * len(pattern) + mask, np.uint64)
    for j, used in enumerate(pattern):
        if used == "1":
            h = mix(h + words[j:j + n])
    return h.view(np.int64)


def _runs(seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``seed, place, width, bits`` of each run of places of a seed: bit i stands for the place i after the first."""
    order = np.lexsort((places, seeds))
    seeds, places = seeds[order], places[order]
    block = places // 64
    first = np.flatnonzero(np.append(True, (seeds[1:] != seeds[:-1]) | (block[1:] != block[:-1])))[:len(seeds)]
    if not len(first):
        return seeds, places, places, places
    sizes = np.diff(np.append(first, len(seeds)))
    after = places - np.repeat(places[first], sizes)
    bits = np.bitwise_or.reduceat(np.uint64(1) << after.astype(np.uint64), first)
    return seeds[first], places[first], after[first + sizes - 1], bits.view(np.int64)


def _equal_words(item: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each offset and those up to ``SLACK`` after it: the equal words, and those in stretches.

    The item's first word stands at the offset in ``words``.
    """
    equal = np.zeros((len(offsets), len(item)), bool)
    for own, offset in zip(equal, offsets, strict=True):
        start, end = max(0, -offset), min(len(item), len(words) - offset)
        own[start:end] = item[start:end] == words[start + offset:end + offset]
    for i, last in enumerate(np.searchsorted(offsets, offsets + SLACK, "right")):
        at = np.flatnonzero(equal[i:last].any(axis=0))
        stretches = np.diff(np.flatnonzero(np.concatenate([[True], np.diff(at) > GAP + 1, [True]])))
        yield len(at), int(stretches[stretches >= LEAST].sum())


def overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", percent: int = 80, enough_words: int = 13,
) -> DataFrame:
    """``id, item_id, matched_words, item_words`` of every document and item that overlap.

    ``matched_words`` is that of the passage with the most.
    """

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            words = [word_hashes(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(words)), pa.int64()), batch.column("item_id"),
                 pa.array([w.tobytes() for w in words], pa.binary()), pa.array(map(len, words), pa.int64())],
                names=["item", "item_id", "item_text", "item_words"])
            row += len(words)

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item"), batch.column("item_text").to_pylist(), strict=True):
                own = [_seeds(np.frombuffer(text, np.uint64), m) for m in range(len(MASKS))]
                runs = _runs(np.concatenate(own), np.concatenate([np.arange(len(s)) for s in own]))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(item, len(runs[0])), *map(pa.array, runs)], names=["item", "seed", "start", "item_width", "item_bits"])

    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    items = materialize(items.mapInArrow(
        item_words, f"item long, item_id {item_type}, item_text binary, item_words long"), "benchmark-items")
    seeds = materialize(items.select("item", "item_text").mapInArrow(
        item_seeds, "item long, seed long, start long, item_width long, item_bits long"), "benchmark-seeds")
    passes = key_filter(seeds, "seed")
    longest = items.agg(F.max("item_words")).first()[0] or 0
    together = max(PASSAGE_WORDS, longest)

    def document_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, texts, found = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = word_hashes(text)
                own = [_seeds(words, m) for m in range(len(MASKS))]
                hits = [np.flatnonzero(may_match(passes.value, s)) for s in own]
                at = np.concatenate(hits)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, own = at[order], np.concatenate([s[h] for s, h in zip(own, hits, strict=True)])[order]
                # An item reaches at most its length to either side of a hit, so a wide gap ends a passage.  One that is
                # cut for its length also has the seeds of an item that starts at its end.
                gaps = np.flatnonzero(np.diff(at) > 2 * longest) + 1
                for at_here, own_here in zip(np.split(at, gaps), np.split(own, gaps), strict=True):
                    for part in np.unique(at_here // together):
                        first, last = np.searchsorted(at_here, [part * together, (part + 1) * together + longest + SLACK])
                        start = max(0, int(at_here[first]) - longest)
                        rows.append(i)
                        texts.append(words[start:int(at_here[last - 1]) + longest].tobytes())
                        found.append(_runs(own_here[first:last], at_here[first:last] - start))
            if rows:
                lists = [pa.array(column, pa.list_(pa.int64())) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(rows)), pa.int64()), batch.column("id").take(pa.array(rows)),
                     pa.array(texts, pa.binary()), *lists],
                    names=["passage", "id", "words", "seed", "place", "width", "bits"])
                row += len(rows)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    passages = materialize(rows.mapInArrow(
        document_passages, f"passage long, id {id_type}, words binary, seed array<long>, place array<long>, width array<long>, bits array<long>"),
        "passages")
    hits = passages.select("passage", F.inline(F.arrays_zip("seed", "place", "width", "bits")))
    # Two places line up at each distance by which their bits can be shifted onto each other.
    distances = F.expr("""filter(sequence(cast(-item_width as int), cast(width as int)), d ->
        (if(d < 0, shiftleft(bits, -d), shiftrightunsigned(bits, d)) & item_bits) <> 0)""")
    offset = F.col("offset")
    # Two spans hold an offset near their border, so each has all offsets up to SLACK after its own.
    lined_up = (
        hits.join(seeds, "seed")
        .select("passage", "item", (F.col("place") - F.col("start")).alias("base"), F.explode(distances).alias("distance"))
        .select("passage", "item", (F.col("base") + F.col("distance")).alias("offset"))
        .select("passage", "item", "offset", F.explode(F.array_distinct(F.array(
            F.floor(offset / SPAN), F.floor((offset - SLACK) / SPAN)))).alias("span"))
        .groupBy("passage", "item", "span").agg(F.collect_set("offset").alias("offsets"))  # at most SPAN + SLACK
    )
    first = F.greatest(F.array_min("offsets"), F.lit(0))
    size = F.array_max("offsets") + F.col("item_words") - first
    pairs = lined_up.join(items, "item").join(passages.select("passage", "id", "words"), "passage").select(
        "id", "item_id", "item_words", "item_text", F.transform("offsets", lambda o: o - first).alias("offsets"),
        F.col("words").substr((8 * first + 1).cast("int"), (8 * size).cast("int")).alias("words"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, matched = [], []
            columns = (batch.column(c).to_pylist() for c in ("item_text", "words", "offsets"))
            for i, (item, words, offsets) in enumerate(zip(*columns, strict=True)):
                item = np.frombuffer(item, np.uint64)
                found = [n for n, close in _equal_words(item, np.frombuffer(words, np.uint64), np.sort(offsets))
                         if close >= enough_words or 100 * n >= percent * len(item)]
                if found:
                    kept.append(i)
                    matched.append(max(found))
            at = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("item_id").take(at), pa.array(matched, pa.int64()),
                 batch.column("item_words").take(at)], names=["id", "item_id", "matched_words", "item_words"])

    found = pairs.mapInArrow(compare, f"id {id_type}, item_id {item_type}, matched_words long, item_words long")
    return found.groupBy("id", "item_id").agg(
        F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any benchmark overlap, all columns unchanged; rows without an id stay."""
    found = overlaps(docs, benchmark, id_col, text_col).select(F.col("id").alias("_found")).distinct()
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")
