"""Near duplicates: an exact join of documents on the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct five-word shingles have a similarity of at
least ``percent`` (80).  Links are found by prefix filtering:

1. One pass hashes the shingles, counts them in a sketch of fixed size and gives each
   document the digest of its set.  Equal sets are one class from here on.
2. A second pass sorts each set rare shingles first and keeps the prefix in which two similar
   sets must share a shingle.  Prefixes are joined on shingles that two or more classes have.
   Length and position filters drop pairs that can't reach the similarity any more.
3. Each remaining pair is verified once: a suffix filter compares how many shingles fall into
   equal ranges of the hash, then the sets are intersected.

To keep a large group of copies from making all its pairs, the classes that share a shingle
are first compared with one of them only.  Then ``ROUNDS`` times, the classes of each shingle are
put in a random order and every class is compared with a few of its neighbours there.  That costs a
fixed number of comparisons per class and connects what has many links.  Afterwards all pairs of
classes that are not yet connected are compared, so no link between different groups is missed.

A document is in the component of all documents it can reach by links, named by its smallest
id.  A text without words has no shingles and links with nothing; fewer than five words are one
shingle.  Rows with a NULL id take part, but can't name a component that has another id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routenet.llm.bit_filter import key_filter, may_match
from routenet.llm.text import give_back_memory, shingles, slices, word_hashes
from routenet.operators.graph import weak_components
from routenet.session import materialize

SKETCH_BITS, BLOCK_BITS = 22, 13
#: Rounds of random order, how far apart neighbours may be in it, and partners of a class per round.
ROUNDS, REACH, PARTNERS = 1, 4, 16
TEXT_BYTES = 8 << 20
#: Equal ranges of the hash, whose shingle counts stand for a set in the suffix filter.
RANGES = 32
_BOUNDS = np.arange(1, RANGES, dtype=np.uint64) << np.uint64(64 - RANGES.bit_length() + 1)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` of every row."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(rows.mapInArrow(_digests, "id long, n long, set_id long, ranges binary, block int, counts binary"), "shingle-sets")
    members = sets.where("block is null").select("id", "n", "set_id", "ranges")
    order = _frequencies(sets.where("block is not null").select("block", "counts"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_slices(batches):
            keys, owners, sizes, places = [], [], [], []
            for text in batch.column("text").to_pylist():
                grams = shingles(word_hashes(text))
                if not (n := len(grams)):
                    continue
                rare_first = np.lexsort((grams, order.value[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))
                k = n - -(-percent * n // 100) + 1
                keys.append(grams[rare_first[:k]])
                owners.append(np.full(k, _set_id(grams)))
                sizes.append(np.full(k, n, np.int32))
                places.append(np.arange(k, dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (owners, sizes, places))],
                    names=["gram", "set_id", "n", "place"])

    entries = materialize(rows.mapInArrow(prefixes, "gram long, set_id long, n int, place int"), "prefixes")
    shared = materialize(
        entries.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        .where("low < high").select("gram"), "shared-grams")
    passes = key_filter(shared, "gram")

    def partnered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_match(passes.value, batch.column("gram").to_numpy())))

    met = materialize(
        entries.mapInArrow(partnered, entries.schema).join(shared, "gram", "left_semi")
        .dropDuplicates(["gram", "set_id"]), "met")
    # First compare every class with one of those that share a shingle with it.
    centre = met.groupBy("gram").agg(F.min(F.struct("n", "set_id", "place")).alias("c"))
    star = materialize(_pairs(met.join(centre.select(
        "gram", F.col("c.set_id").alias("other"), F.col("c.n").alias("other_n"), F.col("c.place").alias("other_place"),
    ), "gram"), percent), "star-pairs")
    links = materialize(_verified(star, rows, members, percent), "star-links")
    classes = met.select(F.col("set_id").alias("id")).distinct()
    groups = materialize(weak_components(
        classes, links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("id", "set_id"), "groups")

    # Then only classes of different groups: some neighbours in random order, at last all that are left.
    placed, compared = met.join(groups.withColumnRenamed("component", "grp"), "set_id"), star
    for number in range(ROUNDS + 1):
        split = materialize(_split(materialize(placed, "placed")), "split-grams")
        if number < ROUNDS:
            pairs = _neighbours(split, number, percent)
        else:
            others = split.where("grp <> top").select(
                "gram", F.col("set_id").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"),
                F.col("grp").alias("other_grp"))
            pairs = _pairs(split.join(others, "gram").where("grp <> other_grp"), percent)
        pairs = materialize(pairs.join(compared, ["a", "b"], "left_anti"), "other-pairs")
        compared = compared.unionByName(pairs)
        more = materialize(_verified(pairs, rows, members, percent), "more-links")
        # Groups joined by these links become one.
        whole = materialize(weak_components(
            groups.select(F.col("component").alias("id")).distinct(),
            _joined(more, groups, "component").select(F.col("x").alias("src"), F.col("y").alias("dst")),
        ).select(F.col("id").alias("grp"), F.col("component").alias("whole")), "whole-groups")
        groups = materialize(groups.join(whole, groups["component"] == whole["grp"]).select(
            "set_id", F.col("whole").alias("component")), "groups")
        placed = split.drop("top").join(whole, "grp").drop("grp").withColumnRenamed("whole", "grp")

    first = members.where("n > 0").groupBy("set_id").agg(F.min("id").alias("first"))
    named = first.join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = named.join(names, "component").select("set_id", "component_id")
    return members.join(of_set, "set_id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows that stay when each component keeps its smallest id; all columns unchanged.

    Rows without an id stay, and so do rows repeated under an id that stays.
    """
    found = similar_documents(docs, id_col, text_col, percent)
    gone = materialize(found.where("id <> component_id").select(F.col("id").alias("_gone")).distinct(), "similar")
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a bounded amount of text; unused memory goes back after each batch."""
    for batch in batches:
        yield from slices(batch, "text", TEXT_BYTES)
        del batch
        give_back_memory()


def _set_id(grams: np.ndarray) -> np.int64:
    return np.frombuffer(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), np.int64)[0]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, and at the end the task's shingle counts in blocks."""
    names = ["id", "n", "set_id", "ranges", "block", "counts"]
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    for batch in _text_slices(batches):
        sizes, digests, ranges = [], [], []
        for text in batch.column("text").to_pylist():
            grams = shingles(word_hashes(text))
            np.add.at(counts, (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))
            sizes.append(len(grams))
            digests.append(int(_set_id(grams)) if len(grams) else None)
            ranges.append(np.diff(np.searchsorted(grams, _BOUNDS), prepend=0, append=len(grams)).astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(ranges, pa.binary()),
             pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names=names)
    blocks = counts.reshape(-1, 1 << BLOCK_BITS)
    used = np.flatnonzero(blocks.any(axis=1))
    data = [_packed(blocks[i]) for i in used]
    nothing = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [nothing, nothing, nothing, pa.nulls(len(used), pa.binary()), pa.array(used.astype(np.int32)), pa.array(data, pa.binary())],
        names=names)


def _packed(counts: np.ndarray) -> bytes:
    """The counts of a block in the smallest integer type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) >> BLOCK_BITS}").astype(np.uint64)


def _frequencies(parts: DataFrame):
    """Broadcast logarithms of the counts of all tasks together; their number is fixed."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, own in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[block] = total.get(block, 0) + _unpacked(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*total], pa.int32()), pa.array([_packed(v) for v in total.values()], pa.binary())],
            names=["block", "counts"])

    order = np.zeros((1 << SKETCH_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint16)
    for block, own in parts.repartition("block").mapInArrow(add, "block int, counts binary").collect():
        order[block] = np.log2(_unpacked(own) + 1.0) * 1000
    return parts.sparkSession.sparkContext.broadcast(order.ravel())


def _sets_of(rows: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingle set of every class in the pairs.

    It is read from the document with the smallest id.  Rows without an id are all read, as
    they may be the only ones of their class.
    """
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one = members.join(asked, "set_id", "left_semi").groupBy("set_id").agg(F.min("id").alias("id"))
    one = materialize(one, "class-documents")
    passes = key_filter(one, "id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_slices(batches):
            ids = batch.column("id")
            nameless = ids.is_null().to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(nameless | may_match(passes.value, ids.fill_null(0).to_numpy())))
            sets = [shingles(word_hashes(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(_set_id(g)) if len(g) else None for g in sets], pa.int64()),
                 pa.array([g.tobytes() for g in sets], pa.binary())], names=["set_id", "grams"])

    known = rows.mapInArrow(hashed, "set_id long, grams binary").join(one, "set_id", "left_semi")
    return materialize(known.dropDuplicates(["set_id"]), "candidate-sets")


def _split(placed: DataFrame) -> DataFrame:
    """The rows of shingles that several groups share, with the largest of these groups as ``top``."""
    largest = (
        placed.groupBy("gram", "grp").agg(F.count("*").alias("k"))
        .groupBy("gram").agg(F.max(F.struct("k", "grp")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    )
    return placed.join(largest.select("gram", F.col("top.grp").alias("top")), "gram")


def _possible(percent: int) -> Column:
    """Whether the sizes of two classes and the position of the shared shingle still allow the similarity."""
    rest = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place")).cast("long")
    enough = rest * (100 + percent) >= F.lit(percent).cast("long") * (F.col("n") + F.col("other_n"))
    return (F.col("set_id") != F.col("other")) & enough


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` that may reach the similarity."""
    return met.where(_possible(percent)).select(
        F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def _neighbours(split: DataFrame, number: int, percent: int) -> DataFrame:
    """At most ``PARTNERS`` pairs for each class, with classes of other groups that are near it in a random order.

    The order is dealt by ranges, so a shingle of very many classes is spread over tasks.  Neighbours
    on either side of a border don't meet; a later comparison covers them.
    """
    columns = ["gram", "set_id", "n", "place", "grp"]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = [np.empty(0, np.int64)] * len(columns)
        for batch in batches:
            rows = [np.concatenate([old, batch.column(c).to_numpy()]) for old, c in zip(before, columns, strict=True)]
            gram, ids, sizes, places, groups = rows
            fresh = len(before[0])
            for step in range(1, REACH + 1):
                at = np.arange(max(fresh, step), len(gram))
                at = at[(gram[at] == gram[at - step]) & (groups[at] != groups[at - step])]
                pair = [x[i] for i in (at, at - step) for x in (ids, sizes, places)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, pair)], schema=pa.schema([
                    (prefix + name, pa.int64()) for prefix in ("", "other_") for name in ("id", "n", "place")]))
            before = [x[-REACH:] for x in rows]

    order = F.xxhash64("set_id", F.lit(number))
    dealt = split.select("gram", order.alias("order"), "set_id", *(F.col(c).cast("long") for c in ("n", "place")), "grp")
    met = (
        dealt.repartitionByRange("gram", "order").sortWithinPartitions("gram", "order").select(*columns)
        .mapInArrow(near, "id long, n long, place long, other_id long, other_n long, other_place long")
        .withColumnsRenamed({"id": "set_id", "other_id": "other"}).where(_possible(percent))
    )
    partners = [F.min_by("other", F.xxhash64("other", F.lit(i))) for i in range(PARTNERS)]
    chosen = met.groupBy("set_id").agg(F.array_distinct(F.array(*partners)).alias("others"))
    return chosen.select("set_id", F.explode("others").alias("other")).select(
        F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()


def _joined(pairs: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    """Each pair with the column of both its classes, as ``x`` and ``y``."""
    left = classes.select(F.col("set_id").alias("a"), F.col(column).alias("x"))
    right = classes.select(F.col("set_id").alias("b"), F.col(column).alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")


def _verified(pairs: DataFrame, rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets reach the similarity."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix filter: a range's difference in size is a difference between the sets."""
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, RANGES).astype(np.int64) for c in "xy")
            both, apart = (x + y).sum(axis=1), np.abs(x - y).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array((both - apart) * (100 + percent) >= 2 * percent * both))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    ranges = members.where("n > 0").groupBy("set_id").agg(F.min("ranges").alias("ranges"))
    left = materialize(_joined(pairs, ranges, "ranges").mapInArrow(near, "a long, b long"), "near-pairs")
    return _joined(left, _sets_of(rows, members, left), "grams").mapInArrow(check, "a long, b long")
