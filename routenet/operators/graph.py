"""Iterative graph algorithms on vertex and edge DataFrames.

Each algorithm is a driver loop over rounds; every round is a handful of joins and
grouped aggregates whose result is materialised, so lineage stays one round deep and a
lost executor costs at most one round.  Only convergence counts come back to the driver.
Vertices are a DataFrame with column ``id``; edges have ``src`` and ``dst``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routenet.session import materialize


# ---------------------------------------------------------------- weak components

def weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its undirected connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014): each round hooks vertices onto the smallest id in
    their neighbourhood; the graph converges to one star per component centred on its
    smallest id, in O(log^2 n) rounds.  Edges are kept as (hi, lo) pairs with hi > lo.
    """
    e = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()
    e = materialize(e)
    while not _all_stars(e):
        e = materialize(_small_star(materialize(_large_star(e))))
    labels = e.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component"))
    return vertices.select("id").join(labels, "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )


def _all_stars(e: DataFrame) -> bool:
    """Whether every vertex has one centre only, and each centre is its own."""
    centres = e.select(F.col("hi").alias("v"), "lo").unionByName(e.select(F.col("lo").alias("v"), "lo"))
    return centres.groupBy("v").agg(F.min("lo").alias("a"), F.max("lo").alias("b")).where("a < b").isEmpty()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("u"), F.col("mv")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u")).join(low, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .where(F.col("hi") != F.col("lo")).distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    hooked = e.join(low, e["hi"] == low["u"])
    return (
        hooked.select(F.col("lo").alias("x"), "m")
        .unionByName(hooked.select(F.col("hi").alias("x"), "m"))
        .where(F.col("x") != F.col("m"))
        .select(F.col("x").alias("hi"), F.col("m").alias("lo")).distinct()
    )


# ---------------------------------------------------------------- strong components

def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its strongly connected component.

    Repeats, on the vertices not yet labelled: (1) trim vertices with no remaining
    in-edge or out-edge, each its own component; (2) forward colouring, where every
    vertex takes the smallest id that reaches it; (3) for each colour whose own vertex
    keeps it (the root, the smallest id of its component), a backward closure inside the
    colour collects the root's component.  Every round labels at least the roots.
    """
    v = materialize(vertices.select("id").distinct())
    e = materialize(
        edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
        .join(v.select(F.col("id").alias("src")), "src", "left_semi")
        .join(v.select(F.col("id").alias("dst")), "dst", "left_semi")
    )
    found: list[DataFrame] = []
    while not v.isEmpty():
        v, e, trimmed = _trim(v, e)
        found += trimmed
        if v.isEmpty():
            break
        color = _forward_colour(v, e)
        comp = _backward_closure(color, e)
        found.append(comp)
        done = comp.select("id")
        v = materialize(v.join(done, "id", "left_anti"))
        e = materialize(
            e.join(done.select(F.col("id").alias("src")), "src", "left_anti")
            .join(done.select(F.col("id").alias("dst")), "dst", "left_anti")
        )
    out = vertices.sparkSession.createDataFrame([], "id long, component long")
    for f in found:
        out = out.unionByName(f.select("id", "component"))
    return out


def _trim(v: DataFrame, e: DataFrame) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """What is left when no vertex lacks an in-edge or an out-edge, and those taken away, pass by pass."""
    trimmed = []
    while True:
        has_in = e.select(F.col("dst").alias("id")).distinct()
        has_out = e.select(F.col("src").alias("id")).distinct()
        inner = v.join(has_in, "id", "left_semi").join(has_out, "id", "left_semi")
        drop = materialize(v.join(inner, "id", "left_anti").select("id", F.col("id").alias("component")))
        if drop.isEmpty():
            return v, e, trimmed
        trimmed.append(drop)
        gone = drop.select("id")
        v = materialize(v.join(gone, "id", "left_anti"))
        e = materialize(
            e.join(gone.select(F.col("id").alias("src")), "src", "left_anti")
            .join(gone.select(F.col("id").alias("dst")), "dst", "left_anti")
        )


def _forward_colour(v: DataFrame, e: DataFrame) -> DataFrame:
    color = materialize(v.select("id", F.col("id").alias("color")))
    while True:
        pushed = (
            e.join(color.select(F.col("id").alias("src"), "color"), "src")
            .groupBy(F.col("dst").alias("id")).agg(F.min("color").alias("c"))
        )
        nxt = materialize(
            color.join(pushed, "id", "left")
            .select("id", F.least(F.col("color"), F.coalesce(F.col("c"), F.col("color"))).alias("color"))
        )
        changed = nxt.join(color.withColumnRenamed("color", "old"), "id").where(F.col("color") != F.col("old"))
        if changed.isEmpty():
            return nxt
        color = nxt


def _backward_closure(color: DataFrame, e: DataFrame) -> DataFrame:
    """Vertices that reach their colour's root through edges inside the colour."""
    inside = (
        e.join(color.select(F.col("id").alias("src"), F.col("color").alias("cs")), "src")
        .join(color.select(F.col("id").alias("dst"), F.col("color").alias("cd")), "dst")
        .where(F.col("cs") == F.col("cd"))
        .select("src", "dst", F.col("cs").alias("color"))
    )
    inside = materialize(inside)
    reached = materialize(color.where(F.col("id") == F.col("color")).select("id", F.col("color").alias("component")))
    frontier = reached
    while True:
        step = (
            inside.join(frontier.select(F.col("id").alias("dst"), F.col("component").alias("color")), ["dst", "color"])
            .select(F.col("src").alias("id"), F.col("color").alias("component")).distinct()
            .join(reached.select("id"), "id", "left_anti")
        )
        step = materialize(step)
        if step.isEmpty():
            return reached
        reached = materialize(reached.unionByName(step))
        frontier = step


# ---------------------------------------------------------------- rank

#: A grid has one more row and column whenever the edges pass this number times the square of its side.
RANK_CELL_EDGES = 1 << 22
_RANKS = "part int, rank binary, leaves binary, passed_on double, change double"


def page_rank(
    vertices: DataFrame,
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Stationary random-surfer rank with weights and dangling mass spread evenly.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + sum_{out(u)=0} rank(u)/N).
    Because ranks sum to one, the dangling mass is what vertices with edges don't pass on.
    Rounds stop when the largest relative change falls below ``tolerance``; the remaining
    error is then at most about d/(1-d) times that change.

    The vertices are dealt to parts, and the edges to a grid of cells by the parts of both ends.
    The cells are kept where they are for all rounds, so a round moves only ranks: those of a
    part to the cells of its row, and what a cell passes on to the part of its column.
    """
    w = materialize(weighted_edges.select("src", "dst", F.col("weight").cast("double").alias("w")), "weights")
    side = max(1, math.ceil(math.sqrt(w.count() / RANK_CELL_EDGES)))
    out = w.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out"))
    part = F.pmod(F.xxhash64("id"), F.lit(side)).cast("int")
    v = materialize(
        vertices.select("id").distinct().join(out, "id", "left").select("id", "out", part.alias("part"))
        .withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("id")) - 1), "places")
    n = v.count()

    def begin(part: pa.Table) -> pa.Table:
        leaves = np.zeros(len(part), bool)
        leaves[part["place"].to_numpy()] = part["out"].is_valid().to_numpy()
        return _rank_row(part["part"][0].as_py(), np.full(len(part), 1.0 / n), leaves, None)

    start = v.select(F.col("id").alias("src"), F.col("part").alias("i"), F.col("place").alias("a"), "out")
    end = v.select(F.col("id").alias("dst"), F.col("part").alias("j"), F.col("place").alias("b"))
    cells = (
        w.join(start, "src").join(end, "dst").select("i", "j", "a", "b", (F.col("w") / F.col("out")).alias("p"))
        .groupBy("i", "j").applyInArrow(_pack_cell, "i int, j int, a binary, b binary, p binary")
        .repartition(max(side * side, int(v.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "i", "j").persist()
    )
    ranks = materialize(v.groupBy("part").applyInArrow(begin, _RANKS), "ranks")
    while n:
        passed_on, change = ranks.agg(F.sum("passed_on"), F.max("change")).first()
        if change is not None and change < tolerance:
            break
        copies = ranks.select(F.col("part").alias("i"), F.explode(F.array(*[F.lit(j) for j in range(side)])).alias("j"), "rank")
        flows = cells.groupBy("i", "j").cogroup(copies.groupBy("i", "j")).applyInArrow(_flow, "part int, flow binary")
        ranks = materialize(ranks.groupBy("part").cogroup(flows.groupBy("part")).applyInArrow(_next_ranks((1.0 - damping * passed_on) / n, damping), _RANKS), "ranks")
    result = materialize(v.groupBy("part").cogroup(ranks.groupBy("part")).applyInArrow(_name_ranks, "id long, rank double"), "rank")
    cells.unpersist()
    return result


def _rank_row(part: int, rank: np.ndarray, leaves: np.ndarray, before: np.ndarray | None) -> pa.Table:
    """One part's ranks by place, what its vertices with edges pass on, and the largest relative change."""
    change = None if before is None else float(np.max(np.abs(rank - before) / rank))
    return pa.table({
        "part": pa.array([part], pa.int32()), "rank": pa.array([rank.tobytes()], pa.binary()), "leaves": pa.array([leaves.tobytes()], pa.binary()),
        "passed_on": pa.array([float(rank[leaves].sum())]), "change": pa.array([change], pa.float64())})


def _pack_cell(edges: pa.Table) -> pa.Table:
    """The edges of a cell as three arrays in one row: places of both ends, and the share that flows."""
    packed = {c: pa.array([edges[c].to_numpy().astype(t).tobytes()], pa.binary()) for c, t in (("a", np.int32), ("b", np.int32), ("p", np.float64))}
    return pa.table({"i": edges["i"][:1], "j": edges["j"][:1], **packed})


def _flow(cell: pa.Table, ranks: pa.Table) -> pa.Table:
    """What the edges of a cell bring to each place of its column's part."""
    part, flow = [], []
    if len(cell):
        a, b, p = (np.frombuffer(cell[c][0].as_py(), t) for c, t in (("a", np.int32), ("b", np.int32), ("p", np.float64)))
        part, flow = [cell["j"][0].as_py()], [np.bincount(b, np.frombuffer(ranks["rank"][0].as_py())[a] * p).tobytes()]
    return pa.table({"part": pa.array(part, pa.int32()), "flow": pa.array(flow, pa.binary())})


def _next_ranks(base: float, damping: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The step that makes a part's next ranks of its last ones and of all that flows to it."""
    def follow(old: pa.Table, flows: pa.Table) -> pa.Table:
        before = np.frombuffer(old["rank"][0].as_py())
        total = np.zeros(len(before))
        for flow in flows["flow"]:
            values = np.frombuffer(flow.as_py())
            total[:len(values)] += values
        return _rank_row(old["part"][0].as_py(), base + damping * total, np.frombuffer(old["leaves"][0].as_py(), bool), before)

    return follow


def _name_ranks(part: pa.Table, ranks: pa.Table) -> pa.Table:
    return pa.table({"id": part["id"], "rank": np.frombuffer(ranks["rank"][0].as_py())[part["place"].to_numpy()]})


# ---------------------------------------------------------------- triangles

def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, neighbours, triangles`` of every vertex with a neighbour, whatever the edges' direction.

    Each edge points to its end with more neighbours.  A vertex then has few edges going out, also
    a hub, so the pairs of them that may close a triangle stay below the edges' number to the power 1.5.
    """
    pairs = materialize(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a < b").distinct(), "links")
    ends = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = materialize(ends.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("neighbours")), "degrees")
    rank = {c: degree.select(F.col("id").alias(c), F.struct("neighbours", "id").alias(f"rank_{c}")) for c in "ab"}
    ranked = pairs.join(rank["a"], "a").join(rank["b"], "b")
    up = F.col("rank_a") < F.col("rank_b")
    rising = materialize(ranked.select(
        F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high")), "rising-links")
    wedges = rising.select("low", F.col("high").alias("u")).join(rising.select("low", F.col("high").alias("v")), "low").where("u < v")
    closed = wedges.join(pairs.select(F.col("a").alias("u"), F.col("b").alias("v")), ["u", "v"])
    triangles = closed.select(F.explode(F.array("low", "u", "v")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return degree.join(triangles, "id", "left").select("id", "neighbours", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
