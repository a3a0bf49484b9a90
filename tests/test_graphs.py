"""Graph jobs against brute-force answers on small random graphs, with odd shapes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from routenet.operators import graph
from routenet.operators.graph import page_rank, strong_components, weak_components


def random_graph(seed: int, n: int = 40, m: int = 70):
    rnd = random.Random(seed)
    # Ids with gaps, one isolated vertex, a self-loop and a repeated edge.
    ids = sorted(rnd.sample(range(1, 500), n))
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(m)]
    edges += [(ids[0], ids[0]), edges[0]]
    return ids, edges


def reach(adj, s):
    seen, todo = {s}, [s]
    while todo:
        u = todo.pop()
        for v in adj[u]:
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def frames(spark, ids, edges):
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return v, e


@pytest.mark.parametrize("seed", [1, 2])
def test_weak_components(spark, seed):
    ids, edges = random_graph(seed)
    und = defaultdict(set)
    for a, b in edges:
        und[a].add(b)
        und[b].add(a)
    want = {i: min(reach(und, i)) for i in ids}
    v, e = frames(spark, ids, edges)
    got = {r.id: r.component for r in weak_components(v, e).collect()}
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_strong_components(spark, seed):
    ids, edges = random_graph(seed, m=90)
    fwd, bwd = defaultdict(set), defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
        bwd[b].add(a)
    want = {i: min(reach(fwd, i) & reach(bwd, i)) for i in ids}
    v, e = frames(spark, ids, edges)
    got = {r.id: r.component for r in strong_components(v, e).collect()}
    assert got == want


def test_page_rank_fixed_point(spark):
    ids, edges = random_graph(5)
    n, d = len(ids), 0.85
    w = defaultdict(int)
    for a, b in edges:
        w[(a, b)] += 1
    out = defaultdict(int)
    for (a, _), c in w.items():
        out[a] += c
    rank = {i: 1.0 / n for i in ids}
    for _ in range(1000):
        dangling = sum(rank[i] for i in ids if out[i] == 0)
        nxt = {i: (1 - d) / n + d * dangling / n for i in ids}
        for (a, b), c in w.items():
            nxt[b] += d * rank[a] * c / out[a]
        rank = nxt
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame([(a, b, c) for (a, b), c in w.items()], "src long, dst long, weight long")
    got = {r.id: r.rank for r in page_rank(v, e).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in ids:
        assert abs(got[i] - rank[i]) / rank[i] < 1e-3


def test_empty_graph(spark):
    v = spark.createDataFrame([], "id long")
    e = spark.createDataFrame([], "src long, dst long")
    assert weak_components(v, e).count() == 0
    assert strong_components(v, e).count() == 0
    w = spark.createDataFrame([], "src long, dst long, weight long")
    assert page_rank(v, w).count() == 0


def test_page_rank_over_a_grid_of_cells(spark, monkeypatch):
    """Dealt to a grid of nine cells, the edges give the ranks that they give in one cell."""
    ids, edges = random_graph(5)
    v, e = frames(spark, ids, edges)
    weighted = e.groupBy("src", "dst").count().withColumnRenamed("count", "weight")
    want = {r.id: r["rank"] for r in page_rank(v, weighted).collect()}
    monkeypatch.setattr(graph, "RANK_CELL_EDGES", weighted.count() / 9)
    got = {r.id: r["rank"] for r in page_rank(v, weighted).collect()}
    assert got == pytest.approx(want, rel=1e-9) and set(got) == set(ids)
    assert sum(got.values()) == pytest.approx(1)
