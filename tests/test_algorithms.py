"""Graph algorithms against brute-force Python versions on the smallest tables."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest

from linkrank.operators import analysis as an
from linkrank.operators import iterative as it
from linkrank.plans.common import graph_of


@pytest.fixture(scope="module")
def wiki(spark, data_dir):
    graph = graph_of(spark, os.path.join(data_dir, "sf0.001"))
    edges = [(r.src, r.dst) for r in graph.edges.collect()]
    titles = sorted(r.title for r in graph.titles.collect())
    return graph, edges, titles


def undirected(edges):
    nbrs = defaultdict(set)
    for a, b in edges:
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    return nbrs


def test_weak_components(spark, wiki):
    graph, edges, _ = wiki
    nodes = graph.edges.selectExpr("src AS title").union(graph.edges.selectExpr("dst AS title")).distinct()
    got = {r.title: r.component for r in it.connected_components(nodes, graph.edges).collect()}
    nbrs = undirected(edges)
    expected = {}
    for start in sorted(got):
        if start in expected:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            for n in nbrs[queue.popleft()]:
                if n not in seen:
                    seen.add(n)
                    queue.append(n)
        label = min(seen)
        for n in seen:
            expected[n] = label
    assert got == expected


def test_strong_components(spark, wiki):
    graph, edges, titles = wiki
    got = {r.title: r.component for r in it.strongly_connected_components(graph.titles, graph.edges).collect()}
    out, rev = defaultdict(set), defaultdict(set)
    for a, b in edges:
        out[a].add(b)
        rev[b].add(a)

    def reach(start, adj):
        seen, queue = {start}, deque([start])
        while queue:
            for n in adj[queue.popleft()]:
                if n not in seen:
                    seen.add(n)
                    queue.append(n)
        return seen

    expected = {}
    for t in titles:
        if t not in expected:
            comp = reach(t, out) & reach(t, rev)
            for n in comp:
                expected[n] = min(comp)
    assert got == expected


def test_bfs(spark, wiki):
    graph, edges, titles = wiki
    sources = titles[:3]
    src_df = spark.createDataFrame([(s,) for s in sources], "title string")
    got = {r.title: r.hops for r in it.bfs_distances(graph.edges, src_df).collect()}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    dist = {s: 0 for s in sources}
    queue = deque(sources)
    while queue:
        u = queue.popleft()
        for v in out[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert got == dist


def test_core_numbers(spark, wiki):
    graph, edges, _ = wiki
    nodes = graph.edges.selectExpr("src AS title").union(graph.edges.selectExpr("dst AS title")).distinct()
    got = {r.title: r.core for r in it.core_numbers(nodes, graph.edges).collect()}
    nbrs = undirected(edges)
    every = {a for e in edges for a in e}
    degree = {n: len(nbrs[n]) for n in every}
    core, removed, k = {}, set(), 0
    while len(removed) < len(every):
        low = [n for n in every if n not in removed and degree[n] <= k]
        if not low:
            k += 1
            continue
        for n in low:
            if n in removed:
                continue
            removed.add(n)
            core[n] = k
            for m in nbrs[n]:
                if m not in removed:
                    degree[m] -= 1
    assert got == core


def test_label_propagation(spark, wiki):
    graph, edges, _ = wiki
    nodes = graph.edges.selectExpr("src AS title").union(graph.edges.selectExpr("dst AS title")).distinct()
    got = {r.title: r.community for r in it.label_propagation(nodes, graph.edges).collect()}
    nbrs = undirected(edges)
    labels = {n: n for n in got}
    for _ in range(10):
        nxt = {}
        for n in labels:
            if not nbrs[n]:
                nxt[n] = labels[n]
                continue
            counts = defaultdict(int)
            for m in nbrs[n]:
                counts[labels[m]] += 1
            nxt[n] = min(counts, key=lambda lab: (-counts[lab], lab))
        labels = nxt
    assert got == labels


def test_triangles(spark, wiki):
    graph, edges, _ = wiki
    got = an.triangle_count(graph.edges).first().triangles
    nbrs = undirected(edges)
    count = sum(1 for a in nbrs for b in nbrs[a] if a < b for c in nbrs[a] & nbrs[b] if b < c)
    assert got == count


def _dense(titles, edges):
    index = {t: i for i, t in enumerate(titles)}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    m = np.zeros((len(titles), len(titles)))
    for a, targets in out.items():
        for b in targets:
            m[index[b], index[a]] = 1.0 / len(targets)
    sinks = np.array([0.0 if out[t] else 1.0 for t in titles])
    return index, m, sinks


def test_textbook_pagerank(spark, wiki):
    graph, edges, titles = wiki
    got = {r.title: r.rank for r in it.teleport_pagerank(graph.titles, graph.edges).collect()}
    index, m, sinks = _dense(titles, edges)
    n = len(titles)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + (sinks @ r) / n)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for t in titles:
        assert got[t] == pytest.approx(r[index[t]], rel=1e-6)


def test_personalized_pagerank(spark, wiki):
    graph, edges, titles = wiki
    seeds = {titles[0]: 2.0, titles[5]: 1.0}
    teleport = spark.createDataFrame([(t, w / 3.0) for t, w in seeds.items()], "title string, share double")
    got = {r.title: r.rank for r in it.teleport_pagerank(graph.titles, graph.edges, teleport,
                                                           tolerance=1e-15).collect()}
    index, m, sinks = _dense(titles, edges)
    s = np.zeros(len(titles))
    for t, w in seeds.items():
        s[index[t]] = w / 3.0
    r = s.copy()
    for _ in range(3000):
        r = 0.15 * s + 0.85 * (m @ r + (sinks @ r) * s)
    for t in titles:
        if r[index[t]] > 1e-12:
            assert got[t] == pytest.approx(r[index[t]], rel=1e-6)


def test_hits(spark, wiki):
    graph, edges, _ = wiki
    got = {r.title: (r.hub, r.authority) for r in it.hits(graph.edges).collect()}
    nodes = sorted(got)
    index = {t: i for i, t in enumerate(nodes)}
    a_mat = np.zeros((len(nodes), len(nodes)))
    for u, v in edges:
        a_mat[index[u], index[v]] = 1.0
    hub = np.ones(len(nodes))
    for _ in range(5000):
        auth = a_mat.T @ hub
        auth /= np.linalg.norm(auth)
        hub = a_mat @ auth
        hub /= np.linalg.norm(hub)
    for t, (h, a) in got.items():
        if hub[index[t]] > 1e-6:
            assert h == pytest.approx(hub[index[t]], rel=1e-6)
        if auth[index[t]] > 1e-6:
            assert a == pytest.approx(auth[index[t]], rel=1e-6)


def test_seeded_pagerank_matches_single_seed_runs(spark, wiki):
    graph, edges, titles = wiki
    nodes = graph.edges.selectExpr("src AS title").union(graph.edges.selectExpr("dst AS title")).distinct()
    seeds = [titles[7]]
    seeds_df = spark.createDataFrame([(s,) for s in seeds], "seed string")
    # A lower damping converges in fewer rounds; both ways of ranking take it alike.
    got = {(r.seed, r.title): r.rank
           for r in it.seeded_pagerank(nodes, graph.edges, seeds_df, damping=0.5,
                                       tolerance=1e-14).collect()}
    for seed in seeds:
        teleport = spark.createDataFrame([(seed, 1.0)], "title string, share double")
        want = {r.title: r.rank for r in it.teleport_pagerank(nodes, graph.edges, teleport, damping=0.5,
                                                                tolerance=1e-11).collect()}
        for title, value in want.items():
            if value > 1e-6:
                assert got[(seed, title)] == pytest.approx(value, rel=1e-5)


def test_seeded_pagerank_needs_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(it, "MAX_ROUNDS", 8 * it.COMBINED_ROUNDS)   # plain rounds would need about 150
    rng = np.random.default_rng(4)
    links = sorted({(int(a), int(b)) for a, b in rng.integers(0, 200, (1500, 2)) if a != 7})
    edges = spark.createDataFrame([(f"p{a}", f"p{b}") for a, b in links], "src string, dst string")
    nodes = spark.createDataFrame([(f"p{i}",) for i in range(200)], "title string")
    seeds = spark.createDataFrame([("p3",), ("p7",), ("p3",)], "seed string")
    got = {(r.seed, r.title): r.rank for r in it.seeded_pagerank(nodes, edges, seeds).collect()}
    moves = np.zeros((200, 200))
    for a, b in links:
        moves[b, a] = 0.85 / sum(x == a for x, _ in links)
    for seed in (3, 7):
        want = np.linalg.solve(np.eye(200) - moves, 0.15 * np.eye(200)[seed])
        for i, value in enumerate(want / want.sum()):
            assert got.get((f"p{seed}", f"p{i}"), 0.0) == pytest.approx(value, rel=1e-6, abs=1e-12)
