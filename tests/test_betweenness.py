"""Betweenness against paths counted pair by pair."""

from __future__ import annotations

import random
from collections import defaultdict

from linkrank.operators import betweenness as bt
from linkrank.operators.betweenness import betweenness

EDGES = "src string, dst string"


def exact_shares(titles, edges):
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    hops, paths = {}, {}
    for start in titles:
        hops[start, start], paths[start, start], level = 0, 1, [start]
        while level:
            after = []
            for a in level:
                for b in out[a]:
                    if (start, b) not in hops:
                        hops[start, b], paths[start, b] = hops[start, a] + 1, 0
                        after.append(b)
                    if hops[start, b] == hops[start, a] + 1:
                        paths[start, b] += paths[start, a]
            level = after
    total, n = dict.fromkeys(titles, 0.0), len(titles)
    for (s, t), length in hops.items():
        for v in titles:
            if v not in (s, t) and s != t and hops.get((s, v), n) + hops.get((v, t), n) == length:
                total[v] += paths[s, v] * paths[v, t] / paths[s, t]
    return {v: x / ((n - 1) * (n - 2)) for v, x in total.items()}


def made_up_wiki(seed, pages=90):
    rng = random.Random(seed)
    edges = [(f"p{rng.randrange(pages)}", f"p{int(rng.paretovariate(0.6)) % pages}") for _ in range(3 * pages)]
    return edges + edges[:9] + [("p1", "p1"), ("c0", "c1"), ("c1", "c2"), ("c2", "p1"), ("p2", "c0")]


def test_all_starts_give_exact_shares(spark):
    edges = made_up_wiki(3)
    titles = sorted({x for e in edges for x in e} | {"unlinked"})
    expected = {t: b for t, b in exact_shares(titles, edges).items() if b > 0}
    nodes = spark.createDataFrame([(t,) for t in titles + titles[:5]], "title string")
    found = {r.title: r.betweenness for r in betweenness(nodes, spark.createDataFrame(edges, EDGES), least=1e-12).collect()}
    assert found.keys() == expected.keys() and max(expected.values()) > 0.1
    assert all(abs(found[t] - b) < 1e-12 for t, b in expected.items())


def test_a_sample_of_starts_comes_near(spark):
    edges = made_up_wiki(5, 240)
    titles = sorted({x for e in edges for x in e})
    expected = exact_shares(titles, edges)
    nodes = spark.createDataFrame([(t,) for t in titles], "title string")
    found = {r.title: r.betweenness for r in betweenness(nodes, spark.createDataFrame(edges, EDGES), sources=100, least=0.0).collect()}
    for title, b in expected.items():
        assert abs(found.get(title, 0.0) - b) <= 4 * (b * (1 - b) / 100) ** 0.5 + 1e-3


def test_searches_from_both_ends_give_exact_shares(spark):
    edges = made_up_wiki(8, 40) + [("x1", "x2"), ("x2", "x3"), ("x3", "x4"), ("x4", "x5"), ("x5", "x6")]
    titles = sorted({x for e in edges for x in e} | {"unlinked"})
    number = {t: i for i, t in enumerate(titles)}
    n = len(titles)
    ends = [(i * n + j, i, j) for i in range(n) for j in range(n) if i != j]
    pairs = spark.createDataFrame(ends, "start long, first long, last long")
    links = spark.createDataFrame([(number[a], number[b]) for a, b in set(edges) if a != b], "page long, next long")
    found = dict.fromkeys(titles, 0.0)
    for part in bt._shares_of_pairs(pairs, links, links.selectExpr("next AS page", "page AS next")):
        for r in part.groupBy("page").sum("share").collect():
            found[titles[r[0]]] += r[1] / ((n - 1) * (n - 2))
    assert all(abs(found[t] - b) < 1e-12 for t, b in exact_shares(titles, edges).items())


def test_small_graphs_have_no_crossroads(spark):
    pages = lambda *titles: spark.createDataFrame([(t,) for t in titles], "title string")
    assert betweenness(pages("a", "b"), spark.createDataFrame([("a", "b")], EDGES)).count() == 0
    assert betweenness(pages("a", "b", "c"), spark.createDataFrame([("a", "a")], EDGES)).count() == 0
    assert betweenness(pages(), spark.createDataFrame([], EDGES)).count() == 0
    one = betweenness(pages("a", "b", "c"), spark.createDataFrame([("a", "b"), ("b", "c")], EDGES)).collect()
    assert [tuple(r) for r in one] == [("b", 0.5)]
