"""Reach, distance bounds, truss numbers, labels and categories against plain versions."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict, deque

import pytest
from page_records import records_frame

from linkrank.operators import labels, landmarks, reach
from linkrank.operators.bridges import bridge_links
from linkrank.operators.search import search_index
from linkrank.operators.truss import truss_numbers

EDGES = "src string, dst string"


@pytest.fixture(scope="module")
def wiki():
    """Made-up links among 150 pages: hubs, self-links, a chain and a page apart."""
    rng = random.Random(12)
    edges = {(f"p{rng.randrange(150)}", f"p{int(rng.paretovariate(0.6)) % 150}") for _ in range(420)}
    return sorted(edges | {(f"c{i}", f"c{i + 1}") for i in range(9)} | {("c9", "p1"), ("p2", "p2"), ("alone", "alone")})


def hops(edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    found = {}
    for start in {x for e in edges for x in e}:
        seen, queue = {start: 0}, deque([start])
        while queue:
            a = queue.popleft()
            for b in out[a]:
                if b not in seen:
                    seen[b] = seen[a] + 1
                    queue.append(b)
        found |= {(start, b): n for b, n in seen.items()}
    return found


def close(got, exact):
    return abs(got - exact) <= max(3, 0.15 * exact)


def test_reach_is_near_the_exact_count(spark, wiki):
    titles = {x for e in wiki for x in e} | {"unlinked"}
    distance = hops(wiki)
    rows = reach.reach(spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame(wiki, EDGES)).collect()
    assert {r.title for r in rows} == titles
    for r in rows:
        near = [n for (_, b), n in distance.items() if b == r.title and n]
        assert close(r.reached_from, len(near)) and close(r.closeness, sum(1 / n for n in near))
        assert near or r.reached_from == r.closeness == 0


def test_two_hop_reach(spark, wiki):
    distance, pages = hops(wiki), sorted({a for a, _ in wiki}) + ["dangling"]
    rows = reach.two_hop_reach(spark.createDataFrame([(t,) for t in pages], "title string"), spark.createDataFrame(wiki, EDGES)).collect()
    assert sorted(r.title for r in rows) == sorted(pages)
    for r in rows:
        steps = [n for (a, _), n in distance.items() if a == r.title and 0 < n <= 2]
        assert r.one_hop == steps.count(1) and close(r.two_hop, len(steps)) and r.two_hop >= r.one_hop


def test_index_gives_exact_distances_and_true_bounds(spark, wiki):
    distance, marks = hops(wiki), ["p1", "p2", "c4"]
    index = landmarks.landmark_index(spark.createDataFrame(wiki, EDGES), spark.createDataFrame([(m,) for m in marks], "title string"))
    pages = {x for e in wiki for x in e}
    expected = {(m, t, distance.get((t, m)), distance.get((m, t))) for m in marks for t in pages if (t, m) in distance or (m, t) in distance}
    assert {tuple(r) for r in index.collect()} == expected
    asked = sorted(itertools.product(sorted(pages)[::7], sorted(pages)[::5]))
    rows = landmarks.distance_bounds(index, spark.createDataFrame(asked, EDGES)).collect()
    assert len(rows) == len(asked)
    for r in rows:
        exact = distance.get((r.src, r.dst))
        assert exact is None or r.least <= exact and (r.most is None or exact <= r.most)
        assert r.most is None or exact is not None


def test_truss_numbers(spark):
    rng = random.Random(2)
    edges = [(f"v{rng.randrange(30)}", f"v{int(rng.paretovariate(0.5)) % 30}") for _ in range(260)]
    edges += [(f"k{a}", f"k{b}") for a in range(6) for b in range(6)] + [("k0", "v1"), ("k1", "k0")]
    left = {tuple(sorted(e)) for e in edges if e[0] != e[1]}
    expected, k = {}, 2
    while left:
        common = lambda a, b: sum(tuple(sorted((a, c))) in left and tuple(sorted((b, c))) in left for c in {x for e in left for x in e})
        weak = {e for e in left if common(*e) < k - 1}
        expected |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    rows = truss_numbers(spark.createDataFrame(edges, EDGES)).collect()
    assert {(r.title_a, r.title_b): r.truss for r in rows} == expected and len(rows) == len(expected)
    assert truss_numbers(spark.createDataFrame([("a", "b")], EDGES)).collect()[0].truss == 2


def test_labels_and_categories(spark):
    text = "[[B|the b]] [[B|the b]] [[A|the b]] [[B]] [[B|x|y]] [[B|]] [[Red|the b]] [[Category:Big]] [[:Category:Big]] [[Category:Gone|k]]"
    records = records_frame(spark, [f"<page><title>{t}</title><text>{x}</text></page>" for t, x in (("A", text), ("B", "[[Category:Big]]"), ("Category:Big", ""))])
    rows = {(r.label, r.target): (r.occurrences, r.share) for r in labels.label_dictionary(records).collect()}
    assert rows == {("the b", "B"): (2, 2 / 3), ("the b", "A"): (1, 1 / 3), ("B", "B"): (1, 1), ("x|y", "B"): (1, 1), ("", "B"): (1, 1),
                    ("Category:Big", "Category:Big"): (2, 1)}
    links = spark.createDataFrame([(f"p{i:02}", "Category:Big") for i in range(15)] * 2 + [("no rank", "Category:Big"), ("no rank", "Category:None"), ("p01", "category:x")], EDGES)
    ranks = spark.createDataFrame([(f"p{i:02}", 0.5 if i % 2 else 0.25) for i in range(15)], "title string, rank double")
    top = labels.category_top_pages(links, ranks).orderBy("position").collect()
    assert [tuple(r) for r in top] == [("Category:Big", n, f"p{i:02}", 0.5 if i % 2 else 0.25, 16)
                                      for n, i in enumerate([1, 3, 5, 7, 9, 11, 13, 0, 2, 4], 1)]


def test_bridges(spark, wiki):
    extra = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x3", "y1"), ("y1", "y2"), ("y2", "y3"), ("y3", "y1"), ("z2", "z1"), ("z1", "z2")]
    edges = wiki + extra
    pairs = {tuple(sorted(e)) for e in edges if e[0] != e[1]}

    def part_of(start, links):
        nbrs, seen, left = defaultdict(set), {start}, [start]
        for a, b in links:
            nbrs[a].add(b)
            nbrs[b].add(a)
        while left:
            fresh = nbrs[left.pop()] - seen
            seen |= fresh
            left += fresh
        return seen

    expected = set()
    for a, b in pairs:
        sides = [(len(part), end) for end, part in ((e, part_of(e, pairs - {(a, b)})) for e in (a, b)) if not {a, b} <= part]
        if sides:
            (size, title), (_, other) = sorted(sides)
            expected.add((title, other, size))
    assert {("x3", "y1", 3), ("z1", "z2", 1)} <= expected
    rows = bridge_links(spark.createDataFrame(edges, EDGES)).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert bridge_links(spark.createDataFrame([("a", "a")], EDGES)).count() == 0


def test_first_of_the_shortest_paths(spark, wiki):
    edges = wiki + [("s", "b"), ("s", "a"), ("a", "x"), ("b", "w"), ("w", "e"), ("x", "e"), ("e", "e")]
    asked, distance = ["s", "e", "p1", "p5", "c0", "alone"], hops(edges)
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)

    def first_path(a, b):
        path = [a]
        while path[-1] != b:
            left = distance[path[-1], b]
            path.append(min(x for x in out[path[-1]] if distance.get((x, b)) == left - 1))
        return path

    rows = landmarks.shortest_paths(spark.createDataFrame(edges, EDGES), spark.createDataFrame([(t,) for t in asked * 2], "title string")).collect()
    expected = {(a, b): first_path(a, b) for a in asked for b in asked if a != b and (a, b) in distance}
    assert {(r.from_title, r.to_title): r.path for r in rows} == expected and len(rows) == len(expected)
    assert all(r.hops == len(r.path) - 1 for r in rows)


def test_search_index(spark):
    page = lambda title, day, text: (f"<page><title>{title}</title><revision><id>{day}</id><timestamp>2026-01-0{day}T00:00:00Z</timestamp>"
                                     f"<text>{text}</text></revision></page>")
    blocks = [page("Old Mill", 1, "gone"), page("Old Mill", 2, "The mill&amp;Mill, 12 mills"), page("Other", 1, "THE e\u0301te &lt;b&gt;"), page("Third", 1, "")]
    records = spark.createDataFrame([(i, b, "f") for i, b in enumerate(blocks)], "rec_id long, xml string, source_file string")
    index = search_index(records, spark.createDataFrame([("Other", 0.5), ("Third", 0.1)], "title string, rank double"))
    assert {tuple(r) for r in index.collect()} == {
        ("old", 1, "Old_Mill", 1, True, None), ("mill", 1, "Old_Mill", 3, True, None), ("12", 1, "Old_Mill", 1, False, None),
        ("mills", 1, "Old_Mill", 1, False, None), ("the", 1, "Other", 1, False, 0.5), ("the", 2, "Old_Mill", 1, False, None),
        ("other", 1, "Other", 1, True, 0.5), ("e\u0301te", 1, "Other", 1, False, 0.5), ("b", 1, "Other", 1, False, 0.5), ("third", 1, "Third", 1, True, 0.1)}
