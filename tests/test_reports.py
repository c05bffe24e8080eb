"""Reports without reference SQL, against brute-force Python over the same rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.operators import analysis, revisions
from linkrank.plans import algorithms, graph, records
from linkrank.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _fixed(t: str) -> str:
    cut = t.split("#", 1)[0].strip("_")
    if not cut:
        return cut
    head = cut[0].upper()
    return (head if len(head) == 1 else cut[0]) + cut[1:]


def test_near_miss_red_links(spark, root):
    links = [r.dst for r in records.normalize_links(spark, root).collect()]
    titles = {r.title for r in records.page_titles(spark, root).collect() if r.title}
    counts = Counter(d for d in links if d not in titles)
    expected = {t: (_fixed(t), n) for t, n in counts.items() if _fixed(t) in titles and _fixed(t) != t}
    got = {r.target: (r.fixed_title, r.occurrences) for r in records.near_miss_red_links(spark, root).collect()}
    assert got == expected


def test_sorted_positions_and_movers(spark, root):
    snaps = graph.pagerank_snapshots(spark, root).collect()
    by_k = defaultdict(dict)
    for r in snaps:
        by_k[r.iteration][r.title] = r.rank
    order = {k: sorted(v, key=lambda t: (-round(v[t], 15), t)) for k, v in by_k.items()}
    movers = {r.title: r for r in graph.rank_movers(spark, root).collect()}
    assert len(movers) == len(by_k[8])
    for k, col in ((1, "position_1"), (8, "position_8")):
        for i, t in enumerate(order[k], start=1):
            assert getattr(movers[t], col) == i
    for t, r in movers.items():
        assert r.change == r.position_1 - r.position_8
    sorted_rows = graph.sort_ranks(spark, root).collect()
    assert [r.title for r in sorted(sorted_rows, key=lambda r: r.position)] == order[8]


def test_namespace_rank_summary(spark, root):
    ranks = {r.title: r.rank for r in graph.pagerank_snapshots(spark, root).where("iteration = 8").collect()}
    spaces = {r.prefix.replace(" ", "_") + ":": (r.ns_id, r.prefix)
              for r in spark.read.parquet(os.path.join(root, "namespaces.parquet")).collect() if r.prefix}
    groups = defaultdict(list)
    for t, v in ranks.items():
        head = t.split(":", 1)[0] + ":" if ":" in t else None
        groups[spaces.get(head, (0, ""))].append((t, v))
    got = {(r.ns_id, r.prefix): r for r in graph.namespace_rank_summary(spark, root).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        r = got[key]
        assert r.pages == len(rows)
        assert r.rank_sum == pytest.approx(sum(v for _, v in rows), rel=1e-12)
        assert r.top_title == min(rows, key=lambda x: (-x[1], x[0]))[0]


def test_per_seed_top_pages_shape(spark, root):
    rows = algorithms.per_seed_top_pages(spark, root).collect()
    per_seed = defaultdict(list)
    for r in rows:
        per_seed[r.seed].append(r)
    for seed, top in per_seed.items():
        top.sort(key=lambda r: r.position)
        assert [r.position for r in top] == list(range(1, len(top) + 1))
        assert len(top) <= 20
        assert all(a.rank >= b.rank for a, b in zip(top, top[1:]))
        assert top[0].title == seed


def test_first_letters_get_their_simple_upper_case(spark):
    letters = {"a": "A", "é": "É", "ß": "ß", "\u1fb3": "\u1fbc", "\u1f80": "\u1f88", "\u01c6": "\u01c4", "\ufb01": "\ufb01", "1": "1", "\u0149": "\u0149"}
    rows = spark.createDataFrame([(k + "x",) for k in letters], "t string")
    found = [r[0] for r in rows.select(analysis.near_miss_target(F.col("t"))).collect()]
    assert found == [v + "x" for v in letters.values()]


def test_merging_the_same_revisions_again_changes_nothing(spark, root, tmp_path):
    rows = revisions.revision_rows(read_table(spark, root, "wiki_records"))
    first = revisions.upsert_latest(spark, str(tmp_path), rows, version=1)
    again = revisions.upsert_latest(spark, str(tmp_path), rows, version=2, current=first)
    assert first.count() > 0 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0
