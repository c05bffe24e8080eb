"""Related pages and updated ranks against plain versions."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from linkrank.operators.related import related_pages
from linkrank.plans import comparisons


def plain_related(edges, most):
    into = defaultdict(set)
    for a, b in edges:
        into[b].add(a)
    rows = set()
    for a in into:
        scored = [(-len(into[a] & into[b]) / len(into[a] | into[b]), -len(into[a] & into[b]), b) for b in into if b != a]
        listed = sorted(s for s in scored if s[1] <= -2)[:most]
        rows |= {(a, i, b, -shared, -score) for i, (score, shared, b) in enumerate(listed, 1)}
    return rows


@pytest.mark.parametrize("few_links", [100, 4, 0])
def test_related_pages_match_all_pairs(spark, few_links):
    rng = random.Random(3)
    edges = {(f"s{rng.randrange(40)}", f"t{int(rng.paretovariate(0.7)) % 70}") for _ in range(700)}
    edges |= {(f"list{i}", f"item{j}") for i in range(3) for j in range(30)}        # equal sets of linking pages
    edges |= {(f"s{i}", "hub") for i in range(40)} | {("t1", "t1"), ("x", "once")}
    found = related_pages(spark.createDataFrame(sorted(edges), "src string, dst string"), few_links=few_links).collect()
    assert {tuple(r) for r in found} == plain_related(edges, 10) and len(found) == len({(r.title, r.position) for r in found})


def test_no_links_no_related_pages(spark):
    assert related_pages(spark.createDataFrame([], "src string, dst string")).count() == 0


def page(title, links):
    return f"<page><title>{title}</title><text>{' '.join(f'[[{x}]]' for x in links)} .</text></page>"


def plain_ranks(pages):
    """Limit ranks of ``title -> links`` by many plain rounds."""
    edges = {t: {x for x in links if x in pages} for t, links in pages.items()}
    ranked = {t for t in pages if edges[t] or not pages[t]}
    divisor = {t: len(edges[t]) + (not pages[t]) for t in ranked}
    ranks = dict.fromkeys(ranked, 1 / len(pages))
    for _ in range(250):
        into = dict.fromkeys(pages, 0.0)
        for t in ranked:
            for x in edges[t]:
                into[x] += ranks[t] / divisor[t]
        ranks = {t: 0.85 * into[t] + 0.15 / len(pages) for t in ranked}
    return ranks


def test_updated_ranks_equal_those_of_a_new_ranking(spark):
    rng = random.Random(8)
    before = {f"p{i}": [f"p{int(rng.paretovariate(0.8)) % 70}" for _ in range(rng.randrange(6))] for i in range(60)}
    after = {t: links for t, links in before.items() if t not in ("p3", "p17")}
    after |= {"p5": ["new"], "new": ["p1", "p2"], "p62": [], "p8": []}
    days = [datetime.datetime(2026, m, 1) for m in (2, 3)]
    rows = [(i, day, page(t, links)) for day, wiki in zip(days, (before, after)) for i, (t, links) in enumerate(wiki.items())]
    table = spark.createDataFrame(rows, "rec_id long, dump_date timestamp, xml string")
    found = {r.title: (r.rank, r.rank_before) for r in comparisons.updated_ranks(table).collect()}
    old, new = plain_ranks(before), plain_ranks(after)
    assert set(found) == set(new)
    for t, (rank, rank_before) in found.items():
        assert rank == pytest.approx(new[t], rel=1e-6)
        assert rank_before is None and t not in old or rank_before == pytest.approx(old[t], rel=1e-6)
    same = comparisons.updated_ranks(table, days[0], days[0]).collect()
    assert same and all(r.rank == r.rank_before for r in same)
