"""Properties of the rank rule on random small dumps, against a numpy version."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from page_records import records_frame
from linkrank.operators import graph as gr
from linkrank.operators import rank as rk

TITLES = [f"P{i}" for i in range(8)] + ["Missing"]

pages = st.lists(
    st.tuples(st.sampled_from(TITLES[:8]),
              st.one_of(st.none(), st.lists(st.sampled_from(TITLES), max_size=5))),
    min_size=1, max_size=10)


def _blocks(spec):
    out = []
    for title, links in spec:
        if links is None:
            out.append(f"<page><title>{title}</title><revision><text /></revision></page>")
        else:
            body = " ".join(f"[[{t}]]" for t in links)
            out.append(f"<page><title>{title}</title><revision><text>{body}</text></revision></page>")
    return out


def _expected(spec, steps=8):
    n = len(spec)
    titles = {t for t, _ in spec}
    edges = {(t, d) for t, links in spec if links for d in links if d in titles}
    dangling = {t for t, links in spec if links is not None and not links}
    vertices = sorted({s for s, _ in edges} | dangling)
    divisor = {v: sum(1 for s, _ in edges if s == v) + (1 if v in dangling else 0) for v in vertices}
    r = {v: 1.0 / n for v in vertices}
    for _ in range(steps):
        total = {v: 0.0 for v in vertices}
        for s, d in edges:
            if d in total:
                total[d] += r[s] / divisor[s]
        r = {v: 0.85 * total[v] + 0.15 / n for v in vertices}
    return n, r


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(spec=pages, partitions=st.sampled_from([1, 3, 8]))
def test_rank_rule_matches_numpy_and_bounds(spark, spec, partitions):
    graph = gr.build_link_graph(records_frame(spark, _blocks(spec)))
    prepared = rk.prepare(graph, partitions)
    got = {r.title: r.rank for r in rk.pagerank(prepared, snapshots=(8,))[8].collect()}
    n, want = _expected(spec)
    assert graph.n == n
    assert set(got) == set(want)
    for t, v in want.items():
        assert np.isclose(got[t], v, rtol=1e-12, atol=0.0)
        assert got[t] >= 0.15 / n - 1e-15
    assert sum(got.values()) <= 1.0 + 1e-12
