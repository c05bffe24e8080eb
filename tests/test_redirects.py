"""Redirects followed on small wikis, against plain Python."""

from __future__ import annotations

import random

from page_records import records_frame

from linkrank.operators import graph as gr
from linkrank.operators import redirects as rd
from linkrank.operators.records import valid_records


def page(title, *links, to=None, time="2026-01-01T00:00:00Z"):
    redirect = f'<redirect title="{to}" />' if to is not None else ""
    return (f"<page><title>{title}</title>{redirect}<revision><id>1</id><timestamp>{time}</timestamp>"
            f"<text>{' '.join(f'[[{x}]]' for x in links)} .</text></revision></page>")


def test_problems_of_redirects(spark):
    records = records_frame(spark, [
        page("Good"), page("One", to="Good"), page("Two", to="One"), page("Gone", to="No page"), page("Self", to="Self"),
        page("Ring a", to="Ring b"), page("Ring b", to="Ring a"), page("Into ring", to="Ring a"),
        page("Was one", to="Good"), page("Was one", time="2026-02-01T00:00:00Z")])
    titles = valid_records(records).select("title").distinct()
    found = {tuple(r) for r in rd.redirect_problems(rd.follow_redirects(rd.latest_redirects(records)), titles).collect()}
    assert found == {("Two", "One", "double", "Good", 2), ("Gone", "No_page", "broken", "No_page", 1), ("Self", "Self", "loop", None, None),
                     ("Ring_a", "Ring_b", "loop", None, None), ("Ring_b", "Ring_a", "loop", None, None), ("Into_ring", "Ring_a", "loop", None, None)}


def test_chains_of_any_length(spark):
    rng = random.Random(6)
    target = {f"c{i}": f"c{i + 1}" for i in range(37)} | {f"r{i}": f"r{(i + 1) % 5}" for i in range(5)}
    target |= {f"x{i}": rng.choice([*target, "end"]) for i in range(40)}
    found = {r.title: (r.final_title, r.hops) for r in rd.follow_redirects(spark.createDataFrame(list(target.items()), "title string, target string")).collect()}
    for title in target:
        at, hops = title, 0
        while at in target and hops <= len(target):
            at, hops = target[at], hops + 1
        assert found.pop(title) == ((None, None) if at in target else (at, hops))
    assert not found
    assert rd.follow_redirects(spark.createDataFrame([], "title string, target string")).count() == 0


def test_links_past_redirects(spark):
    records = records_frame(spark, [page("A", "R", "B", "Q", "Dead"), page("B", "A", "B"), page("R", "A", to="S"), page("S", to="B"),
                                    page("Q", to="Q"), page("Dead", to="Nowhere")])
    graph = gr.build_link_graph(records)
    chains = rd.follow_redirects(rd.latest_redirects(records))
    assert {tuple(r) for r in rd.links_past_redirects(graph.edges, chains, graph.titles).collect()} == {("A", "B"), ("B", "A"), ("B", "B")}
