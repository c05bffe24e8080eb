"""The ranking job on small dumps whose ranks are worked out by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from page_records import records_frame
from linkrank.operators import graph as gr
from linkrank.operators import rank as rk
from linkrank.plans.wiki import rank_wiki
from linkrank.session import scratch_path
from linkrank.sources import rank_state, results

# An eight-page dump, made up for the test, covering repeated, red, labelled,
# nested and entity-bearing links, a namespace page and a first-revision-only body.
EIGHT_PAGES = [
    '<page><title>Alpha</title><revision><text xml:space="preserve">[[Beta Two]] [[Beta_Two|again]]\n'
    '[[Gamma]] [[Nowhere]] [[Only Red]]</text></revision></page>',
    '<page><title>Beta Two</title><revision><text>[[Alpha|a|b]] [[Beta Two]] [[Blank]]</text></revision></page>',
    '<page><title>Gamma</title><revision><comment>[[Alpha]]</comment><text>no links</text></revision></page>',
    '<page><title>Only Red</title><revision><text>[[Nowhere]]</text></revision></page>',
    '<page><title>Blank</title><revision><text xml:space="preserve" /></revision></page>',
    '<page><title>R&amp;D</title><revision><text>[[Alpha]]</text></revision>'
    '<revision><text>[[Gamma]]</text></revision></page>',
    '<page><title>1999</title><revision><text>[[R&amp;D]] [[alpha]] [[Gamma#History]] [[ Gamma ]]\n'
    '[[File:x.png|thumb|[[Gamma]] pic]] [[Help:Index]]</text></revision></page>',
    '<page><title>Help:Index</title><revision><text>[[Alpha]] [[1999]]</text></revision></page>',
]

# title: (divisor, rank after iteration 1, rank after iteration 8)
EXPECTED = {
    "Alpha": (3, 0.2135416667, 0.0757295781),
    "Beta_Two": (3, 0.0895833333, 0.0568829624),
    "Help:Index": (2, 0.1250000000, 0.0555092613),
    "1999": (1, 0.0718750000, 0.0432461897),
    "Gamma": (1, 0.0541666667, 0.0403370741),
    "R&amp;D": (1, 0.0187500000, 0.0187500000),
}


@pytest.fixture(scope="module")
def eight(spark):
    graph = gr.build_link_graph(records_frame(spark, EIGHT_PAGES))
    prepared = rk.prepare(graph)
    return graph, prepared, rk.pagerank(prepared, snapshots=(1, 8))


def test_graph_sets(eight):
    graph, prepared, _ = eight
    assert graph.n == 8
    assert graph.edges.count() == 10
    divisors = {r.title: r.divisor for r in prepared.vertices.collect()}
    assert divisors == {t: v[0] for t, v in EXPECTED.items()}


def test_ranks(eight):
    _, _, vectors = eight
    for k, col in ((1, 1), (8, 2)):
        got = {r.title: r.rank for r in vectors[k].collect()}
        assert set(got) == set(EXPECTED)
        for title, values in EXPECTED.items():
            assert got[title] == pytest.approx(values[col], abs=1e-9)


def test_adjacency_lines(spark, eight):
    graph, _, _ = eight
    path = scratch_path(spark, "test_outlinks")
    results.write_adjacency(gr.adjacency_list(graph.edges, graph.dangling), path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted([
        "1999\tHelp:Index\t", "Alpha\tBeta_Two\tGamma\tOnly_Red\t", "Beta_Two\tAlpha\tBeta_Two\tBlank\t",
        "Gamma\t \t", "Help:Index\t1999\tAlpha\t", "R&amp;D\tAlpha\t"])


def test_whole_job_writes_results(spark):
    out = scratch_path(spark, "test_run")
    report = rank_wiki(records_frame(spark, EIGHT_PAGES), out)
    assert report.count() == 0
    assert [r.value for r in spark.read.text(f"{out}/n").collect()] == ["8\t"]
    for k in (1, 8):
        assert spark.read.text(f"{out}/iter{k}").count() == 0
    assert spark.read.text(f"{out}/outlinks").count() == 6


def test_merged_records_and_dangling_extra(spark):
    blocks = ["<page><title>A</title><text>[[B]]</text></page>",
              "<page><title>A</title><text>nothing</text></page>",
              "<page><title>B</title><text>[[A]]</text></page>"]
    prepared = rk.prepare(gr.build_link_graph(records_frame(spark, blocks)))
    assert {r.title: r.divisor for r in prepared.vertices.collect()} == {"A": 2, "B": 1}
    vectors = rk.pagerank(prepared, snapshots=(1, 8))
    r1 = {r.title: r.rank for r in vectors[1].collect()}
    r8 = {r.title: r.rank for r in vectors[8].collect()}
    assert r1["A"] == pytest.approx(0.3333333333, abs=1e-9)
    assert r1["B"] == pytest.approx(0.1916666667, abs=1e-9)
    assert r8["A"] == pytest.approx(0.1480246967, abs=1e-9)
    assert r8["B"] == pytest.approx(0.1153231726, abs=1e-9)


def test_two_hubs_report_order(spark):
    leaves = [f"L{i:02d}" for i in range(1, 19)]
    blocks = ["<page><title>H1</title><text>[[H2]]</text></page>",
              "<page><title>H2</title><text>[[H1]]</text></page>"]
    blocks += [f"<page><title>{t}</title><text>[[H1]] [[H2]]</text></page>" for t in leaves]
    report = rank_wiki(records_frame(spark, blocks)).orderBy("iteration", "position").collect()
    assert [(r.iteration, r.position, r.title) for r in report] == [
        (1, 1, "H1"), (1, 2, "H2"), (8, 1, "H1"), (8, 2, "H2")]
    assert all(r.rank == pytest.approx(0.4325, abs=1e-12) for r in report)


def test_threshold_is_strict(spark):
    ranks = spark.createDataFrame([("a", 0.25), ("b", 0.2500001)], "title string, rank double")
    assert [r.title for r in rk.rank_threshold(ranks, 20).collect()] == ["b"]


def test_empty_input(spark):
    out = scratch_path(spark, "test_empty")
    report = rank_wiki(records_frame(spark, ["<page><text>x</text></page>"]), out)
    assert report.count() == 0
    assert [r.value for r in spark.read.text(f"{out}/n").collect()] == ["0\t"]


def test_title_with_tab_fails_the_write(spark):
    adjacency = spark.createDataFrame([("bad\ttitle", [])], "title string, outlinks array<string>")
    with pytest.raises(Exception):
        results.write_adjacency(adjacency, scratch_path(spark, "test_bad"))


def test_three_steps_save_load_five_steps_equals_eight(spark, eight):
    graph, prepared, vectors = eight
    r3 = rk.pagerank(prepared, snapshots=(3,))[3]
    adjacency = gr.adjacency_list(graph.edges, graph.dangling)
    state = (r3.join(prepared.vertices, "title").join(adjacency, "title")
             .select("title", "rank", F.lit(graph.n).cast("bigint").alias("n"), "outlinks", "divisor"))
    path = scratch_path(spark, "test_state")
    rank_state.write_state(state, path)
    loaded = rank_state.good_states(rank_state.parse_state_lines(rank_state.read_state_lines(spark, path)))
    from linkrank.plans.states import resume_from_states
    final = {r.title: r.rank for r in resume_from_states(loaded, scratch_path(spark, "test_resume")).collect()}
    eight_steps = {r.title: r.rank for r in vectors[8].collect()}
    assert final.keys() == eight_steps.keys()
    for t in final:
        assert final[t] == pytest.approx(eight_steps[t], rel=1e-12)


def test_data_dir_is_given(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.001"))
