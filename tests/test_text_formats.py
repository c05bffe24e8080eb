"""Text formats with awkward titles, and loops that must run to their end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph as gr
from linkrank.operators import iterative as it
from linkrank.operators import rank as rk
from linkrank.plans import states
from linkrank.session import scratch_path
from linkrank.sources import edge_list, rank_state, results

STATE = "title string, rank double, n long, outlinks array<string>, divisor long"


def test_carriage_return_in_a_title_is_kept(spark):
    edges = spark.createDataFrame([("A\rx", "B"), ("B", "A\rx")], "src string, dst string")
    path = scratch_path(spark, "edges")
    edge_list.write_edge_list(edges, spark.createDataFrame([], "title string"), 2, path)
    rows = edge_list.good_edge_rows(edge_list.parse_edge_lines(edge_list.read_edge_list_lines(spark, path))).collect()
    assert {tuple(r) for r in rows} == {("A\rx", "B", 2), ("B", "A\rx", 2)}
    state = spark.createDataFrame([("A\rx", 0.5, 2, ["B\r"], 1)], STATE)
    path = scratch_path(spark, "state")
    rank_state.write_state(state, path)
    assert rank_state.good_states(rank_state.parse_state_lines(rank_state.read_state_lines(spark, path))).collect() == state.collect()


def test_tab_in_a_link_stops_the_write(spark):
    adjacency = spark.createDataFrame([("A", ["B\tX"])], "title string, outlinks array<string>")
    with pytest.raises(Exception, match="tab or newline"):
        results.write_adjacency(adjacency, scratch_path(spark, "adjacency"))
    with pytest.raises(Exception, match="tab or newline"):
        rank_state.write_state(spark.createDataFrame([("A", 0.5, 2, ["B\tX"], 1)], STATE), scratch_path(spark, "state"))


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"p{i:04}", f"p{i + 1:04}") for i in range(700)], "src string, dst string")
    nodes = edges.select(F.col("src").alias("title")).union(edges.select("dst"))
    found = it.connected_components(nodes, edges).collect()
    assert len(found) == 701 and {r.component for r in found} == {"p0000"}


def test_chain_converges_when_its_rank_is_passed_on(spark):
    chain = [(f"p{i}", f"p{i + 1}", 1) for i in range(5)]
    links = spark.createDataFrame(chain, "src string, dst string, divisor long")
    vertices = spark.createDataFrame([(f"p{i}", 1) for i in range(6)], "title string, divisor long")
    _, steps = rk.pagerank_until_converged(rk.RankGraph(links=links, vertices=vertices, n=6, partitions=2))
    assert 6 <= steps <= 9


def test_empty_state_gives_no_rows(spark):
    empty = spark.createDataFrame([], STATE)
    assert states.resume_from_states(empty, scratch_path(spark, "resume"), partitions=2).count() == 0


def test_state_lines_are_typed_or_damaged(spark):
    lines = ["A\t5.3842723E-5\t9\tC\tB", "B\t0.5\t9\t ", "C\t1.\t9\tA\t ", "D\tNaN\t9\tA", "E\t0.1\t?\tA", "F\t0.1\t9", "", "G", "\t0.1\t9\tA", "H\t1e999\t9\tA",
             "I\t0.1\t0\tA", "J\t0.1\t9\t", None]
    parsed = rank_state.parse_state_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id int, line string"))
    rows = {r.line_id: tuple(r)[2:] for r in parsed.collect()}
    assert rows[0] == (True, "A", 5.3842723e-5, 9, ["B", "C"], 2) and rows[1] == (True, "B", 0.5, 9, [], 1)
    assert rows[2] == (True, "C", 1.0, 9, ["A"], 2) and rows[11] == (True, "J", 0.1, 9, [""], 1)
    assert all(rows[i] == (False, None, None, None, None, None) for i in (*range(3, 11), 12))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_report_files_hold_ties_in_order(spark):
    ranks = [(f"p{i:03}", 0.25 if i % 3 else 0.5 - i / 1000) for i in range(90)] + [("é", 0.25), ("Z", 0.25)]
    report = rk.report(spark.createDataFrame(ranks, "title string, rank double").repartition(5), 40)
    root = scratch_path(spark, "reports")
    adjacency = spark.createDataFrame([("A", ["B"])], "title string, outlinks array<string>")
    results.write_results(spark, adjacency, 40, {1: report, 8: report.where("position <= 3")}, root)
    best_first = sorted((r for r in ranks if r[1] > 5 / 40), key=lambda r: (-r[1], r[0].encode()))
    for k, wanted in ((1, best_first), (8, best_first[:3])):
        lines = [r.value for r in spark.read.text(f"{root}/iter{k}").collect()]
        assert lines == [f"{title}\t{rank}" for title, rank in wanted]
        rows = results.read_ranking(spark, f"{root}/iter{k}").orderBy("line_no").collect()
        assert [tuple(r) for r in rows] == [(i, *r) for i, r in enumerate(wanted, 1)]
    assert [r.value for r in spark.read.text(f"{root}/n").collect()] == ["40\t"]
    assert [r.value for r in spark.read.text(f"{root}/outlinks").collect()] == ["A\tB\t"]


def test_special_names_are_left_out(spark):
    edges = [("A", "B"), ("A", "Talk:B"), ("User:C/x", "A"), ("A", "B#History"), ("A/b", "B"), ("A_b", "C.d"), ("A", "A")]
    kept = gr.filter_special_names(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {tuple(r) for r in kept} == {("A", "B"), ("A_b", "C.d"), ("A", "A")}


def test_stopped_run_goes_on_from_its_last_step(spark):
    links = [(f"p{i}", f"p{(i * 3 + 1) % 9}", 2) for i in range(9)] + [(f"p{i}", f"p{(i * 5 + 2) % 9}", 2) for i in range(9)]
    graph = rk.RankGraph(links=spark.createDataFrame(links, "src string, dst string, divisor long"),
                         vertices=spark.createDataFrame([(f"p{i}", 2) for i in range(9)], "title string, divisor long"), n=9, partitions=2)
    folder = scratch_path(spark, "stopped")
    assert rk.saved_ranks(spark, folder) == (0, None)
    _, stopped = rk.pagerank_until_converged(graph, max_iterations=6, folder=folder)
    assert stopped == 6 and rk.saved_ranks(spark, folder)[0] == 6
    resumed, steps = rk.pagerank_until_converged(graph, folder=folder)
    whole, all_steps = rk.pagerank_until_converged(graph)
    assert steps > 6 and abs(steps - all_steps) <= 2
    assert {r.title: round(r.rank, 9) for r in resumed.collect()} == {r.title: round(r.rank, 9) for r in whole.collect()}
