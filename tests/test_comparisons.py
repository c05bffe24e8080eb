"""Comparisons of namespaces and dumps on wikis small enough to work out by hand."""

from __future__ import annotations

import datetime

from linkrank.plans import comparisons


def page(title, *links):
    return f"<page><title>{title}</title><text>{' '.join(f'[[{x}]]' for x in links)} .</text></page>"


def test_links_by_namespace(spark):
    edges = spark.createDataFrame([("A", "User_talk:B"), ("User_talk:B", "User:C"), ("A", "A"), ("User:C", "Users:D")], "src string, dst string")
    namespaces = spark.createDataFrame([(0, ""), (2, "User"), (3, "User talk")], "ns_id int, prefix string")
    found = {tuple(r) for r in comparisons.count_links_by_namespace(edges, namespaces).collect()}
    assert found == {(0, 3, 1), (3, 2, 1), (0, 0, 1), (2, 0, 1)}


def test_pages_that_enter_and_leave_a_report(spark):
    first, last = datetime.datetime(2026, 2, 1), datetime.datetime(2026, 3, 1)
    names = [f"P{i}" for i in range(30)]
    rows = [(i, first, page(n, "Old")) for i, n in enumerate(names)] + [(50, first, page("Old", "P1"))]
    rows += [(100 + i, last, page(n, "New")) for i, n in enumerate(names)] + [(150, last, page("New", "P1")), (151, last, page("Old", "P1"))]
    table = spark.createDataFrame(rows, "rec_id long, dump_date timestamp, xml string")
    found = {r.title: r for r in comparisons.compare_reports(table).collect()}
    assert {t: r.change for t, r in found.items()} == {"Old": "left", "New": "entered"}
    assert found["New"].rank_before is None and found["Old"].rank_after > 0
    assert comparisons.compare_reports(table, last, last).count() == 0


def test_links_added_and_removed(spark):
    first, last = datetime.datetime(2026, 2, 1), datetime.datetime(2026, 3, 1)
    rows = [(1, first, page("A", "B", "C", "B")), (2, first, page("B", "A")), (3, first, page("B", "A")),
            (4, last, page("A", "B", "C")), (5, last, page("B", "B")), (6, last, page("C"))]
    table = spark.createDataFrame(rows, "rec_id long, dump_date timestamp, xml string")
    found = {tuple(r) for r in comparisons.link_changes(table).collect()}
    assert found == {("A", "C", "added"), ("B", "B", "added"), ("B", "A", "removed")}
    assert comparisons.link_changes(table, last, last).count() == 0
