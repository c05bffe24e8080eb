"""Title, body and link rules on small records built here."""

from __future__ import annotations

import pytest

from page_records import records_frame
from linkrank.operators import records as rec

# Body text, made up for the test, and the link targets it must give, in
# order, before red links and repeats are removed.
LINK_VECTORS = [
    ("[[A B]]", ["A_B"]),
    ("[[A|label]]", ["A"]),
    ("[[A|x|y]]", ["A"]),
    ("[[A|]]", ["A"]),
    ("[[|x]]", [""]),
    ("[[]]", []),
    ("[[A]b]]", []),
    ("[[A]", []),
    ("[[[A]]", ["[A"]),
    ("[[ A ]]", ["_A_"]),
    ("[[A#S]]", ["A#S"]),
    ("[[R&amp;D]]", ["R&D"]),
    ("[[R&amp;amp;D]]", ["R&amp;D"]),
    ("[[A&quot;]]", ["A&quot;"]),
    ("[[File:x|[[A]] pic]]", ["File:x"]),
    ("[[A]][[A]]", ["A", "A"]),
    ("[[A\nB]]", ["A\nB"]),
    ("&lt;nowiki&gt;[[A]]&lt;/nowiki&gt;", ["A"]),
    ("#REDIRECT [[A]]", ["A"]),
]


@pytest.mark.parametrize("body,expected", LINK_VECTORS)
def test_link_vectors(spark, body, expected):
    block = f"<page><title>P</title><revision><text>{body}</text></revision></page>"
    links = rec.normalize_links(rec.extract_links(records_frame(spark, [block])))
    got = [r.dst for r in links.orderBy("ordinal").collect()]
    assert got == expected


def test_titles_and_bodies(spark):
    # Page records made up for the test, several deliberately malformed.
    blocks = [
        "<page><title>A b</title><text xml:space=\"preserve\">x</text></page>",
        "<page><title></title><text>x</text></page>",
        "<page><text>no title</text></page>",
        "<page><title>R&amp;D</title><text bytes=\"0\" /></page>",
        "<page><title>S</title><revision><text /></revision><revision><text>later</text></revision></page>",
        "<page><title>E</title><text></text></page>",
        "<page><title>N</title><comment>[[X]]</comment></page>",
    ]
    df = records_frame(spark, blocks)
    titles = {r.rec_id: r.title for r in rec.page_titles(df).collect()}
    assert titles == {1: "A_b", 2: "", 4: "R&amp;D", 5: "S", 6: "E", 7: "N"}
    bodies = {r.title: (r.body, r.has_text) for r in rec.page_bodies(df).collect()}
    assert bodies["A_b"] == ("x", True)
    assert bodies["R&amp;D"] == (None, False)
    assert bodies["S"][0].endswith("later") and bodies["S"][1]
    assert bodies["E"] == ("", True)
    assert bodies["N"] == (None, False)
    problems = {r.rec_id: r.problem for r in rec.record_validation(df).collect()}
    assert problems == {2: "empty_title", 3: "no_title", 4: "unclosed_text", 7: "no_text"}
    assert rec.page_count(df).first().n == 5
