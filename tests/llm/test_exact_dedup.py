"""Exact duplicates against a plain grouping of texts."""

from __future__ import annotations

import hashlib

import pytest

from linkrank.llm import exact_dedup

LONG = "long text with many words " * 20_000
ROWS = [(1, "a b c"), (2, "abc"), (3, " a\tb\n\x0b\x0c\rc "), (4, "ABC"), (5, None), (6, ""), (7, " \n "), (8, "a bc"), (9, "a bc"),
        (10, LONG), (11, LONG.replace(" ", "\n")), (12, f"{LONG}x"), (None, "a  b  c   "), (None, "alone"), (13, "é"), (14, "é"),
        (2, "abc"), (15, "same start, end 1"), (16, "same start, end 2"), (17, "  abc    ")]


def expected(rows):
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        content = (text or "").translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r")))
        groups.setdefault(content, []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for content, members in groups.items():
        members.sort()
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(m[3], members[0][3], len(members), i == 0, digest) for i, m in enumerate(members)]
    return sorted(out, key=str)


@pytest.mark.parametrize("options", [{}, {"slices": 1000, "least_rows": 1, "least_bytes": 1}])
def test_groups_match_a_plain_grouping(documents, options):
    rows = ROWS + [(100 + i, "hot text" + " " * (i % 3)) for i in range(60)]
    got = sorted((tuple(r) for r in exact_dedup.duplicate_groups(documents(rows), **options).collect()), key=str)
    assert got == expected(rows)


def test_one_row_stays_of_each_text(documents):
    kept = exact_dedup.duplicate_groups(documents(ROWS)).where("kept")
    assert kept.count() == kept.select("text_sha256").distinct().count()


def test_empty_table(documents):
    assert exact_dedup.duplicate_groups(documents([(1, "a")]).limit(0)).count() == 0


