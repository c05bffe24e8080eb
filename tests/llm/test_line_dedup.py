"""Chunks put together again, and repeats against a plain scan."""

from __future__ import annotations

import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from linkrank.llm import line_dedup as ld


def test_chunks_are_the_text_and_shift_with_it():
    rng = random.Random(9)
    for _ in range(200):
        lines = [" ".join(rng.choice("abcdef") * 3 for _ in range(rng.choice((0, 1, 6, 30)))) for _ in range(rng.randint(0, 12))]
        text = rng.choice(("\n", "\r\n")).join(lines)
        assert "".join(c for c, _ in ld.chunks(text)) == text
    passage = "\n".join(f"line {i} of a passage that stands in two places" for i in range(12))
    own = {c for c, _ in ld.chunks("Some start\n" + passage + "\nend")}
    other = {c for c, _ in ld.chunks("Another\nbeginning\nhere\n" + passage + "\nand close")}
    assert sum(map(len, own & other)) > len(passage) / 2


def test_repeats_leave_all_but_the_first_place(documents):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(4, f"Own four\n{passage}\ntail"), (2, f"Own two\n{passage}"), (7, passage), (9, None), (1, "Common line"), (3, "Common line"),
            (None, f"{passage}\n"), (8, "x\n" + "\n".join(["same long line " * 9] * 2)), (8, "x\n" + "\n".join(["same long line " * 9] * 2))]
    found = sorted(((r.doc_id or 99, r.text, r.removed_chunks) for r in ld.remove_repeated_passages(documents(rows)).collect()), key=str)
    line = "same long line " * 9
    assert found == sorted([(4, "Own four\ntail", 1), (2, rows[1][1], 0), (7, "", 1), (9, None, 0), (1, "Common line", 0),
                            (3, "Common line", 0), (99, "", 1), (8, f"x\n{line}\n", 1), (8, f"x\n{line}\n", 1)], key=str)
    assert ld.remove_repeated_passages(documents([])).count() == 0


def test_repeats_of_short_lines_go_whole(documents):
    rng = random.Random(4)
    line = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(4, 12)))
    passage = [line() for _ in range(9)]
    common = "Share this page with friends"
    rows = [(i, "\n".join([*(line() for _ in range(i)), common, *passage, *(line() for _ in range(5))])) for i in range(1, 30)]
    verse = "\n".join(["la la la la la la la la"] * 3)
    found = {r.doc_id: r.text for r in ld.remove_repeated_passages(documents([*rows, (50, verse)])).collect()}
    assert found[1] == rows[0][1] and found[50] == verse
    for i, text in rows[1:]:
        own = [x for x in text.split("\n") if x not in passage and x != common]
        left = found[i].split("\n")
        assert [x for x in left if x in own] == own
        assert not any(x in passage for x in left)


def test_repeats_just_long_enough_go_whole_between_foreign_lines(documents):
    rng = random.Random(6)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    rows, own = [], {}
    for i in range(0, 300, 2):
        sizes = [rng.randint(1, 23) for _ in range(rng.randint(2, 6))]
        sizes += [ld.MIN_WORDS] * (sum(sizes) < ld.MIN_WORDS)
        passage = [line(n) for n in sizes]
        for doc_id in (i, i + 1):
            before, after = [line(rng.randint(1, 30)) for _ in range(3)], [line(rng.randint(1, 30)) for _ in range(3)]
            rows.append((doc_id, "\n".join([*before, *passage, *after])))
            own[doc_id] = rows[-1][1] if doc_id == i else "\n".join(before + after)
    short = [line(11), line(12)]
    for doc_id in (300, 301):
        own[doc_id] = "\n".join([line(9), *short, line(9)])
        rows.append((doc_id, own[doc_id]))
    assert {r.doc_id: r.text for r in ld.remove_repeated_passages(documents(rows)).collect()} == own


def test_passages_with_one_digest_are_compared_byte_by_byte(documents):
    rows = [(1, "one\ntwo\nthree"), (2, "zero\none\ntwo"), (3, "one\nTwo\n"), (4, None)]
    docs = documents(rows).withColumn("row_key", F.col("doc_id").cast("string").cast("binary"))
    place = lambda doc_id, start, stop: Row(row_key=str(doc_id).encode(), start=start, stop=stop)
    # Digests made up for this test: "b" stands for different passages.
    repeats = docs.sparkSession.createDataFrame(
        [(b"a", place(1, 0, 2)), (b"a", place(2, 1, 3)), (b"b", place(1, 0, 2)), (b"b", place(3, 0, 2))],
        "digest binary, place struct<row_key:binary,start:int,stop:int>")
    assert [bytes(r.digest) for r in ld.unlike_passages(docs, repeats).collect()] == [b"b"]
