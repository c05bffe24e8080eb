"""Containment search against a comparison of every item with every document."""

from __future__ import annotations

import random

from linkrank.llm import decontamination as dc


def test_same_matches_as_all_pairs(spark, documents):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcde中") for _ in range(4)) for _ in range(3000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(n) for n in (1, 3, 5, 6, 20, 31, 40, 64, 65, 150, 400)] * 2
    docs = []
    for n in (0, 10, 300, 9000):
        for item in items:
            copy = list(item)
            for _ in range(rng.choice((0, 0, 1, 3))):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, n)
            body = text(n)
            docs.append(" ".join(w.upper() + rng.choice((" ", ", ", ".\n")) for w in body[:at] + copy + body[at:]))
    rows = list(enumerate(docs)) + [(900, None), (901, ""), (None, " ".join(items[5]))]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(70, None), (71, "  ")], "item_id int, text string")
    want = set()
    for i, t in rows:
        own = {size: dc.shingle_texts(t or "", size) for size in range(1, 6)}
        for k, item in enumerate(items):
            size = min(len(item), 5)
            shingles = dc.shingle_texts(" ".join(item), size)
            if len(shingles & own[size]) / len(shingles) >= 0.8:
                want.add((i, k))
    assert len(want) > 30
    for block_bytes in (dc.BLOCK_BYTES, 3000):
        found = {(r.doc_id, r.item_id) for r in dc.contained_items(documents(rows), table, block_bytes=block_bytes).collect()}
        assert found == want
    assert dc.contained_items(documents([]), table).count() == 0
    assert dc.contained_items(documents(rows), table.limit(0)).count() == 0


def test_items_shorter_than_a_shingle_are_found_in_longer_documents(spark, documents):
    docs = documents([(1, "It was said that Zebras Eat, quietly, at night in the park"), (2, "zebras like to eat at night"), (3, "Quietly")])
    items = spark.createDataFrame([(1, "zebras eat quietly at"), (2, "quietly"), (3, "zebras"), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in dc.contained_items(docs, items).collect()}
    assert found == {(1, 1, 1.0), (1, 2, 1.0), (3, 2, 1.0), (1, 3, 1.0), (2, 3, 1.0)}
