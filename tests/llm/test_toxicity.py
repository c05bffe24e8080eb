"""Held-out accuracy on a small corpus with made-up toxic stems, and odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from linkrank.llm import toxicity


def test_scores_of_unseen_texts_and_odd_rows(spark, documents):
    rng = random.Random(31)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(900)]
    text = lambda bad: " ".join([rng.choice(words) for _ in range(40)] + [f"bozzw{rng.choice(words)[:2]}" for _ in range(2 * bad)])
    rows = [(i, text(i % 5 == 0)) for i in range(500)] + [(600, None), (601, ""), (None, "x")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (7, None), (9999, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.fit(documents(rows), labels).score(documents(rows), ["doc_id"]).collect()}
    assert len(found) == len(rows)
    assert all((found[i] >= 0.5) == (i % 5 == 0) for i in range(400, 500))
    assert found[600] == found[601] < 0.5


def test_labels_of_other_documents_mark_nothing_as_toxic(spark, documents):
    docs = documents([(i, f"plain text {i}") for i in range(20)])
    for rows in ([(1000 + i, i % 2) for i in range(200)], [(1000 + i, i % 2) for i in range(200)] + [(3, 1)], []):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert all(r.score < 0.5 for r in toxicity.fit(docs, labels).score(docs, ["doc_id"]).collect())


def test_empty_long_and_repeated_texts(spark, documents):
    rows = [(i, "bozzword here" if i % 2 else "all fine here") for i in range(200)]      # a made-up toxic word
    model = toxicity.fit(documents(rows), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int"))
    assert model.score(documents(rows).limit(0), ["doc_id"]).count() == 0
    odd = documents([(1, "all fine here"), (1, "all fine here"), (2, "all fine here " * 100_000)])
    assert all(r.score < 0.5 for r in model.score(odd, ["doc_id"]).collect())


def test_continuations_count_different_beginnings(documents):
    texts = ["Banana bandana, ana", "banana BAN cabana", "nab \u00e9t\u00e9 a", "", None]
    sample = documents(list(enumerate(texts))).selectExpr("text", "doc_id = 0 as toxic")
    found = {r.ending: r.shared for r in toxicity.continuations(toxicity._documents_by_beginning(sample)).collect()}
    words = {w.strip(",").encode() for t in texts for w in (t or "").lower().split()}
    after = defaultdict(Counter)
    for beginning in {w[:n] for w in words for n in range(1, len(w) + 1)}:
        after[beginning[:-1][-2:]][beginning[-1]] += 1
    expected = {int.from_bytes(two + bytes([b]), "big"): n / sum(c.values()) for two, c in after.items() for b, n in c.items()}
    assert found == expected
