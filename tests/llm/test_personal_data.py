"""Spans against Python's own regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from linkrank.llm import personal_data as pd

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
            good = {"email": True, "ip": all(int(p) <= 255 for p in re.findall("[0-9]+", m[0])),
                    "card": 12 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((pd.KINDS.index(kind), m.start(), m.end()))
    return sorted(found)


def test_checked_spans_match_python(documents):
    rng = random.Random(13)
    parts = ["a.b@c-d.ef", "x@y", "@", ".", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112", "007", "+1 (504) 555-2652",
             "+49", "-", " ", " ", "é", "中😀", "_", "79927398713", "0000000000000000", "\n", "+1.2", "(", ")", "a"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for i in range(600)]
    rows += [(700, None), (701, ""), (702, "1 " * 30000), (703, "a." * 30000 + "@b.c"), (704, "a@b" + ".c" * 30000), (705, rows[0][1])]
    found = (pd.proposed_spans(documents(rows))
             .select("doc_id", F.filter("spans", lambda s: s["checked"]).alias("s")).collect())
    want = {i: plain_spans(t) for i, t in rows}
    for r in found:
        assert sorted((s.kind, s.start, s.end) for s in r.s) == want[r.doc_id], rows[r.doc_id] if r.doc_id < 600 else r.doc_id


def test_results_for_odd_tables(documents):
    assert pd.find_personal_data(documents([])).count() == 0
    one = pd.find_personal_data(documents([(1, "mail a@b.cd"), (None, None), (1, "mail a@b.cd")])).collect()
    assert sorted(len(r.checked) for r in one) == [0, 1, 1] and not any(r.added for r in one)


def test_counts_tell_the_kinds_apart(spark, documents, tmp_path):
    texts = {1: "10.0.0.1 and 10.0.0.2, mail a@b.cd", 2: "a@b.cd or +49 30 1234567 or +49 30 7654321", 3: "4111 1111 1111 1111", 4: None}
    documents(list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    rows = pd.personal_data_spans(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows} == {1: (1, 2, 0, 0), 2: (1, 0, 0, 2), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}


def test_trees_add_spans_of_familiar_form(documents):
    rng = random.Random(14)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"please call +1 {number()} today") for i in range(400)] + [(i, f"build {rng.randint(300, 999)}.{rng.randint(300, 999)}.7.1 done")
                                                                            for i in range(400, 800)]
    rows += [(900, f"please call {number()} today")]
    found = {r.doc_id: r for r in pd.find_personal_data(documents(rows)).collect()}
    assert all(len(found[i].checked) == 1 for i in range(400)) and not any(found[i].checked or found[i].added for i in range(400, 800))
    assert [(s.kind, s.start) for s in found[900].added] == [(3, 12)]


def test_trees_learn_from_every_span(spark):
    # 200 telephone numbers among 60,000 addresses, all made up; a third of them is held back.
    spans = spark.range(60_200).selectExpr(
        "if(id < 200, 3, 1) AS kind", "CASE WHEN id < 200 THEN concat('+1 504 555 ', 1000 + id) WHEN id % 2 = 0 THEN concat('10.1.1.', id % 250) "
        "ELSE concat(id + 1000, '.1.1.1') END AS value", "concat('at ', id, ' ') AS before", "' ' AS after", "id < 200 OR id % 2 = 0 AS checked")
    model, thresholds = pd.fit_trees(spans)
    assert model is not None and set(thresholds) == {1, 3}


def test_threshold_is_not_set_within_equal_probabilities():
    assert pd.lowest_threshold([(0.9, 1.0)] * 50 + [(0.2, 1.0)] * 50 + [(0.2, 0.0)] * 500) == 0.9
    assert pd.lowest_threshold([(0.5, 1.0)] * 50 + [(0.5, 0.0)] * 50) is None
    assert pd.lowest_threshold([(0.9, 1.0, 50), (0.2, 1.0, 50), (0.2, 0.0, 500)]) == 0.9


def test_looser_forms_have_no_label_and_do_not_repeat_a_number(documents):
    # Numbers made up for this test.
    rows = pd.proposed_spans(documents([(1, "Call +1 (415) 555-0134 today"), (2, "Call (415) 555-0134 today")])).collect()
    assert {r.doc_id: [(s.value, s.checked) for s in r.spans] for r in rows} == {
        1: [("+1 (415) 555-0134", True)], 2: [("(415) 555-0134", None)]}
