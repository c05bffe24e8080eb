"""Prefix hashes against string comparison; the table against a plain loop."""

from __future__ import annotations

import hashlib
import random

from linkrank.llm import span_fingerprints as sf


def test_spans_and_extensions_match_strings():
    rng = random.Random(1)
    for _ in range(60):
        a, b = ("".join(rng.choice("abé中") for _ in range(rng.randint(1, 60))) for _ in range(2))
        b += a[rng.randrange(len(a)):]
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        want = 0
        while i + want < len(a) and j + want < len(b) and a[i + want] == b[j + want]:
            want += 1
        assert sf.common_extension(sf.PrefixHashes.of(a), i, sf.PrefixHashes.of(b), j) == want
        spans = sf.PrefixHashes.of(a).all_spans(3) if len(a) >= 3 else []
        for x in range(len(spans)):
            for y in range(len(spans)):
                assert (spans[x] == spans[y]) == (a[x:x + 3] == a[y:y + 3])


def test_likeness():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(900)]
    text, other = " ".join(words[:500]), " ".join(words[500:])
    prints = {k: sf.smallest_spans(sf.PrefixHashes.of(t)) for k, t in
              {"text": text, "other": other, "edited": sf.edited(text, other), "empty": "", "short": "ab"}.items()}
    assert sf.likeness(prints["text"], prints["text"]) == 1
    assert sf.likeness(prints["text"], prints["other"]) < 0.05
    assert 0.45 < sf.likeness(prints["text"], prints["edited"]) < 0.85
    assert sf.likeness(prints["empty"], prints["empty"]) == 1 and sf.likeness(prints["empty"], prints["short"]) == 0


def test_every_document_meets_its_successor(documents):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice("abc é\n") for _ in range(rng.choice((0, 1, 2, 5, 90))))) for i in range(0, 400, 3)]
    rows[5], rows[9] = (rows[5][0], None), (rows[9][0], "long " * 30000)
    found = {r.doc_id: r for r in sf.fingerprints(documents(rows)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for k, (i, text) in enumerate(order):
        after = order[(k + 1) % len(order)][1]
        cut = len(text) // 3
        want = text[:len(text) - cut] + after[:cut]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(want.encode()).hexdigest()


def test_odd_rows(documents):
    assert sf.fingerprints(documents([])).count() == 0
    one = sf.fingerprints(documents([(1, "abcdef")])).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()
    assert sf.fingerprints(documents([(1, "a"), (1, "a"), (None, "b"), (None, None)])).count() == 4
