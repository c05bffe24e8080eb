"""Scores against a plain trie in Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.llm import language_model as lm


def plain_scores(rows, training):
    """Base and partial-matching scores by the definitions, one byte at a time."""
    texts = {i: (t or "").encode().lower() for i, t in rows}
    counts, followers = Counter(), defaultdict(Counter)
    for i, text in texts.items():
        if training(i):
            counts.update([*text.split(), None])
            data = [255] * lm.ORDER + list(text) + [254]
            for p in range(lm.ORDER, len(data)):
                for k in range(lm.ORDER + 1):
                    followers[tuple(data[p - k:p])][data[p]] += 1
    total, kinds = sum(counts.values()), len(counts)
    out = {}
    for i, text in texts.items():
        words = [*text.split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        score, data = 0.0, [255] * lm.ORDER + list(text) + [254]
        for p in range(lm.ORDER, len(data)):
            excluded = set()
            for k in range(lm.ORDER, -1, -1):
                left = {s: n for s, n in followers.get(tuple(data[p - k:p]), {}).items() if s not in excluded}
                if not left:
                    continue
                room = sum(left.values()) + len(left)
                if data[p] in left:
                    score += math.log10(left[data[p]] / room)
                    break
                score += math.log10(len(left) / room)
                excluded |= set(left)
            else:
                score -= math.log10(lm.SYMBOLS - len(excluded))
        out[i] = (len(words), sum(counts[w] > 0 for w in words), total, base, score)
    return out


@pytest.mark.parametrize("share", [lm.FREQUENT_SHARE, 20])
def test_scores_match_definitions(documents, monkeypatch, share):
    monkeypatch.setattr(lm, "FREQUENT_SHARE", share)
    rng = random.Random(12)
    rows = [(i, " ".join("".join(rng.choice("abcA é") for _ in range(rng.randint(1, 5))) for _ in range(rng.choice((0, 1, 9, 60)))))
            for i in range(40)]
    rows += [(50, None), (51, ""), (53, "zzzq \t\n zz"), (54, "new ñ")]
    want = plain_scores(rows, lambda i: i % 5 != 4)
    found = lm.score_texts(documents(rows), F.col("doc_id") % 5 != 4).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(want[r.doc_id], rel=1e-9)


def test_odd_tables(documents):
    assert lm.score_texts(documents([]), F.lit(True)).count() == 0
    same = lm.score_texts(documents([(1, "a b"), (1, "a b"), (None, "c")]), F.lit(True)).collect()
    assert len(same) == 3 and same[0].n_tokens in (2, 3)
    alone = lm.score_texts(documents([(1, "ab")]), F.lit(False)).first()
    assert alone.train_tokens == 0 and alone.score == pytest.approx(-3 * math.log10(lm.SYMBOLS))
