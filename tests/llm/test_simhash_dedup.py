"""SimHash classes against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkrank.llm import simhash_dedup as sd


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def plain_classes(prints):
    """Component by repeated scans over all pairs."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and root[i] < root[j]:
                    root[j], changed = root[i], True
    return root


def test_simhash_matches_definition():
    for text in (None, "", " \n", "One", "a b c", "A b\tC d", "é à 中文 x y z", "w " * 500 + "end"):
        assert sd.simhash(text, 4) == plain_simhash(text)


@pytest.mark.parametrize("group_rows", [sd.GROUP_ROWS, 7])
def test_links_equal_all_pairs(spark, group_rows):
    rng = random.Random(3)
    prints = []
    for _ in range(40):
        seed = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 9))):
            prints.append(seed)
            for _ in range(rng.randint(0, 4)):
                seed ^= 1 << rng.randrange(64)
    prints = list(enumerate(dict.fromkeys(prints)))
    signed = [(i, int(np.uint64(p).astype(np.int64))) for i, p in prints]
    links = sd.near_links(spark.createDataFrame(signed, "first long, fp long"), 4, group_rows)
    found = {r.node: r.component for r in sd.component_stars(links).collect()}
    assert {i: found.get(i, i) for i, _ in prints} == plain_classes(prints)


def test_odd_rows(documents):
    base = "the quick brown fox jumps over the lazy dog and runs away from the old grey cat"
    rows = [(5, base), (3, base), (3, base), (9, None), (8, ""), (None, base), (7, "something else entirely"), (11, "x " * 40000)]
    found = sd.near_duplicates(documents(rows)).withColumn("c", F.col("component_id")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.c) for r in found) == [
        (False, 3, 3), (False, 3, 3), (False, 5, 3), (False, 7, 7), (False, 8, 8), (False, 9, 8), (False, 11, 11), (True, 0, 3)]
    assert sd.near_duplicates(documents([])).count() == 0
