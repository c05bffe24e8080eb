"""Aligned tokens against the tokenizers' own offsets, one text at a time."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm import token_alignment as ta
from linkrank.llm.tokens import byte_of_character

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.VOCABULARY, ta.PIECES)]
TEXTS = ["The quick brown fox, isn't it?", "  two  spaces   and\n\n new lines \t ", " ", "\n", "x ", None, "", "日本語のテキスト と 한국어", "é é \x00 🙂👩‍👩‍👧",
         "marked ▁ space", "plain <|endoftext|> and <s> <0x0A>", "The quick brown fox, isn't it?", "a b 　c", "fox " * 30_000, "y" * 3000]


def plain(texts):
    """Per text: sizes, sum of counts and digest, from whole texts."""
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    of = byte_of_character()
    found, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            ids_a = a.encode(f" {text}", add_special_tokens=False).ids
            ids_b = b.encode(text)
            bytes_a = [bytes(of[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
                i = j = end_a = end_b = 0
                group = ([], [])
                while i < len(ids_a) or j < len(ids_b):
                    if end_a <= end_b:
                        end_a += len(bytes_a[i])
                        group[0].append(ids_a[i])
                        i += 1
                    else:
                        end_b += len(bytes_b[j])
                        group[1].append(ids_b[j])
                        j += 1
                    if end_a == end_b:
                        groups.append(group)
                        group = ([], [])
                at_a, at_b = np.cumsum([0, *map(len, bytes_a)]), np.cumsum([0, *map(len, bytes_b)])
                j = 0
                for i in range(len(ids_a)):
                    while at_b[j + 1] <= at_a[i]:
                        j += 1
                    k = j
                    while k < len(ids_b) and at_b[k] < at_a[i + 1]:
                        links.append((ids_a[i], ids_b[k]))
                        k += 1
        counts.update(links)
        found.append((groups, links))
    most: dict[int, int] = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    out = []
    for groups, links in found:
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    hashlib.sha256(shown.encode()).hexdigest() if shown else "",
                    sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links)))
    return out


@pytest.mark.parametrize("frequent", [ta.FREQUENT, 20, 1])
def test_alignments_match_whole_texts(spark, documents, frequent):
    docs = documents(list(enumerate(TEXTS)))
    counts = ta.save_table(ta.link_counts(docs, *PATHS), "counts")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    got = {r.doc_id: tuple(r)[1:] for r in ta.align(docs, counts, *PATHS, digest, frequent).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain(TEXTS)


def test_query_over_a_table(spark, tmp_path):
    texts = ["one two", None, "one two three", "▁"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = ta.aligned_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows] == plain(texts)


def test_empty_table(documents):
    docs = documents([(1, "a")]).limit(0)
    counts = ta.save_table(ta.link_counts(docs, *PATHS), "counts")
    assert ta.align(docs, counts, *PATHS).count() == 0


lengths = st.lists(st.integers(1, 5), min_size=1, max_size=40)


@given(lengths, lengths)
def test_every_token_reaches_the_next_common_end(a, b):
    a, b = a + [max(0, sum(b) - sum(a))], b + [max(0, sum(a) - sum(b))]
    ends_a, ends_b = np.cumsum([x for x in a if x]), np.cumsum([x for x in b if x])
    common = np.intersect1d(ends_a, ends_b)
    assert [ends_a[i] for i in ta.last_tokens(ends_a, ends_b)] == [common[np.searchsorted(common, e)] for e in ends_a]
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    overlap = np.argwhere((starts_a[:, None] < ends_b) & (starts_b < ends_a[:, None]))
    assert np.column_stack(ta.linked_tokens(ends_a, ends_b)).tolist() == overlap.tolist()
