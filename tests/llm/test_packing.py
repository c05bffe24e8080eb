"""Ids against the tokenizers library; plans against the rules of a valid packing."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from linkrank.llm import packing
from linkrank.llm.tokens import Encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_ids_match_tokenizers():
    plain, own, rng = Tokenizer.from_file(VOCABULARY), Encoder(VOCABULARY), random.Random(5)
    texts = ["", " ", "  ", "a  b", "a   b", "a \n b", "x\n \ny", "don't  stop  now ", "Ñ 中文 12,5 \t", "end \n ",
             "one<|endoftext|>two", "<|endoftext|>", "a  <|endoftext|> <|endoftext|><|endoftext|> b \n", "<|endoftext| >"]
    texts += ["".join(rng.choice(["ab", "C", " ", " ", "\n", "'s", "7", "é", "!", "　"]) for _ in range(40)) for _ in range(400)]
    for text in texts:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_plans_are_valid_and_tight():
    rng = random.Random(6)
    for capacity, most in ((50, 50), (2048, 2048), (2048, 300)):
        lengths = {}
        for _ in range(4000):
            x = min(most, max(1, int(rng.lognormvariate(np.log(most / 4), 0.9))))
            lengths[x] = lengths.get(x, 0) + 1
        runs, sequences = packing.plan_runs(lengths, capacity)
        filled = np.zeros(sequences, int)
        by_length = {}
        for length, rank, first, offset in sorted(runs):
            by_length.setdefault(length, []).append((rank, first, offset))
        places = []
        for length, own in by_length.items():
            for (rank, first, offset), end in zip(own, [r for r, _, _ in own[1:]] + [lengths[length]]):
                places += [(first + i, offset, length) for i in range(end - rank)]
        for sequence, offset, length in sorted(places):
            assert filled[sequence] == offset
            filled[sequence] += length
        assert len(places) == 4000 and filled.max() <= capacity and filled.min() > 0
        assert sequences <= 1.02 * sum(k * n for k, n in lengths.items()) / capacity + 2


def test_documents(documents):
    texts = ["word " * n for n in (1, 1, 1, 5000, 2047, 2048, 700)] + [None, ""]
    packed = packing.pack(packing.save_table(packing.token_pieces(documents(list(enumerate(texts))), VOCABULARY))).collect()
    ids = {i: np.frombuffer(Encoder(VOCABULARY).ids(t or "") + bytes(4), "<u4") for i, t in enumerate(texts)}
    for i, own in ids.items():
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) == len(own) and all(r.length == 2048 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes()) for r in pieces)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert packing.pack(packing.save_table(packing.token_pieces(documents([]), VOCABULARY))).count() == 0
