"""Alignment of the tokens that two tokenizers cut one text into, by pointer jumping.

Both tokenizers cover the same bytes, a byte-level BPE (A) and a SentencePiece BPE (B).
Every token points to the token of the other tokenizer that
overlaps it and reaches farthest to the right.  Following all pointers at
once, and doubling the steps each time, brings every token to the last token
of its group: the smallest stretch of text after which both tokenizers cut.

A *link* is a pair of an A token and a B token that overlap.  How often two ids are linked in
all texts tells which A id belongs to a B id.

No token of either vocabulary goes on past a space that follows another character, so a text is cut
there and each of the resulting units is aligned once in a task.  Counts of links are summed per batch before they are shuffled.
When texts are scored, the counts of the most frequent links, at most ``FREQUENT``, are sent to all tasks;
rarer ones are joined.

Defined cases: null and empty texts, and texts whose tokens don't give their bytes back (such as those with
a SentencePiece space mark of their own), have no tokens; strings of special tokens are plain text; repeated rows
count repeatedly and get equal results; extra columns are ignored.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import blocks
from linkrank.llm.tokens import Encoder
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

VOCABULARY, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE_MARK = "▁"
#: Links with more than one in so many of all occurrences are sent to the tasks.
FREQUENT = 500_000
#: Links of units that a task remembers at most; it then starts anew.
REMEMBERED = 1_500_000
#: Text that a task aligns at once.
BYTES_AT_ONCE = 4 << 20
#: Places where a unit starts: a space after another character.
CUT = re.compile(r"(?<=\S)(?= )")
#: Where one of these stands, or at the start of a text, a space doesn't start a unit.
UNCUT_SPACES = [f"{c} " for c in map(chr, range(sys.maxunicode)) if c.isspace()]


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each A token, the last A token of its group; ``ends_*`` are the offsets at which tokens end.

    Both sides cover the same bytes, and no token is empty.
    """
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # An A token that no B token outreaches ends its group.
    goes_to = np.concatenate((np.where(ends_b[over_a] > ends_a, n + over_a, np.arange(n)), over_b)) if n else over_a
    while True:
        farther = goes_to[goes_to]
        if np.array_equal(farther, goes_to):
            return goes_to[:n]
        goes_to = farther


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A and B tokens of all overlapping pairs."""
    starts = np.concatenate(([0], ends_a[:-1]))
    first, last = np.searchsorted(ends_b, starts, side="right"), np.searchsorted(ends_b, ends_a)
    count = last - first + 1 if len(ends_a) else first
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + first[a]


@dataclass
class Texts:
    """Units of a batch of texts: the number of each unit in the table, and per text its first one and whether it has tokens."""

    units: np.ndarray
    first: np.ndarray
    whole: np.ndarray


class UnitTable:
    """Aligned tokens of every unit seen so far, with their groups as text if ``shown``."""

    def __init__(self, vocabulary: str, pieces: str, shown: bool) -> None:
        self._a, self._b = Encoder(vocabulary), sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names):
            raise ValueError(f"{pieces} has pieces that go on past a space")
        self._b_bytes = [bytes([int(name[3:5], 16)]) if self._b.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                         for i, name in enumerate(names)]
        self._a_sizes, self._b_sizes = (np.array([*map(len, tokens)]) for tokens in (self._a.token_bytes, self._b_bytes))
        self._mark = [self._b.piece_to_id(SPACE_MARK)]
        # Ids as text with what may follow them: another of their side, the B side, or the next group.
        self._ids = max(len(self._a_sizes), len(self._b_sizes))
        self._names = [f"{i}{sign}" for sign in ",|;" for i in range(self._ids)] if shown else None
        self._clear()

    def _clear(self) -> None:
        self._number: dict[str, int] = {}
        self.groups: list[str] = []                         # ids as text: "a1,a2|b1;a3|b2,b3;"
        self.sizes = np.zeros((0, 4), np.int64)             # numbers of A tokens, B tokens, groups and links
        self.whole = np.zeros(0, bool)                      # whether the B tokens give the unit's bytes; A tokens always do
        self.links, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)    # A id * 2 ** 32 + B id

    def _add(self, joined: list[str], apart: list[str]) -> None:
        """Align units, each given without its leading space; those in ``apart`` end in white space or are empty."""
        units = joined + apart
        source = [f" {u}".encode("utf-8", "surrogatepass") for u in units]
        stops = np.cumsum([*map(len, source)])
        ids_a = np.concatenate([np.array(self._a.ordinary(t), np.int64) for t in ("".join([f" {u}" for u in joined]), *(f" {u}" for u in apart))])
        # SentencePiece puts a space before a text, but not before an empty one.
        b = [ids or self._mark for ids in self._b.encode(units, num_threads=1)]
        size_b = np.array([*map(len, b)])
        ids_b = np.fromiter(chain.from_iterable(b), np.int64, size_b.sum())
        ends_a, ends_b = np.cumsum(self._a_sizes[ids_a]), np.cumsum(self._b_sizes[ids_b])
        unit_a = np.searchsorted(stops, ends_a)
        whole = np.ones(len(units), bool)
        if not np.array_equal(ends_b[np.cumsum(size_b) - 1], stops) or b"".join(map(self._b_bytes.__getitem__, ids_b.tolist())) != b"".join(source):
            whole = np.array([b"".join([self._b_bytes[t] for t in own]) == text for own, text in zip(b, source)])
            keep_a, keep_b = whole[unit_a], np.repeat(whole, size_b)
            ids_a, ids_b, unit_a, size_b = ids_a[keep_a], ids_b[keep_b], unit_a[keep_a], size_b * whole
            ends_a, ends_b = np.cumsum(self._a_sizes[ids_a]), np.cumsum(self._b_sizes[ids_b])

        closes = last_tokens(ends_a, ends_b) == np.arange(len(ids_a))
        link_a, link_b = linked_tokens(ends_a, ends_b)
        per_unit = lambda tokens: np.bincount(tokens, minlength=len(units))
        sizes = np.stack((per_unit(unit_a), size_b, per_unit(unit_a[closes]), per_unit(unit_a[link_a])), axis=1)
        if self._names:
            self._show(ids_a, ids_b, closes, np.searchsorted(ends_b, ends_a[closes]), sizes)
        self.links = np.concatenate((self.links, (ids_a[link_a] << 32) + ids_b[link_b]))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(sizes[:, 3])))
        self.sizes, self.whole = np.concatenate((self.sizes, sizes)), np.concatenate((self.whole, whole))

    def _show(self, ids_a: np.ndarray, ids_b: np.ndarray, closes: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> None:
        """Write the groups as text; ``last_b`` is the last B token of each."""
        group_a = np.cumsum(closes) - closes
        group_b = np.repeat(np.arange(len(last_b)), np.diff(last_b, prepend=-1))
        names = np.empty(len(ids_a) + len(ids_b), np.int64)
        # Groups hold their A tokens first, so an A token stands behind all B tokens of earlier groups.
        names[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = ids_a + closes * self._ids
        ending = np.zeros(len(ids_b), np.int64)
        ending[last_b] = 2 * self._ids
        names[np.arange(len(ids_b)) + np.flatnonzero(closes)[group_b] + 1] = ids_b + ending
        text = [*map(self._names.__getitem__, names.tolist())]
        stops = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        self.groups += ["".join(text[i:j]) for i, j in zip([0, *stops], stops)]

    def read(self, column: pa.Array) -> Texts:
        """Units of every text, aligned if they are new."""
        if len(self.links) > REMEMBERED:
            self._clear()
        units = [(text.split(" ") if text[0] != " " and not any(map(text.__contains__, UNCUT_SPACES))
                  else [u[1:] for u in CUT.split(f" {text}")]) if text else [] for text in column.to_pylist()]
        number = self._number
        new = [*set(chain.from_iterable(units)).difference(number)]
        if new:
            joined, apart = [u for u in new if u and not u[-1].isspace()], [u for u in new if not u or u[-1].isspace()]
            number.update(zip(chain(joined, apart), range(len(number), len(number) + len(new))))
            self._add(joined, apart)
        first = np.concatenate(([0], np.cumsum([*map(len, units)], dtype=np.int64)))
        found = np.fromiter(map(number.__getitem__, chain.from_iterable(units)), np.int64, first[-1])
        return Texts(found, first, sums(self.whole[found] == 0, first) == 0)

    def links_of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of the given units, and where those of each begin; one more place at the end."""
        count = self.sizes[units, 3]
        first = np.concatenate(([0], np.cumsum(count)))
        return self.links[np.repeat(self.first[units] - first[:-1], count) + np.arange(first[-1])], first


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each run; run i lies from ``first[i]`` to ``first[i + 1]`` and may be empty."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


@lru_cache(maxsize=1)
def _units(vocabulary: str, pieces: str, shown: bool) -> UnitTable:
    """The table of this Python worker, which lives as long as the worker."""
    return UnitTable(vocabulary, pieces, shown)


def _pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``BYTES_AT_ONCE`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        for part in blocks(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), BYTES_AT_ONCE):
            yield batch.slice(part.start, part.stop - part.start)


def link_counts(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """``link, times, best``: how often two ids are linked, and whether no other A id is linked more often with the B id.

    ``link`` is the A id times 2 ** 32 plus the B id.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _units(vocabulary, pieces, False)
        for batch in _pieces_of(batches):
            texts = table.read(batch["text"])
            kept = texts.units[np.repeat(texts.whole, np.diff(texts.first))]
            units, times = np.unique(kept, return_counts=True)
            links, first = table.links_of(units)
            links, group = np.unique(links, return_inverse=True)
            weight = np.zeros(len(links), np.int64)
            np.add.at(weight, group, np.repeat(times, np.diff(first)))
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(weight)], ["link", "times"])

    counts = docs.select("text").mapInArrow(of_batches, "link long, times long").groupBy("link").agg(F.sum("times").alias("times"))
    # A B id is linked with at most as many A ids as the vocabulary has.
    most = F.max("times").over(Window.partitionBy(F.col("link").bitwiseAND(F.lit(2**32 - 1))))
    return counts.withColumn("best", F.col("times") == most)


def align(docs: DataFrame, counts: DataFrame, vocabulary: str, pieces: str, groups: Column | None = None,
          frequent: int = FREQUENT) -> DataFrame:
    """Each row of ``docs`` (``doc_id, text``) with its groups of tokens and how common its links are.

    ``doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum``.  ``counts`` comes from
    :func:`link_counts` and has to be stored: it is read more than once.  ``groups`` is the expression on the column
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) that is kept, by default all of it.
    """
    spark = docs.sparkSession
    total = counts.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    often = F.col("times") > total / frequent       # fewer than ``frequent`` links
    table = counts.where(often).orderBy("link").toPandas()
    shared = spark.sparkContext.broadcast(tuple(np.append(table[c].to_numpy(np.int64), 0) for c in ("link", "times", "best")))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, (known, times, best) = _units(vocabulary, pieces, True), shared.value
        for batch in _pieces_of(batches):
            texts = units.read(batch["text"])
            used, own = np.unique(texts.units, return_inverse=True)
            links, first = units.links_of(used)
            at = np.searchsorted(known[:-1], links)
            rare = (known[at] != links) | (at == len(known) - 1)
            at[rare] = len(known) - 1
            described = np.column_stack((units.sizes[used], sums(best[at], first), sums(times[at], first)))
            totals = sums(described[own], texts.first) * texts.whole[:, None]
            joined = ["".join([units.groups[u] for u in texts.units[i:j].tolist()])[:-1] if whole else ""
                      for i, j, whole in zip(texts.first, texts.first[1:], texts.whole)]

            # Rare links of each text, in order of its units.
            rare_links, before = links[rare], np.concatenate(([0], np.cumsum(sums(rare, first))))
            count = np.diff(before)[own] * np.repeat(texts.whole, np.diff(texts.first))
            place = np.repeat(before[own] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            offsets = np.concatenate(([0], np.cumsum(sums(count, texts.first)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(totals[:, i]) for i in range(6)), pa.array(joined, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare_links[place]))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        of_batches, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rare array<long>")
    rows = save_table(rows.withColumn("groups", F.col("groups") if groups is None else groups)
                      .withColumn("row", F.monotonically_increasing_id()), "alignments")
    rare = (rows.select("row", F.explode("rare").alias("link")).groupBy("row", "link").agg(F.count(F.lit(1)).alias("n"))
            .join(counts.where(~often), "link").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more")))
    return (rows.join(rare, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum")))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of the groups.

    The vocabularies lie in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, root, "documents")
    vocabulary, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY, PIECES))
    counts = save_table(link_counts(docs, vocabulary, pieces), "link_counts")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return align(docs, counts, vocabulary, pieces, digest).withColumnRenamed("groups", "groups_sha256")
