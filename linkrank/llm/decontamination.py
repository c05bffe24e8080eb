"""Benchmark decontamination by size-partitioned MinHash containment search.

Finds test items inside documents, however long the documents are.  An item
and a long document have few shingles in common for their sizes, so MinHash can't
compare them as wholes.  Instead the items are partitioned by size, and for
each partition the documents are cut into windows twice as long as its
longest item, half overlapping.  An item copied into a document then lies
within one window and makes up at least a quarter of it.  With ``HASHES``
independent minima it shares one with that window in all but about one in
a hundred million cases.

Every candidate is verified by exact containment: the share of the item's
different shingles that occur in the document, compared as text.

Only the items are sent to the tasks, in blocks of about ``BLOCK_BYTES`` of
text; the documents are read once per block and never shuffled.

Words are lower-cased (A-Z) runs of ASCII letters, digits and all other
characters, so case and punctuation don't hide a copy.  Defined cases: an item
of fewer words than a shingle is searched by shingles of its own length, so it
matches wherever its words stand in a row; null and blank texts have no shingles
and match nothing; repeated rows give repeated matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import text_arrays as ta
from linkrank.sources.tables import read_table

U64 = np.uint64
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASHES = 64
BLOCK_BYTES = 4 << 20
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SEPARATOR_RUN = re.compile(rb"[\x00-/:-@\[-`{-\x7f]+")
_SALTS = np.random.default_rng(11).integers(1, 2**63, (HASHES, 2), dtype=U64) | U64(1)


def minima(shingles: np.ndarray, starts: np.ndarray, which: int) -> np.ndarray:
    """Smallest value under one hash function in each run of shingles that begins at ``starts``."""
    with np.errstate(over="ignore"):
        return np.minimum.reduceat((shingles ^ _SALTS[which, 0]) * _SALTS[which, 1], starts)


def _words(text: str) -> list[bytes]:
    return [w for w in SEPARATOR_RUN.split(text.encode().lower()) if w]


def shingle_texts(text: str, size: int) -> set[bytes]:
    words = _words(text)
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class _Partition:
    """Items of at most ``longest`` shingles and more than half of that."""

    longest: int
    items: np.ndarray
    tables: list[tuple[ta.HashTable, np.ndarray, np.ndarray]]   # per hash function: minima, and the items of each


class ItemIndex:
    """Signatures of a block of items, by size."""

    def __init__(self, ids: list, texts: list[str], size: int) -> None:
        self.ids, self.texts, self.size = ids, texts, size
        self.shingles: list[np.ndarray] = []
        for words in ta.words_of(pa.array(texts, pa.large_string()), SEPARATORS):
            hashes, first = ta.shingle_hashes(words, size)
            self.shingles += [hashes[a:b] for a, b in zip(first, first[1:])]
        lengths = np.array([len(s) for s in self.shingles])
        self.partitions = []
        power = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for p in sorted(set(power[lengths > 0].tolist())):
            items = np.flatnonzero((power == p) & (lengths > 0))
            run = np.concatenate([self.shingles[i] for i in items])
            starts = np.concatenate(([0], np.cumsum(lengths[items])[:-1]))
            tables = []
            for h in range(HASHES):
                values = minima(run, starts, h)
                order = np.argsort(values, kind="stable")
                distinct, at = np.unique(values[order], return_index=True)
                tables.append((ta.HashTable(distinct), np.append(at, len(order)), items[order]))
            self.partitions.append(_Partition(max(1, 1 << p), items, tables))
        self.unique = [np.unique(s) for s in self.shingles]

    def candidates(self, shingles: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """``(document, item)`` pairs of which a window and the item share a minimum."""
        found: set[tuple[int, int]] = set()
        counts = np.diff(first)
        for part in self.partitions:
            blocks = -(-counts // part.longest)
            doc = np.repeat(np.arange(len(counts)), blocks)
            if not len(doc):
                continue
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            starts = first[doc] + nth * part.longest
            joined = np.append(doc[1:] == doc[:-1], False)
            for h, (table, at, items) in enumerate(part.tables):
                low = minima(shingles, starts, h)
                low[:-1] = np.where(joined[:-1], np.minimum(low[:-1], low[1:]), low[:-1])
                hit = table.find(low)
                for w in np.flatnonzero(hit >= 0):
                    found.update((int(doc[w]), int(i)) for i in items[at[hit[w]]:at[hit[w] + 1]])
        return found

    def matches(self, column: pa.Array, least: float) -> Iterator[tuple[int, int, float]]:
        """``(row, item, containment)`` of the texts that hold at least ``least`` of an item."""
        for words in ta.words_of(column, SEPARATORS):
            shingles, first = ta.shingle_hashes(words, self.size)
            by_doc: dict[int, list[int]] = {}
            for doc, item in self.candidates(shingles, first):
                by_doc.setdefault(doc, []).append(item)
            for doc, items in by_doc.items():
                own = np.unique(shingles[first[doc]:first[doc + 1]])
                # Equal shingles have equal hashes, so this drops no true match.
                items = [i for i in items if np.isin(self.unique[i], own, assume_unique=True).mean() >= least]
                if items:
                    texts = shingle_texts(column[words.docs.start + doc].as_py(), self.size)
                    for i in items:
                        wanted = shingle_texts(self.texts[i], self.size)
                        share = len(wanted & texts) / len(wanted)
                        if share >= least:
                            yield words.docs.start + doc, i, share


def items_of_words(items: DataFrame, least: int) -> DataFrame:
    """Items whose text has at least ``least`` words."""
    words = F.filter(F.split("text", SEPARATOR_RUN.pattern.decode("ascii")), lambda w: w != "")
    return items.where(F.size(words) >= least)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    min_containment: float = MIN_CONTAINMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, item_id, containment`` of each item (``item_id, text``) found in a document (``doc_id, text``)."""
    spark = docs.sparkSession
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    doc_kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType
    item_type = pa.int32() if item_kind.simpleString() == "int" else pa.int64() if item_kind.simpleString() == "bigint" else pa.string()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        by_size: dict[int, list] = {}
        for r in rows:
            by_size.setdefault(min(len(_words(r.text)) or shingle_words, shingle_words), []).append(r)
        indexes = spark.sparkContext.broadcast(
            [ItemIndex([r.item_id for r in some], [r.text for r in some], size) for size, some in by_size.items()])

        def of_batches(batches: Iterator[pa.RecordBatch], indexes=indexes) -> Iterator[pa.RecordBatch]:
            for batch, index in ((b, i) for b in batches for i in indexes.value):
                matches = list(index.matches(batch["text"], min_containment))
                if matches:
                    docs_at, items_at, shares = zip(*matches)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(docs_at)), pa.array([index.ids[i] for i in items_at], item_type), pa.array(shares)],
                        ["doc_id", "item_id", "containment"])

        part = docs.select("doc_id", "text").mapInArrow(
            of_batches, f"doc_id {doc_kind}, item_id {item_kind.simpleString()}, containment double")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
