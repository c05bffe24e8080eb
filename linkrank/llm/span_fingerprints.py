"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for each length, the hash of so many of its
first code points as a polynomial modulo a prime.  The difference of two
entries, shifted to a common power, is the hash of the span between them, so
one array answers whether any two spans are equal without reading them, and
binary search over it finds how far two texts agree from given places on.
Two bases make one 62-bit hash.

A fingerprint keeps the smallest hashes of all spans of ``SPAN`` code points.
Two fingerprints' likeness estimates the share of spans that the texts have
in common: 1 for equal texts, about the kept share for an edited one, 0 for
unrelated ones.

Defined cases: a null text is empty; an empty text has the empty fingerprint,
which is like no other but itself; a text shorter than a span is one span.
Documents with the same or no id follow each other in the order of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.text_arrays import mixed
from linkrank.sources.tables import read_table

U64 = np.uint64
PRIME = U64(2**31 - 1)
BASES = (1_103_515_245 % (2**31 - 1), 48_271 * 40_692 % (2**31 - 1))
SPAN = 24
KEPT = 64
LOWEST_ID = -(2**63)


class _PrimePowers:
    """Powers of a base modulo the prime, grown on demand."""

    def __init__(self, base: int) -> None:
        self.values = np.array([1, base], U64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            # base ** (i + k) from base ** i, for all i < k at once.
            step = self.values[-1] * self.values[1] % PRIME
            self.values = np.concatenate((self.values, self.values * step % PRIME))
        return self.values[:n]


_POWERS = [_PrimePowers(b) for b in BASES]


@dataclass
class PrefixHashes:
    """Prefix arrays of one text; entry i covers its first i code points."""

    size: int
    sums: list[np.ndarray]

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64) + U64(1)
        sums = []
        for powers in _POWERS:
            sums.append(np.zeros(len(points) + 1, U64))
            np.cumsum(points * powers.upto(len(points)) % PRIME, out=sums[-1][1:])
            sums[-1] %= PRIME
        return cls(len(points), sums)

    def spans(self, start: np.ndarray | int, length: int, room: int) -> np.ndarray:
        """Hash of the spans at ``start``; comparable between texts for equal ``length`` and ``room``.

        ``room`` is any number that no start exceeds.
        """
        parts = []
        for sums, powers in zip(self.sums, _POWERS):
            shift = powers.upto(room + 1)[room - start]
            parts.append((sums[start + length] + PRIME - sums[start]) % PRIME * shift % PRIME)
        return (parts[0] << U64(31)) | parts[1]

    def all_spans(self, length: int) -> np.ndarray:
        """Hash of every span of ``length``, whatever its place."""
        room = self.size - length
        parts = []
        for base, sums, powers in zip(BASES, self.sums, _POWERS):
            inverse = _inverses(base).upto(room + 1)
            parts.append((sums[length:] + PRIME - sums[:room + 1]) % PRIME * inverse % PRIME)
        return (parts[0] << U64(31)) | parts[1]


_INVERSES: dict[int, _PrimePowers] = {}


def _inverses(base: int) -> _PrimePowers:
    return _INVERSES.setdefault(base, _PrimePowers(pow(base, -1, int(PRIME))))


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points agree from place ``i`` of one text and ``j`` of the other on."""
    low, high, room = 0, min(a.size - i, b.size - j), max(i, j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.spans(i, middle, room) == b.spans(j, middle, room):
            low = middle
        else:
            high = middle - 1
    return low


def smallest_spans(hashes: PrefixHashes, span: int = SPAN, kept: int = KEPT) -> np.ndarray:
    """The ``kept`` smallest different span hashes, 32 bits each, in order."""
    if not hashes.size:
        return np.zeros(0, np.uint32)
    values = (mixed(hashes.all_spans(min(span, hashes.size))) >> U64(32)).astype(np.uint32)
    many = 4 * kept
    while len(values) > many:
        few = np.unique(np.partition(values, many)[:many])
        if len(few) >= kept:
            return few[:kept]
        many *= 8
    return np.unique(values)[:kept]


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of common spans, from two fingerprints' hashes."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = set(a.tolist()), set(b.tolist())
    union, both = sorted(a | b)[:kept], a & b
    jaccard = sum(x in both for x in union) / len(union)
    return float(2 * jaccard / (1 + jaccard))


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def with_followers(docs: DataFrame) -> DataFrame:
    """Deal documents into runs of descending ``doc_id``, each run's successor added to it.

    Columns ``part, turn, key, doc_id, text``; within a ``part``, in the order
    of ``turn, key desc, text``, every row of turn 0 is followed by its next
    document.  Each text is shuffled once; only the bounds of the runs, a few
    per partition, pass through the driver.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("key"))
    runs = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("key", [i / runs for i in range(1, runs)], 20 * runs).alias("q")).first()["q"]
    bounds = F.array(*[F.lit(q).cast("long") for q in sorted(set(found or []))])
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda q: q > F.col("key"))))
    heads = sorted((r.part, r.head) for r in rows.groupBy("part").agg(F.max("key").alias("head")).collect())
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    copies = spark.createDataFrame(before, "key long, earlier int")
    both = F.array(F.struct("part", F.lit(0).alias("turn")), F.struct(F.col("earlier").alias("part"), F.lit(1).alias("turn")))
    return (rows.join(F.broadcast(copies), "key", "left")
            .select("key", "doc_id", "text", F.explode(F.filter(both, lambda x: x["part"].isNotNull())).alias("at"))
            .select("at.*", "key", "doc_id", "text"))


def edited(text: str, after: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``after``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + after[:cut]


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text (see :func:`edited`).

    ``docs`` has ``doc_id`` and ``text``; the next document is the one with
    the next smaller ``doc_id``, and the largest follows the smallest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited",
               "near_next", "same_start"]

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out = []
            for turn, doc_id, text in zip(batch["turn"].to_pylist(), batch["doc_id"], batch["text"].to_pylist()):
                if turn and waiting is None:
                    continue
                own = PrefixHashes.of(text)
                kept = smallest_spans(own)
                if waiting is not None:
                    last_id, last, last_hashes, last_kept = waiting
                    changed = edited(last, text)
                    changed_hashes = PrefixHashes.of(changed)
                    changed_kept = smallest_spans(changed_hashes)
                    out.append((last_id.as_py(), len(last), hashlib.sha256(changed.encode()).hexdigest(),
                                as_text(last_kept), as_text(changed_kept), likeness(last_kept, changed_kept),
                                likeness(last_kept, kept), common_extension(last_hashes, 0, changed_hashes, 0)))
                waiting = None if turn else (doc_id, text, own, kept)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), [batch["doc_id"].type, pa.int64(), pa.string(), pa.string(), pa.string(),
                                pa.float64(), pa.float64(), pa.int64()])], columns)

    return (with_followers(docs).repartition("part")
            .sortWithinPartitions("part", "turn", F.col("key").desc(), "text")
            .select("turn", "doc_id", "text")
            .mapInArrow(of_partition, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                        "edited_fingerprint string, near_edited double, near_next double, same_start long"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints(read_table(spark, root, "documents"))
