"""SimHash near-duplicates by a binary trie joined with itself.

Each text gets a 64-bit SimHash; texts whose fingerprints differ in at most
``max_distance`` bits are linked, and each gets the smallest document id it
can reach over such links.

The join walks a binary trie of the distinct fingerprints.  It descends in
pairs of nodes of the same depth, adds up the bits in which their paths
differ and drops a pair once it exceeds the error budget.  To prune early and
to split the work, the 64 bits form a ring of ``max_distance + 1`` blocks:
if two fingerprints differ in at most d bits, some rotation of the ring has
at most ``k * d // (d + 1)`` of them in its first k blocks, for every k.  So
every rotation is walked with a budget that starts at 0 and grows by one per
block.  The first block must match exactly; it is the key that rows are
dealt out by.  Keys with very many fingerprints are dealt in chunks, one task
per pair of chunks, so no task is given an unbounded group.

Within a task, two nodes whose fingerprints already belong to one component
are skipped, and only the tasks' component stars leave it.  So a dense group
of near copies doesn't produce all its pairs.

Defined cases: a null or blank text has fingerprint zero and is linked like
any other; repeated rows give repeated results; a null ``doc_id`` is kept but
never names a component; rows with one ``doc_id`` but different texts are
linked by their own texts; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.components import component_stars
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

U64 = np.uint64
BITS = 64
HASH_SEED = 42
#: Fingerprints that one task joins with each other at most.
GROUP_ROWS = 200_000
#: Node pairs on which a task works at once.
PAIRS_AT_ONCE = 1_000_000
#: Shingles whose bits are unpacked at once.
SHINGLES_AT_ONCE = 1 << 17


def simhash(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' XXH64."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), U64, count)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, count, SHINGLES_AT_ONCE):
        part = hashes[i:i + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(U64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp``: the SimHash of each text, as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch["text"]], U64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, fp long")


def block_starts(max_distance: int) -> list[int]:
    """First bits of the ring's blocks, and 64 at the end."""
    blocks = max_distance + 1
    return [round(BITS * i / blocks) for i in range(blocks + 1)]


def _roots(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node of each node's component after linking ``a`` with ``b``."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def trie_links(values: np.ndarray, groups: np.ndarray, starts: list[int]) -> np.ndarray:
    """Component of each value, as the index of its smallest member.

    ``values`` are distinct within each of ``groups``, are sorted by group
    and value, and start with the block that all of a group's values share.
    ``starts`` are the first bits of the blocks.
    """
    n = len(values)
    label = np.arange(n)
    budget = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # Single-bit neighbours first: they join most of a dense group cheaply.
    edges = np.flatnonzero((groups[1:] == groups[:-1])
                           & (np.bitwise_count(values[1:] ^ values[:-1]) <= len(starts) - 2)) if n > 1 else np.zeros(0, int)
    label = _roots(label, edges, edges + 1)
    lo = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if n else np.zeros(0, int)
    hi = np.append(lo[1:], n)
    pairs = [(starts[1], np.stack((lo, hi, lo, hi, np.zeros_like(lo))))]
    while pairs:
        bit, (alo, ahi, blo, bhi, errors) = pairs.pop()
        changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1]))) if n else np.zeros(1, int)
        mixed = ((changes[ahi - 1] != changes[alo]) | (changes[bhi - 1] != changes[blo]) | (label[alo] != label[blo]))
        alo, ahi, blo, bhi, errors = (x[mixed] for x in (alo, ahi, blo, bhi, errors))
        single = (ahi - alo == 1) & (bhi - blo == 1)
        if single.any():
            # Both paths lead to one leaf each: compare what is left of them at once.
            a, b = alo[single], blo[single]
            near = np.bitwise_count(values[a] ^ values[b]) <= len(starts) - 2
            label = _roots(label, a[near], b[near])
            alo, ahi, blo, bhi, errors = (x[~single] for x in (alo, ahi, blo, bhi, errors))
        if not len(alo) or bit == BITS:
            continue
        if len(alo) > PAIRS_AT_ONCE:
            half = len(alo) // 2
            for part in (slice(half), slice(half, None)):
                pairs.append((bit, np.stack([x[part] for x in (alo, ahi, blo, bhi, errors)])))
            continue
        zeros = np.concatenate(([0], np.cumsum(((values >> U64(BITS - 1 - bit)) & U64(1)) == 0)))
        amid, bmid = alo + zeros[ahi] - zeros[alo], blo + zeros[bhi] - zeros[blo]
        same = (alo == blo) & (ahi == bhi)
        children = np.concatenate((
            np.stack((alo, amid, blo, bmid, errors)), np.stack((amid, ahi, bmid, bhi, errors)),
            np.stack((alo, amid, bmid, bhi, errors + 1)),
            np.stack((amid, ahi, blo, bmid, errors + 1))[:, ~same]), axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget[bit])
        pairs.append((bit + 1, children[:, alive]))
    return label


def near_links(distinct: DataFrame, max_distance: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``src, dst``: links that connect all of ``first, fp`` within ``max_distance`` bits."""
    starts = block_starts(max_distance)
    turned = distinct.select("first", F.explode(F.array(*[
        F.struct(F.lit(i).alias("turn"),
                 (F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", BITS - s)) if s else F.col("fp")).alias("bits"))
        for i, s in enumerate(starts[:-1])])).alias("t")).select("first", "t.*")
    # Every rotation's own first block has to match, so blocks differ in length by rotation.
    lengths = [b - a for a, b in zip(starts, starts[1:])]
    width = F.element_at(F.array(*map(F.lit, lengths)), F.col("turn") + 1)
    keyed = turned.withColumn("block", F.call_function("shiftrightunsigned", F.col("bits"), F.lit(BITS) - width))
    # At most 2 ** 13 blocks for each rotation, whatever the input's size.
    crowded = (keyed.groupBy("turn", "block").count().where(F.col("count") > group_rows)
               .select("turn", "block", F.ceil(F.col("count") / group_rows).cast("int").alias("chunks")))
    dealt = (keyed.join(F.broadcast(crowded), ["turn", "block"], "left")
             .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("first", "turn", "bits", "block", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def of_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        del parts
        for turn, part in rows.groupby("turn"):
            order = lengths[turn:] + lengths[:turn]
            values = part["bits"].to_numpy().view(U64)
            group = part.groupby(["block", "low", "high"]).ngroup().to_numpy()
            by = np.lexsort((values, group))
            values, group, first = values[by], group[by], part["first"].to_numpy()[by]
            root = trie_links(values, group, [0, *np.cumsum(order).tolist()])
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"src": first[moved], "dst": first[root[moved]]})

    kind = distinct.schema["first"].dataType.simpleString()
    return (dealt.repartition("turn", "block", "low", "high")
            .mapInPandas(of_partition, f"src {kind}, dst {kind}"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id``, ``text``)."""
    prints = save_table(fingerprints(docs, shingle_words), "fingerprints")
    distinct = save_table(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    stars = component_stars(near_links(distinct.where("first is not null"), max_distance, group_rows))
    classes = (distinct.join(stars, F.col("first") == F.col("node"), "left")
               .select("fp", F.coalesce("component", "first").alias("component_id")))
    return prints.join(classes, "fp", "left").select("doc_id", "fp", "component_id")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of each document: ``doc_id, fingerprint, component_id``."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
