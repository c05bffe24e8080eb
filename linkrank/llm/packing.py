"""Packing of documents into training sequences of fixed length.

A linear grouping scheme.  What has to be packed is only how many pieces
there are of each length, at most one number per length, so the plan is made
from that histogram and its size doesn't follow the data:

1. Large lengths are sorted and cut into groups of equal cardinality, and each
   group's lengths are rounded up to its largest.
2. For these few sizes, a linear programme over configurations (the ways to
   fill one sequence), built by column generation, says how often each is used.
3. Actual lengths replace the rounded ones.
4. What rounding left over, and all small lengths, go in by best fit.

The plan is a list of runs: pieces of one length with consecutive ranks go to
consecutive sequences at one offset.  Every piece gets its rank among those of
its length by counting in parallel, so a length that a third of all pieces
share is no single task's work.

Defined cases: a null text is empty and packs as one end token; repeated rows
are packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tokens import Encoder
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Lengths above this share of a sequence are large.
LARGE_SHARE = 1 / 8
GROUPS = 48
VOCABULARY = "byte_bpe_50k.json"


def cut_points(total: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than ``size``."""
    first = total - (total - 1) // size * size
    return [(0, first)] + [(s, size) for s in range(first, total, size)]


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch["text"]):
                ids = encoder.ids(text.as_py() or "") + end
                for piece, (start, length) in enumerate(cut_points(len(ids) // 4, size)):
                    rows.append(i)
                    out.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_configuration(sizes: list[int], worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable way to fill a sequence with any number of each size."""
    sizes = np.array(sizes)
    # Rooms under 0 are worth nothing at all; they lie in front.
    pad = int(sizes.max())
    value, last = np.full(pad + capacity + 1, -np.inf), np.full(capacity + 1, -1)
    value[pad] = 0
    for room in range(1, capacity + 1):
        offers = value[pad + room - sizes] + worth
        best = int(offers.argmax())
        value[pad + room] = value[pad + room - 1]
        if offers[best] > value[pad + room] + 1e-12:
            value[pad + room], last[room] = offers[best], best
    config, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            config[last[room]] += 1
            room -= sizes[last[room]]
    return float(value[pad + capacity]), config


def optimal_configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often each is used, for the fewest sequences (fractions allowed)."""
    n = len(sizes)
    columns = np.diag([float(capacity // s) for s in sizes])
    used = np.linalg.solve(columns, np.array(demand, float))
    for _ in range(60 * n):
        price = np.linalg.solve(columns.T, np.ones(n))
        gain, config = best_configuration(sizes, price, capacity)
        if gain <= 1 + 1e-7:
            break
        direction = np.linalg.solve(columns, config)
        ratio = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        leaves = int(np.argmin(ratio))
        step = ratio[leaves]
        used = np.maximum(used - step * direction, 0)
        columns[:, leaves], used[leaves] = config, step
    return [(columns[:, i], used[i]) for i in range(n)]


class _Plan:
    """Runs of sequences with equal room, and the runs of pieces placed in them."""

    def __init__(self, lengths: dict[int, int], capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.left = dict(lengths)                  # pieces of each length not yet placed
        self.placed = {length: 0 for length in lengths}
        self.runs: list[tuple[int, int, int, int]] = []    # length, first rank, first sequence, offset
        self.open: dict[int, list[tuple[int, int]]] = {}   # room -> (first sequence, count)
        self.rooms: list[int] = []

    def _keep(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.open.get(room):
                self.open[room] = []
                bisect.insort(self.rooms, room)
            self.open[room].append((first, count))

    def put(self, length: int, first: int, count: int, room: int) -> None:
        self.runs.append((length, self.placed[length], first, self.capacity - room))
        self.placed[length] += count
        self.left[length] -= count

    def fill(self, config: list[list[int]], times: int) -> None:
        """Use a configuration: for each slot, the lengths it may take, longest first."""
        parts = [(self.sequences, times, self.capacity)]
        self.sequences += times
        for group in config:
            after = []
            for first, count, room in parts:
                while count:
                    length = next((x for x in group if self.left[x]), None)
                    if length is None:
                        after.append((first, count, room))
                        break
                    take = min(count, self.left[length])
                    self.put(length, first, take, room)
                    after.append((first, take, room - length))
                    first, count = first + take, count - take
            parts = after
        for first, count, room in parts:
            self._keep(room, first, count)

    def best_fit(self, length: int) -> None:
        """Place what is left of a length where the least room remains."""
        while self.left[length]:
            at = bisect.bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = self.capacity // length
                count = -(-self.left[length] // each)
                self._keep(self.capacity, self.sequences, count)
                self.sequences += count
                continue
            room = self.rooms[at]
            first, count = self.open[room].pop()
            if not self.open[room]:
                self.rooms.pop(at)
            take = min(count, self.left[length])
            self.put(length, first, take, room)
            self._keep(room - length, first, take)
            self._keep(room, first + take, count - take)


def plan_runs(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS,
              large_share: float = LARGE_SHARE) -> tuple[list[tuple[int, int, int, int]], int]:
    """Runs ``(length, first rank, first sequence, offset)`` for a histogram of lengths, and the number of sequences."""
    plan = _Plan(lengths, capacity)
    if lengths.get(capacity):
        plan.fill([[capacity]], lengths[capacity])
    large = sorted((x for x in lengths if capacity * large_share < x < capacity), reverse=True)
    total, grouped, seen = sum(lengths[x] for x in large), {}, 0
    for x in large:
        grouped.setdefault(seen * groups // total, []).append(x)
        seen += lengths[x]
    if grouped:
        members = list(grouped.values())
        used = optimal_configurations([g[0] for g in members], [sum(lengths[x] for x in g) for g in members], capacity)
        for config, times in sorted(used, key=lambda c: -c[1]):
            if int(times):
                plan.fill([g for g, n in zip(members, config) for _ in range(int(round(n)))], int(times))
    for x in sorted(lengths, reverse=True):
        plan.best_fit(x)
    return plan.runs, plan.sequences


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has to be stored: it is read twice."""
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    counts = salted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per length: at most ``size`` of them.
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs, _ = plan_runs(lengths, size)
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    columns = pieces.columns
    shared = spark.sparkContext.broadcast((table, (table[:, 0] << 40) + table[:, 1]))
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = (salted.withColumn("_own", own)
              .join(counts.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_before")), ["length", "_part"])
              .select(*pieces.columns, (F.col("_before") + F.col("_own") - 1).alias("_rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, starts = shared.value
        for batch in batches:
            rank = batch["_rank"].to_numpy()
            run = runs[np.searchsorted(starts, (batch["length"].to_numpy() << 40) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*columns, "sequence_id", "offset"])

    schema = pieces.schema
    return ranked.mapInArrow(place, type(schema)(list(schema)).add("sequence_id", "long").add("offset", "long"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(save_table(token_pieces(read_table(spark, root, "documents"), vocabulary), "pieces"))
