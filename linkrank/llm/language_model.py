"""Language-model scores of texts: prediction by partial matching, and word frequencies.

**Partial matching.**  A trie of byte contexts holds, for each of the last
``ORDER`` bytes and their shorter ends, which bytes followed and how often.
A byte is predicted from the longest context.  If it never followed there,
the model pays for an escape, as likely as the number of different followers
makes it, and goes on to the next shorter context.  Bytes that the longer
context knows can't follow an escape, so they are excluded there and the
rest share the whole probability.  A text's score is the log10 probability of
its bytes and its end: its code length under the trained model.

**Word frequencies.**  For comparison, each word's relative frequency in the
training texts, with 0.1 added to all counts.

Both models cover the whole training corpus and grow with it, so neither is
sent to the tasks.  Only entries that make up at least one in
``FREQUENT_SHARE`` of all occurrences are: there can't be more of them than
that.  All rarer ones reach their documents by a join on the entry.

Defined cases: a null text is empty and consists of its end alone; repeated
rows get equal scores; with no training texts every byte is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import text_arrays as ta
from linkrank.llm.toxicity import held_out
from linkrank.llm.row_keys import row_key
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

U64 = np.uint64
ORDER = 4
FREQUENT_SHARE = 1 << 22
#: Bytes that no UTF-8 text has: before a text, and at its end.
BEFORE, END = 0xFF, 0xFE
SYMBOLS = 257
END_WORD = U64(1)
ADDED = 0.1


def contexts_of(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per block of texts: every byte (and end) with the ``ORDER`` bytes before it, and where each text's begin."""
    raw, offsets = ta.text_buffers(column)
    for docs in ta.blocks(offsets):
        at = offsets[docs.start:docs.stop + 1]
        data = np.full(int(at[-1] - at[0]) + (ORDER + 1) * (len(at) - 1), BEFORE, np.uint8)
        inside = np.ones(len(data), bool)
        place = 0
        for a, b in zip(at.tolist(), at[1:].tolist()):
            data[place + ORDER:place + ORDER + b - a] = ta.LOWER[raw[a:b]]
            inside[place:place + ORDER] = False
            place += ORDER + b - a + 1
            data[place - 1] = END
        packed = np.zeros(len(data), U64)
        for back in range(ORDER + 1):
            packed[back:] |= data[:len(data) - back].astype(U64) << U64(8 * back)
        yield docs, packed[inside], np.append(0, np.cumsum(np.diff(at) + 1))


def _words_with_end(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per block of texts: hashes of all words, each text's followed by its end, and where each text's begin."""
    for words in ta.words_of(column):
        first = words.first + np.arange(len(words.first))
        hashes = np.full(first[-1], END_WORD)
        hashes[np.arange(len(words.hashes)) + words.doc] = words.hashes
        yield words.docs, hashes, first


def _sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    distinct, group = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(group, np.concatenate(counts), len(distinct)).astype(np.int64)


def entry_counts(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: occurrences in training texts of each word ('w') and context with its byte ('b').

    ``docs`` has ``text, training``.  Entries that only other texts have count 0.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = np.array(batch["training"].to_pylist(), bool)
            for kind, entries in (("w", _words_with_end), ("b", contexts_of)):
                keys, counts = [], []
                for docs_at, found, first in entries(batch["text"]):
                    known = np.repeat(training[docs_at], np.diff(first))
                    for part, one in ((found[known], 1), (found[~known], 0)):
                        distinct, n = np.unique(part, return_counts=True)
                        keys.append(distinct)
                        counts.append(n * one)
                distinct, n = _sums(keys, counts)
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(n), pa.string()), pa.array(distinct.view(np.int64)), pa.array(n)],
                                                 ["kind", "key", "n"])

    return (docs.select("text", "training").mapInArrow(of_batches, "kind string, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _low_bytes(column: str, count: int) -> Column:
    return F.col(column).bitwiseAND(F.lit((1 << 8 * count) - 1))


def byte_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``key, n, value``: log10 probability of each key's last byte after the others.

    ``counts`` holds ``key, n``; keys with ``n`` 0 are scored but teach nothing.
    """
    levels = [save_table(counts.where("n > 0"), "contexts")]
    for k in range(order - 1, -1, -1):
        levels.append(save_table(levels[-1].groupBy(_low_bytes("key", k + 1).alias("key")).agg(F.sum("n").alias("n")), "contexts"))
    levels.reverse()        # levels[k]: contexts of k bytes, each with its next byte
    context = F.shiftright("key", 8)
    nodes: list[DataFrame] = []
    for k, level in enumerate(levels):
        if k == 0:
            node = level.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
            # Below the empty context all remaining symbols are equally likely.
            node = node.withColumn("room", F.lit(0.0)).withColumn("others", F.lit(0.0))
        else:
            shorter = levels[k - 1].select(F.col("key").alias("_short"), F.col("n").alias("_n"))
            above = nodes[k - 1].select(F.col("context").alias("_context"), F.col("total").alias("_total"), F.col("kinds").alias("_kinds"))
            node = (level.join(shorter, _low_bytes("key", k) == F.col("_short"))
                    .groupBy(context.alias("context"))
                    .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"), F.sum("_n").alias("_known"))
                    .join(above, _low_bytes("context", k - 1) == F.col("_context"))
                    .select("context", "total", "kinds",
                            # What is left in the next shorter context once this one's bytes are excluded.
                            (F.col("_total") - F.col("_known") + F.col("_kinds") - F.col("kinds")).cast("double").alias("room"),
                            (F.col("_kinds") - F.col("kinds")).cast("double").alias("others")))
        nodes.append(save_table(node, "context_totals"))
    seen = (levels[order].join(nodes[order], context == F.col("context"))
            .select("key", "n", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("value")))
    # Keys that training texts lack: escape from context to context.  `room` and
    # `others` are null until a context is known.
    rest = counts.where("n = 0").select("key", "n", F.lit(0.0).alias("cost"), F.lit(False).alias("found"),
                                        F.lit(None).cast("double").alias("room"), F.lit(None).cast("double").alias("others"))
    for k in range(order, -1, -1):
        own = levels[k].select(F.col("key").alias("_key"), F.col("n").alias("_n"))
        node = nodes[k].select("context", "total", "kinds", F.col("room").alias("_room"), F.col("others").alias("_others"))
        joined = (rest.join(own, _low_bytes("key", k + 1) == F.col("_key"), "left")
                  .join(node, F.shiftright(_low_bytes("key", k + 1), 8) == F.col("context"), "left"))
        room = F.coalesce("room", F.col("total") + F.col("kinds"))
        others = F.coalesce("others", F.col("kinds"))
        here = ~F.col("found") & F.col("_n").isNotNull()
        escapes = ~F.col("found") & F.col("_n").isNull() & F.col("context").isNotNull() & (room > 0)
        rest = joined.select("key", "n",
                             (F.col("cost") + F.when(here, F.log10(F.col("_n") / room)).when(escapes, F.log10(others / room)).otherwise(0.0)).alias("cost"),
                             (F.col("found") | here).alias("found"),
                             F.when(F.col("context").isNotNull(), F.col("_room")).otherwise(F.col("room")).alias("room"),
                             F.when(F.col("context").isNotNull(), F.col("_others")).otherwise(F.col("others")).alias("others"))
    known = nodes[0].agg(F.coalesce(F.max("kinds"), F.lit(0)).alias("known")).first()["known"]
    unseen = rest.select("key", "n", (F.col("cost") - F.when(F.col("found"), 0.0).otherwise(float(np.log10(max(1, SYMBOLS - known))))).alias("value"))
    return seen.unionByName(unseen)


def _frequent(table: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the entries with over one in ``FREQUENT_SHARE`` of all occurrences."""
    found = table.where(F.col("n") > total / FREQUENT_SHARE).select("key", "value").toPandas()
    return found["key"].to_numpy(np.int64).view(U64), found["value"].to_numpy(float)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of each row of ``docs`` (``doc_id, text``), learning from the rows where ``training`` holds.

    Columns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    counts = save_table(entry_counts(rows), "entry_counts")
    totals = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.sum((F.col("n") > 0).cast("long")).alias("kinds")).collect()}
    tokens, kinds = (totals["w"].n, totals["w"].kinds) if totals else (0, 0)
    every = float(np.log10(tokens + ADDED * (kinds + 1)))
    words = counts.where("kind = 'w' and n > 0").select("key", "n", F.log10(F.col("n") + ADDED).alias("value"))
    probabilities = save_table(byte_probabilities(counts.where("kind = 'b'").select("key", "n")), "byte_probabilities")
    shared = docs.sparkSession.sparkContext.broadcast(
        (_frequent(words, tokens), _frequent(probabilities, totals["b"].n if totals else 0)))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [(ta.HashTable(keys), np.append(values, 0.0)) for keys, values in shared.value]
        for batch in batches:
            size = len(batch)
            sums, numbers = np.zeros((2, size)), np.zeros((2, size), np.int64)
            rare = []
            for m, entries in enumerate((_words_with_end, contexts_of)):
                table, values = models[m]
                for docs_at, found, first in entries(batch["text"]):
                    at = table.find(found)
                    sums[m, docs_at] = np.add.reduceat(values[at], first[:-1])
                    if m == 0:
                        numbers[0, docs_at] = np.diff(first)
                        numbers[1, docs_at] = np.add.reduceat((at >= 0).astype(np.int64), first[:-1])
                    missing = np.flatnonzero(at < 0)
                    doc = np.searchsorted(first, missing, side="right") - 1 + docs_at.start
                    order = np.lexsort((found[missing], doc))
                    doc, keys = doc[order], found[missing][order]
                    starts = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1])))) if len(doc) else doc
                    rare.append((np.full(len(starts), m), doc[starts], keys[starts], np.diff(np.append(starts, len(doc)))))
            which, doc, keys, times = (np.concatenate([r[i] for r in rare]) for i in range(4)) if rare else (np.zeros(0, np.int64),) * 4
            # First one row per text with what the frequent entries give, then its rare entries.
            own = pa.array(np.concatenate((np.arange(size), doc)).astype(np.int64))
            blank = np.zeros(len(doc), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((np.full(size, 2), which)).astype(np.int8)), batch["row_key"].take(own),
                pa.array(np.concatenate((batch["spread"].to_numpy(), keys.astype(U64).view(np.int64)))),
                pa.array(np.concatenate((np.ones(size, np.int64), times)).astype(np.int64)),
                pa.array(np.concatenate((numbers[0], blank))), pa.array(np.concatenate((numbers[1], blank))),
                pa.array(np.concatenate((sums[0], blank))), pa.array(np.concatenate((sums[1], blank)))],
                ["which", "row_key", "key", "times", "n_tokens", "n_known", "base", "ppm"])

    keyed = rows.withColumn("row_key", row_key("doc_id", "text"))
    parts = keyed.select("row_key", F.xxhash64("row_key").alias("spread"), "text").mapInArrow(
        of_batches, "which byte, row_key binary, key long, times long, n_tokens long, n_known long, base double, ppm double")
    values = (words.select(F.lit(0).cast("byte").alias("which"), "key", "value")
              .unionByName(probabilities.select(F.lit(1).cast("byte").alias("which"), "key", "value")))
    is_word, is_byte = F.col("which") == 0, F.col("which") == 1
    summed = (parts.join(values, ["which", "key"], "left").groupBy("row_key").agg(
        F.sum(F.when(F.col("which") == 2, 1)).alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_word & F.col("value").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(is_word, F.col("times") * F.coalesce("value", F.lit(float(np.log10(ADDED))))).otherwise(0.0)).alias("base"),
        F.sum(F.col("ppm") + F.when(is_byte, F.col("times") * F.col("value")).otherwise(0.0)).alias("ppm")))
    each = lambda c: F.col(c) / F.col("copies")
    scores = summed.select("row_key", each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
                           (each("base") - each("n_tokens") * every).alias("base_score"), each("ppm").alias("score"))
    return (keyed.select("doc_id", "row_key").join(scores, "row_key")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each document by models of nine tenths of the documents."""
    scores = score_texts(read_table(spark, root, "documents"), ~held_out(10))
    return scores.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
