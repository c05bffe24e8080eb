"""Toxicity scores from two Kneser-Ney models, one per class.

Each class has a model that spells words: the probability of a byte given the
word's beginning.  Counts are numbers of documents, so repeated text counts
once.  Counts are discounted, and what the discount frees is given out by
continuation counts that both classes share: after how many different beginnings
with the same last two bytes does this byte come?  So a beginning that few texts
share says the same under both models, while a stem that only toxic texts use
stands out whatever its ending.

A word's evidence is the difference of its two log-likelihoods.  Evidence
under ``margin`` is noise and counts as none.  A text's evidence is the sum
over its words, divided by the square root of their number, so a long text
isn't toxic for its length.  A logistic curve, fitted to labelled texts that
the models haven't seen, turns it into a score from 0 to 1.

The models are fitted to at most ``sample_docs`` labelled texts per class,
those with the smallest id hashes.  Scores use nothing but the text.

Defined cases: null and blank texts have no evidence and get the score of an
ordinary text; labels that are null or lack a document are ignored; if a
document has several labels the highest counts; unless documents of both
classes are labelled, nothing tells a toxic text, and every score is near 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import text_arrays as ta
from linkrank.sources.staging import drop_saved, save_table
from linkrank.sources.tables import read_table

U64 = np.uint64
SAMPLE_DOCS = 4000
DISCOUNT = 1.5
MARGIN = 2.0
#: One in so many of the sampled texts fits the curve instead of the models.
CURVE_SHARE = 4
#: Offset of the curve, and so every text's evidence, where toxic texts can't be told.
NOTHING_KNOWN = -30.0
#: Bytes that part words: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Spelling:
    """Beginnings of all words of a block of documents, one for each byte of a word."""

    prefix: np.ndarray      # hash of the word up to and with this byte
    before: np.ndarray      # hash of the word up to this byte
    ending: np.ndarray      # this byte and the two before it within the word, as a number
    first: np.ndarray       # per document: index of its first entry; one more at the end
    words: np.ndarray       # index of the first entry of each word
    docs: slice


def spellings(column: pa.Array) -> Iterator[Spelling]:
    raw, offsets = ta.text_buffers(column)
    for docs in ta.blocks(offsets):
        at = offsets[docs.start:docs.stop + 1] - offsets[docs.start]
        data = ta.LOWER[raw[offsets[docs.start]:offsets[docs.stop]]]
        n = len(data)
        inside = ~SEPARATORS[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        borders = at[:-1][at[:-1] < n]
        opens[borders] = inside[borders]
        place, start = np.flatnonzero(inside), np.flatnonzero(opens)
        with np.errstate(over="ignore"):
            sums = np.zeros(n + 1, U64)
            np.cumsum(ta.BYTE_VALUES[data] * ta._POWERS.upto(n), out=sums[1:], dtype=U64)
            base = start[np.cumsum(opens)[place] - 1] if len(place) else place
            prefix = ta.mixed((sums[place + 1] - sums[base]) * ta._INVERSES.upto(n + 1)[base])
        words = np.flatnonzero(opens[place])
        before = np.concatenate((np.zeros(1, U64), prefix[:-1])) if len(prefix) else prefix
        before[words] = 0
        own = data[place].astype(np.int64)
        ending = own + sum(np.where(place - k >= base, data[np.maximum(place - k, 0)], 0).astype(np.int64) << 8 * k for k in (1, 2))
        yield Spelling(prefix, before, ending, np.searchsorted(place, at), words, docs)


def _documents_by_beginning(sample: DataFrame) -> DataFrame:
    """``prefix, before, ending, t, o`` over the sampled texts: numbers of toxic and other documents with each beginning."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch["toxic"].to_pylist(), bool)
            for s in spellings(batch["text"]):
                doc = np.repeat(np.arange(len(s.first) - 1), np.diff(s.first))
                _, once = np.unique(ta.mixed(s.prefix + doc.astype(U64)), return_index=True)
                prefix, at, group = np.unique(s.prefix[once], return_index=True, return_inverse=True)
                is_toxic = toxic[s.docs][doc[once]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(prefix.view(np.int64)), pa.array(s.before[once][at].view(np.int64)), pa.array(s.ending[once][at]),
                    pa.array(np.bincount(group, is_toxic, len(prefix)).astype(np.int64)),
                    pa.array(np.bincount(group, ~is_toxic, len(prefix)).astype(np.int64))],
                    ["prefix", "before", "ending", "t", "o"])

    return (sample.select("text", "toxic").mapInArrow(of_batches, "prefix long, before long, ending long, t long, o long")
            .groupBy("prefix", "before", "ending").agg(F.sum("t").alias("t"), F.sum("o").alias("o")))


def continuations(counts: DataFrame) -> DataFrame:
    """``ending, shared``: share of the last byte among all that follow the two before it, by different beginnings."""
    beginnings = counts.groupBy("ending").agg(F.count(F.lit(1)).alias("own"))
    context = F.shiftright("ending", 8).alias("context")
    return (beginnings.select("ending", "own", context)
            .join(beginnings.groupBy(context).agg(F.sum("own").alias("all")), "context")
            .select("ending", (F.col("own") / F.col("all")).alias("shared")))


def log_ratios(counts: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """``prefix, ratio``: log-likelihood under the toxic model less that under the other.

    ``counts`` holds ``prefix, before, ending, t, o``.  A beginning seen once has no
    mass of its own in either model and is left out.
    """
    kept = lambda c: F.greatest(F.col(c) - discount, F.lit(0.0))
    sums = counts.groupBy("before").agg(F.sum("t").alias("all_t"), F.sum("o").alias("all_o"),
                                        F.sum(kept("t")).alias("kept_t"), F.sum(kept("o")).alias("kept_o"))
    shared = F.col("shared")

    def likelihood(c: str) -> Column:
        own = (kept(c) + (F.col(f"all_{c}") - F.col(f"kept_{c}")) * shared) / F.col(f"all_{c}")
        return F.when(F.col(f"all_{c}") > 0, F.greatest(own, shared * 1e-4)).otherwise(shared)

    return (counts.join(sums, "before").join(continuations(counts), "ending").where("t + o > 1")
            .select("prefix", F.log(likelihood("t") / likelihood("o")).alias("ratio")).where("ratio != 0"))


def evidence(column: pa.Array, table: ta.HashTable, ratios: np.ndarray, margin: float) -> np.ndarray:
    """Evidence of each text, 0 for one without words."""
    total = np.zeros(len(column))
    ratios = np.append(ratios, 0.0)
    for s in spellings(column):
        if not len(s.words):
            continue
        words = np.add.reduceat(ratios[table.find(s.prefix)], s.words)
        doc = np.searchsorted(s.first, s.words, side="right") - 1
        count = len(s.first) - 1
        found = np.bincount(doc, np.maximum(words - margin, 0), count)
        total[s.docs] = found / np.sqrt(np.maximum(np.bincount(doc, minlength=count), 1))
    return total


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a light penalty on the slope."""
    a, b = 0.0, 0.0
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        r, w = weight * (p - y), weight * p * (1 - p) + 1e-9
        grad = np.array([(r * x).sum() + 0.01 * a, r.sum()])
        hess = np.array([[(w * x * x).sum() + 0.01, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(hess, grad)
        a, b = a - np.clip(step[0], -5, 5), b - np.clip(step[1], -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(b)


@dataclass
class ToxicityModel:
    prefixes: np.ndarray
    ratios: np.ndarray
    margin: float
    slope: float
    offset: float

    def score(self, docs: DataFrame, columns: list[str], name: str = "score") -> DataFrame:
        """``columns`` of each row of ``docs``, and its score as column ``name``."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            table = ta.HashTable(model.prefixes)
            for batch in batches:
                x = evidence(batch["text"], table, model.ratios, model.margin)
                score = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f"c{i}"] for i in range(len(columns))), pa.array(score)], [*columns, name])

        schema = docs.select(*columns).schema.add(name, "double")
        return docs.select("text", *(F.col(c).alias(f"c{i}") for i, c in enumerate(columns))).mapInArrow(of_batches, schema)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, margin: float = MARGIN) -> ToxicityModel:
    """Fit to the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks."""
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("boolean").alias("toxic")).join(docs.select("doc_id"), "doc_id", "left_semi"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, U64), np.zeros(0), margin, 0.0, NOTHING_KNOWN)
    order = F.xxhash64("doc_id", F.lit(1))
    picked = [labels.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(sample_docs) for t in (True, False)]
    # At most two times sample_docs ids.
    sample = save_table(docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id"), "labelled")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(CURVE_SHARE)) == 0
    counts = save_table(_documents_by_beginning(sample.where(~for_curve)), "beginnings")
    found = log_ratios(counts).toPandas()
    drop_saved(counts)
    model = ToxicityModel(found["prefix"].to_numpy(np.int64).view(U64), found["ratio"].to_numpy(float), margin, 1.0, 0.0)
    rest = model.score(sample.where(for_curve), ["toxic"]).toPandas()
    drop_saved(sample)
    y = rest["toxic"].to_numpy(bool)
    p = np.clip(rest["score"].to_numpy(float), 1e-13, 1 - 1e-13)
    weight = np.where(y, sizes[True] / min(sizes[True], sample_docs), sizes[False] / min(sizes[False], sample_docs))
    model.slope, model.offset = fit_curve(np.log(p / (1 - p)), y, weight / weight.mean() if len(weight) else weight)
    return model


def held_out(parts: int, doc_id: str = "doc_id") -> Column:
    """True for one in ``parts`` documents, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a model fitted to four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit(docs, labels.where(~held_out(5)))
    return (model.score(docs, ["doc_id"])
            .select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
