"""Removal of passages that repeat across documents, by chunks and runs of lines.

A rolling hash over the hashes of the last two lines decides where a chunk
ends.  Boundaries so depend on the lines alone, not on their place, and a
passage is cut the same way wherever it stands.  A line of ``min_words`` words
or more would fill several lines if wrapped, so it is a chunk of its own.

The first and last chunk of a repeat also hold lines around it.  So besides
chunks of ``min_words`` words or more, the shortest run of lines with that many
words is looked up from every line on, and up to every line.  Every repeated run
of whole lines with ``min_words`` words or more is so found from its first line to
its last, while a common single line stays.  Passages that occur more than once
are removed everywhere but at their first place, in order of ``doc_id``.

Digests only propose repeats.  The bytes of all passages with one digest are then
compared, and if they ever differ, those passages stay.

``removed_chunks`` counts the chunks that lost lines.

Defined cases: a null text stays null; a text of which everything occurred
before becomes empty, and its row stays; fully equal rows count as one place;
rows without id come after all others.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.row_keys import row_key
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

MIN_WORDS = 24
#: Passages are handed on for comparison in batches of about this size.
COMPARED_BYTES = 1 << 23
#: One in so many lines ends a chunk.
LINES_PER_CHUNK = 2


def _lines(text: str) -> list[str]:
    if "\r" in text:
        return text.splitlines(keepends=True)
    lines = text.split("\n")
    return [f"{line}\n" for line in lines[:-1]] + lines[-1:]


def _chunk_ends(lines: list[str], words: list[int], min_words: int, lines_per_chunk: int) -> list[int]:
    """Numbers of the lines before which a chunk ends."""
    ends, last = {len(lines)}, 0
    for i, line in enumerate(lines):
        if words[i] >= min_words:
            ends.update((i, i + 1))
            last = 0
            continue
        own = xxhash.xxh64_intdigest(line.strip().encode("utf-8", "surrogatepass"))
        if (last * 3 + own) % 0xFFFFFFFFFFFFFFC5 % lines_per_chunk == 0:
            ends.add(i + 1)
        last = own
    return sorted(ends - {0})


def chunks(text: str, min_words: int = MIN_WORDS, lines_per_chunk: int = LINES_PER_CHUNK) -> Iterator[tuple[str, int]]:
    """Consecutive parts of ``text`` and their numbers of words; together they are the text."""
    lines = _lines(text)
    words = [len(line.split()) for line in lines]
    start = 0
    for stop in _chunk_ends(lines, words, min_words, lines_per_chunk):
        yield "".join(lines[start:stop]), sum(words[start:stop])
        start = stop


def passages(words: list[int], ends: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """First line and end of each run of lines that can be removed, from the lines' numbers of words and the ends of chunks."""
    runs = {(start, stop) for start, stop in zip([0, *ends], ends) if sum(words[start:stop]) >= min_words}
    filled = [i for i, n in enumerate(words) if n]
    start = total = 0
    for line in filled:
        total += words[line]
        while total >= min_words:
            runs.add((filled[start], line + 1))
            total -= words[filled[start]]
            start += 1
        if start:
            runs.add((filled[start - 1], line + 1))
    return sorted(runs)


def _passage(lines: list[str], start: int, stop: int) -> bytes:
    return "".join(lines[start:stop]).strip().encode("utf-8", "surrogatepass")


def _places(docs: DataFrame, min_words: int, lines_per_chunk: int) -> DataFrame:
    """``digest, place``: every passage and where it stands."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, starts, stops = [], [], [], []
            for i, text in enumerate(batch["text"]):
                lines = _lines(text.as_py() or "")
                words = [len(line.split()) for line in lines]
                for start, stop in passages(words, _chunk_ends(lines, words, min_words, lines_per_chunk), min_words):
                    rows.append(i)
                    starts.append(start)
                    stops.append(stop)
                    digests.append(blake2b(_passage(lines, start, stop), digest_size=16).digest())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), batch["doc_id"].take(at), batch["row_key"].take(at), pa.array(starts, pa.int32()),
                 pa.array(stops, pa.int32())], ["digest", "doc_id", "row_key", "start", "stop"])

    return (docs.select("doc_id", "text", "row_key")
            .mapInArrow(of_batches, f"digest binary, doc_id {kind}, row_key binary, start int, stop int")
            .select("digest", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "start", "stop").alias("place")))


def unlike_passages(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``digest`` of the ``repeats`` (``digest, place``) whose passages in ``docs`` (``row_key, text``) differ in any byte.

    Least and greatest passage of a digest are found before the shuffle, so a much repeated one moves once per task.
    """
    runs = (repeats.groupBy(F.col("place.row_key").alias("row_key"))
            .agg(F.collect_set(F.struct("digest", "place.start", "place.stop")).alias("runs")))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, found, size = [], [], 0

        def filled() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(found, pa.binary())], ["digest", "passage"])

        for batch in batches:
            for text, held in zip(batch["text"], batch["runs"]):
                lines = _lines(text.as_py() or "")
                for run in held.as_py():
                    digests.append(bytes(run["digest"]))
                    found.append(_passage(lines, run["start"], run["stop"]))
                    size += len(found[-1])
                    if size >= COMPARED_BYTES:
                        yield filled()
                        digests, found, size = [], [], 0
        yield filled()

    return (docs.select("row_key", "text").join(runs, "row_key").select("text", "runs")
            .mapInArrow(of_batches, "digest binary, passage binary")
            .groupBy("digest").agg(F.min("passage").alias("least"), F.max("passage").alias("greatest"))
            .where("least != greatest").select("digest"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with repeats cut from ``text``, and ``removed_chunks``.

    An earlier column of that name is replaced.
    """
    docs = docs.drop("removed_chunks")
    keyed = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row_key"))
    places = _places(keyed, min_words, lines_per_chunk)
    repeated = (places.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("final"))
                .where("first != final").select("digest", "first"))
    repeats = save_table(places.join(repeated, "digest"), "repeats")
    same = repeats.join(save_table(unlike_passages(keyed, repeats), "unlike_passages"), "digest", "left_anti")
    # A passage that repeats itself, line by line, also keeps its first place whole.
    within_first = (F.col("place.row_key") == F.col("first.row_key")) & (F.col("place.start") < F.col("first.stop"))
    cuts = (same.where(~within_first)
            .groupBy(F.col("place.row_key").alias("_row_key")).agg(F.collect_set(F.struct("place.start", "place.stop")).alias("_cuts")))
    names = docs.columns
    joined = (docs.withColumn("_row_key", row_key("doc_id", "text")).join(cuts, "_row_key", "left")
              .select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)], "_cuts"))
    text_at = names.index("text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[f"c{text_at}"].to_pylist()
            removed = []
            for i, runs in enumerate(batch["_cuts"].to_pylist()):
                gone = {n for run in runs or () for n in range(run["start"], run["stop"])}
                removed.append(0)
                if gone:
                    lines = _lines(texts[i])
                    ends = _chunk_ends(lines, [len(line.split()) for line in lines], min_words, lines_per_chunk)
                    removed[-1] = len({bisect_right(ends, n) for n in gone})
                    kept = "".join(line for n, line in enumerate(lines) if n not in gone)
                    texts[i] = kept if kept.strip() else ""
            columns = [batch[f"c{i}"] for i in range(len(names))]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int32())], [*names, "removed_chunks"])

    schema = docs.schema
    return joined.mapInArrow(of_batches, type(schema)(list(schema)).add("removed_chunks", "integer"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
