"""A search index over the pages: for each word, the pages that hold it, best page first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.functions.order import rank_order
from linkrank.operators.positions import with_positions
from linkrank.operators.records import valid_records
from linkrank.operators.revisions import latest_revisions, revision_rows
from linkrank.sources.staging import save_table

WORD = r"[\p{L}\p{M}\p{Nd}]+"
ENTITY = "&(?:lt|gt|amp|quot);"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: runs of letters, marks and digits."""
    return F.transform(F.regexp_extract_all(F.regexp_replace(F.coalesce(text, F.lit("")), ENTITY, " "), F.lit(WORD), F.lit(0)), F.lower)


def search_index(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """``word, position, title, occurrences, in_title, rank``, from each title's newest record.

    Unranked pages come last.  The index is stored in order of words, so a
    search for one word reads only the files and row groups that can hold it.
    Positions are numbered by a distributed sort: a word that every page holds is no single task's work.
    """
    newest = latest_revisions(revision_rows(records)).select("title", "rec_id")
    pages = valid_records(records).join(newest, ["title", "rec_id"], "left_semi")
    entries = lambda words, in_title: F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(in_title).alias("in_title")))
    found = F.concat(entries(words_of(F.col("title")), True), entries(words_of(wiki.body_of(F.col("xml"))), False))
    counts = (pages.dropDuplicates(["title"]).select("title", F.explode(found).alias("e"))
              .groupBy("e.word", "title").agg(F.count(F.lit(1)).alias("occurrences"), F.max("e.in_title").alias("in_title")))
    order = [F.col("word"), *rank_order(F.col("rank"), F.col("title"))]
    placed = with_positions(counts.join(ranks.select("title", "rank"), "title", "left"), order, "place")
    firsts = placed.groupBy("word").agg(F.min("place").alias("first"))
    index = placed.join(firsts, "word").select("word", (F.col("place") - F.col("first") + 1).cast("int").alias("position"),
                                               "title", "occurrences", "in_title", "rank")
    return save_table(index.repartitionByRange("word", "position").sortWithinPartitions("word", "position"), "search_index")
