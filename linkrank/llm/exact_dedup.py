"""Exact duplicates by a content sort.

Texts are normalised by deleting white space (space and the ASCII control spaces)
and compared whole.  Rows are range-partitioned by the first characters of the normalised text and its
SHA-256, between splitters that Spark samples from the data, and sorted outside memory if need be.
Equal texts then stand next to each other, and each text is compared in full with the one before it.  Of
equal texts the longest original stays, then the smallest ``doc_id``.

A text that very many rows share would fill one range.  So copies of a text with more than
``1 / SLICES`` of all rows or all bytes are dealt into slices, which are sorted apart.
Only the first row of each slice is compared again, and there are at
most ``4 * SLICES`` slices, whatever the size of the table.

Everything is built from Spark SQL functions.  Defined cases: a null text is empty, and equals a blank one;
a null ``doc_id`` comes last; of fully equal rows one stays; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

#: A text is dealt into slices if its copies are more than this part of the table.
SLICES = 20_000
#: Slices never get smaller than this.
LEAST_ROWS, LEAST_BYTES = 1000, 16 << 20
#: Text that one range holds on average.
RANGE_BYTES = 64 << 20
PREFIX_CHARS = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _sliced(texts: DataFrame, slices: int, least_rows: int, least_bytes: int) -> tuple[DataFrame, int]:
    """``key, parts`` of the texts whose copies have to be dealt out, and the bytes of all texts."""
    counts = save_table(texts.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("content").cast("long")).alias("bytes")),
                        "text_counts")
    rows, total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    most_rows, most_bytes = max(rows / slices, least_rows), max(total / slices, least_bytes)
    parts = F.ceil(F.greatest(F.col("rows") / most_rows, F.col("bytes") / most_bytes)).cast("int")
    return counts.select("key", parts.alias("parts")).where("parts > 1"), total


def duplicate_groups(docs: DataFrame, slices: int = SLICES, least_rows: int = LEAST_ROWS, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs`` (``doc_id, text``)."""
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), normalised(F.col("text")).alias("content")) \
        .withColumn("key", F.unhex(F.sha2("content", 256)))
    sliced, total = _sliced(texts, slices, least_rows, least_bytes)
    # At most one row for each of the 2 * slices largest texts.
    dealt = (texts.join(F.broadcast(sliced), "key", "left")
             .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)))
             .withColumn("start", F.substring("content", 1, PREFIX_CHARS)))
    place = ["start", "key", "slice"]
    best_first = [F.col("chars").desc(), F.col("doc_id").asc_nulls_last()]
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_BYTES))

    # The windows are partitioned by the columns of the ranges, so only this step moves texts.
    neighbours = Window.partitionBy(*place).orderBy("content", *best_first)
    differs = F.coalesce(F.col("content") != F.lag("content").over(neighbours), F.lit(True))
    compared = (dealt.repartitionByRange(ranges, *place)
                .select("doc_id", "chars", *place, F.row_number().over(neighbours).alias("nth"), differs.alias("first"),
                        F.when(F.col("parts").isNotNull() & differs, F.col("content")).alias("content")))
    run = F.sum(F.col("first").cast("int")).over(Window.partitionBy(*place).orderBy("nth"))
    copies = Window.partitionBy(*place, "run").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = save_table(compared.withColumn("run", run).select(
        "doc_id", "chars", "key", "slice", "run", "first", "content",
        F.first("doc_id").over(copies).alias("keep_id"), F.count(F.lit(1)).over(copies).alias("group_size")), "sorted_texts")

    # The first rows of the slices, compared in full again.
    heads = found.where("content is not null")
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("last"), "doc_id"))
    merged = heads.groupBy("key", "content").agg(best["doc_id"].alias("all_keep_id"), F.sum("group_size").alias("all_size"))
    merged = heads.select("key", "slice", "run", "content").join(merged, ["key", "content"]).drop("content").withColumn("sliced", F.lit(True))
    joined = found.drop("content").join(F.broadcast(merged), ["key", "slice", "run"], "left")
    keep_id = F.when(F.col("sliced"), F.col("all_keep_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
                         (F.col("first") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), F.lower(F.hex("key")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts, and the document that stays of it."""
    return duplicate_groups(read_table(spark, root, "documents"))
