"""Distributed row numbering in a total order.

``row_number()`` over a window without ``PARTITION BY`` moves every row into
one task.  Here the rows are range-partitioned and sorted within partitions
instead; each row's position is the number of rows in earlier partitions
plus its index in its own partition.  Only one count per partition travels
to a single task, a table whose size is bounded by the partition count.

The sorted rows are checkpointed before they are numbered, because range
boundaries come from sampling and must not change between the count and the
numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_ROW_BITS = 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` (a long from 1) numbering ``df``'s rows in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(parts, *order)
               .sortWithinPartitions(*order)
               .checkpoint(eager=True))
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_rid", _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_rid", "_part", "_offset"))


def number_in_file_order(df: DataFrame, name: str, file_col: str, block_col: str) -> DataFrame:
    """Number ``df``'s rows from 1 within each file, in file order.

    ``df`` must still be in the order its splits were read, with the file
    path in ``file_col`` and the split's start offset in ``block_col``.
    Rows of one split are contiguous in one partition, so a row's place is
    the number of rows in earlier splits of its file plus its index in its
    split.  Only one row per split is gathered, a table bounded by the
    number of input splits.
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    blocks = tagged.groupBy(file_col, block_col).agg(F.min("_rid").alias("_first"),
                                                     F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(file_col).orderBy(block_col)
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(file_col, block_col, "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), [file_col, block_col])
            .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long"))
            .drop("_rid", "_first", "_offset"))
