"""Splittable scan of raw dump files into tagged records.

A record is every span from a literal start tag (``<page>``) to the first end
tag (``</page>``) after it, tags included and bytes unchanged (CRLF kept).
``<page id="7">`` is not a start tag.  A start with no end tag before the
next start or the end of the file gives no record, so a truncated last page
is dropped; text between records is ignored.

The scan is Spark's text source with the start tag as its line separator:
each row is the text between two start tags, and Hadoop's line reader gives
each row to the split it starts in, so records are neither lost nor read
twice at split borders and every file is read in parallel.  The first row of
a file is the text before its first start tag and is never a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.positions import number_in_file_order

PAGE_START = "<page>"
PAGE_END = "</page>"


def scan_tagged_records(spark: SparkSession, path: str, start: str = PAGE_START,
                        end: str = PAGE_END) -> DataFrame:
    """``file_name, record_no, xml``: one row per tagged record of the files at ``path``."""
    rows = (spark.read.option("lineSep", start).text(path)
            .select("value", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row")))
    firsts = (rows.where(F.col("_block") == 0).groupBy("_file")
              .agg(F.min("_row").alias("_preamble")))
    candidates = (rows.join(F.broadcast(firsts), "_file", "left")
                  .where((F.col("_preamble").isNull() | (F.col("_row") != F.col("_preamble")))
                         & (F.instr("value", end) > 0))
                  .select("_file", "_block", "file_name",
                          F.concat(F.lit(start), F.substring_index("value", end, 1), F.lit(end))
                          .alias("xml")))
    return (number_in_file_order(candidates, "record_no", "_file", "_block")
            .select("file_name", "record_no", "xml"))


def records_with_ids(tagged: DataFrame) -> DataFrame:
    """Give scanned records the ``rec_id`` column the record operators expect."""
    return tagged.select(F.xxhash64("file_name", "record_no").alias("rec_id"), "xml")
