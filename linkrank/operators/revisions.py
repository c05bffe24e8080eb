"""Current-page tables: the newest revision of each title, merged by upsert.

A record's revision time is its first ``<timestamp>``, its revision id the
first ``<id>`` inside its first ``<revision>``.  For each title the record
with the latest time wins, ties going to the larger revision id and then the
larger ``rec_id``; a record without a timestamp loses to any with one.

The winner is picked with ``max`` over a struct of the ordering fields, a
plain aggregate that Spark combines on the map side, so a title repeated in
a large share of the records never gathers into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.operators.records import valid_records

PAGE_COLUMNS = ("title", "rec_id", "revision_time", "source_file")


def revision_rows(records: DataFrame) -> DataFrame:
    """``title, rec_id, revision_time, revision_id, source_file`` per valid record."""
    valid = valid_records(records, "source_file")
    return valid.select("title", "rec_id",
                        wiki.revision_time(F.col("xml")).alias("revision_time"),
                        wiki.revision_id(F.col("xml")).alias("revision_id"),
                        "source_file")


def latest_revisions(rows: DataFrame) -> DataFrame:
    """One row per title: the winning record (see the module notes)."""
    best = F.max(F.struct("revision_time", "revision_id", "rec_id", "source_file")).alias("b")
    return rows.groupBy("title").agg(best).select(
        "title", "b.rec_id", "b.revision_time", "b.revision_id", "b.source_file")


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, version: int,
                  current: DataFrame | None = None) -> DataFrame:
    """Merge ``batch`` into the page table at ``table`` and return the new version.

    ``batch`` has the columns of ``revision_rows``; so does the result.

    The table is stored as Parquet versions ``table/v<version>``; a row is
    replaced only by a newer revision, so merging the same batch again
    leaves the table as it is.
    """
    rows = latest_revisions(batch)
    if current is not None:
        rows = latest_revisions(current.unionByName(rows))
    path = f"{table}/v{version}"
    rows.write.parquet(path)
    return spark.read.parquet(path)
