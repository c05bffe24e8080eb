"""Streaming jobs over the tables of a folder, each run until the input is used up.

Every job keeps its checkpoint and output tables in a fresh folder under the
checkpoint directory and returns the final table once the stream has
processed all rows available now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_path
from linkrank.sources.tables import read_table, table_path
from linkrank.streaming import ingest

PAGE_COLUMNS = ("title", "rec_id", "revision_time", "source_file")


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return ingest.file_stream(spark, table_path(root, name), schema)


def streaming_record_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Good page records appended as they stream in; bad ones quarantined."""
    work = scratch_path(spark, "record_ingest")
    ingest.ingest_records(_stream(spark, root, "wiki_records"), f"{work}/records",
                          f"{work}/quarantine", f"{work}/checkpoint")
    return ingest.read_batches(spark, f"{work}/records", ingest.RECORD_SCHEMA).drop(ingest.BATCH)


def streaming_latest_pages_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current-page table kept by upserting each micro-batch by title."""
    work = scratch_path(spark, "page_upsert")
    ingest.upsert_pages(_stream(spark, root, "wiki_records"), f"{work}/pages", f"{work}/checkpoint")
    return ingest.latest_pages(spark, f"{work}/pages").select(*PAGE_COLUMNS)


def streaming_inlink_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-target counts of linking records and link occurrences."""
    work = scratch_path(spark, "inlink_counts")
    ingest.inlink_counts(_stream(spark, root, "wiki_records"), f"{work}/counts", f"{work}/checkpoint")
    counts = ingest.read_batches(spark, f"{work}/counts", ingest.COUNT_SCHEMA)
    last = counts.agg(F.max(ingest.BATCH)).first()[0]
    return counts.where(F.col(ingest.BATCH) == last).drop(ingest.BATCH)


def streaming_daily_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: records, valid records and distinct titles, with a watermark."""
    work = scratch_path(spark, "daily_counts")
    ingest.daily_counts(_stream(spark, root, "wiki_records"), f"{work}/updates", f"{work}/checkpoint")
    return ingest.daily_counts_table(spark, f"{work}/updates")


def streaming_edge_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The resolved edge table grown from streaming records."""
    work = scratch_path(spark, "edge_ingest")
    ingest.grow_edges(_stream(spark, root, "wiki_records"), work, f"{work}/checkpoint")
    return ingest.read_batches(spark, f"{work}/edges", ingest.EDGE_SCHEMA).select("src", "dst")


def streaming_edge_lines_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed edge rows loaded from a stream of edge-list lines."""
    work = scratch_path(spark, "edge_lines_load")
    ingest.load_lines(_stream(spark, root, "edge_lines"), f"{work}/edges", f"{work}/quarantine",
                      f"{work}/checkpoint")
    return ingest.read_batches(spark, f"{work}/edges", ingest.LINE_SCHEMA).select("src", "dst", "n")
