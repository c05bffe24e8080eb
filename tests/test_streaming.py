"""Streaming jobs over several micro-batches, and restarts over the same checkpoint."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from linkrank.operators import graph as gr
from linkrank.operators import revisions as rv
from linkrank.session import scratch_path
from linkrank.sources import edge_list as el
from linkrank.streaming import ingest


@pytest.fixture(scope="module")
def split_records(spark, data_dir):
    """The smallest wiki_records table written as four files, one micro-batch each.

    The files are written one after another and hold consecutive rows in
    stored order, so the stream sees the rows in the order they are stored.
    """
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "wiki_records.parquet"))
    rows = src.withColumn("_row", F.monotonically_increasing_id()).toPandas().sort_values("_row")
    folder = scratch_path(spark, "test_stream_records")
    step = -(-len(rows) // 4)
    for start in range(0, len(rows), step):
        part = rows.iloc[start:start + step].drop(columns="_row")
        spark.createDataFrame(part, src.schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return src, folder


def test_edges_grow_to_the_batch_graph(spark, split_records):
    src, folder = split_records
    work = scratch_path(spark, "test_grow")
    stream = ingest.file_stream(spark, folder, src.schema)
    ingest.grow_edges(stream, work, f"{work}/checkpoint")
    got = ingest.read_batches(spark, f"{work}/edges", ingest.EDGE_SCHEMA)
    assert got.groupBy("src", "dst").count().where("count > 1").count() == 0
    want = gr.build_link_graph(src).edges
    assert sorted(got.select("src", "dst").collect()) == sorted(want.collect())
    assert got.select(ingest.BATCH).distinct().count() == 4


def test_page_upserts_match_batch_merge_and_restart_changes_nothing(spark, split_records):
    src, folder = split_records
    work = scratch_path(spark, "test_upsert")
    for _ in range(2):
        ingest.upsert_pages(ingest.file_stream(spark, folder, src.schema), f"{work}/pages", f"{work}/ck")
    got = ingest.latest_pages(spark, f"{work}/pages").select("title", "rec_id")
    want = rv.latest_revisions(rv.revision_rows(src)).select("title", "rec_id")
    assert sorted(got.collect()) == sorted(want.collect())


def test_edge_lines_load_once_across_restarts(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "edge_lines.parquet"))
    folder = scratch_path(spark, "test_stream_lines")
    lines.repartition(3).write.parquet(folder)
    work = scratch_path(spark, "test_lines")
    for _ in range(2):
        ingest.load_lines(ingest.file_stream(spark, folder, lines.schema), f"{work}/edges",
                          f"{work}/quarantine", f"{work}/ck")
    got = ingest.read_batches(spark, f"{work}/edges", ingest.LINE_SCHEMA).select("src", "dst", "n")
    want = el.good_edge_rows(el.parse_edge_lines(lines))
    assert got.count() == want.count() == got.distinct().count()
    assert got.exceptAll(want).count() == 0


def test_daily_counts_count_every_row(spark, split_records):
    src, folder = split_records
    work = scratch_path(spark, "test_daily")
    ingest.daily_counts(ingest.file_stream(spark, folder, src.schema), f"{work}/updates", f"{work}/ck")
    got = ingest.daily_counts_table(spark, f"{work}/updates")
    assert got.agg(F.sum("records")).first()[0] == src.count()
    days = src.select(F.date_trunc("day", F.col("fetched_at").cast("timestamp"))).distinct().count()
    assert got.count() == days
