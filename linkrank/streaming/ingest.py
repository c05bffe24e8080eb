"""Structured Streaming versions of the ingest jobs.

Each job reads its table as a file stream and handles every micro-batch
with ``foreachBatch``.  Everything a batch writes goes to a folder keyed by
its batch id and is written in overwrite mode, so a batch that is replayed
after a restart (Spark replays the last uncommitted batch from the
checkpoint) replaces its own output instead of adding to it.  Reads of
earlier output filter on the batch id, so a replay sees the same inputs.

The checkpoint location keeps the stream's progress (and the aggregation
state of the stateful jobs), so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.operators import records as rec
from linkrank.operators import revisions as rv
from linkrank.sources import edge_list as el

BATCH = "batch_id"


def file_stream(spark: SparkSession, path: str, schema, max_files: int = 1) -> DataFrame:
    """A stream of the Parquet rows at ``path`` (a file or a folder), a few files per batch.

    The path is turned into a glob that matches only itself, because a
    file stream source needs a folder or a pattern, not a single file.
    """
    pattern = f"{path[:-1]}[{path[-1]}]" if path else path
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(pattern))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def create_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty batch table at ``path`` (batch ``-1``), so reads never miss it."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{BATCH}=-1")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by ``write_batch`` (optionally only batches before ``before``)."""
    df = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    return df if before is None else df.where(F.col(BATCH) < before)


RECORD_SCHEMA = "rec_id long, title string, has_text boolean, links int, fetched_at timestamp"
QUARANTINE_SCHEMA = "rec_id long, problem string, xml string"


def ingest_records(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Append parsed good records to ``table``; bad ones go to ``quarantine``."""
    create_table(stream.sparkSession, table, RECORD_SCHEMA)
    create_table(stream.sparkSession, quarantine, QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        xml = F.col("xml")
        title = wiki.title_of(xml)
        body = wiki.body_of(xml)
        parsed = batch.select(
            "rec_id", wiki.utc_timestamp(F.col("fetched_at")).alias("fetched_at"), "xml", title.alias("title"), body.isNotNull().alias("has_text"),
            F.coalesce(F.size(wiki.raw_links(body)), F.lit(0)).cast("int").alias("links"))
        good = parsed.where(wiki.is_valid_title(F.col("title")))
        write_batch(good.select("rec_id", "title", "has_text", "links", "fetched_at"), table, batch_id)
        write_batch(rec.record_validation(batch, "xml").where(F.col("problem").isin("no_title", "empty_title")), quarantine, batch_id)

    run_batches(stream, handle, checkpoint)


PAGE_SCHEMA = "title string, rec_id long, revision_time timestamp, revision_id long, source_file string"


def upsert_pages(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge each batch into a page table keyed by title, newest revision winning.

    Version ``k`` of the table is the merge of batch ``k`` into the newest
    version before ``k``; a replayed batch recomputes the same version.
    """
    spark = stream.sparkSession
    create_table(spark, table, PAGE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, table, PAGE_SCHEMA, before=batch_id)
        last = earlier.agg(F.max(BATCH)).first()[0]
        current = earlier.where(F.col(BATCH) == last).drop(BATCH) if last is not None else None
        rows = rv.latest_revisions(rv.revision_rows(batch))
        if current is not None:
            rows = rv.latest_revisions(current.unionByName(rows))
        write_batch(rows.select("title", "rec_id", "revision_time", "revision_id", "source_file"),
                    table, batch_id)

    run_batches(stream, handle, checkpoint)


def latest_pages(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a page table written by ``upsert_pages``."""
    versions = read_batches(spark, table, PAGE_SCHEMA)
    last = versions.agg(F.max(BATCH)).first()[0]
    return versions.where(F.col(BATCH) == last).drop(BATCH)


COUNT_SCHEMA = "target string, linking_records long, occurrences long"


def inlink_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running ``target, linking_records, occurrences`` kept in the stream's state.

    Each record contributes one row per distinct target with that target's
    count in the record, so ``linking_records`` is a plain count.  The
    aggregate lives in the checkpoint's state store; each batch rewrites
    the table with the current counts.
    """
    targets = wiki.link_targets(wiki.body_of(F.col("xml")))
    per_record = (stream.select(wiki.title_of(F.col("xml")).alias("title"), targets.alias("t"))
                  .where(wiki.is_valid_title(F.col("title")))
                  .select("t", F.explode(F.array_distinct("t")).alias("target"))
                  .select("target", F.size(F.filter("t", lambda x: x == F.col("target"))).alias("n")))
    counts = per_record.groupBy("target").agg(F.count(F.lit(1)).alias("linking_records"),
                                              F.sum("n").cast("long").alias("occurrences"))
    create_table(stream.sparkSession, table, COUNT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_batches(counts, handle, checkpoint, output_mode="complete")


DAY_SCHEMA = "day_start timestamp, title string, n long"


def daily_counts(stream: DataFrame, table: str, checkpoint: str, delay: str = "45 days") -> None:
    """Per UTC day of ``fetched_at``: records, valid records and distinct valid titles.

    A watermark of ``delay`` bounds how late a row may arrive; windows older
    than the watermark are closed and their state dropped.  Distinct titles
    are counted from a per-(day, title) aggregate, so no title set is
    gathered per day.  Each batch emits the windows it updated, which are
    merged into the table by day.
    """
    title = wiki.title_of(F.col("xml"))
    rows = (stream.withColumn("fetched_at", wiki.utc_timestamp(F.col("fetched_at")))
            .withWatermark("fetched_at", delay)
            .select("fetched_at", F.when(wiki.is_valid_title(title), title).alias("title")))
    per_title = rows.groupBy(F.window("fetched_at", "1 day").alias("w"), "title").agg(
        F.count(F.lit(1)).alias("n"))
    create_table(stream.sparkSession, table, DAY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("w.start").alias("day_start"), "title", "n"), table, batch_id)

    run_batches(per_title, handle, checkpoint, output_mode="update")


def daily_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """Fold the per-(day, title) updates of ``daily_counts`` into one row per day."""
    updates = read_batches(spark, table, DAY_SCHEMA)
    latest = updates.groupBy("day_start", "title").agg(F.max_by("n", BATCH).alias("n"))
    return latest.groupBy("day_start").agg(
        F.sum("n").cast("long").alias("records"),
        F.sum(F.when(F.col("title").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("valid_records"),
        F.count("title").cast("long").alias("distinct_titles"))


EDGE_SCHEMA = "src string, dst string"
TITLE_SCHEMA = "title string"


def grow_edges(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Keep the resolved edge table current as records arrive.

    Titles seen so far and the links still waiting for their target are
    kept under ``folder``; each batch resolves waiting and new links against
    all titles seen, appends only edges not yet in the table, and keeps the
    rest waiting.
    """
    spark = stream.sparkSession
    for name, schema in (("titles", TITLE_SCHEMA), ("pending", EDGE_SCHEMA), ("edges", EDGE_SCHEMA)):
        create_table(spark, f"{folder}/{name}", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = rec.link_records(batch)
        write_batch(parsed.select("title").distinct(), f"{folder}/titles", batch_id)
        titles = read_batches(spark, f"{folder}/titles", TITLE_SCHEMA).where(F.col(BATCH) <= batch_id)
        waiting = read_batches(spark, f"{folder}/pending", EDGE_SCHEMA).where(F.col(BATCH) == batch_id - 1)
        candidates = (rec.link_occurrences(parsed).select("src", "dst")
                      .unionByName(waiting.select("src", "dst")).distinct())
        live = titles.select(F.col("title").alias("dst")).distinct()
        known = read_batches(spark, f"{folder}/edges", EDGE_SCHEMA, before=batch_id).select("src", "dst")
        resolved = candidates.join(live, "dst", "left_semi").join(known, ["src", "dst"], "left_anti")
        write_batch(resolved.select("src", "dst"), f"{folder}/edges", batch_id)
        write_batch(candidates.join(live, "dst", "left_anti").select("src", "dst"), f"{folder}/pending",
                    batch_id)

    run_batches(stream, handle, checkpoint)


LINE_SCHEMA = "src string, dst string, n long"


def load_lines(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Typed edge rows of good lines, each distinct line once; damaged lines quarantined."""
    spark = stream.sparkSession
    create_table(spark, table, LINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = el.parse_edge_lines(batch)
        write_batch(parsed.where(~F.col("good")).select("line_id", "line"), quarantine, batch_id)
        known = read_batches(spark, table, LINE_SCHEMA, before=batch_id).select(
            F.col("src").alias("k_src"), F.col("dst").alias("k_dst"), F.col("n").alias("k_n"))
        rows = el.good_edge_rows(parsed)
        same = ((rows["src"] == known["k_src"]) & rows["dst"].eqNullSafe(known["k_dst"])
                & (rows["n"] == known["k_n"]))
        write_batch(rows.join(known, same, "left_anti"), table, batch_id)

    run_batches(stream, handle, checkpoint)
