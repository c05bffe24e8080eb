"""Approximate reports: distinct targets, degree quantiles, heavy targets, samples.

They answer the same questions as exact reports at a fraction of the memory
and shuffle volume, which matters when the exact answer would need every
distinct value in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.operators import records as rec
from linkrank.operators import sketches as sk
from linkrank.plans.common import records_of
from linkrank.plans.edge_lists import loaded_edges

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260101


def approx_distinct_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct link targets, live and red."""
    targets = rec.link_occurrences(rec.link_records(records_of(spark, root)))
    return sk.approx_distinct(targets, "dst")


def approx_indegree_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of in-degree in the edge list."""
    edges = loaded_edges(spark, root).where(F.col("dst").isNotNull()).select("src", "dst").distinct()
    degrees = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    return sk.approx_quantiles(degrees, "in_degree")


def approx_heavy_targets(spark: SparkSession, root: str) -> DataFrame:
    """Titles holding a large share of the edge list's edges, with their share."""
    edges = loaded_edges(spark, root).where(F.col("dst").isNotNull()).select("dst")
    return sk.heavy_hitters(edges, "dst")


def sampled_link_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Total link occurrences and red-link share estimated from a 10% record sample.

    Only the sampled records are parsed for links; red-ness is judged
    against the titles of all records, which are cheap to read.
    """
    records = records_of(spark, root)
    titles = rec.valid_records(records).select("title").distinct()
    sample = records.sample(fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)
    occurrences = rec.link_occurrences(rec.link_records(sample))
    live = titles.select(F.col("title").alias("dst"), F.lit(1).alias("live"))
    flagged = occurrences.join(live, "dst", "left")
    return flagged.agg(
        (F.count(F.lit(1)) / F.lit(SAMPLE_FRACTION)).cast("double").alias("total_links"),
        (F.sum(F.when(F.col("live").isNull(), 1).otherwise(0)) / F.count(F.lit(1)))
        .cast("double").alias("red_share"))


def approx_titles_per_dump(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles per dump file and over all files, from mergeable sketches."""
    records = records_of(spark, root, ("xml", "source_file"))
    title = wiki.title_of(F.col("xml"))
    titled = records.select("source_file", F.when(wiki.is_valid_title(title), title).alias("title"))
    return sk.mergeable_distinct(titled, "source_file", "title")
