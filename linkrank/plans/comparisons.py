"""Reports that compare parts of a wiki: its namespaces, and two of its dumps."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.operators.graph import build_link_graph
from linkrank.operators.incremental import limit_weights
from linkrank.plans.common import graph_of, table_columns
from linkrank.sources.staging import save_table


def namespace_of(title: Column, namespaces: DataFrame) -> Column:
    """Number of the namespace whose prefix and ``:`` start the title, else 0; the longest prefix counts.

    ``namespaces`` is a wiki's fixed list of a few dozen rows.
    """
    heads = [(f"{r.prefix.replace(' ', '_')}:", r.ns_id) for r in namespaces.where("prefix != ''").collect()]
    fits = [F.when(title.startswith(head), F.lit(ns_id)) for head, ns_id in sorted(heads, key=lambda h: (-len(h[0]), h[1]))]
    return F.coalesce(*fits, F.lit(0)).cast("int")


def count_links_by_namespace(edges: DataFrame, namespaces: DataFrame) -> DataFrame:
    """``from_ns, to_ns, links`` over distinct ``src, dst``."""
    return (edges.groupBy(namespace_of(F.col("src"), namespaces).alias("from_ns"), namespace_of(F.col("dst"), namespaces).alias("to_ns"))
            .agg(F.count(F.lit(1)).alias("links")))


def namespace_link_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Number of links from each namespace to each other and to itself."""
    return count_links_by_namespace(graph_of(spark, root).edges, table_columns(spark, root, "namespaces", ("ns_id", "prefix")))


def compare_reports(dump_pages: DataFrame, before: datetime.datetime | None = None,
                    after: datetime.datetime | None = None) -> DataFrame:
    """``title, change, rank_before, rank_after``: pages in only one of two dumps' reports.

    ``dump_pages`` holds ``rec_id, dump_date, xml``; by default its first and last dump are compared.
    """
    dates = dump_pages.agg(F.min("dump_date").alias("first"), F.max("dump_date").alias("last")).first()
    sides = []
    for name, date in (("before", before or dates["first"]), ("after", after or dates["last"])):
        graph = build_link_graph(dump_pages.where(F.col("dump_date") == F.lit(date)).select("rec_id", "xml"))
        ranks = rk.pagerank(rk.prepare(graph), snapshots=(rk.ITERATIONS,))[rk.ITERATIONS]
        limit = rk.THRESHOLD_FACTOR / graph.n if graph.n else 0.0
        sides.append(ranks.select("title", F.col("rank").alias(f"rank_{name}"), (F.col("rank") > limit).alias(f"in_{name}")))
    in_before, in_after = (F.coalesce(c, F.lit(False)) for c in ("in_before", "in_after"))
    return (sides[0].join(sides[1], "title", "full").where(in_before != in_after)
            .select("title", F.when(in_after, "entered").otherwise("left").alias("change"), "rank_before", "rank_after"))


def rank_report_diff(spark: SparkSession, root: str) -> DataFrame:
    """Pages that enter or leave the report between the first and the last dump."""
    return compare_reports(table_columns(spark, root, "dump_pages", ("rec_id", "dump_date", "xml")))


def link_changes(dump_pages: DataFrame, before: datetime.datetime | None = None,
                 after: datetime.datetime | None = None) -> DataFrame:
    """``src, dst, change``: live links that only one of two dumps has, ``added`` or ``removed``.

    Dumps are chosen as in ``compare_reports``.  Each dump's links are resolved against its own pages.
    """
    dates = dump_pages.agg(F.min("dump_date").alias("first"), F.max("dump_date").alias("last")).first()
    sides = []
    for date, side in ((before or dates["first"], -1), (after or dates["last"], 1)):
        graph = build_link_graph(dump_pages.where(F.col("dump_date") == F.lit(date)).select("rec_id", "xml"))
        sides.append(graph.edges.select("src", "dst", F.lit(side).alias("side")))
    return (sides[0].unionByName(sides[1]).groupBy("src", "dst").agg(F.sum("side").alias("side")).where("side != 0")
            .select("src", "dst", F.when(F.col("side") > 0, "added").otherwise("removed").alias("change")))


def link_changes_between_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Links that bring the first dump's graph up to the last dump's."""
    return link_changes(table_columns(spark, root, "dump_pages", ("rec_id", "dump_date", "xml")))


def updated_ranks(dump_pages: DataFrame, before: datetime.datetime | None = None,
                  after: datetime.datetime | None = None) -> DataFrame:
    """``title, rank, rank_before``: limit ranks of a dump, found from those of an earlier one.

    Dumps are chosen as in ``compare_reports``.  Both dumps' weights are saved; the later ones are what the next dump starts from.
    """
    dates = dump_pages.agg(F.min("dump_date").alias("first"), F.max("dump_date").alias("last")).first()
    graphs = [build_link_graph(dump_pages.where(F.col("dump_date") == F.lit(date)).select("rec_id", "xml"))
              for date in (before or dates["first"], after or dates["last"])]
    earlier = save_table(limit_weights(graphs[0]), "limit_weights")
    later = save_table(limit_weights(graphs[1], earlier), "limit_weights")
    old = earlier.select("title", (F.col("weight") / max(graphs[0].n, 1)).alias("rank_before"))
    return later.select("title", (F.col("weight") / max(graphs[1].n, 1)).alias("rank")).join(old, "title", "left")


def incremental_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of the last dump, brought up to date from those of the first."""
    return updated_ranks(table_columns(spark, root, "dump_pages", ("rec_id", "dump_date", "xml")))
