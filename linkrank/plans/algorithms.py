"""Graph algorithms over the resolved wiki graph and the saved edge list.

Components, distances, hub/authority scores, communities, cores and
rankings that redistribute lost rank.  Seeds come from the ``seed_pages``
table, filtered to the graph they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import analysis as an
from linkrank.operators import betweenness as bt
from linkrank.operators import bridges as br
from linkrank.operators import iterative as it
from linkrank.operators import landmarks as lm
from linkrank.operators import reach as rc
from linkrank.operators.graph import ranked_vertices
from linkrank.operators.truss import truss_numbers
from linkrank.plans.common import graph_of
from linkrank.plans.edge_lists import loaded_edges
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

TOP_PER_SEED = 20
LANDMARKS = 16


def _edge_list_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the saved edge list: every src or non-flag dst is a node."""
    rows = loaded_edges(spark, root)
    edges = rows.where(F.col("dst").isNotNull()).select("src", "dst").distinct()
    nodes = (rows.select(F.col("src").alias("title"))
             .unionByName(edges.select(F.col("dst").alias("title"))).distinct())
    return nodes, edges


def _seeds(spark: SparkSession, root: str, graph: str) -> DataFrame:
    """Seed rows of one graph: ``title, weight`` (null weights count as 1)."""
    return (read_table(spark, root, "seed_pages").where(F.col("graph") == graph)
            .select("title", F.coalesce("weight", F.lit(1.0)).alias("weight")))


def weakly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of the saved edge list, ignoring link direction."""
    nodes, edges = _edge_list_graph(spark, root)
    return it.connected_components(nodes, edges)


def bfs_distances(spark: SparkSession, root: str) -> DataFrame:
    """Fewest hops from the edge list's seed titles to every title they reach."""
    nodes, edges = _edge_list_graph(spark, root)
    sources = _seeds(spark, root, "edge_lines").select("title").join(nodes, "title", "left_semi")
    return it.bfs_distances(edges, sources)


def _wiki_nodes_edges(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    graph = graph_of(spark, root)
    return graph.titles, graph.edges


def _edge_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("title"))
            .unionByName(edges.select(F.col("dst").alias("title"))).distinct())


def strongly_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Strongly connected components of the wiki graph, named by their smallest title."""
    titles, edges = _wiki_nodes_edges(spark, root)
    return it.strongly_connected_components(titles, edges)


def hits_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hub and authority scores of the titles in any edge of the wiki graph."""
    _, edges = _wiki_nodes_edges(spark, root)
    return it.hits(edges)


def label_propagation_communities(spark: SparkSession, root: str) -> DataFrame:
    """Community labels after ten rounds of label propagation."""
    _, edges = _wiki_nodes_edges(spark, root)
    return it.label_propagation(_edge_nodes(edges), edges)


def k_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Core number of each title in any edge of the undirected wiki graph."""
    _, edges = _wiki_nodes_edges(spark, root)
    return it.core_numbers(_edge_nodes(edges), edges)


def textbook_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Standard PageRank over all titles; rank of pages without live links is spread evenly."""
    titles, edges = _wiki_nodes_edges(spark, root)
    return it.teleport_pagerank(titles, edges)


def personalized_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Ranking that teleports only to the weighted wiki seed titles."""
    titles, edges = _wiki_nodes_edges(spark, root)
    seeds = (_seeds(spark, root, "wiki_records").join(titles, "title", "left_semi")
             .groupBy("title").agg(F.sum("weight").alias("weight")))
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return titles.select("title", F.lit(0.0).alias("rank")).limit(0)
    shares = seeds.select("title", (F.col("weight") / F.lit(float(total))).alias("share"))
    ranks = it.teleport_pagerank(titles, edges, teleport=shares, tolerance=1e-15)
    return ranks.where(F.col("rank") > 1e-12)


def per_seed_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """For each edge-list seed, the 20 titles most relevant to it alone.

    The top 20 of each seed are found in two rounds: first per seed and
    title bucket, then per seed over the bucket winners, so no seed's whole
    vector is gathered in one task.
    """
    nodes, edges = (save_table(part, "edge_list") for part in _edge_list_graph(spark, root))
    seeds = (_seeds(spark, root, "edge_lines").join(nodes, "title", "left_semi")
             .select(F.col("title").alias("seed")).distinct())
    ranks = it.seeded_pagerank(nodes, edges, seeds, tolerance=1e-11)
    order = [F.col("rank").desc(), F.col("title").asc()]
    bucket = F.pmod(F.xxhash64("title"), F.lit(64))
    local = (ranks.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("seed", "_b").orderBy(*order)))
             .where(F.col("_r") <= TOP_PER_SEED))
    top = (local.withColumn("position", F.row_number().over(Window.partitionBy("seed").orderBy(*order)))
           .where(F.col("position") <= TOP_PER_SEED))
    return top.select("seed", F.col("position").cast("int").alias("position"), "title", "rank")


def page_closeness(spark: SparkSession, root: str) -> DataFrame:
    """From how many pages each page can be reached, and how near they are (estimates)."""
    titles, edges = _wiki_nodes_edges(spark, root)
    return rc.reach(titles, edges)


def two_hop_reach_estimate(spark: SparkSession, root: str) -> DataFrame:
    """How many pages each ranked page links to, and about how many it reaches in two clicks."""
    graph = graph_of(spark, root)
    return rc.two_hop_reach(ranked_vertices(graph.edges, graph.dangling), graph.edges)


def betweenness_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The wiki's crossroads: pages on at least 2% of the shortest click paths between other pages."""
    titles, edges = _wiki_nodes_edges(spark, root)
    return bt.betweenness(titles, edges)


def k_truss_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Truss number of each linked pair of the wiki graph."""
    _, edges = _wiki_nodes_edges(spark, root)
    return truss_numbers(edges)


def landmark_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distances of the saved edge list's pages to and from its most-linked pages."""
    _, edges = _edge_list_graph(spark, root)
    counts = edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))
    return lm.landmark_index(edges, an.top_by_count(counts, "in_degree", LANDMARKS))


def bridge_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of the wiki graph whose loss would cut pages off, and how many."""
    _, edges = _wiki_nodes_edges(spark, root)
    return br.bridge_links(edges)


def shortest_link_paths(spark: SparkSession, root: str) -> DataFrame:
    """A shortest way by links between every two seed titles of the saved edge list."""
    nodes, edges = _edge_list_graph(spark, root)
    return lm.shortest_paths(edges, _seeds(spark, root, "edge_lines").join(nodes, "title", "left_semi"))
