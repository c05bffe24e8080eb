"""Building the resolved link graph and its derived tables.

The GRAPH rule:

* ``N`` - the number of valid records (repeats, redirects and every
  namespace included);
* ``T`` - the distinct titles of valid records;
* ``E`` - distinct ``(src, dst)`` link pairs whose ``dst`` is in ``T``
  (red links go, self-links stay, records sharing a title merge);
* ``D`` - titles with a valid record whose body exists and holds no link;
* ``V`` - the sources of ``E`` plus ``D`` (the *ranked* pages);
* ``divisor(u)`` - ``u``'s distinct edge count, plus 1 if ``u`` is in ``D``.

Shuffles: one to deduplicate link pairs (partially aggregated on the map
side, so repeated links and hub targets never travel in bulk), one semi-join
on the target against ``T`` (adaptive execution splits a hot target's
partition), and one aggregate per source for the divisor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import records as rec


@dataclass
class LinkGraph:
    """A resolved link graph.

    ``edges`` (``src, dst``) are distinct live links; ``dangling``
    (``title``) is ``D``; ``titles`` (``title``) is ``T`` when known; ``n`` is
    the page count ``N``.
    """

    edges: DataFrame
    dangling: DataFrame
    n: int
    titles: DataFrame | None = None
    parsed: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached per-record frame the graph was built from."""
        if self.parsed is not None:
            self.parsed.unpersist()


def remove_red_links(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep ``links`` rows whose ``dst`` is one of ``titles`` (left semi-join)."""
    return links.join(titles.select(F.col("title").alias("dst")), "dst", "left_semi").select("src", "dst")


def distinct_edges(links: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` pairs."""
    return links.select("src", "dst").distinct()


def dangling_titles(parsed: DataFrame) -> DataFrame:
    """``D`` from a ``link_records`` frame: titles with a body and no link."""
    return (parsed.where(F.col("has_text") & (F.size("targets") == 0))
            .select("title").distinct())


def build_link_graph(records: DataFrame) -> LinkGraph:
    """Build the GRAPH rule's sets from raw page records.

    The records are scanned once: the compact ``title, has_text, targets``
    projection (no bodies) is persisted, counted for ``N`` and reused for the
    titles, the dangling set and the links.
    """
    parsed = rec.link_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    n = parsed.count()
    titles = parsed.select("title").distinct()
    edges = remove_red_links(distinct_edges(rec.link_occurrences(parsed)), titles)
    return LinkGraph(edges=edges, dangling=dangling_titles(parsed), n=n,
                     titles=titles, parsed=parsed)


def ranked_vertices(edges: DataFrame, dangling: DataFrame) -> DataFrame:
    """``title, divisor`` for every title in ``V``.

    ``divisor`` counts the distinct edges from the title plus one when the
    title is dangling; a title both linking and dangling counts one extra.
    """
    out = edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("out"))
    flags = dangling.select("title", F.lit(1).alias("flag")).distinct()
    return (out.join(flags, "title", "full")
            .select("title", (F.coalesce("out", F.lit(0)) + F.coalesce("flag", F.lit(0)))
                    .cast("bigint").alias("divisor")))


def adjacency_list(edges: DataFrame, dangling: DataFrame) -> DataFrame:
    """``title, outlinks`` per title in ``V``: sorted distinct targets, empty if none.

    Each row holds one page's out-links, which are bounded by what that
    page's own records write.
    """
    linked = edges.groupBy(F.col("src").alias("title")).agg(
        F.array_sort(F.collect_list("dst")).alias("outlinks"))
    flags = dangling.select("title").distinct()
    return (linked.join(flags, "title", "full")
            .select("title", F.coalesce("outlinks", F.array().cast("array<string>")).alias("outlinks")))


def inlink_sets(edges: DataFrame) -> DataFrame:
    """``title, inlinks``: sorted distinct sources per linked-to title.

    This is the nested form of the edge list; a hub's set is as large as its
    in-degree, so flat ``edges`` are preferred inside iterative jobs.
    """
    return edges.groupBy(F.col("dst").alias("title")).agg(
        F.array_sort(F.collect_list("src")).alias("inlinks"))


def filter_special_names(edges: DataFrame) -> DataFrame:
    """Edges whose ``src`` and ``dst`` hold none of ``:``, ``#`` and ``/``."""
    return edges.where(~F.col("src").rlike("[:#/]") & ~F.col("dst").rlike("[:#/]"))
