"""Crossroads of the graph: pages that the shortest paths between other pages run through.

With up to ``sources`` pages the result is exact: shortest paths are counted forward from every page, level by level.
Going back from the farthest level, each page then hands its share of the paths to the pages before it.

Larger graphs are searched between ``PAIRS_PER_SOURCE * sources`` sampled pairs of pages, from both ends at once.  The two
searches meet half-way, so each sees a small part of the graph.  A page's share of the paths of one pair lies between 0
and 1.  Its mean over the pairs therefore has a standard error of at most ``sqrt(b * (1 - b) / pairs)`` at a betweenness of
``b``: 0.0013 at 0.03.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.components import component_stars
from linkrank.operators.iterative import partitions_of
from linkrank.sources.staging import drop_saved, save_bucketed, save_table

SOURCES = 2048
PAIRS_PER_SOURCE = 8
LEAST = 0.02


def _next_level(links: DataFrame, levels: list[DataFrame], last: DataFrame) -> DataFrame:
    """``start, page, paths`` one link beyond ``last``: how many shortest paths lead to pages that no level has yet."""
    reached = reduce(DataFrame.unionByName, [level.select("start", "page") for level in levels])
    return save_table(links.join(last, "page").groupBy("start", F.col("next").alias("page")).agg(F.sum("paths").alias("paths"))
                      .join(reached, ["start", "page"], "left_anti"), "paths")


def _shares_from_all(pages: DataFrame, links: DataFrame, back: DataFrame) -> list[DataFrame]:
    """``page, share`` of the paths between all pages, summed later."""
    levels = [save_table(pages.select(F.col("page").alias("start"), "page", F.lit(1.0).alias("paths")), "paths")]
    while levels[-1].head(1):
        levels.append(_next_level(links, levels, levels[-1]))
    # ``share``: paths from the start that go on through the page, by where they end.
    behind = levels[-1].withColumn("share", F.lit(0.0))
    passed = []
    for level in reversed(levels[1:-1]):
        handed = (back.join(behind, "page").groupBy("start", F.col("next").alias("page"))
                  .agg(F.sum((F.col("share") + 1) / F.col("paths")).alias("handed")))
        behind = save_table(level.join(handed, ["start", "page"], "left")
                            .select("start", "page", "paths", (F.col("paths") * F.coalesce("handed", F.lit(0.0))).alias("share")), "through")
        passed.append(behind)
    for level in levels:
        drop_saved(level)
    return passed


def _sampled_pairs(pages: DataFrame, n: int, count: int) -> DataFrame:
    """``start, first, last``: numbered pairs of different pages, drawn evenly by the hash of their titles."""
    draws = pages.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(-(-count // n)))))

    def drawn(end: str) -> DataFrame:
        order = F.xxhash64("title", "draw", F.lit(end))
        some = draws.select(F.col("page").alias(end), order.alias("order")).orderBy("order", end).limit(count)
        return some.select(end, F.row_number().over(Window.orderBy("order", end)).alias("start"))

    return save_table(drawn("first").join(drawn("last"), "start").where("first != last"), "pairs")


def _shares_of_pairs(pairs: DataFrame, links: DataFrame, back: DataFrame) -> list[DataFrame]:
    """``page, share`` of the shortest paths of each pair, summed later."""
    # Pages of different components have no path; searching for one would visit both components.
    stars = save_table(component_stars(links, "page", "next"), "stars")
    for end in ("first", "last"):
        pairs = (pairs.join(stars.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component")), end, "left")
                 .withColumn(f"{end}_component", F.coalesce(f"{end}_component", end)))
    open_pairs = save_table(pairs.where("first_component = last_component").select("start", "first", "last"), "open_pairs")
    sides = [([save_table(open_pairs.select("start", F.col(end).alias("page"), F.lit(1.0).alias("paths")), "paths")], moves)
             for end, moves in (("first", links), ("last", back))]
    meetings = []
    while open_pairs.head(1):
        for (levels, moves), (others, _) in (sides, sides[::-1]):
            levels.append(_next_level(moves, levels, levels[-1].join(open_pairs, "start", "left_semi").select("start", "page", "paths")))
            there = others[-1].select("start", "page", F.col("paths").alias("other_paths"))
            met = levels[-1].join(there.join(open_pairs, "start", "left_semi"), ["start", "page"])
            depths = [len(side) - 1 for side, _ in sides]
            mine, other = ("paths", "other_paths") if levels is sides[0][0] else ("other_paths", "paths")
            both = F.col("paths") * F.col("other_paths")
            meetings.append((depths, save_table(met.select(
                "start", "page", F.col(mine).alias("paths_0"), F.col(other).alias("paths_1"),
                (both / F.sum(both).over(Window.partitionBy("start"))).alias("share")), "meeting")))
            before, open_pairs = open_pairs, save_table(
                open_pairs.join(levels[-1], "start", "left_semi").join(meetings[-1][1], "start", "left_anti"), "open_pairs")
            drop_saved(before)
    shares = [met for depths, met in meetings if min(depths) > 0]
    for side, (levels, moves) in enumerate(sides):
        handed = None
        for depth in range(len(levels) - 1, 1, -1):
            here = [met.select("start", F.col("page").alias("next"), (F.col("share") / F.col(f"paths_{side}")).alias("part"))
                    for depths, met in meetings if depths[side] == depth]
            if handed is not None:
                here.append(handed.select("start", F.col("page").alias("next"), (F.col("share") / F.col("paths")).alias("part")))
            parts = reduce(DataFrame.unionByName, here)
            nearer = levels[depth - 1].join(parts.select("start").distinct(), "start", "left_semi")
            handed = save_table(moves.join(nearer, "page").join(parts, ["start", "next"]).groupBy("start", "page", "paths")
                                .agg(F.sum(F.col("part") * F.col("paths")).alias("share")), "through")
            shares.append(handed)
        for level in levels:
            drop_saved(level)
    return shares


def betweenness(nodes: DataFrame, edges: DataFrame, sources: int = SOURCES, least: float = LEAST) -> DataFrame:
    """``title, betweenness`` of the ``nodes`` (``title``) on at least the share ``least`` of all shortest paths.

    Ends of a path don't count as on it.  Of several shortest paths between two pages each counts in part.
    Self-links and repeated links change nothing; with fewer than three pages there are no rows.
    """
    pages = save_table(nodes.select("title").distinct().withColumn("page", F.monotonically_increasing_id()), "pages")
    n = pages.count()
    if n < 3:
        return pages.select("title", F.lit(0.0).alias("betweenness")).where(F.lit(False))
    numbered = (edges.where("src != dst").select("src", "dst").distinct()
                .join(pages.select(F.col("title").alias("src"), "page"), "src")
                .join(pages.select(F.col("title").alias("dst"), F.col("page").alias("next")), "dst").select("page", "next"))
    links = save_bucketed(numbered, "page", partitions_of(edges), "links")
    back = save_bucketed(links.select(F.col("next").alias("page"), F.col("page").alias("next")), "page", partitions_of(edges), "links_back")
    if n <= sources:
        shares, scale = _shares_from_all(pages, links, back), 1 / ((n - 1) * (n - 2))
    else:
        pairs = _sampled_pairs(pages, n, PAIRS_PER_SOURCE * sources)
        shares, scale = _shares_of_pairs(pairs, links, back), n / (n - 2) / pairs.count()
    total = pages.select("page", F.lit(0.0).alias("share")).limit(0)
    for part in shares:
        total = total.unionByName(part.groupBy("page").agg(F.sum("share").alias("share")))
    found = save_table(total.groupBy("page").agg((F.sum("share") * scale).alias("betweenness"))
                       .where(F.col("betweenness") >= least).join(pages, "page").select("title", "betweenness"), "betweenness")
    for used in (*shares, links, back):
        drop_saved(used)
    return found
