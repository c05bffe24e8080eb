"""A distance index: how far each page is from a few landmarks, in both directions.

With the index, the distance between any two pages is bounded without a new
search: a way over a landmark is never shorter than the shortest way, and the two
pages' distances to a landmark differ by no more than the way between them.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iterative import stored_by_title
from linkrank.sources.staging import save_table


def hops_from(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``start, title, hops``: fewest links from each of ``starts`` (``start``) to every page it reaches.

    All searches advance together, one link per round, from the pages found in the round before.
    """
    out = stored_by_title(edges.select(F.col("src").alias("title"), "dst").distinct(), "out_links")
    found = save_table(starts.select("start", F.col("start").alias("title"), F.lit(0).alias("hops")), "found")
    reached = found
    for hops in itertools.count(1):
        fresh = (out.join(found.select("start", "title"), "title").select("start", F.col("dst").alias("title")).distinct()
                 .join(reached.select("start", "title"), ["start", "title"], "left_anti"))
        found = save_table(fresh.withColumn("hops", F.lit(hops)), "found")
        if not found.head(1):
            return reached
        reached = reached.unionByName(found)


def shortest_paths(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """``from_title, to_title, hops, path``: a shortest path between every two of ``pages`` (``title``) that links connect.

    ``path`` lists the titles from end to end.  Of several shortest paths it is the first in order of titles.
    """
    out = stored_by_title(edges.where("src != dst").select(F.col("src").alias("title"), "dst").distinct(), "out_links")
    level = save_table(pages.select(F.col("title").alias("start"), "title").distinct().withColumn("path", F.array("title")), "paths")
    reached = level
    while level.head(1):
        # Paths of one length compare title by title, and the first one to a page goes on from the first ones before it.
        longer = (out.join(level, "title").select("start", F.col("dst").alias("title"), F.concat("path", F.array("dst")).alias("path"))
                  .groupBy("start", "title").agg(F.min("path").alias("path")))
        level = save_table(longer.join(reached.select("start", "title"), ["start", "title"], "left_anti"), "paths")
        reached = reached.unionByName(level)
    return (reached.join(pages.select("title").distinct(), "title", "left_semi").where("start != title")
            .select(F.col("start").alias("from_title"), F.col("title").alias("to_title"), (F.size("path") - 1).alias("hops"), "path"))


def landmark_index(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """``landmark, title, hops_to, hops_from`` for the pages that ``landmarks`` (``title``) reach or are reached by.

    ``hops_to`` leads from the page to the landmark.  The index is stored.
    """
    starts = landmarks.select(F.col("title").alias("start"))
    there = hops_from(edges, starts).withColumnRenamed("hops", "hops_from")
    back = hops_from(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), starts).withColumnRenamed("hops", "hops_to")
    return save_table(there.join(back, ["start", "title"], "full")
                      .select(F.col("start").alias("landmark"), "title", "hops_to", "hops_from"), "landmark_index")


def distance_bounds(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``src, dst, least, most``: bounds of the fewest links from ``src`` to ``dst`` for each of ``pairs``.

    ``most`` is null if no landmark lies on a way.
    """
    side = lambda end: index.select("landmark", F.col("title").alias(end), F.col("hops_to").alias(f"{end}_to"), F.col("hops_from").alias(f"{end}_from"))
    over = pairs.select("src", "dst").distinct().join(side("src"), "src").join(side("dst"), ["dst", "landmark"])
    least = F.max(F.greatest(F.col("src_to") - F.col("dst_to"), F.col("dst_from") - F.col("src_from")))
    bounds = over.groupBy("src", "dst").agg(least.alias("least"), F.min(F.col("src_to") + F.col("dst_from")).alias("most"))
    apart = F.when(F.col("src") == F.col("dst"), 0).otherwise(1)
    return (pairs.join(bounds, ["src", "dst"], "left")
            .select("src", "dst", F.greatest(apart, F.coalesce("least", F.lit(0))).alias("least"),
                    F.when(F.col("src") == F.col("dst"), 0).otherwise(F.col("most")).alias("most")))
