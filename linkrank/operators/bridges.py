"""Links that alone hold two parts of the graph together.

Each component gets a spanning tree, found breadth first from its smallest title.  Every linked pair
outside the tree gets a random 128-bit label, and so do both of its ends.  The exclusive or of all labels below a
tree link then holds exactly the pairs that lead around it, as pairs with both ends below cancel out.  If it is 0,
nothing leads around the link, so it is a bridge.

Trees are built and summed level by level.  The number of jobs follows the depth of the trees,
which is small in a wiki.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.analysis import undirected_simple
from linkrank.operators.components import component_stars
from linkrank.operators.iterative import stored_by_title
from linkrank.sources.staging import save_table


def _tree_levels(pairs: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """``title, parent`` of the spanning trees by their distance from the roots; the roots come first, without parent."""
    forward = pairs.select(F.col("a").alias("title"), F.col("b").alias("nbr"))
    nbrs = stored_by_title(forward.unionByName(pairs.select(F.col("b").alias("title"), F.col("a").alias("nbr"))), "neighbours")
    levels = [save_table(roots.select("title", F.lit(None).cast("string").alias("parent")), "tree_level")]
    while levels[-1].head(1):
        fresh = nbrs.join(levels[-1].select("title"), "title").groupBy(F.col("nbr").alias("title")).agg(F.min("title").alias("parent"))
        # A neighbour lies one level up, on the same level or one level down.
        for known in levels[-2:]:
            fresh = fresh.join(known.select("title"), "title", "left_anti")
        levels.append(save_table(fresh, "tree_level"))
    return levels[:-1]


def bridge_links(edges: DataFrame) -> DataFrame:
    """``title, other_title, cut_off``: each bridge, its end in the smaller part, and that part's number of titles."""
    pairs = save_table(undirected_simple(edges), "pairs")
    stars = save_table(component_stars(pairs, "a", "b"), "stars")
    levels = _tree_levels(pairs, stars.select(F.col("component").alias("title")).distinct())
    if not levels:
        return pairs.select(F.col("a").alias("title"), F.col("b").alias("other_title"), F.lit(0).cast("long").alias("cut_off"))

    tree = levels[0].limit(0)
    for level in levels[1:]:
        tree = tree.unionByName(level)
    in_tree = tree.select(F.least("title", "parent").alias("a"), F.greatest("title", "parent").alias("b"))
    labels = pairs.join(in_tree, ["a", "b"], "left_anti").select("a", "b", F.xxhash64("a", "b").alias("x"), F.xxhash64(F.lit(1), "a", "b").alias("y"))
    ends = labels.select(F.col("a").alias("title"), "x", "y").unionByName(labels.select(F.col("b").alias("title"), "x", "y"))
    own = stored_by_title(ends.groupBy("title").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), "end_labels")

    below, sums = None, None
    for level in reversed(levels[1:]):
        rows = level.join(own, "title", "left").withColumn("size", F.lit(1).cast("long"))
        if below is not None:
            # What is below a title counts for the title.
            rows = rows.unionByName(below.select(F.col("parent").alias("title"), F.lit(None).cast("string").alias("parent"), "x", "y", "size"))
        below = save_table(rows.groupBy("title").agg(F.max("parent").alias("parent"), F.coalesce(F.bit_xor("x"), F.lit(0)).alias("x"),
                                                     F.coalesce(F.bit_xor("y"), F.lit(0)).alias("y"), F.sum("size").alias("size")), "subtrees")
        found = below.where("x = 0 and y = 0").select("title", "parent", "size")
        sums = found if sums is None else sums.unionByName(found)
    sizes = stars.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("all"))
    rest, child_first = F.col("all") - F.col("size"), F.struct(F.col("size"), F.col("title")) < F.struct(F.col("all") - F.col("size"), F.col("parent"))
    return (sums.join(stars.withColumnRenamed("node", "title"), "title").join(sizes, "component")
            .select(F.when(child_first, F.col("title")).otherwise(F.col("parent")).alias("title"),
                    F.when(child_first, F.col("parent")).otherwise(F.col("title")).alias("other_title"), F.least("size", rest).alias("cut_off")))
