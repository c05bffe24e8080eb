"""Pages that are linked together: for each page, those with the most similar sets of linking pages.

Two pages are as similar as the share of linking pages they have in common
(Jaccard).  Only pages with at least two linking pages in common count.

Counting every pair of links on a page would emit the square of its links, so
a list page with thousands of links needs bounds:

1. Pages with equal sets of linking pages are one *class*; only its smallest title is compared.
2. Pages with few links are counted pair by pair.  What is shared there is a lower bound of
   the similarity, and gives each page a score that its last listed page has at least.
3. On pages with many links, a page only meets those whose number of linking pages is near
   enough to its own to reach that score.  All others can't be listed.

The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.sources.staging import save_table

MOST = 10
#: Pages with more links than this count as having many.
FEW_LINKS = 100


def _classes(edges: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``title, size, x, y`` of each linked page, and ``page, size, x, y, members`` of each class with its first titles."""
    # The exclusive or of two 64-bit hashes stands for the set of linking pages.
    sets = save_table(edges.groupBy(F.col("dst").alias("title")).agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("src")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "src")).alias("y"))
        .where("size > 1"), "inlink_sets")
    first = F.row_number().over(Window.partitionBy("size", "x", "y").orderBy("title"))
    members = F.array_sort(F.collect_list("title"))      # at most ``most + 1``
    classes = (sets.withColumn("nth", first).where(F.col("nth") <= most + 1)
               .groupBy("size", "x", "y").agg(members.alias("members")).withColumn("page", F.col("members")[0]))
    return sets, save_table(classes, "inlink_classes")


def _similarity(shared: Column) -> Column:
    return shared / (F.col("size") + F.col("other_size") - shared)


def _pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """``page, size, other, other_size`` of pages that the same page links to."""
    return left.join(right.withColumnsRenamed({"page": "other", "size": "other_size"}), on).where("page != other")


def related_pages(edges: DataFrame, most: int = MOST, few_links: int = FEW_LINKS) -> DataFrame:
    """``title, position, related, shared, score``: the ``most`` pages most often linked together with each page.

    ``edges`` holds distinct ``src, dst``.  Equal scores go by more shared pages, then by title.
    """
    sets, classes = _classes(edges, most)
    links = edges.select("src", F.col("dst").alias("page")).join(classes.select("page", "size"), "page")
    links = save_table(links.join(links.groupBy("src").agg(F.count(F.lit(1)).alias("links")), "src"), "class_links")
    key = ["page", "size", "other", "other_size"]
    few, many = (links.where(c).drop("links") for c in (F.col("links") <= few_links, F.col("links") > few_links))
    counted = save_table(_pairs(few, few, ["src"]).groupBy(key).agg(F.count(F.lit(1)).alias("shared")), "linked_pairs")

    nth = F.row_number().over(Window.partitionBy("page").orderBy(F.col("score").desc()))
    least = (counted.where("shared > 1").select("page", _similarity(F.col("shared")).alias("score"))
             .withColumn("nth", nth).where(F.col("nth") == most).select("page", F.col("score").alias("least")))
    level = lambda size: F.floor(F.log2(size)).cast("int")
    highest = level(F.lit(classes.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0]))
    seeking = (many.join(least, "page", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))
               .withColumn("lowest", level(F.greatest(F.col("size") * F.col("least") * 0.999, F.lit(1.0))))
               .withColumn("level", F.explode(F.sequence("lowest", F.greatest("lowest", F.when(F.col("least") > 0, F.least(
                   highest, level(F.col("size") / F.col("least") * 1.001))).otherwise(highest))))).drop("lowest"))
    near = F.least("size", "other_size") / F.greatest("size", "other_size") >= F.col("least")
    met = (_pairs(seeking, many.withColumn("level", level(F.col("size"))), ["src", "level"]).where(near)
           .groupBy(key).agg(F.count(F.lit(1)).alias("shared")))

    best_first = [F.col("score").desc(), F.col("shared").desc(), F.col("other")]
    top = (counted.unionByName(met).groupBy(key).agg(F.sum("shared").alias("shared")).where("shared > 1")
           .withColumn("score", _similarity(F.col("shared")))
           .withColumn("nth", F.row_number().over(Window.partitionBy("page").orderBy(*best_first))).where(F.col("nth") <= most))
    # Each class in the list stands for its first titles.
    entry = lambda title, shared, score: F.struct((-score).alias("score"), (-shared).alias("shared"), title.alias("title"))
    titles = (top.join(classes.select(F.col("page").alias("other"), "members"), "other")
              .select("page", F.explode("members").alias("title"), "shared", "score")
              .groupBy("page").agg(F.array_sort(F.collect_list(entry(F.col("title"), F.col("shared"), F.col("score")))).alias("others")))
    own = F.transform("members", lambda m: entry(m, F.col("size"), F.lit(1.0)))
    lists = (classes.join(titles, "page", "left")
             .select("size", "x", "y", F.when(F.col("others").isNull(), own).otherwise(F.concat(own, F.slice("others", 1, most))).alias("list")))
    return (sets.join(lists, ["size", "x", "y"])
            .select("title", F.posexplode(F.slice(F.filter("list", lambda e: e["title"] != F.col("title")), 1, most)).alias("at", "e"))
            .select("title", (F.col("at") + 1).alias("position"), F.col("e.title").alias("related"),
                    (-F.col("e.shared")).alias("shared"), (-F.col("e.score")).alias("score")))
