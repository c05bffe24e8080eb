"""What links are called, and what categories hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.functions.order import rank_order
from linkrank.operators import records as rec

CATEGORY = "Category:"
TOP_MEMBERS = 10


def label_dictionary(records: DataFrame) -> DataFrame:
    """``label, target, occurrences, share``: which pages a label links to, and how often.

    The label is what follows the first ``|`` of a link, or all of it, as written.  Red links don't count.
    """
    label = F.when(F.instr("raw", "|") > 0, F.expr("substring(raw, instr(raw, '|') + 1)")).otherwise(F.col("raw"))
    counts = (rec.extract_links(records).select(label.alias("label"), wiki.link_target(F.col("raw")).alias("target"))
              .groupBy("label", "target").agg(F.count(F.lit(1)).alias("occurrences")))
    titles = rec.valid_records(records).select(F.col("title").alias("target"))
    return (counts.join(titles, "target", "left_semi")
            .select("label", "target", "occurrences", (F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy("label"))).alias("share")))


def category_top_pages(links: DataFrame, ranks: DataFrame, most: int = TOP_MEMBERS) -> DataFrame:
    """``category, position, title, rank, members``: the highest-ranked members of each category.

    ``links`` (``src, dst``) also holds links to categories without a page.
    """
    members = links.where(F.startswith("dst", F.lit(CATEGORY))).select(F.col("dst").alias("category"), F.col("src").alias("title")).distinct()
    sizes = members.groupBy("category").agg(F.count(F.lit(1)).alias("members"))
    position = F.row_number().over(Window.partitionBy("category").orderBy(*rank_order(F.col("rank"), F.col("title"))))
    top = members.join(ranks.select("title", "rank"), "title").withColumn("position", position).where(F.col("position") <= most)
    return top.join(sizes, "category").select("category", "position", "title", "rank", "members")
