"""Truss numbers: how tightly the surroundings of each linked pair of pages link to each other.

A pair's number is the largest k for which it lies in a set of pairs that each
close k - 2 triangles within the set.  Every pair starts with its number of
triangles.  In a round it falls to the largest h for which h of its triangles have two other
pairs of at least h; where nothing falls any more, h + 2 is the truss number.

Triangles are found from the page of fewest neighbours, so a hub emits few pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.analysis import undirected_simple
from linkrank.sources.staging import drop_saved, save_table


def truss_numbers(edges: DataFrame) -> DataFrame:
    """``title_a, title_b, truss`` of each linked pair, ``title_a`` being the smaller title."""
    pairs = save_table(undirected_simple(edges).select("a", "b").withColumn("pair", F.monotonically_increasing_id()), "pairs")
    ends = pairs.select(F.col("a").alias("v")).unionByName(pairs.select(F.col("b").alias("v")))
    degree = save_table(ends.groupBy("v").agg(F.count(F.lit(1)).alias("n")), "degrees")
    rank = lambda end: degree.select(F.col("v").alias(end), F.struct("n", "v").alias(f"{end}_rank"))
    low_first = F.col("a_rank") < F.col("b_rank")
    oriented = save_table(pairs.join(rank("a"), "a").join(rank("b"), "b").select(
        "pair", F.when(low_first, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(low_first, F.col("b")).otherwise(F.col("a")).alias("high")), "oriented")
    first, second = (oriented.select("low", F.col("high").alias(f"high_{i}"), F.col("pair").alias(f"pair_{i}")) for i in (1, 2))
    wedges = first.join(second, "low").where("high_1 < high_2")
    closing = pairs.select(F.col("a").alias("high_1"), F.col("b").alias("high_2"), F.col("pair").alias("pair_3"))
    sides = ["pair_1", "pair_2", "pair_3"]
    triangles = wedges.join(closing, ["high_1", "high_2"]).select(*sides)
    turns = F.array(*[F.struct(*[F.col(sides[(i + k) % 3]).alias(n) for k, n in enumerate(("pair", "other", "third"))]) for i in range(3)])
    triangles = save_table(triangles.select(F.explode(turns).alias("t")).select("t.*"), "triangles")
    values = save_table(triangles.groupBy("pair").agg(F.count(F.lit(1)).alias("value")), "truss_values")
    while True:
        value_of = lambda name: values.select(F.col("pair").alias(name), F.col("value").alias(f"{name}_value"))
        held = (triangles.join(value_of("other"), "other").join(value_of("third"), "third")
                .groupBy("pair", F.least("other_value", "third_value").alias("level")).agg(F.count(F.lit(1)).alias("n")))
        at_least = F.sum("n").over(Window.partitionBy("pair").orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, 0))
        most = held.select("pair", F.least("level", at_least).alias("h")).groupBy("pair").agg(F.max("h").alias("h"))
        after = save_table(values.join(most, "pair").select("pair", F.least("value", "h").alias("value"), (F.col("h") < F.col("value")).alias("fell")), "truss_values")
        drop_saved(values)
        values = after
        if not values.where("fell").head(1):
            return (pairs.join(values, "pair", "left")
                    .select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), (F.coalesce("value", F.lit(0)) + 2).cast("int").alias("truss")))
