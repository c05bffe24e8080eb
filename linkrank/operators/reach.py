"""From how many pages a page can be reached, and how near they are, by sketches passed along links.

Each page holds a sketch of the set of pages that reach it within k links,
at first itself.  In a round it merges the sketches of all pages that link to it.
Sketches of a fixed size are merged before they are shuffled, so a hub costs no
more than other pages, and no pair of pages is ever written down.  The standard error of a
size is about ``1.04 / 2 ** (SKETCH_BITS / 2)``, 1.6%; sets of up to some hundred pages are counted almost exactly.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iterative import stored_by_title
from linkrank.sources.staging import drop_saved

SKETCH_BITS = 12


def reach(nodes: DataFrame, edges: DataFrame, most_hops: int | None = None) -> DataFrame:
    """``title, reached_from, closeness`` of each of ``nodes`` (``title``).

    ``reached_from`` estimates the number of other pages with a path of at most
    ``most_hops`` links to the page; ``closeness`` sums 1 / hops over them.  Without
    ``most_hops`` paths have any length, and rounds go on until no size changes.
    """
    links = stored_by_title(edges.where("src != dst").select(F.col("src").alias("title"), "dst").distinct(), "links")
    current = stored_by_title(nodes.select("title").distinct().groupBy("title").agg(F.hll_sketch_agg("title", SKETCH_BITS).alias("sketch"))
                              .select("title", "sketch", F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("closeness"),
                                      F.lit(True).alias("grown")), "sketches")
    for hops in itertools.count(1):
        # Only pages whose own set has grown have something new to pass on.
        arriving = (links.join(current.where("grown"), "title").groupBy(F.col("dst").alias("title"))
                    .agg(F.hll_union_agg("sketch").alias("arriving")))
        merged = F.when(F.col("arriving").isNull(), F.col("sketch")).otherwise(F.hll_union("sketch", "arriving"))
        grown = (current.join(arriving, "title", "left").select("title", merged.alias("sketch"), F.col("size").alias("before"), "closeness")
                 .withColumn("size", F.greatest("before", F.hll_sketch_estimate("sketch")))
                 .select("title", "sketch", "size", (F.col("closeness") + (F.col("size") - F.col("before")) / hops).alias("closeness"),
                         (F.col("size") > F.col("before")).alias("grown")))
        before, current = current, stored_by_title(grown, "sketches")
        drop_saved(before)
        if hops == most_hops or not current.where("grown").head(1):
            return current.select("title", (F.col("size") - 1).cast("double").alias("reached_from"), "closeness")


def two_hop_reach(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, one_hop, two_hop``: how many other pages each page links to, and how many it reaches in at most two links.

    ``one_hop`` is exact, ``two_hop`` an estimate.
    """
    one = edges.where("src != dst").groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("one_hop"))
    ends = vertices.select("title").unionByName(edges.select(F.col("dst").alias("title")))
    two = reach(ends, edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), most_hops=2)
    found = vertices.select("title").join(one, "title", "left").join(two, "title")
    one_hop = F.coalesce("one_hop", F.lit(0))
    return found.select("title", one_hop.alias("one_hop"), F.greatest(one_hop, F.col("reached_from").cast("long")).alias("two_hop"))
