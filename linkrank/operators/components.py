"""Connected components in a logarithmic number of rounds.

Alternates two steps over the edge list until neither changes it:

* *large star*: every node hands its smallest neighbour (itself included) to
  its larger neighbours;
* *small star*: every node hands its smallest neighbour to its smaller ones
  and to itself.

Both keep the components as they are and turn each of them into a star
around its smallest node.  Neighbour minima are map-side combined
aggregates joined back to the edges, so a hub's neighbourhood is never
gathered in one row, and a long path needs few rounds instead of one per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.sources.staging import drop_saved, save_table


def _with_minimum(pairs: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of ``u`` and all its ``v``."""
    lows = pairs.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_low"))
    return (pairs.join(lows, pairs["u"] == lows["_u"])
            .select("u", "v", F.least("u", "_low").alias("low")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .where("u != v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Expects every edge as ``u > v``."""
    low = _with_minimum(edges)
    return (low.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v")))
            .where("u != v").distinct())


def component_stars(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: each node that shares a component with a smaller node.

    ``component`` is the smallest node of the component.  That node itself,
    and nodes without edges, have no row.  Edges with a null end are ignored.
    The columns can be of any ordered type.
    """
    a, b = F.col(src), F.col(dst)
    start = (edges.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    current, seen = save_table(start, "component_edges"), None
    while True:
        observed = Observation()
        stars = _small_star(_large_star(current)).observe(
            observed, F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)).alias("digest"))
        after = save_table(stars, "component_edges")
        drop_saved(current)
        current, now = after, (observed.get["n"], observed.get["digest"])
        if now == seen or now[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
