"""Limit ranks that follow a changing wiki.

The ranks of the RANK rule (see ``linkrank.operators.rank``), iterated without end, times the page count::

    w(v) = (1-d) + d * sum_{(u,v) in E} w(u) / divisor(u)      for v in V

The page count has dropped out, so ``w`` only changes where links do.  Put
into the rule of a new graph, saved values miss it by a *residual*, which is 0 wherever
nothing changed.  Pages with a large residual add it to their value and push it on
along their links, damped, until none is left above ``(1-d) * accuracy``.  As all
terms are positive, every value is then right within ``accuracy`` of itself.

Ranking a wiki for the first time is the same: the saved values are 0, and
the residual is ``1-d`` everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph, ranked_vertices
from linkrank.operators.iterative import MAX_ROUNDS, not_converged, stored_by_title
from linkrank.operators.rank import DAMPING
from linkrank.sources.staging import drop_saved

ACCURACY = 1e-7
#: Rounds of pushing in one job.
ROUNDS_PER_JOB = 6


def _push(residuals: DataFrame, links: DataFrame, least: float, damping: float) -> DataFrame:
    """One round over ``title, residual, added``: residuals above ``least`` are added to the page and passed on."""
    pushed = F.when(F.abs("residual") > least, F.col("residual")).otherwise(0.0)
    entry = lambda title, residual, added: F.struct(title.alias("title"), residual.alias("residual"), added.alias("added"))
    own = F.array(entry(F.col("title"), F.col("residual") - F.col("pushed"), F.col("added") + F.col("pushed")))
    passed = F.transform("targets", lambda t: entry(t, F.col("pushed") * damping / F.col("divisor"), F.lit(0.0)))
    return (residuals.withColumn("pushed", pushed).join(links, "title", "left")
            .select(F.explode(F.when((F.col("pushed") != 0) & F.col("targets").isNotNull(), F.concat(own, passed)).otherwise(own)).alias("e"))
            .groupBy("e.title").agg(F.sum("e.residual").alias("residual"), F.sum("e.added").alias("added")))


def limit_weights(graph: LinkGraph, saved: DataFrame | None = None, damping: float = DAMPING, accuracy: float = ACCURACY) -> DataFrame:
    """``title, weight``: limit rank times the page count, for each ranked page of ``graph``.

    ``saved`` holds the weights of an earlier state of the wiki, from which the new ones are found.
    """
    vertices = stored_by_title(ranked_vertices(graph.edges, graph.dangling), "vertices")
    # Rank sent to a page that isn't ranked is lost.  A page's targets are those that its own text names.
    live = graph.edges.join(vertices.select(F.col("title").alias("dst")), "dst", "left_semi")
    links = stored_by_title(live.groupBy(F.col("src").alias("title")).agg(F.collect_list("dst").alias("targets"))
                            .join(vertices, "title"), "link_lists")
    if saved is None:
        start = vertices.select("title", F.lit(0.0).alias("weight"))
        residual = vertices.select("title", F.lit(1.0 - damping).alias("residual"))
    else:
        start = stored_by_title(vertices.select("title").join(saved.select("title", "weight"), "title", "left")
                                .select("title", F.coalesce("weight", F.lit(0.0)).alias("weight")), "weights")
        given = (links.join(start, "title").select(F.explode("targets").alias("title"), (F.col("weight") / F.col("divisor")).alias("part"))
                 .groupBy("title").agg(F.sum("part").alias("given")))
        residual = start.join(given, "title", "left").select(
            "title", (F.lit(1.0 - damping) + damping * F.coalesce("given", F.lit(0.0)) - F.col("weight")).alias("residual"))
    least = (1.0 - damping) * accuracy
    # What is left out here and what is left at the end stay within the accuracy together.
    current = stored_by_title(residual.where(F.abs("residual") > least / 10).withColumn("added", F.lit(0.0)), "residuals")
    for _ in range(0, MAX_ROUNDS, ROUNDS_PER_JOB):
        if not current.where(F.abs("residual") > least).head(1):
            break
        before, after = current, current
        for _ in range(ROUNDS_PER_JOB):
            after = _push(after, links, least, damping)
        current = stored_by_title(after, "residuals")
        drop_saved(before)
    else:
        raise not_converged(MAX_ROUNDS)
    return start.join(current, "title", "left").select("title", (F.col("weight") + F.coalesce("added", F.lit(0.0))).alias("weight"))
