"""Iterative graph algorithms as loops of joins and aggregates.

Every algorithm keeps one row per node in a *state* frame keyed by
``title`` and advances it with a step built from joins and map-side-combined
aggregates.  The state is saved as a table bucketed by ``title`` after every
round (or chunk of rounds), which cuts the lineage, survives executor loss,
and lets the next round join the state to edge tables bucketed by the same
key without a shuffle.  The number of changed nodes (or the size of the
change) is gathered with an ``Observation`` on that same write, so each
round is one job and nothing is collected but one number.

No algorithm here gathers a node's neighbourhood into one row: messages
along edges are aggregated per target, so a hub receives one partial
aggregate per map task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from linkrank.operators.components import component_stars
from linkrank.sources.staging import drop_saved, save_bucketed, save_table

# Rounds after which a numeric loop is given up with an error.
MAX_ROUNDS = 2000
# Rounds of a ranking by seed whose changes are weighted together.
COMBINED_ROUNDS = 6


def partitions_of(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def save_state(state: DataFrame, name: str = "state") -> DataFrame:
    """Store a per-node state bucketed by ``title``."""
    return save_bucketed(state, "title", partitions_of(state), name)


def not_converged(rounds: int) -> RuntimeError:
    return RuntimeError(f"no convergence within {rounds} rounds")


def until_stable(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, int]:
    """Apply ``step`` until no row changes; return the state and the rounds run.

    ``step(state)`` returns the next state with an extra boolean column
    ``_changed`` marking the rows that changed in that round.
    """
    current = save_state(state)
    for k in itertools.count(1):
        observed = Observation(f"changed_{k}")
        nxt = step(current).observe(observed, F.sum(F.col("_changed").cast("long")).alias("c"))
        before, current = current, save_state(nxt.drop("_changed"))
        changed = observed.get["c"]
        drop_saved(before)
        if not changed:
            return current, k


def until_converged(state: DataFrame, step: Callable[[DataFrame], DataFrame], value_cols: list[str],
                    tolerance: float, max_rounds: int = MAX_ROUNDS, chain: bool = False,
                    keys: list[str] | None = None) -> tuple[DataFrame, int]:
    """Apply ``step`` until the L1 change of ``value_cols`` in one round is below ``tolerance``.

    Without ``chain`` every round's state is saved.  With ``chain``, rounds
    run in chunks chained in one plan and only the last round of a chunk is
    compared with the one before it; the change shrinks geometrically, so
    the observed rate sets the next chunk to half of the rounds it predicts
    are left.  Chaining is only for steps that read the state once: a step
    that reads it twice (a global sum next to a join, say) would double the
    plan with every chained round.  ``keys`` identify a row (``title`` by
    default); rows missing from the earlier round count as 0 there.
    """
    keys = keys or ["title"]
    current = save_state(state)
    k, chunk, last_change = 0, 2 if chain else 1, None
    while k < max_rounds:
        size = max(1, min(chunk, max_rounds - k))
        before = current
        for _ in range(size - 1):
            before = step(before)
        after = step(before)
        old = before.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in value_cols])
        joined = after.join(old, keys, "left")
        diff = sum(F.abs(F.col(c) - F.coalesce(F.col(f"_old_{c}"), F.lit(0.0))) for c in value_cols)
        observed = Observation(f"change_{k + size}")
        nxt = joined.select(*after.columns, diff.alias("_diff")).observe(
            observed, F.coalesce(F.sum("_diff"), F.lit(0.0)).alias("l1"))
        current = save_state(nxt.drop("_diff"))
        k += size
        change = observed.get["l1"]
        if change < tolerance:
            return current, k
        if chain and last_change is not None and 0.0 < change < last_change:
            rate = (change / last_change) ** (1.0 / size)
            remaining = math.log(tolerance / change) / math.log(rate)
            chunk = int(max(2, min(16, remaining // 2)))
        last_change = change
    raise not_converged(max_rounds)


def both_ways(edges: DataFrame) -> DataFrame:
    """``title, nbr``: distinct undirected neighbours, self-links dropped."""
    forward = edges.select(F.col("src").alias("title"), F.col("dst").alias("nbr"))
    backward = edges.select(F.col("dst").alias("title"), F.col("src").alias("nbr"))
    return forward.unionByName(backward).where(F.col("title") != F.col("nbr")).distinct()


def stored_by_title(df: DataFrame, name: str) -> DataFrame:
    return save_bucketed(df, "title", partitions_of(df), name)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, component``: smallest title of each weakly connected component.

    The rounds grow with the logarithm of the longest path (see
    ``linkrank.operators.components``).
    """
    stars = component_stars(edges)
    return (nodes.select("title").distinct().join(stars, F.col("title") == F.col("node"), "left")
            .select("title", F.coalesce("component", "title").alias("component")))


def bfs_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``title, hops``: fewest directed hops from the nearest source.

    Each round expands only the current frontier, and titles already
    reached are removed with an anti-join against the bucketed table of
    reached titles.
    """
    out = save_bucketed(edges.select(F.col("src").alias("title"), "dst").distinct(),
                        "title", partitions_of(edges), "out_edges")
    reached = stored_by_title(sources.select("title").distinct()
                              .select("title", F.lit(0).alias("hops")), "reached")
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (out.join(frontier.select("title"), "title")
               .select(F.col("dst").alias("title")).distinct()
               .join(reached.select("title"), "title", "left_anti")
               .select("title", F.lit(hops).alias("hops")))
        observed = Observation(f"frontier_{hops}")
        frontier = stored_by_title(nxt.observe(observed, F.count(F.lit(1)).alias("n")), "frontier")
        if not observed.get["n"]:
            return reached.select("title", F.col("hops").cast("int").alias("hops"))
        reached = stored_by_title(reached.unionByName(frontier), "reached")


def label_propagation(nodes: DataFrame, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``title, community`` after ``rounds`` synchronous rounds of label propagation.

    A node takes the label most frequent among its neighbours' previous
    labels, ties going to the smallest label; a node without neighbours
    keeps its own.  Label counts are aggregated per (node, label) before
    the per-node choice, so a hub's neighbourhood is never gathered.
    """
    # Stored by neighbour: votes are joined where they are, and only their counts move.
    nbrs = save_bucketed(both_ways(edges), "nbr", partitions_of(edges), "neighbours")
    labels = stored_by_title(nodes.select("title", F.col("title").alias("label")).distinct(), "labels")
    for _ in range(rounds):
        votes = (nbrs.join(labels.select(F.col("title").alias("nbr"), F.col("label").alias("vote")), "nbr")
                 .groupBy("title", "vote").agg(F.count(F.lit(1)).alias("n")))
        best = votes.groupBy("title").agg(
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("vote").alias("vote"))).alias("b"))
        labels = stored_by_title(labels.join(best, "title", "left")
                                 .select("title", F.coalesce("b.vote", "label").alias("label")), "labels")
    return labels.select("title", F.col("label").alias("community"))


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, core``: k-core number of each node of the undirected simple graph.

    Distributed h-index iteration: every node starts at its degree and
    repeatedly lowers its value to the h-index of its neighbours' values,
    which converges to the core number.  The h-index is computed from a
    per-node histogram of neighbour values (at most one row per distinct
    value), not from a gathered neighbour list.
    """
    nbrs = save_bucketed(both_ways(edges), "nbr", partitions_of(edges), "neighbours")
    degree = nbrs.groupBy("title").agg(F.count(F.lit(1)).alias("core"))
    start = (nodes.select("title").distinct().join(degree, "title", "left")
             .select("title", F.coalesce("core", F.lit(0)).cast("long").alias("core")))

    def step(cores: DataFrame) -> DataFrame:
        offers = nbrs.join(cores.select(F.col("title").alias("nbr"), F.col("core").alias("v")), "nbr")
        capped = (offers.join(cores.select("title", F.col("core").alias("own")), "title")
                  .select("title", F.least("v", "own").alias("v")))
        hist = capped.groupBy("title", "v").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("title").orderBy(F.col("v").desc())
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        h = (hist.select("title", F.least(F.col("v"), at_least).alias("h"))
             .groupBy("title").agg(F.max("h").alias("h")))
        return (cores.join(h, "title", "left")
                .select("title", F.least("core", F.coalesce("h", F.lit(0))).cast("long").alias("core"),
                        (F.coalesce("h", F.lit(0)) < F.col("core")).alias("_changed")))

    cores, _ = until_stable(start, step)
    return cores.select("title", F.col("core").cast("int").alias("core"))


def hits(edges: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """``title, hub, authority``: HITS scores at the fixed point.

    authority = unit(A^T hub) and hub = unit(A authority), for the titles in
    any edge.  The state is the unit hub vector; a round computes the
    authorities from it, then the new hubs, each scaled by a scalar
    subquery of its norm, and saves the hubs.  Stops when the hub vector
    moves less than ``tolerance`` (L1) in a round.
    """
    p = partitions_of(edges)
    by_src = save_bucketed(edges.select(F.col("src").alias("title"), "dst"), "title", p, "by_src")
    by_dst = save_bucketed(edges.select(F.col("dst").alias("title"), "src"), "title", p, "by_dst")
    # The node set comes from the unbucketed edges: a union of two bucketed
    # scans keeps each side's bucketing, and a distinct over it would only
    # deduplicate within each side.
    ends = edges.select(F.col("src").alias("title")).unionByName(edges.select(F.col("dst").alias("title")))
    nodes = stored_by_title(ends.distinct(), "hits_nodes")
    if nodes.count() == 0:
        return nodes.select("title", F.lit(0.0).alias("hub"), F.lit(0.0).alias("authority"))

    def authority(hub: DataFrame) -> DataFrame:
        return (by_src.join(hub, "title").groupBy(F.col("dst").alias("title"))
                .agg(F.sum("hub").alias("authority")))

    def hub_of(auth: DataFrame) -> DataFrame:
        return (by_dst.join(auth, "title").groupBy(F.col("src").alias("title"))
                .agg(F.sum("authority").alias("hub")))

    def unit(df: DataFrame, col: str) -> DataFrame:
        full = nodes.join(df, "title", "left").select("title", F.coalesce(col, F.lit(0.0)).alias(col))
        norm = full.agg(F.sqrt(F.sum(F.col(col) * F.col(col)))).scalar()
        return full.select("title", (F.col(col) / norm).alias(col))

    hub = stored_by_title(nodes.select("title", F.lit(1.0).alias("hub")), "hub")
    for rounds in range(1, MAX_ROUNDS + 1):
        fresh = unit(hub_of(unit(authority(hub), "authority")), "hub")
        old = hub.select("title", F.col("hub").alias("_old"))
        observed = Observation(f"hits_{rounds}")
        moved = (fresh.join(old, "title", "left")
                 .select("title", "hub", F.abs(F.col("hub") - F.coalesce("_old", F.lit(0.0))).alias("_d"))
                 .observe(observed, F.sum("_d").alias("l1")))
        hub = stored_by_title(moved.drop("_d"), "hub")
        if observed.get["l1"] < tolerance:
            break
    else:
        raise not_converged(MAX_ROUNDS)
    auth = unit(authority(hub), "authority")
    return hub.join(auth, "title").select("title", "hub", "authority")


def rank_tolerance(nodes: int, damping: float = 0.85) -> float:
    """L1 change of one round at which a damped iteration has settled for 1e-6 relative accuracy.

    Rounding alone changes a vector of sum 1 by some 1e-16, so no less is asked for.
    """
    return max(1e-8 * (1.0 - damping) / max(nodes, 1), 1e-15)


def rank_links(edges: DataFrame, partitions: int) -> DataFrame:
    """``title (= src), dst, out``: edges with their source's out-degree, bucketed by source."""
    out = edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("out"))
    return save_bucketed(edges.select(F.col("src").alias("title"), "dst").join(out, "title"),
                         "title", partitions, "links")


def teleport_pagerank(nodes: DataFrame, edges: DataFrame, teleport: DataFrame | None = None,
                      damping: float = 0.85, tolerance: float | None = None) -> DataFrame:
    """``title, rank``: damped ranking over ``nodes`` that redistributes lost rank.

    ``teleport`` (``title, share``, shares summing to 1) is where random
    jumps go, and where the rank of titles without out-links goes; without
    it both go uniformly to all nodes (textbook PageRank).

    Because lost rank goes where the jumps go, the fixed point is the
    solution ``x`` of ``x = (1-d) s + d P x`` in which that rank is simply
    dropped, divided by its sum (a known identity for PageRank with
    dangling nodes).  So a round reads the vector once and needs no global
    sum; rounds chain in one plan, and the single sum is taken at the end.
    """
    p = partitions_of(nodes)
    node_set = stored_by_title(nodes.select("title").distinct(), "nodes")
    count = node_set.count()
    if count == 0:
        return node_set.select("title", F.lit(0.0).alias("rank"))
    links = rank_links(edges, p)
    if teleport is None:
        base = node_set.select("title", F.lit(1.0 / count).alias("share"))
    else:
        base = node_set.join(teleport.select("title", "share"), "title", "left").select(
            "title", F.coalesce("share", F.lit(0.0)).alias("share"))
    base = stored_by_title(base, "teleport")

    def step(x: DataFrame) -> DataFrame:
        incoming = (links.join(x, "title").groupBy(F.col("dst").alias("title"))
                    .agg(F.sum(F.col("rank") / F.col("out")).alias("t")))
        value = F.lit(1.0 - damping) * F.col("share") + F.lit(damping) * F.coalesce("t", F.lit(0.0))
        return base.join(incoming, "title", "left").select("title", value.alias("rank"))

    tol = tolerance if tolerance is not None else rank_tolerance(count, damping)
    x, _ = until_converged(base.select("title", F.col("share").alias("rank")), step, ["rank"], tol,
                           chain=True)
    total = x.agg(F.sum("rank")).scalar()
    return x.select("title", (F.col("rank") / total).alias("rank"))


def least_change_weights(products: Column) -> Column:
    """Weights of successive changes that, added to the ranks, leave the smallest change (least squares).

    ``products`` are the scalar products of all changes with each other, row by row.
    """
    def solve(products):
        size = math.isqrt(len(products))
        drops = np.eye(size, size - 1) - np.eye(size, size - 1, -1)
        by_change = drops.T @ np.reshape(products, (size, size))
        matrix, target = by_change @ drops, by_change[:, 0]
        scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1.0))
        return (np.linalg.lstsq(matrix / np.outer(scale, scale), target / scale, rcond=1e-13)[0] / scale).tolist()

    return F.udf(solve, "array<double>")(products)


def seeded_pagerank(nodes: DataFrame, edges: DataFrame, seeds: DataFrame,
                    damping: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """``seed, title, rank``: personalized ranking for each seed separately, in one loop.

    The state holds one row per (seed, reached title), so all seeds advance
    together; rows appear only where a seed's walk can reach.  Rank of
    titles without out-links returns to the seed; as in
    ``teleport_pagerank`` it is dropped during the rounds and restored by
    dividing each seed's vector by its sum at the end.

    Plain rounds add up the changes they make, each about ``damping`` times
    the one before.  Here every ``COMBINED_ROUNDS`` changes of a seed are
    added with the weights that leave the smallest next change, or with
    weights of 1, as plain rounds would, where that leaves less.  So it never
    takes more rounds than plain ones, and mostly a fifth of them.
    """
    titles = reduce(DataFrame.unionByName, [nodes.select("title"), seeds.select(F.col("seed").alias("title")),
                                            edges.select(F.col("src").alias("title")), edges.select(F.col("dst").alias("title"))])
    pages = save_table(titles.distinct().withColumn("page", F.monotonically_increasing_id()), "pages")
    numbered = (edges.join(pages.select(F.col("title").alias("src"), "page"), "src")
                .join(pages.select(F.col("title").alias("dst"), F.col("page").alias("next")), "dst"))
    stored = rank_links(numbered.select(F.col("page").alias("src"), F.col("next").alias("dst")), partitions_of(nodes))
    links = stored.select(F.col("title").alias("page"), F.col("dst").alias("next"), (F.lit(damping) / F.col("out")).alias("part"))
    start = seeds.select(F.col("seed").alias("title")).distinct().join(pages, "title")
    state = save_table(start.select(F.col("page").alias("seed"), "page", F.lit(0.0).alias("rank"), F.lit(1.0 - damping).alias("change")), "state")
    columns = [F.col(f"change_{i}") for i in range(COMBINED_ROUNDS + 1)]

    def left(weights: Column) -> Column:
        return columns[0] - sum(weights[i] * (a - b) for i, (a, b) in enumerate(itertools.pairwise(columns)))

    for _ in range(0, MAX_ROUNDS, COMBINED_ROUNDS):
        changes = [state.select("seed", "page", "change")]
        for _ in range(COMBINED_ROUNDS):
            changes.append(save_table(links.join(changes[-1], "page").groupBy("seed", F.col("next").alias("page"))
                                      .agg(F.sum(F.col("change") * F.col("part")).alias("change")), "change"))
        rows = reduce(DataFrame.unionByName, [c.select("seed", "page", F.lit(0.0).alias("rank"), "change", F.lit(i).alias("round"))
                                              for i, c in enumerate(changes)],
                      state.select("seed", "page", "rank", F.lit(0.0).alias("change"), F.lit(0).alias("round")))
        aligned = save_table(rows.groupBy("seed", "page").agg(F.sum("rank").alias("rank"), *[
            F.sum(F.when(F.col("round") == i, F.col("change")).otherwise(0.0)).alias(f"change_{i}") for i in range(len(columns))]), "changes")
        products = aligned.groupBy("seed").agg(F.array(*[F.sum(a * b) for a in columns for b in columns]).alias("products"))
        weights = save_table(products.select("seed", least_change_weights(F.col("products")).alias("weights")), "weights")
        plain = F.array(*[F.lit(1.0)] * COMBINED_ROUNDS)
        better = (aligned.join(weights, "seed").groupBy("seed", "weights")
                  .agg((F.sum(F.abs(left(F.col("weights")))) < F.sum(F.abs(columns[-1]))).alias("better")))
        chosen = save_table(better.select("seed", F.when(F.col("better"), F.col("weights")).otherwise(plain).alias("weights")), "weights")
        observed = Observation()
        added = sum(F.col("weights")[i] * c for i, c in enumerate(columns[:-1]))
        after = save_table(aligned.join(chosen, "seed")
                           .select("seed", "page", (F.col("rank") + added).alias("rank"), left(F.col("weights")).alias("change"))
                           .observe(observed, F.coalesce(F.sum(F.abs("change")), F.lit(0.0)).alias("l1")), "state")
        for used in (state, *changes[1:], aligned, weights, chosen):
            drop_saved(used)
        state = after
        if observed.get["l1"] < tolerance:
            break
    else:
        raise not_converged(MAX_ROUNDS)
    drop_saved(stored)
    totals = state.groupBy("seed").agg(F.sum("rank").alias("total")).join(
        pages.select(F.col("page").alias("seed"), F.col("title").alias("seed_title")), "seed")
    return state.join(totals, "seed").join(pages, "page").select(
        F.col("seed_title").alias("seed"), "title", (F.col("rank") / F.col("total")).alias("rank"))


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, component``: smallest title of each strongly connected component.

    Forward-backward colouring.  Titles without an in-edge or an out-edge
    among the remaining ones are their own component and are trimmed first.
    Then each title takes the smallest title that reaches it (forward
    minimum propagation); a title whose colour is itself is a root, and the
    titles of its colour that reach it backwards form its component, whose
    smallest title is the root.  Found components are removed, edges between
    colours are dropped, and the loop repeats on what is left.
    """
    p = partitions_of(nodes)
    active = stored_by_title(nodes.select("title").distinct(), "scc_nodes")
    links = save_bucketed(edges.where(F.col("src") != F.col("dst"))
                          .select(F.col("src").alias("title"), "dst").distinct(), "title", p, "scc_links")
    found: list[DataFrame] = []
    while True:
        # Trim titles that cannot be on a cycle among the remaining ones.
        while True:
            has_out = links.select("title").distinct()
            has_in = links.select(F.col("dst").alias("title")).distinct()
            keep = active.join(has_out, "title", "left_semi").join(has_in, "title", "left_semi")
            observed = Observation("trim")
            kept = stored_by_title(keep.observe(observed, F.count(F.lit(1)).alias("n")), "scc_nodes")
            trimmed = active.join(kept, "title", "left_anti")
            found.append(save_state(trimmed.select("title", F.col("title").alias("component")), "scc_found"))
            removed = active.count() - observed.get["n"]
            active = kept
            links = save_bucketed(links.join(active, "title", "left_semi")
                                  .join(active.select(F.col("title").alias("dst")), "dst", "left_semi")
                                  .select("title", "dst"), "title", p, "scc_links")
            if removed == 0:
                break
        if active.count() == 0:
            break

        def forward(colors: DataFrame) -> DataFrame:
            offers = (links.join(colors, "title").groupBy(F.col("dst").alias("title"))
                      .agg(F.min("color").alias("best")))
            return colors.join(offers, "title", "left").select(
                "title", F.least("color", F.coalesce("best", "color")).alias("color"),
                F.coalesce(F.col("best") < F.col("color"), F.lit(False)).alias("_changed"))

        colors, _ = until_stable(active.select("title", F.col("title").alias("color")), forward)
        same = (links.join(colors, "title")
                .join(colors.select(F.col("title").alias("dst"), F.col("color").alias("dst_color")), "dst")
                .where(F.col("color") == F.col("dst_color")).select("title", "dst"))
        reverse = save_bucketed(same.select(F.col("dst").alias("title"), F.col("title").alias("src")),
                                "title", p, "scc_reverse")

        def backward(state: DataFrame) -> DataFrame:
            reached = state.where("reached").select("title")
            offers = reverse.join(reached, "title").select(F.col("src").alias("title")).distinct() \
                .withColumn("hit", F.lit(True))
            return state.join(offers, "title", "left").select(
                "title", "color", (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached"),
                (~F.col("reached") & F.coalesce("hit", F.lit(False))).alias("_changed"))

        start = colors.select("title", "color", (F.col("title") == F.col("color")).alias("reached"))
        marked, _ = until_stable(start, backward)
        done = marked.where("reached").select("title", F.col("color").alias("component"))
        found.append(save_state(done, "scc_found"))
        active = stored_by_title(marked.where(~F.col("reached")).select("title"), "scc_nodes")
        links = save_bucketed(same.join(active, "title", "left_semi")
                              .join(active.select(F.col("title").alias("dst")), "dst", "left_semi"),
                              "title", p, "scc_links")
        if active.count() == 0:
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
