"""Damped power iteration over a resolved link graph (the RANK rule).

::

    r_0(v) = 1/N                                              for v in V
    r_k(v) = d * sum_{(u,v) in E} r_{k-1}(u) / divisor(u) + (1-d)/N   for v in V

Rank sent to a title outside ``V`` is lost, and so is the share a dangling
page keeps for its placeholder link; ranks need not sum to 1.

Physical plan of one step.  ``links`` (``src, dst, divisor``) is stored as a
table bucketed by ``src`` and ``vertices`` (``title, divisor``) as one
bucketed by ``title``, both with the same bucket count, which is also the
shuffle partition count.  The rank vector comes out of the previous step
partitioned by ``title``, so

1. ``links JOIN ranks ON src = title`` needs no exchange;
2. ``GROUP BY dst`` is the one exchange per step, partially aggregated on
   the map side, so a hub target sends one row per map task, not one per
   in-link;
3. ``vertices LEFT JOIN incoming`` is co-partitioned again and needs no
   exchange, and its output keeps the ``title`` partitioning for step 1 of
   the next iteration.

The rank vector is used once per step, so the plan grows linearly, and it is
saved as a bucketed table every few steps (and at every kept iteration), so
a lost executor costs at most that many steps of recomputation.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.order import rank_order
from linkrank.operators.graph import LinkGraph, ranked_vertices
from linkrank.operators.positions import with_positions
from linkrank.sources.staging import finished_folders, save_bucketed

DAMPING = 0.85
ITERATIONS = 8
THRESHOLD_FACTOR = 5.0
SNAPSHOTS = (1, 8)


@dataclass
class RankGraph:
    """A link graph laid out for iteration.

    ``links``: ``src, dst, divisor`` partitioned by ``src``;
    ``vertices``: ``title, divisor`` partitioned by ``title``; ``n``: ``N``.
    """

    links: DataFrame
    vertices: DataFrame
    n: int
    partitions: int


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save_ranks(ranks: DataFrame, partitions: int, path: str | None = None) -> DataFrame:
    """Store a rank vector as a table bucketed by ``title``."""
    return save_bucketed(ranks, "title", partitions, "ranks", path)


def saved_ranks(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """The last step that a converging run saved in ``folder`` and its vector; ``(0, None)`` if there is none."""
    steps = [name for name in finished_folders(spark, folder) if name.startswith("step")]
    if not steps:
        return 0, None
    last = max(steps, key=_step_of)
    return _step_of(last), spark.read.schema("title string, rank double").parquet(f"{folder}/{last}")


def _step_of(name: str) -> int:
    return int(name.removeprefix("step").split("-")[0])


def prepare(graph: LinkGraph, partitions: int | None = None) -> RankGraph:
    """Lay out ``graph`` for iteration (see the module notes).

    The edges are computed once and stored bucketed by ``src``;
    ``graph.edges`` is switched to that table, so later uses of the graph
    (the adjacency export, say) read it instead of rebuilding the edges.
    The divisors are an aggregate per source over that table and the links
    a join of the two, neither of which needs a shuffle of the edges.
    """
    spark = graph.edges.sparkSession
    p = partitions or default_partitions(spark)
    graph.edges = save_bucketed(graph.edges.select("src", "dst"), "src", p, "edges")
    vertices = save_bucketed(ranked_vertices(graph.edges, graph.dangling), "title", p, "vertices")
    by_src = vertices.select(F.col("title").alias("src"), "divisor")
    links = save_bucketed(graph.edges.join(by_src, "src"), "src", p, "links")
    return RankGraph(links=links, vertices=vertices, n=graph.n, partitions=p)


def init_ranks(vertices: DataFrame, n: int) -> DataFrame:
    """``title, rank`` with rank ``1/N`` for every title in ``vertices``."""
    if n <= 0:
        return vertices.select("title", F.lit(None).cast("double").alias("rank")).limit(0)
    return vertices.select("title", F.lit(1.0 / n).alias("rank"))


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dst, contribution``: the rank each edge carries, ``rank(src)/divisor(src)``."""
    sources = ranks.select(F.col("title").alias("src"), "rank")
    return (links.join(sources, "src")
            .select("src", "dst", (F.col("rank") / F.col("divisor")).alias("contribution")))


def incoming_rank(contributions: DataFrame) -> DataFrame:
    """``title, total``: summed contributions per target (map-side combined)."""
    return contributions.groupBy(F.col("dst").alias("title")).agg(
        F.sum("contribution").alias("total"))


def rank_update(vertices: DataFrame, incoming: DataFrame, n: int,
                damping: float = DAMPING) -> DataFrame:
    """``title, rank`` for every vertex: damped incoming total plus ``(1-d)/N``.

    Vertices that received nothing keep the floor; totals sent to titles
    that are not vertices are dropped.
    """
    received = incoming.select(F.col("title").alias("dst"), "total")
    joined = vertices.join(received, vertices["title"] == received["dst"], "left")
    floor = (1.0 - damping) / n if n else 0.0      # without pages there is no vertex either
    rank = F.lit(damping) * F.coalesce(F.col("total"), F.lit(0.0)) + F.lit(floor)
    return joined.select(vertices["title"], rank.alias("rank"))


def pagerank_step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One power iteration from any rank vector over ``graph``'s vertices."""
    incoming = incoming_rank(rank_contributions(graph.links, ranks))
    return rank_update(graph.vertices, incoming, graph.n, damping)


def iterate(graph: RankGraph, ranks: DataFrame, steps: int, damping: float = DAMPING,
            keep: Iterable[int] = (), first: int = 1, checkpoint_every: int = 4,
            on_step=None) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Run ``steps`` power iterations starting from ``ranks``.

    Iterations are numbered from ``first``.  Returns the last vector and the
    materialized vectors of the iterations listed in ``keep``.  ``on_step``,
    when given, is called with ``(k, ranks)`` after each materialized step,
    for example to save the state.
    """
    keep = set(keep)
    kept: dict[int, DataFrame] = {}
    for k in range(first, first + steps):
        ranks = pagerank_step(graph, ranks, damping)
        last = k == first + steps - 1
        if k in keep or last or on_step is not None or (k - first + 1) % checkpoint_every == 0:
            ranks = save_ranks(ranks, graph.partitions)
            if on_step is not None:
                on_step(k, ranks)
        if k in keep:
            kept[k] = ranks
    return ranks, kept


def pagerank(graph: RankGraph, iterations: int = ITERATIONS, damping: float = DAMPING,
             snapshots: Iterable[int] = SNAPSHOTS) -> dict[int, DataFrame]:
    """Rank vectors (``title, rank``) after each iteration in ``snapshots``."""
    if graph.n <= 0:
        empty = init_ranks(graph.vertices, graph.n)
        return {k: empty for k in snapshots}
    start = init_ranks(graph.vertices, graph.n)
    keep = [k for k in snapshots if 1 <= k <= iterations]
    _, kept = iterate(graph, start, iterations, damping, keep=keep)
    if 0 in snapshots:
        kept[0] = start
    return kept


def snapshots_frame(vectors: dict[int, DataFrame]) -> DataFrame:
    """``iteration, title, rank`` rows of several rank vectors."""
    frames = [df.select(F.lit(k).cast("int").alias("iteration"), "title", "rank")
              for k, df in sorted(vectors.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rank_threshold(ranks: DataFrame, n: int, factor: float = THRESHOLD_FACTOR) -> DataFrame:
    """Ranks strictly above ``factor / N``."""
    if n <= 0:
        return ranks.limit(0)
    return ranks.where(F.col("rank") > F.lit(factor / n))


def sort_ranks(ranks: DataFrame, position: str = "position") -> DataFrame:
    """``position, title, rank``: best first, ties broken by title.

    Ranks equal to about 12 significant digits count as tied.  Positions
    are numbered by a distributed range sort, not in one task.
    """
    return with_positions(ranks, rank_order(F.col("rank"), F.col("title")), position) \
        .select(position, "title", "rank")


def report(ranks: DataFrame, n: int, factor: float = THRESHOLD_FACTOR) -> DataFrame:
    """``position, title, rank`` of the pages above ``factor / N``, best first."""
    return sort_ranks(rank_threshold(ranks, n, factor))


def rank_change(new: DataFrame, old: DataFrame) -> DataFrame:
    """Frame of ``title, rank, change`` where ``change = |new - old|``."""
    previous = old.select("title", F.col("rank").alias("old"))
    return new.join(previous, "title", "left").select(
        "title", "rank", F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))).alias("change"))


def iterate_until_converged(graph: RankGraph, ranks: DataFrame, step, tolerance: float = 1e-10,
                            max_iterations: int = 200, folder: str | None = None) -> tuple[DataFrame, int]:
    """Apply ``step(ranks)`` until the L1 change of a step is below ``tolerance``.

    Steps run in chunks, one job per chunk: the chunk's steps are chained in
    one plan, the last step's vector is saved as a bucketed table, and the
    L1 change of that last step is gathered by an ``Observation`` on the
    same write.  (The second use of the next-to-last vector reuses its
    shuffle, so nothing is computed twice.)  The change of a contraction
    falls geometrically, so after two chunks the observed rate predicts how
    many steps remain; each chunk covers half of that, and chunks near the
    end are two steps long, so the reported step count is at most one past
    the first step whose change is below ``tolerance``.  Should a longer chunk
    end below it, the chunk is repeated from its start with half its length.

    Given a ``folder``, each chunk's vector is saved there under its step, and a run that was
    stopped goes on from the last of them; it has to be a run over the same graph.
    Returns the last vector and the number of steps taken.
    """
    k, saved = saved_ranks(ranks.sparkSession, folder) if folder else (0, None)
    current = save_ranks(ranks if saved is None else saved, graph.partitions)
    chunk, last_change = 2, None
    while k < max_iterations:
        size = max(1, min(chunk, max_iterations - k))
        before = current
        for _ in range(size - 1):
            before = step(before)
        observed = Observation(f"change_{k + size}")
        changed = rank_change(step(before), before).observe(
            observed, F.coalesce(F.sum("change"), F.lit(0.0)).alias("l1"))
        after = save_ranks(changed.select("title", "rank"), graph.partitions,
                           f"{folder}/step{k + size}-{uuid.uuid4().hex}" if folder else None)
        change = observed.get["l1"]
        if change < tolerance and size > 2:
            # Some step inside the chunk may have been the last: go back and look closer.
            chunk, last_change = size // 2, None
            continue
        current = after
        k += size
        if change < tolerance:
            return current, k
        chunk = 2
        if last_change is not None and 0.0 < change < last_change:
            rate = (change / last_change) ** (1.0 / size)
            remaining = math.log(tolerance / change) / math.log(rate)
            chunk = int(max(2, min(16, remaining // 2)))
        last_change = change
    return current, k


def pagerank_until_converged(graph: RankGraph, damping: float = DAMPING, tolerance: float = 1e-10,
                             max_iterations: int = 200, folder: str | None = None) -> tuple[DataFrame, int]:
    """The RANK rule from ``1/N``, iterated until the L1 change drops below ``tolerance``.

    ``folder`` is where a stopped run finds its last vector again.
    """
    start = init_ranks(graph.vertices, graph.n)
    if graph.n <= 0:
        return start, 0
    return iterate_until_converged(graph, start, lambda r: pagerank_step(graph, r, damping),
                                   tolerance, max_iterations, folder)
