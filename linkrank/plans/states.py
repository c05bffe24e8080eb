"""Jobs over a saved rank state (the ``rank_state_lines`` table).

A state saved after some iteration holds every ranked page's rank, ``N``
and out-links, which is all a run needs to continue: ``resume_pagerank_from_state``
finishes the iterations, ``power_step_from_state`` runs exactly one, and
``rank_report_from_state`` is the sort job that lists the best pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.plans.common import table_columns
from linkrank.plans.edge_lists import line_problems
from linkrank.session import scratch_path
from linkrank.operators.positions import with_positions
from linkrank.sources import rank_state as rs
from linkrank.sources import results
from linkrank.sources.edge_list import single_page_count
from linkrank.sources.staging import save_bucketed, save_table

RESUME_AFTER = 3


def parsed_state_lines(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, line, good, title, rank, n, outlinks, divisor`` for every row."""
    return rs.parse_state_lines(table_columns(spark, root, "rank_state_lines", ("line_id", "line")))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Write damaged lines with their ``line_id`` to a quarantine folder."""
    return save_table(parsed.where(~F.col("good")).select("line_id", "line"), "quarantine_state")


def state_lines_validation(spark: SparkSession, root: str) -> DataFrame:
    """Damaged and repeated lines of the saved rank state."""
    parsed = parsed_state_lines(spark, root)
    quarantine(parsed)
    return line_problems(parsed)


def load_rank_state(spark: SparkSession, root: str) -> DataFrame:
    """The typed state table: one row per title of the good lines."""
    return rs.good_states(parsed_state_lines(spark, root))


def state_graph(states: DataFrame, partitions: int) -> tuple[rk.RankGraph, DataFrame, DataFrame]:
    """Lay out a loaded state for iteration.

    Returns the graph (links from each title's out-links, vertices with the
    saved divisors), the saved rank vector, and the static part of the
    state (``title, n, outlinks, divisor``) bucketed by title.
    """
    static = save_bucketed(states.select("title", "n", "outlinks", "divisor"), "title",
                           partitions, "state")
    n = single_page_count(static)
    vertices = static.select("title", "divisor")
    links = save_bucketed(static.select(F.col("title").alias("src"), F.explode(F.array_distinct("outlinks")).alias("dst"),
                                        "divisor"), "src", partitions, "links")
    ranks = rk.save_ranks(states.select("title", "rank"), partitions)
    return rk.RankGraph(links=links, vertices=vertices, n=n, partitions=partitions), ranks, static


def with_state(ranks: DataFrame, static: DataFrame) -> DataFrame:
    """``title, rank, n, outlinks, divisor`` from a rank vector and the static state."""
    return ranks.join(static, "title").select("title", "rank", "n", "outlinks", "divisor")


def resume_from_states(states: DataFrame, output_root: str, first: int = RESUME_AFTER + 1,
                       last: int = rk.ITERATIONS, partitions: int | None = None) -> DataFrame:
    """Continue a saved state from iteration ``first`` to ``last``.

    The state after every iteration is written as text to
    ``output_root/state<k>``, so a stopped run can resume from its last
    completed iteration; the report of the last iteration goes to
    ``output_root/iter<last>``.  Returns the last rank vector.
    """
    p = partitions or rk.default_partitions(states.sparkSession)
    graph, ranks, static = state_graph(states, p)

    def save_state(k: int, vector: DataFrame) -> None:
        rs.write_state(with_state(vector, static), f"{output_root}/state{k}")

    final, _ = rk.iterate(graph, ranks, last - first + 1, first=first, on_step=save_state)
    results.write_ranking(rk.report(final, graph.n), f"{output_root}/iter{last}")
    return final


def resume_pagerank_from_state(spark: SparkSession, root: str) -> DataFrame:
    """Finish iterations 4 to 8 from the state saved after iteration 3."""
    parsed = parsed_state_lines(spark, root)
    quarantine(parsed)
    return resume_from_states(rs.good_states(parsed), scratch_path(spark, "resume"))


def power_step_from_state(spark: SparkSession, root: str) -> DataFrame:
    """One power iteration from the saved state, written as a new state."""
    states = load_rank_state(spark, root)
    graph, ranks, static = state_graph(states, rk.default_partitions(spark))
    nxt = with_state(rk.pagerank_step(graph, ranks), static)
    path = scratch_path(spark, "state_next")
    rs.write_state(nxt, path)
    return rs.good_states(rs.parse_state_lines(rs.read_state_lines(spark, path)))


def rank_report_from_state(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the saved state ranked above ``5/N``, best first, as one ordered file."""
    states = load_rank_state(spark, root)
    above = states.where(F.col("rank") > F.lit(rk.THRESHOLD_FACTOR) / F.col("n"))
    # Saved ranks are exact, so only equal values tie.
    best_first = [F.col("rank").desc(), F.col("title")]
    report = save_table(with_positions(above.select("title", "rank"), best_first), "report")
    results.write_ranking(report, f"{scratch_path(spark, 'report')}/iter{RESUME_AFTER}")
    return report.select(F.col("position").cast("int").alias("position"), "title", "rank")


def state_missing_targets(spark: SparkSession, root: str) -> DataFrame:
    """Links of the saved state naming titles without a line, with how many list them."""
    states = load_rank_state(spark, root)
    listed = states.select("title", F.explode("outlinks").alias("target"))
    known = states.select(F.col("title").alias("target"))
    return (listed.join(known, "target", "left_anti")
            .groupBy("target").agg(F.countDistinct("title").alias("listed_by")))


# Reference SQL (DuckDB) over a ``rank_state_lines`` view.
GOOD_STATE_LINES_SQL = r"""
parsed AS (SELECT line_id, line, string_split(line, chr(9)) AS f FROM rank_state_lines),
checked AS (
  SELECT line_id, line, f,
         len(f) >= 4 AND f[1] <> ''
           AND regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(f[2] AS DOUBLE))
           AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) > 0 AS good
  FROM parsed),
states AS (
  SELECT DISTINCT f[1] AS title, CAST(f[2] AS DOUBLE) AS rank, CAST(f[3] AS BIGINT) AS n,
         list_sort(list_filter(f[4:], lambda x: x <> ' ')) AS outlinks, len(f[4:])::BIGINT AS divisor
  FROM checked WHERE good)"""

LOAD_RANK_STATE_SQL = f"WITH {GOOD_STATE_LINES_SQL} SELECT title, rank, n, outlinks, divisor FROM states"

STATE_LINES_VALIDATION_SQL = f"""WITH {GOOD_STATE_LINES_SQL},
firsts AS (SELECT line, min(line_id) AS first_id FROM checked WHERE good GROUP BY line)
SELECT line_id, 'damaged' AS problem FROM checked WHERE NOT coalesce(good, false)
UNION ALL
SELECT c.line_id, 'repeat' AS problem FROM checked c JOIN firsts f ON c.line = f.line
WHERE c.good AND c.line_id <> f.first_id"""

STATE_MISSING_TARGETS_SQL = f"""WITH {GOOD_STATE_LINES_SQL},
listed AS (SELECT title, unnest(outlinks) AS target FROM states)
SELECT target, count(DISTINCT title)::BIGINT AS listed_by FROM listed
WHERE target NOT IN (SELECT title FROM states) GROUP BY target"""

RANK_REPORT_FROM_STATE_SQL = f"""WITH {GOOD_STATE_LINES_SQL}
SELECT (row_number() OVER (ORDER BY rank DESC, title))::INTEGER AS position, title, rank
FROM states WHERE rank > 5.0 / n"""


def resume_sql(first: int = RESUME_AFTER + 1, last: int = rk.ITERATIONS, damping: float = 0.85) -> str:
    """DuckDB SQL of the RANK rule continued from the saved state."""
    steps = [f"r{first - 1} AS MATERIALIZED (SELECT title, rank FROM states)"]
    for k in range(first, last + 1):
        steps.append(f"""r{k} AS MATERIALIZED (
  SELECT v.title, {damping}::DOUBLE * coalesce(c.s, 0) + (1 - {damping}::DOUBLE) / v.n AS rank
  FROM states v
  LEFT JOIN (SELECT e.dst, sum(r.rank / u.divisor) AS s
             FROM edges e JOIN r{k - 1} r ON r.title = e.src JOIN states u ON u.title = e.src
             GROUP BY e.dst) c ON c.dst = v.title)""")
    return f"""WITH {GOOD_STATE_LINES_SQL},
edges AS MATERIALIZED (SELECT title AS src, unnest(outlinks) AS dst FROM states),
{",".join(steps)}
SELECT title, rank FROM r{last}"""


RESUME_PAGERANK_FROM_STATE_SQL = resume_sql()
