"""The whole ranking job: page records to link graph, iterations and reports.

``rank_wiki`` is the library call; ``wiki_pagerank`` runs it over the
``wiki_records`` table of a table folder.  The job

1. scans the records once and builds the GRAPH rule's sets;
2. writes the adjacency list to ``outlinks/`` and the line ``N⇥`` to ``n/``;
3. runs eight damped power iterations;
4. writes, for iterations 1 and 8, the pages ranked above ``5/N``, best
   first, to ``iter1/`` and ``iter8/``.

Any failed stage raises; nothing carries on after an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.operators.graph import LinkGraph, adjacency_list, build_link_graph
from linkrank.session import scratch_path
from linkrank.sources import results
from linkrank.plans.common import records_of

REPORT_ITERATIONS = (1, 8)


def write_graph_results(graph: LinkGraph, output_root: str) -> None:
    """Write ``outlinks/`` and ``n/`` for a built graph."""
    results.write_results(graph.edges.sparkSession, adjacency_list(graph.edges, graph.dangling),
                          graph.n, {}, output_root)


def rank_graph(graph: LinkGraph, output_root: str | None = None,
               iterations: int = rk.ITERATIONS, damping: float = rk.DAMPING,
               report_iterations: Iterable[int] = REPORT_ITERATIONS,
               factor: float = rk.THRESHOLD_FACTOR) -> DataFrame:
    """Rank a built graph; return ``iteration, position, title, rank`` of the reports."""
    report_iterations = tuple(report_iterations)
    prepared = rk.prepare(graph)
    if output_root is not None:
        write_graph_results(graph, output_root)
    vectors = rk.pagerank(prepared, iterations, damping, snapshots=report_iterations)
    reports = []
    for k in report_iterations:
        rep = rk.report(vectors[k], graph.n, factor)
        if output_root is not None:
            results.write_results(graph.edges.sparkSession, None, None, {k: rep}, output_root)
        reports.append(rep.select(F.lit(k).cast("int").alias("iteration"),
                                  F.col("position").cast("int").alias("position"),
                                  "title", "rank"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def rank_wiki(records: DataFrame, output_root: str | None = None,
              iterations: int = rk.ITERATIONS, damping: float = rk.DAMPING,
              report_iterations: Iterable[int] = REPORT_ITERATIONS,
              factor: float = rk.THRESHOLD_FACTOR) -> DataFrame:
    """Run the whole job over raw page records (``rec_id, xml``)."""
    graph = build_link_graph(records)
    return rank_graph(graph, output_root, iterations, damping, report_iterations, factor)


def wiki_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Reports for iterations 1 and 8 over the ``wiki_records`` table of ``root``.

    Result files go to a fresh folder under the checkpoint directory.
    """
    return rank_wiki(records_of(spark, root), scratch_path(spark, "wiki_pagerank"))


# Reference SQL (DuckDB dialect) for the GRAPH rule over a ``wiki_records``
# view: parsed records, N, T, edges, D and the ranked vertices with divisors.
GRAPH_RULE_SQL = r"""
parsed AS MATERIALIZED (
  SELECT rec_id,
         replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title,
         regexp_matches(xml, '(?s)<title>(.*?)</title>') AS has_title,
         CASE WHEN regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>')
              THEN regexp_extract(xml, '(?s)<text[^>]*>(.*?)</text>', 1) END AS body
  FROM wiki_records),
valid AS MATERIALIZED (
  SELECT rec_id, title, body,
         regexp_extract_all(body, '\[\[([^\]]+)\]\]', 1) AS raw
  FROM parsed WHERE has_title AND title <> ''),
total AS (SELECT count(*)::BIGINT AS n FROM valid),
occurrences AS MATERIALIZED (
  SELECT rec_id, title AS src, replace(split_part(replace(x, ' ', '_'), '|', 1), '&amp;', '&') AS dst
  FROM (SELECT rec_id, title, unnest(raw) AS x FROM valid)),
edges AS MATERIALIZED (
  SELECT DISTINCT src, dst FROM occurrences WHERE dst IN (SELECT title FROM valid)),
dangling AS MATERIALIZED (
  SELECT DISTINCT title FROM valid WHERE body IS NOT NULL AND len(raw) = 0),
vertices AS MATERIALIZED (
  SELECT title, count(*)::BIGINT AS divisor
  FROM (SELECT src AS title FROM edges UNION ALL SELECT title FROM dangling)
  GROUP BY title)"""


def pagerank_steps_sql(iterations: int = 8, damping: float = 0.85) -> str:
    """DuckDB CTEs ``r0`` .. ``r<iterations>`` of the RANK rule, after ``GRAPH_RULE_SQL``."""
    steps = ["r0 AS MATERIALIZED (SELECT title, 1::DOUBLE / n AS rank FROM vertices, total)"]
    for k in range(1, iterations + 1):
        steps.append(f"""r{k} AS MATERIALIZED (
  SELECT v.title, {damping}::DOUBLE * coalesce(c.s, 0) + (1 - {damping}::DOUBLE) / n AS rank
  FROM vertices v CROSS JOIN total
  LEFT JOIN (SELECT e.dst, sum(r.rank / u.divisor) AS s
             FROM edges e JOIN r{k - 1} r ON r.title = e.src JOIN vertices u ON u.title = e.src
             GROUP BY e.dst) c ON c.dst = v.title)""")
    return ",\n".join(steps)


# Reference SQL for wiki_pagerank: reports above 5/N after iterations 1 and 8.
WIKI_PAGERANK_SQL = f"""WITH {GRAPH_RULE_SQL},
{pagerank_steps_sql()},
reports AS (
  SELECT 1 AS iteration, title, rank FROM r1, total WHERE rank > 5.0 / n
  UNION ALL
  SELECT 8 AS iteration, title, rank FROM r8, total WHERE rank > 5.0 / n)
SELECT iteration::INTEGER AS iteration,
       (row_number() OVER (PARTITION BY iteration ORDER BY rank DESC, title))::INTEGER AS position,
       title, rank
FROM reports"""
