"""Jobs over the resolved link graph of the page records, and its rankings.

Each ``name(spark, root)`` builds the GRAPH rule's sets from the
``wiki_records`` table of ``root`` (one scan) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import analysis as an
from linkrank.operators import graph as gr
from linkrank.operators import labels as lb
from linkrank.operators import rank as rk
from linkrank.operators import records as rec
from linkrank.operators import redirects as rd
from linkrank.operators import revisions as rv
from linkrank.operators import related as rl
from linkrank.operators import search as sr
from linkrank.plans.common import graph_of, records_of
from linkrank.plans.wiki import GRAPH_RULE_SQL, pagerank_steps_sql
from linkrank.session import scratch_path
from linkrank.sources import edge_list, rank_state, results
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table


def build_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Distinct live edges, saved as ``src⇥dst⇥N`` text with flag lines for D.

    The edge list (and a ``src⇥<NoOutLinkFlag>⇥N`` line per dangling title)
    goes to a fresh folder under the checkpoint directory; the edges are
    returned.
    """
    graph = graph_of(spark, root)
    edges = save_table(graph.edges)
    edge_list.write_edge_list(edges, graph.dangling, graph.n, scratch_path(spark, "edge_list"))
    return edges.select("src", "dst")


def dangling_pages(spark: SparkSession, root: str) -> DataFrame:
    """Titles with a text body that holds no link at all (the set D)."""
    return graph_of(spark, root).dangling


def ranked_vertices(spark: SparkSession, root: str) -> DataFrame:
    """The ranked set V with each title's divisor."""
    graph = graph_of(spark, root)
    return gr.ranked_vertices(graph.edges, graph.dangling)


def adjacency_list(spark: SparkSession, root: str) -> DataFrame:
    """Each ranked page's sorted out-links; empty for a page without edges."""
    graph = graph_of(spark, root)
    return gr.adjacency_list(graph.edges, graph.dangling)


def inlink_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct sources of every linked-to title."""
    return gr.inlink_sets(graph_of(spark, root).edges)


def filter_special_names(spark: SparkSession, root: str) -> DataFrame:
    """The edges without titles or targets holding ``:``, ``#`` or ``/``."""
    return gr.filter_special_names(graph_of(spark, root).edges)


def self_links(spark: SparkSession, root: str) -> DataFrame:
    """Titles that link to themselves."""
    return an.self_links(graph_of(spark, root).edges)


def reciprocal_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct pages linking to each other."""
    return an.reciprocal_links(graph_of(spark, root).edges)


def top_inlinked_pages(spark: SparkSession, root: str) -> DataFrame:
    """The 100 titles with the most distinct linking pages."""
    counts = an.in_degrees(graph_of(spark, root).edges).withColumnRenamed("in_degree", "inlinks")
    return an.top_by_count(counts, "inlinks").select("position", "title", "inlinks")


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many titles have each in-degree and each out-degree."""
    graph = graph_of(spark, root)
    return an.degree_distribution(graph.edges, graph.titles)


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of link triangles, links taken as undirected."""
    return an.triangle_count(graph_of(spark, root).edges)


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ranked titles with no in-link, at the floor rank ``0.15/N``."""
    graph = graph_of(spark, root)
    vertices = gr.ranked_vertices(graph.edges, graph.dangling)
    return an.orphan_pages(vertices, graph.edges, graph.n)


def init_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The starting vector: ``1/N`` for every ranked title."""
    graph = graph_of(spark, root)
    return rk.init_ranks(gr.ranked_vertices(graph.edges, graph.dangling), graph.n)


def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Rank each edge carries in the first iteration."""
    prepared = rk.prepare(graph_of(spark, root))
    return rk.rank_contributions(prepared.links, rk.init_ranks(prepared.vertices, prepared.n))


def incoming_rank(spark: SparkSession, root: str) -> DataFrame:
    """Total rank each title receives in the first iteration, before damping."""
    prepared = rk.prepare(graph_of(spark, root))
    contributions = rk.rank_contributions(prepared.links, rk.init_ranks(prepared.vertices, prepared.n))
    return rk.incoming_rank(contributions)


def pagerank_step(spark: SparkSession, root: str) -> DataFrame:
    """Ranks after one damped iteration from ``1/N``."""
    prepared = rk.prepare(graph_of(spark, root))
    if prepared.n <= 0:
        return rk.init_ranks(prepared.vertices, prepared.n)
    return rk.pagerank_step(prepared, rk.init_ranks(prepared.vertices, prepared.n))


def redirect_resolved_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Ranks after iteration 8 when links to redirects count for the page behind them."""
    graph = graph_of(spark, root)
    chains = rd.follow_redirects(rd.latest_redirects(records_of(spark, root)))
    pages = gr.LinkGraph(edges=rd.links_past_redirects(graph.edges, chains, graph.titles),
                         dangling=graph.dangling.join(chains, "title", "left_anti"), n=graph.n)
    return rk.pagerank(rk.prepare(pages), snapshots=(rk.ITERATIONS,))[rk.ITERATIONS].select("title", "rank")


def pagerank_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Full rank vectors after iterations 1 and 8."""
    vectors = rk.pagerank(rk.prepare(graph_of(spark, root)), snapshots=(1, 8))
    return rk.snapshots_frame(vectors)


def _final_ranks(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    prepared = rk.prepare(graph_of(spark, root))
    return rk.pagerank(prepared, snapshots=(8,))[8], prepared.n


def ranks_above_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose iteration-8 rank is strictly above ``5/N``."""
    ranks, n = _final_ranks(spark, root)
    return rk.rank_threshold(ranks, n)


def sort_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The whole iteration-8 vector in one total order, best first."""
    ranks, _ = _final_ranks(spark, root)
    return rk.sort_ranks(ranks)


def rank_mass_by_iteration(spark: SparkSession, root: str) -> DataFrame:
    """Per iteration 0..8: ranked pages, rank sum and top rank."""
    prepared = rk.prepare(graph_of(spark, root))
    vectors = rk.pagerank(prepared, snapshots=tuple(range(0, 9)))
    stats = [df.agg(F.lit(k).cast("int").alias("iteration"),
                    F.count(F.lit(1)).alias("ranked_pages"),
                    F.sum("rank").alias("rank_sum"), F.max("rank").alias("max_rank"))
             for k, df in sorted(vectors.items())]
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def rank_movers(spark: SparkSession, root: str) -> DataFrame:
    """Each ranked title's rank and place after iterations 1 and 8."""
    prepared = rk.prepare(graph_of(spark, root))
    vectors = rk.pagerank(prepared, snapshots=(1, 8))
    first = rk.sort_ranks(vectors[1], "position_1").select(
        "title", F.col("rank").alias("rank_1"), "position_1")
    last = rk.sort_ranks(vectors[8], "position_8").select(
        "title", F.col("rank").alias("rank_8"), "position_8")
    return (first.join(last, "title")
            .select("title", "rank_1", "rank_8", "position_1", "position_8",
                    (F.col("position_1") - F.col("position_8")).alias("change")))


def namespace_rank_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rank held by each namespace after iteration 8."""
    ranks, _ = _final_ranks(spark, root)
    return an.namespace_rank_summary(ranks, read_table(spark, root, "namespaces"))


def latest_snapshot_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Iteration-8 ranks of the current wiki: each title's newest record only."""
    records = records_of(spark, root, ("rec_id", "xml", "source_file"))
    latest = rv.latest_revisions(rv.revision_rows(records)).select("rec_id")
    current = records.join(latest, "rec_id", "left_semi")
    prepared = rk.prepare(gr.build_link_graph(current))
    return rk.pagerank(prepared, snapshots=(8,))[8]


def export_adjacency_and_count(spark: SparkSession, root: str) -> DataFrame:
    """The graph export: ``outlinks/`` and ``n/`` files, and the adjacency rows."""
    graph = graph_of(spark, root)
    out = scratch_path(spark, "export")
    adjacency = save_table(gr.adjacency_list(graph.edges, graph.dangling))
    results.write_adjacency(adjacency, f"{out}/outlinks")
    results.write_page_count(spark, graph.n, f"{out}/n")
    return adjacency.select("title", "outlinks", F.lit(graph.n).cast("bigint").alias("n"))


def adjacency_output(spark: SparkSession, root: str) -> DataFrame:
    """The ``outlinks/`` result file, written and read back as lines."""
    graph = graph_of(spark, root)
    path = f"{scratch_path(spark, 'export')}/outlinks"
    results.write_adjacency(gr.adjacency_list(graph.edges, graph.dangling), path)
    return results.read_lines(spark, path)


def page_count_output(spark: SparkSession, root: str) -> DataFrame:
    """The ``n/`` result file, written and read back."""
    n = rec.page_count(records_of(spark, root)).first()["n"]
    path = f"{scratch_path(spark, 'export')}/n"
    results.write_page_count(spark, n, path)
    return results.read_lines(spark, path)


def ranking_output(spark: SparkSession, root: str) -> DataFrame:
    """The ``iter8/`` report file (and ``iter1/``), written and read back in order."""
    prepared = rk.prepare(graph_of(spark, root))
    vectors = rk.pagerank(prepared, snapshots=(1, 8))
    out = scratch_path(spark, "ranking")
    for k in (1, 8):
        results.write_ranking(rk.report(vectors[k], prepared.n), f"{out}/iter{k}")
    return results.read_ranking(spark, f"{out}/iter8")


def edge_list_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The edge list saved as text and loaded back with an explicit schema."""
    graph = graph_of(spark, root)
    path = scratch_path(spark, "edge_list")
    edge_list.write_edge_list(graph.edges, graph.dangling, graph.n, path)
    parsed = edge_list.parse_edge_lines(edge_list.read_edge_list_lines(spark, path))
    return parsed.where("good").select("src", "dst", "n")


def state_frame(prepared: rk.RankGraph, ranks: DataFrame, edges: DataFrame,
                dangling: DataFrame) -> DataFrame:
    """``title, rank, n, outlinks, divisor`` for every ranked title."""
    adjacency = gr.adjacency_list(edges, dangling)
    return (ranks.join(prepared.vertices, "title").join(adjacency, "title")
            .select("title", "rank", F.lit(prepared.n).cast("bigint").alias("n"),
                    "outlinks", "divisor"))


def build_rank_state(spark: SparkSession, root: str) -> DataFrame:
    """The iteration-0 state, saved as ``title⇥rank⇥N⇥links`` text."""
    graph = graph_of(spark, root)
    prepared = rk.prepare(graph)
    state = state_frame(prepared, rk.init_ranks(prepared.vertices, prepared.n),
                        graph.edges, graph.dangling)
    path = scratch_path(spark, "state0")
    rank_state.write_state(state, path)
    return rank_state.good_states(rank_state.parse_state_lines(rank_state.read_state_lines(spark, path)))


def rank_state_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The iteration-3 state saved as text and loaded back; the run then goes on to iteration 8.

    Should the loaded state lead to other ranks than eight steps without a
    stop, the job fails.  The loaded state is returned.
    """
    graph = graph_of(spark, root)
    prepared = rk.prepare(graph)
    vectors = rk.pagerank(prepared, snapshots=(3, rk.ITERATIONS))
    path = scratch_path(spark, "state3")
    rank_state.write_state(state_frame(prepared, vectors[3], graph.edges, graph.dangling), path)
    loaded = save_table(rank_state.good_states(rank_state.parse_state_lines(rank_state.read_state_lines(spark, path))), "loaded_state")
    resumed, _ = rk.iterate(prepared, rk.save_ranks(loaded.select("title", "rank"), prepared.partitions), rk.ITERATIONS - 3, first=4)
    changes = rk.rank_change(resumed, vectors[rk.ITERATIONS])
    if changes.where(F.col("change") > 1e-12 * F.col("rank")).head(1):
        raise RuntimeError("the loaded state leads to other ranks than an unbroken run")
    return loaded


def related_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten pages most often linked together with each page."""
    return rl.related_pages(graph_of(spark, root).edges)


def category_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-ranked members of each category."""
    graph = graph_of(spark, root)
    ranks = rk.pagerank(rk.prepare(graph), snapshots=(rk.ITERATIONS,))[rk.ITERATIONS]
    return lb.category_top_pages(rec.link_occurrences(graph.parsed), ranks)


def search_index(spark: SparkSession, root: str) -> DataFrame:
    """The pages that hold each word, highest-ranked first."""
    ranks = rk.pagerank(rk.prepare(graph_of(spark, root)), snapshots=(rk.ITERATIONS,))[rk.ITERATIONS]
    return sr.search_index(records_of(spark, root, ("rec_id", "xml", "source_file")), ranks)


# Reference SQL (DuckDB) for graph-level jobs over a ``wiki_records`` view.
BUILD_LINK_GRAPH_SQL = f"WITH {GRAPH_RULE_SQL} SELECT src, dst FROM edges"
DANGLING_PAGES_SQL = f"WITH {GRAPH_RULE_SQL} SELECT title FROM dangling"
RANKED_VERTICES_SQL = f"WITH {GRAPH_RULE_SQL} SELECT title, divisor FROM vertices"
PAGE_RANKS_SQL_8 = f"WITH {GRAPH_RULE_SQL},\n{pagerank_steps_sql()}"
PAGERANK_STEP_SQL = f"{PAGE_RANKS_SQL_8} SELECT title, rank FROM r1"
PAGERANK_SNAPSHOTS_SQL = (f"{PAGE_RANKS_SQL_8} SELECT 1::INTEGER AS iteration, title, rank FROM r1 "
                          "UNION ALL SELECT 8::INTEGER AS iteration, title, rank FROM r8")
RANKS_ABOVE_THRESHOLD_SQL = f"{PAGE_RANKS_SQL_8} SELECT title, rank FROM r8, total WHERE rank > 5.0 / n"
INIT_RANKS_SQL = f"{PAGE_RANKS_SQL_8} SELECT title, rank FROM r0"
INCOMING_RANK_SQL = (f"{PAGE_RANKS_SQL_8} SELECT e.dst AS title, sum(r.rank / u.divisor) AS total "
                     "FROM edges e JOIN r0 r ON r.title = e.src JOIN vertices u ON u.title = e.src "
                     "GROUP BY e.dst")
RANK_CONTRIBUTIONS_SQL = (f"{PAGE_RANKS_SQL_8} SELECT e.src, e.dst, r.rank / u.divisor AS contribution "
                          "FROM edges e JOIN r0 r ON r.title = e.src JOIN vertices u ON u.title = e.src")
INLINK_SETS_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT dst AS title, list_sort(list(src)) AS inlinks "
                   "FROM edges GROUP BY dst")
ADJACENCY_LIST_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT v.title, "
                      "coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS outlinks "
                      "FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title")
SELF_LINKS_SQL = f"WITH {GRAPH_RULE_SQL} SELECT src AS title FROM edges WHERE src = dst"
RECIPROCAL_LINKS_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT a.src AS page_a, a.dst AS page_b "
                        "FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst")
FILTER_SPECIAL_NAMES_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT src, dst FROM edges "
                            "WHERE NOT regexp_matches(src, '[:#/]') AND NOT regexp_matches(dst, '[:#/]')")
ORPHAN_PAGES_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT title, 0.15::DOUBLE / n AS rank FROM vertices, total "
                    "WHERE title NOT IN (SELECT dst FROM edges)")
TOP_INLINKED_PAGES_SQL = (f"WITH {GRAPH_RULE_SQL}, c AS (SELECT dst AS title, count(*)::BIGINT AS inlinks "
                          "FROM edges GROUP BY dst) SELECT (row_number() OVER (ORDER BY inlinks DESC, title))"
                          "::INTEGER AS position, title, inlinks FROM c ORDER BY inlinks DESC, title LIMIT 100")
RANK_MASS_BY_ITERATION_SQL = PAGE_RANKS_SQL_8 + " " + " UNION ALL ".join(
    f"SELECT {k}::INTEGER AS iteration, count(*)::BIGINT AS ranked_pages, sum(rank) AS rank_sum, "
    f"max(rank) AS max_rank FROM r{k}" for k in range(9))


def pagerank_until_converged(spark: SparkSession, root: str) -> DataFrame:
    """The RANK rule iterated until the L1 change of a step is below 1e-10 (at most 200)."""
    prepared = rk.prepare(graph_of(spark, root))
    ranks, steps = rk.pagerank_until_converged(prepared)
    return ranks.select("title", "rank", F.lit(steps).cast("int").alias("iterations"))

RESOLVED_LINKS_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT src, dst, count(*)::BIGINT AS occurrences FROM occurrences "
                      "WHERE dst IN (SELECT title FROM valid) GROUP BY src, dst")
RED_LINK_REPORT_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT dst AS target, count(DISTINCT src)::BIGINT AS linking_pages, "
                       "count(*)::BIGINT AS occurrences FROM occurrences "
                       "WHERE dst NOT IN (SELECT title FROM valid) GROUP BY dst")
PAGE_LINK_STATS_SQL = f"""WITH {GRAPH_RULE_SQL},
t AS (SELECT DISTINCT title FROM valid),
o AS (SELECT src, count(*) AS occ, count(DISTINCT dst) AS targets,
             count(DISTINCT dst) FILTER (WHERE dst IN (SELECT title FROM t)) AS live
      FROM occurrences GROUP BY src)
SELECT t.title, coalesce(occ, 0)::BIGINT AS occurrences, coalesce(targets, 0)::BIGINT AS targets,
       coalesce(live, 0)::BIGINT AS live_targets, (coalesce(targets, 0) - coalesce(live, 0))::BIGINT AS red_targets
FROM t LEFT JOIN o ON o.src = t.title"""
DEGREE_DISTRIBUTION_SQL = f"""WITH {GRAPH_RULE_SQL},
t AS (SELECT DISTINCT title FROM valid),
d AS (SELECT t.title,
             (SELECT count(*) FROM edges e WHERE e.dst = t.title) AS in_d,
             (SELECT count(*) FROM edges e WHERE e.src = t.title) AS out_d FROM t)
SELECT 'in' AS direction, in_d::BIGINT AS degree, count(*)::BIGINT AS pages FROM d GROUP BY in_d
UNION ALL
SELECT 'out' AS direction, out_d::BIGINT AS degree, count(*)::BIGINT AS pages FROM d GROUP BY out_d"""
TRIANGLE_COUNT_SQL = f"""WITH {GRAPH_RULE_SQL},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)
SELECT count(*)::BIGINT AS triangles FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
JOIN u z ON z.a = x.b AND z.b = y.b"""
EXPORT_ADJACENCY_AND_COUNT_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT v.title, "
                                  "coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS outlinks, "
                                  "(SELECT n FROM total) AS n "
                                  "FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title")
ADJACENCY_OUTPUT_SQL = (f"WITH {GRAPH_RULE_SQL}, a AS (SELECT v.title, "
                        "coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS outlinks "
                        "FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title) "
                        "SELECT title || chr(9) || CASE WHEN len(outlinks) = 0 THEN ' ' "
                        "ELSE array_to_string(outlinks, chr(9)) END || chr(9) AS line FROM a")
PAGE_COUNT_OUTPUT_SQL = f"WITH {GRAPH_RULE_SQL} SELECT CAST(n AS VARCHAR) || chr(9) AS line FROM total"
BUILD_RANK_STATE_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT v.title, 1::DOUBLE / (SELECT n FROM total) AS rank, "
                        "(SELECT n FROM total) AS n, "
                        "coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS outlinks, "
                        "v.divisor FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title, v.divisor")
STREAMING_INLINK_COUNTS_SQL = (f"WITH {GRAPH_RULE_SQL} SELECT dst AS target, "
                               "count(DISTINCT rec_id)::BIGINT AS linking_records, count(*)::BIGINT AS occurrences "
                               "FROM occurrences GROUP BY dst")

RELATED_PAGES_SQL = f"""WITH {GRAPH_RULE_SQL},
sizes AS (SELECT dst, count(*) AS size FROM edges GROUP BY dst),
pairs AS (SELECT a.dst AS title, b.dst AS related, count(*) AS shared
          FROM edges a JOIN edges b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT p.*, shared::DOUBLE / (s.size + r.size - shared) AS score
           FROM pairs p JOIN sizes s ON s.dst = p.title JOIN sizes r ON r.dst = p.related)
SELECT title, (row_number() OVER w)::INTEGER AS position, related, shared, score FROM scored
WINDOW w AS (PARTITION BY title ORDER BY score DESC, shared DESC, related)
QUALIFY row_number() OVER w <= 10"""

CATEGORY_TOP_PAGES_SQL = f"""{PAGE_RANKS_SQL_8},
members AS (SELECT DISTINCT dst AS category, src AS title FROM occurrences WHERE starts_with(dst, 'Category:')),
sizes AS (SELECT category, count(*)::BIGINT AS members FROM members GROUP BY category)
SELECT category, (row_number() OVER w)::INTEGER AS position, title, rank, members
FROM members JOIN r8 USING (title) JOIN sizes USING (category)
WINDOW w AS (PARTITION BY category ORDER BY printf('%.11e', rank)::DOUBLE DESC, title)
QUALIFY row_number() OVER w <= 10"""
