"""Reports over the link graph and the page records.

All aggregates are built so that a hot key (a hub target, a title repeated in
many records) is combined on the map side before it is shuffled: pairs are
counted first, then rolled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.functions.order import rank_key
from linkrank.sources.staging import drop_saved, save_table


def pair_counts(occurrences: DataFrame) -> DataFrame:
    """``src, dst, occurrences`` from link occurrences (map-side combined)."""
    return occurrences.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences"))


def resolved_links(occurrences: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs whose target is a title, with how often each pair occurs."""
    live = titles.select(F.col("title").alias("dst"))
    return pair_counts(occurrences).join(live, "dst", "left_semi").select("src", "dst", "occurrences")


def red_link_report(occurrences: DataFrame, titles: DataFrame) -> DataFrame:
    """``target, linking_pages, occurrences`` for targets that are no title."""
    live = titles.select(F.col("title").alias("dst"))
    red = pair_counts(occurrences).join(live, "dst", "left_anti")
    return red.groupBy(F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).alias("linking_pages"), F.sum("occurrences").alias("occurrences"))


def page_link_stats(occurrences: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title: occurrences, distinct targets, live and red targets."""
    live = titles.select(F.col("title").alias("dst"), F.lit(1).alias("live"))
    pairs = pair_counts(occurrences).join(live, "dst", "left")
    per_src = pairs.groupBy(F.col("src").alias("title")).agg(
        F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("targets"),
        F.count("live").alias("live_targets"))
    zero = F.lit(0).cast("bigint")
    return (titles.join(per_src, "title", "left")
            .select("title",
                    F.coalesce("occurrences", zero).alias("occurrences"),
                    F.coalesce("targets", zero).alias("targets"),
                    F.coalesce("live_targets", zero).alias("live_targets"),
                    (F.coalesce("targets", zero) - F.coalesce("live_targets", zero))
                    .alias("red_targets")))


def near_miss_target(target):
    """The target cut before ``#``, ``_`` trimmed at both ends, first letter upper-cased.

    The first character gets its simple upper case: a single character, or the
    character itself if it has none.  Where ``upper`` gives several, as for
    letters with a Greek iota below, the title case may still be a single one.
    """
    cut = F.substring_index(target, "#", 1)
    trimmed = F.regexp_replace(cut, "^_+|_+$", "")
    first = F.substring(trimmed, 1, 1)
    upper = F.upper(first)
    titled = F.initcap(first)
    head = F.when(F.length(upper) == 1, upper).when(F.length(titled) == 1, titled).otherwise(first)
    return F.concat(head, F.substring(trimmed, 2, 1 << 30))


def near_miss_red_links(occurrences: DataFrame, titles: DataFrame) -> DataFrame:
    """Red targets that reach a title once the anchor, padding and case are fixed."""
    live = titles.select(F.col("title").alias("target"))
    red = (occurrences.groupBy(F.col("dst").alias("target"))
           .agg(F.count(F.lit(1)).alias("occurrences"))
           .join(live, "target", "left_anti"))
    fixed = red.select("target", near_miss_target(F.col("target")).alias("fixed_title"), "occurrences")
    return (fixed.where(F.col("fixed_title") != F.col("target"))
            .join(titles.select(F.col("title").alias("fixed_title")), "fixed_title", "left_semi")
            .select("target", "fixed_title", "occurrences"))


def self_links(edges: DataFrame) -> DataFrame:
    """Titles with the edge ``(t, t)``."""
    return edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("title"))


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """``page_a < page_b`` pairs linked both ways."""
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"))
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"))
    return forward.join(backward, ["page_a", "page_b"], "left_semi")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``title, in_degree`` for titles that are an edge target."""
    return edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``title, out_degree`` for titles that are an edge source."""
    return edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("out_degree"))


def degree_distribution(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """``direction, degree, pages`` over all titles, zero degrees included."""
    zero = F.lit(0).cast("bigint")
    degrees = (titles.join(in_degrees(edges), "title", "left")
               .join(out_degrees(edges), "title", "left")
               .select(F.coalesce("in_degree", zero).alias("in_d"),
                       F.coalesce("out_degree", zero).alias("out_d")))
    stacked = degrees.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_d").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_d").alias("degree")))).alias("d"))
    return stacked.groupBy("d.direction", "d.degree").agg(F.count(F.lit(1)).alias("pages"))


def top_by_count(counts: DataFrame, count_col: str, limit: int = 100) -> DataFrame:
    """The ``limit`` rows with the largest ``count_col`` (ties by title), with ``position``.

    Spark plans this as a distributed top-k: each task keeps its own best
    ``limit`` rows and only those are merged.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col("title").asc()).limit(limit)
    w = Window.orderBy(F.col(count_col).desc(), F.col("title").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def orphan_pages(vertices: DataFrame, edges: DataFrame, n: int) -> DataFrame:
    """Ranked titles that no edge points to, with the floor rank ``0.15/N``."""
    targets = edges.select(F.col("dst").alias("title"))
    return (vertices.select("title").join(targets, "title", "left_anti")
            .select("title", F.lit(0.15 / n if n > 0 else None).cast("double").alias("rank")))


def undirected_simple(edges: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b``: each linked pair once, direction and self-links dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``triangles``: unordered title triples with all three pairs linked.

    Each pair is oriented from the endpoint of smaller degree (ties by
    title) to the larger.  Every triangle then has exactly one node from
    which both other nodes are reached, and that node is never a hub: a node
    has at most about ``sqrt(2E)`` out-neighbours of larger or equal degree,
    so the wedges it emits stay bounded however skewed the graph is.
    """
    pairs = save_table(undirected_simple(edges), "pairs")
    ends = pairs.select(F.col("a").alias("v")).unionByName(pairs.select(F.col("b").alias("v")))
    degree = ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    da = degree.select(F.col("v").alias("a"), F.col("deg").alias("da"))
    db = degree.select(F.col("v").alias("b"), F.col("deg").alias("db"))
    rated = pairs.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = save_table(rated.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
                                       F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi")), "oriented_pairs")
    drop_saved(pairs)
    o1 = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    o2 = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("z"))
    wedges = o1.join(o2, "x").where(F.col("y") < F.col("z"))
    closing = oriented.select(F.least("lo", "hi").alias("y"), F.greatest("lo", "hi").alias("z"))
    closed = wedges.join(closing, ["y", "z"], "left_semi")
    return closed.agg(F.count(F.lit(1)).cast("bigint").alias("triangles"))


def repeated_titles(valid: DataFrame) -> DataFrame:
    """Titles of two or more valid records, with distinct texts and source files.

    Record texts are compared by their SHA-256 digest, so whole bodies are
    never shuffled.
    """
    keyed = valid.select("title", F.sha2(F.col("xml"), 256).alias("digest"), "source_file")
    return (keyed.groupBy("title")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("digest").alias("distinct_xml"),
                 F.countDistinct("source_file").alias("source_files"))
            .where(F.col("records") >= 2))


def dump_date(source_file):
    """Midnight UTC of the ``YYYYMMDD`` after the first ``-`` of a dump file name."""
    digits = F.regexp_extract(source_file, r"^[^-]*-([0-9]{8})", 1)
    return F.to_timestamp(F.try_to_date(digits, "yyyyMMdd"))


def dump_file_summary(records: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per source file: records, distinct titles, arrival window, late records."""
    title = wiki.title_of(F.col("xml"))
    fetched = wiki.utc_timestamp(F.col("fetched_at"))
    late = fetched > dump_date(F.col("source_file")) + F.expr(f"INTERVAL {late_after_days} DAYS")
    rows = records.select("source_file", fetched.alias("fetched_at"),
                          F.when(wiki.is_valid_title(title), title).alias("title"),
                          F.when(late, 1).otherwise(0).alias("late"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("title").alias("titles"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.sum("late").cast("bigint").alias("late_records"))


def namespace_page_counts(valid: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Records and distinct titles per declared ``<ns>`` number, with its prefix.

    Records are counted before the names are joined.
    """
    counts = (valid.select(wiki.namespace_id(F.col("xml")).alias("ns_id"), "title")
              .groupBy("ns_id").agg(F.count(F.lit(1)).alias("records"),
                                    F.countDistinct("title").alias("titles")))
    names = namespaces.select("ns_id", "prefix")
    return counts.join(names, "ns_id", "left").select("ns_id", "prefix", "records", "titles")


def namespace_of_titles(ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``ns_id, prefix``: the namespace whose ``Prefix:`` starts the title, else 0."""
    prefixes = (namespaces.where(F.col("prefix") != "")
                .select("ns_id", "prefix",
                        F.concat(F.translate("prefix", " ", "_"), F.lit(":")).alias("head")))
    main = namespaces.where(F.col("ns_id") == 0).select("prefix").first()
    main_prefix = main["prefix"] if main else ""
    # Titles hold at most one ':'-terminated namespace prefix; take the text
    # up to the first ':' and look it up in the (small, fixed) namespace list.
    head = F.concat(F.substring_index("title", ":", 1), F.lit(":"))
    tagged = ranks.withColumn("_head", F.when(F.instr("title", ":") > 0, head))
    joined = tagged.join(prefixes, tagged["_head"] == prefixes["head"], "left")
    return joined.select(
        *[tagged[c] for c in ranks.columns],
        F.coalesce(prefixes["ns_id"], F.lit(0)).alias("ns_id"),
        F.coalesce(prefixes["prefix"], F.lit(main_prefix)).alias("prefix"))


def namespace_rank_summary(ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Per namespace: ranked pages, their rank sum and the best page.

    Ranks that agree to 12 digits are ties, which the smaller title wins.
    """
    exponent, mantissa = rank_key(F.col("rank"))
    tagged = namespace_of_titles(ranks, namespaces)
    return tagged.groupBy("ns_id", "prefix").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"),
        F.min_by("title", F.struct((-exponent).alias("e"), (-mantissa).alias("m"), F.col("title").alias("t")))
        .alias("top_title"))
