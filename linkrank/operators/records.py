"""Operators over raw page records: titles, bodies, links and record checks.

Each takes a DataFrame with at least ``rec_id`` and ``xml`` and returns a new
DataFrame.  None of them shuffles; they are projections, filters and
``posexplode`` that run where the scan runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import wiki


def page_titles(records: DataFrame) -> DataFrame:
    """``rec_id, title`` for every record that has a title element.

    Empty titles are kept as ``''`` so that callers can tell them apart;
    records without ``<title>...</title>`` give no row.
    """
    return (records
            .select("rec_id", wiki.title_of(F.col("xml")).alias("title"))
            .where(F.col("title").isNotNull()))


def valid_records(records: DataFrame, *extra: str) -> DataFrame:
    """Records with a non-empty title, as ``rec_id, title, xml`` plus ``extra``."""
    return (records
            .select("rec_id", wiki.title_of(F.col("xml")).alias("title"), "xml", *extra)
            .where(wiki.is_valid_title(F.col("title"))))


def page_bodies(records: DataFrame) -> DataFrame:
    """``rec_id, title, body, has_text`` for every valid record (BODY rule)."""
    return (valid_records(records)
            .select("rec_id", "title", wiki.body_of(F.col("xml")).alias("body"))
            .withColumn("has_text", F.col("body").isNotNull()))


def extract_links(records: DataFrame) -> DataFrame:
    """``rec_id, src, ordinal, raw``: one row per link occurrence (LINK rule).

    ``ordinal`` counts occurrences within a record from 1.  Null bodies
    give no rows.
    """
    return (valid_records(records)
            .select("rec_id", F.col("title").alias("src"),
                    F.posexplode(wiki.raw_links(wiki.body_of(F.col("xml")))).alias("pos", "raw"))
            .select("rec_id", "src", (F.col("pos") + 1).cast("int").alias("ordinal"), "raw"))


def normalize_links(links: DataFrame) -> DataFrame:
    """Replace ``raw`` by its target title ``dst`` (TARGET rule)."""
    return links.select("rec_id", "src", "ordinal", wiki.link_target(F.col("raw")).alias("dst"))


def link_records(records: DataFrame) -> DataFrame:
    """Compact per-record form the graph is built from.

    ``title, has_text, targets``: ``targets`` is the array of link targets in
    body order (null for a null body).  The body itself is dropped, so a
    cached copy of this frame holds only titles and targets.
    """
    body = wiki.body_of(F.col("xml"))
    return (valid_records(records)
            .select("title", body.isNotNull().alias("has_text"),
                    wiki.link_targets(body).alias("targets")))


def link_occurrences(parsed: DataFrame) -> DataFrame:
    """``src, dst`` per link occurrence of a ``link_records`` frame."""
    return parsed.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))


def record_validation(records: DataFrame, *extra: str) -> DataFrame:
    """``rec_id, problem`` and ``extra`` for records the graph cannot fully use.

    The first problem that applies is reported: ``no_title``,
    ``empty_title``, ``no_text`` (no ``<text`` tag) or ``unclosed_text`` (a
    ``<text`` with no ``</text>`` after it).  The first two are dropped before
    the page count; the last two still count and are link targets.
    """
    xml = F.col("xml")
    title = wiki.title_of(xml)
    problem = (F.when(title.isNull(), "no_title")
               .when(title == "", "empty_title")
               .when(~wiki.has_text_tag(xml), "no_text")
               .when(wiki.body_of(xml).isNull(), "unclosed_text"))
    return (records.select("rec_id", problem.alias("problem"), *extra)
            .where(F.col("problem").isNotNull()))


def redirect_targets(records: DataFrame) -> DataFrame:
    """Distinct ``title, redirect_to`` pairs declared by valid records."""
    return (valid_records(records)
            .select("title", wiki.redirect_target(F.col("xml")).alias("redirect_to"))
            .where(F.col("redirect_to").isNotNull())
            .distinct())


def page_count(records: DataFrame) -> DataFrame:
    """One row ``n``: the number of valid records (repeats included)."""
    return valid_records(records).agg(F.count(F.lit(1)).alias("n"))
