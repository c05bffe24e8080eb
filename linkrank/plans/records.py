"""Jobs over the page records themselves: parsing, checks and record reports.

Each ``name(spark, root)`` reads the tables of the folder ``root`` and
returns a DataFrame.  Jobs that must leave files behind (quarantines, page
tables) write them to a fresh folder under the checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import analysis as an
from linkrank.operators import labels as lb
from linkrank.operators import records as rec
from linkrank.operators import redirects as rd
from linkrank.operators import revisions as rv
from linkrank.plans.common import records_of
from linkrank.session import scratch_path
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table


def page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title (TITLE rule) of every record that has a title element."""
    return rec.page_titles(records_of(spark, root))


def page_bodies(spark: SparkSession, root: str) -> DataFrame:
    """First text block (BODY rule) of every valid record, or null."""
    return rec.page_bodies(records_of(spark, root))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every raw link occurrence of every valid record, numbered within it."""
    return rec.extract_links(records_of(spark, root))


def normalize_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link occurrence with the target title it names (TARGET rule)."""
    return rec.normalize_links(rec.extract_links(records_of(spark, root)))


def page_count(spark: SparkSession, root: str) -> DataFrame:
    """The page count ``N``: valid records, repeats included."""
    return rec.page_count(records_of(spark, root))


def record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Records the graph cannot fully use, with the first problem found.

    The listed records, with their text, are written once to a quarantine
    folder; the result is read back from it.
    """
    stored = save_table(rec.record_validation(records_of(spark, root), "xml"), "quarantine_records")
    return stored.select("rec_id", "problem")


def redirect_targets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (title, redirect target) pairs declared by valid records."""
    return rec.redirect_targets(records_of(spark, root))


def link_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Which pages each link label leads to, and how often."""
    return lb.label_dictionary(records_of(spark, root))


def redirect_problems(spark: SparkSession, root: str) -> DataFrame:
    """Redirects that lead to a page only over others, to no page, or in a circle."""
    records = records_of(spark, root)
    titles = rec.valid_records(records).select("title").distinct()
    return rd.redirect_problems(rd.follow_redirects(rd.latest_redirects(records)), titles)


def repeated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles of several valid records, with distinct texts and source files."""
    records = records_of(spark, root, ("rec_id", "xml", "source_file"))
    return an.repeated_titles(rec.valid_records(records, "source_file"))


def dump_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dump file: records, distinct titles, arrival window and late rows."""
    records = records_of(spark, root, ("xml", "source_file", "fetched_at"))
    return an.dump_file_summary(records)


def namespace_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct titles per declared namespace number."""
    valid = rec.valid_records(records_of(spark, root))
    return an.namespace_page_counts(valid, read_table(spark, root, "namespaces"))


def latest_page_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Current page table: each title's newest revision, upserted into a table.

    The page table lives in a fresh folder under the checkpoint directory.
    """
    records = records_of(spark, root, ("rec_id", "xml", "source_file"))
    batch = rv.revision_rows(records)
    return rv.upsert_latest(spark, scratch_path(spark, "pages"), batch, version=1).select(*rv.PAGE_COLUMNS)


def page_link_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per title: link occurrences, distinct targets, live and red targets."""
    parsed = rec.link_records(records_of(spark, root)).cache()
    titles = parsed.select("title").distinct()
    return an.page_link_stats(rec.link_occurrences(parsed), titles)


def red_link_report(spark: SparkSession, root: str) -> DataFrame:
    """Link targets that no page has, with linking pages and occurrences."""
    parsed = rec.link_records(records_of(spark, root)).cache()
    titles = parsed.select("title").distinct()
    return an.red_link_report(rec.link_occurrences(parsed), titles)


def near_miss_red_links(spark: SparkSession, root: str) -> DataFrame:
    """Red links that reach a page once anchor, padding and first letter are fixed."""
    parsed = rec.link_records(records_of(spark, root)).cache()
    titles = parsed.select("title").distinct()
    return an.near_miss_red_links(rec.link_occurrences(parsed), titles)


def resolved_links(spark: SparkSession, root: str) -> DataFrame:
    """Live link pairs with how often each occurs."""
    parsed = rec.link_records(records_of(spark, root)).cache()
    titles = parsed.select("title").distinct()
    return an.resolved_links(rec.link_occurrences(parsed), titles)


# Reference SQL (DuckDB) of the record parsing rules over a ``wiki_records`` view.
PAGE_TITLES_SQL = r"""
SELECT rec_id, replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title
FROM wiki_records WHERE regexp_matches(xml, '(?s)<title>(.*?)</title>')"""

PAGE_BODIES_SQL = r"""
WITH t AS (
  SELECT rec_id, xml, replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title
  FROM wiki_records WHERE regexp_matches(xml, '(?s)<title>(.*?)</title>'))
SELECT rec_id, title,
       CASE WHEN regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>')
            THEN regexp_extract(xml, '(?s)<text[^>]*>(.*?)</text>', 1) END AS body,
       regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>') AS has_text
FROM t WHERE title <> ''"""

EXTRACT_LINKS_SQL = rf"""
WITH b AS ({PAGE_BODIES_SQL}),
l AS (SELECT rec_id, title AS src,
             regexp_extract_all(body, '\[\[([^\]]+)\]\]', 1) AS raw FROM b WHERE has_text)
SELECT rec_id, src, CAST(i AS INTEGER) AS ordinal, raw[i] AS raw
FROM l, range(1, len(raw) + 1) r(i)"""

NORMALIZE_LINKS_SQL = rf"""
SELECT rec_id, src, ordinal,
       replace(split_part(replace(raw, ' ', '_'), '|', 1), '&amp;', '&') AS dst
FROM ({EXTRACT_LINKS_SQL})"""

LINK_LABEL_DICTIONARY_SQL = rf"""
WITH l AS (SELECT CASE WHEN contains(e.raw, '|') THEN e.raw[strpos(e.raw, '|') + 1:] ELSE e.raw END AS label, n.dst AS target
           FROM ({EXTRACT_LINKS_SQL}) e JOIN ({NORMALIZE_LINKS_SQL}) n USING (rec_id, ordinal)
           WHERE n.dst IN (SELECT title FROM ({PAGE_BODIES_SQL})))
SELECT label, target, count(*)::BIGINT AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM l GROUP BY label, target"""

PAGE_COUNT_SQL = rf"SELECT count(*)::BIGINT AS n FROM ({PAGE_BODIES_SQL})"

RECORD_VALIDATION_SQL = r"""
WITH t AS (
  SELECT rec_id, xml,
         regexp_matches(xml, '(?s)<title>(.*?)</title>') AS has_title,
         replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title
  FROM wiki_records),
p AS (
  SELECT rec_id,
         CASE WHEN NOT has_title THEN 'no_title'
              WHEN title = '' THEN 'empty_title'
              WHEN strpos(xml, '<text') = 0 THEN 'no_text'
              WHEN NOT regexp_matches(xml, '(?s)<text[^>]*>(.*?)</text>') THEN 'unclosed_text'
         END AS problem
  FROM t)
SELECT rec_id, problem FROM p WHERE problem IS NOT NULL"""

REDIRECT_TARGETS_SQL = rf"""
SELECT DISTINCT b.title, replace(regexp_extract(w.xml, '<redirect title="([^"]*)"', 1), ' ', '_') AS redirect_to
FROM ({PAGE_BODIES_SQL}) b JOIN wiki_records w USING (rec_id)
WHERE regexp_matches(w.xml, '<redirect title="([^"]*)"')"""

REPEATED_TITLES_SQL = r"""
WITH t AS (
  SELECT xml, source_file, replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title
  FROM wiki_records WHERE regexp_matches(xml, '(?s)<title>(.*?)</title>'))
SELECT title, count(*)::BIGINT AS records, count(DISTINCT xml)::BIGINT AS distinct_xml,
       count(DISTINCT source_file)::BIGINT AS source_files
FROM t WHERE title <> '' GROUP BY title HAVING count(*) >= 2"""

DUMP_FILE_SUMMARY_SQL = r"""
WITH t AS (
  SELECT source_file, fetched_at,
         CASE WHEN regexp_matches(xml, '(?s)<title>(.*?)</title>')
               AND regexp_extract(xml, '(?s)<title>(.*?)</title>', 1) <> ''
              THEN replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') END AS title,
         strptime(regexp_extract(source_file, '^[^-]*-([0-9]{8})', 1), '%Y%m%d') AS dump_day
  FROM wiki_records)
SELECT source_file, count(*)::BIGINT AS records, count(DISTINCT title)::BIGINT AS titles,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       sum(CASE WHEN fetched_at > dump_day + INTERVAL 2 DAY THEN 1 ELSE 0 END)::BIGINT AS late_records
FROM t GROUP BY source_file"""

NAMESPACE_PAGE_COUNTS_SQL = r"""
WITH v AS (
  SELECT xml, replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title
  FROM wiki_records WHERE regexp_matches(xml, '(?s)<title>(.*?)</title>')),
w AS (
  SELECT title,
         CASE WHEN regexp_matches(xml, '(?s)<ns>(.*?)</ns>')
              THEN TRY_CAST(trim(regexp_extract(xml, '(?s)<ns>(.*?)</ns>', 1)) AS INTEGER) END AS ns_id
  FROM v WHERE title <> '')
SELECT w.ns_id, n.prefix, count(*)::BIGINT AS records, count(DISTINCT w.title)::BIGINT AS titles
FROM w LEFT JOIN namespaces n ON n.ns_id = w.ns_id GROUP BY w.ns_id, n.prefix"""

LATEST_PAGE_REVISIONS_SQL = r"""
WITH v AS (
  SELECT rec_id, source_file, xml, replace(regexp_extract(xml, '(?s)<title>(.*?)</title>', 1), ' ', '_') AS title
  FROM wiki_records WHERE regexp_matches(xml, '(?s)<title>(.*?)</title>')),
r AS (
  SELECT title, rec_id, source_file,
         CASE WHEN regexp_matches(xml, '(?s)<timestamp>(.*?)</timestamp>')
              THEN try_strptime(regexp_extract(xml, '(?s)<timestamp>(.*?)</timestamp>', 1), '%Y-%m-%dT%H:%M:%SZ') END
           AS revision_time,
         CASE WHEN strpos(xml, '<revision>') > 0
              THEN TRY_CAST(regexp_extract(substr(xml, strpos(xml, '<revision>')), '(?s)<id>(.*?)</id>', 1) AS BIGINT) END
           AS revision_id
  FROM v WHERE title <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title
                               ORDER BY revision_time DESC NULLS LAST, revision_id DESC NULLS LAST, rec_id DESC) AS k
  FROM r)
SELECT title, rec_id, revision_time, source_file FROM ranked WHERE k = 1"""

STREAMING_RECORD_INGEST_SQL = rf"""
WITH b AS ({PAGE_BODIES_SQL})
SELECT b.rec_id, b.title, b.has_text,
       CAST(coalesce(len(regexp_extract_all(b.body, '\[\[([^\]]+)\]\]', 1)), 0) AS INTEGER) AS links,
       w.fetched_at
FROM b JOIN wiki_records w USING (rec_id)"""
