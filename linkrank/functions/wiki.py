"""Column expressions that read titles, bodies and links out of page records.

All of them are built from Spark's string functions (``instr``, ``locate``,
``substr``, ``translate``, ``replace``, ``regexp_extract_all``), so they run
inside whole-stage code generation on the executors.

The rules, stated once here and used by every job:

* TITLE - the text between the first ``<title>`` and the next ``</title>``,
  every space turned into ``_``.  Nothing is trimmed, case-folded or
  entity-decoded.  A record is *valid* when its title is non-empty.
* BODY - the text after the first ``>`` that follows the first ``<text``, up
  to the next ``</text>``; null when either is missing.  A self-closing first
  ``<text .../>`` therefore runs on into a later revision's ``</text>``, if
  there is one.
* LINK - every non-overlapping match of ``[[``, one or more characters other
  than ``]``, then ``]]``, scanning left to right; the raw link is everything
  between the brackets.
* TARGET - the raw link with spaces turned into ``_``, cut before the first
  ``|``, then ``&amp;`` decoded to ``&`` in one left-to-right pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal markers of the dump format.
TITLE_OPEN = "<title>"
TITLE_CLOSE = "</title>"
TEXT_OPEN = "<text"
TEXT_CLOSE = "</text>"
# A wiki link: "[[", one or more characters other than "]", then "]]".
LINK_PATTERN = r"\[\[([^\]]+)\]\]"
# Label separator inside a link, and the one entity decoded in link targets.
LABEL_SEPARATOR = "|"
AMP_ENTITY = "&amp;"
# Target written in the edge-list text for a page that has no links at all.
NO_OUTLINK_FLAG = "<NoOutLinkFlag>"
# Link written in rank-state and adjacency text for a page with no links.
DANGLING_PLACEHOLDER = " "


def _locate(needle: str, haystack: Column, start: Column) -> Column:
    """1-based position of ``needle`` in ``haystack`` at or after ``start``; 0 if absent."""
    return F.call_function("locate", F.lit(needle), haystack, start)


def _between(text: Column, open_tag: str, close_tag: str) -> Column:
    """Text between the first ``open_tag`` and the next ``close_tag``, else null."""
    start = F.instr(text, open_tag)
    inner = start + F.lit(len(open_tag))
    end = _locate(close_tag, text, inner)
    return F.when((start > 0) & (end > 0), text.substr(inner, end - inner))


def raw_title(xml: Column) -> Column:
    """Title text as written (spaces kept), or null without a title element."""
    return _between(xml, TITLE_OPEN, TITLE_CLOSE)


def title_of(xml: Column) -> Column:
    """TITLE rule: the record's title with spaces as ``_``; null when absent."""
    return F.translate(raw_title(xml), " ", "_")


def is_valid_title(title: Column) -> Column:
    """A record is valid when it has a non-empty title."""
    return title.isNotNull() & (title != F.lit(""))


def body_of(xml: Column) -> Column:
    """BODY rule: the first text block, or null when it is not closed."""
    tag = F.instr(xml, TEXT_OPEN)
    gt = _locate(">", xml, tag + F.lit(len(TEXT_OPEN)))
    end = _locate(TEXT_CLOSE, xml, gt + F.lit(1))
    return F.when((tag > 0) & (gt > 0) & (end > 0), xml.substr(gt + F.lit(1), end - gt - F.lit(1)))


def raw_links(body: Column) -> Column:
    """LINK rule: array of raw links in body order; null for a null body."""
    return F.regexp_extract_all(body, F.lit(LINK_PATTERN), 1)


def link_target(raw: Column) -> Column:
    """TARGET rule: the page title a raw link names."""
    cut = F.substring_index(F.translate(raw, " ", "_"), LABEL_SEPARATOR, 1)
    return F.replace(cut, F.lit(AMP_ENTITY), F.lit("&"))


def link_targets(body: Column) -> Column:
    """Array of link targets in body order; null for a null body."""
    return F.transform(raw_links(body), link_target)


def first_tag_text(xml: Column, tag: str) -> Column:
    """Text of the first ``<tag>...</tag>`` element, or null."""
    return _between(xml, f"<{tag}>", f"</{tag}>")


def revision_time(xml: Column) -> Column:
    """Timestamp of the record's first ``<timestamp>`` (ISO 8601, UTC)."""
    return F.try_to_timestamp(first_tag_text(xml, "timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def revision_id(xml: Column) -> Column:
    """The first ``<id>`` inside the first ``<revision>``, as a long."""
    start = F.instr(xml, "<revision>")
    rest = F.when(start > 0, xml.substr(start, F.length(xml)))
    return first_tag_text(rest, "id").try_cast("bigint")


def namespace_id(xml: Column) -> Column:
    """The integer in the record's first ``<ns>`` element, or null."""
    return F.trim(first_tag_text(xml, "ns")).try_cast("int")


def redirect_target(xml: Column) -> Column:
    """Title named by ``<redirect title="X"``, spaces as ``_``; null if none."""
    start = F.instr(xml, '<redirect title="')
    inner = start + F.lit(len('<redirect title="'))
    end = _locate('"', xml, inner)
    value = F.when((start > 0) & (end > 0), xml.substr(inner, end - inner))
    return F.translate(value, " ", "_")


def has_text_tag(xml: Column) -> Column:
    """True when the record holds a ``<text`` tag at all."""
    return F.instr(xml, TEXT_OPEN) > 0


def utc_timestamp(value: Column) -> Column:
    """A stored wall-clock time (UTC, with or without time zone) as a ``TIMESTAMP``.

    Sessions run in UTC (see ``linkrank.session``), so the cast keeps the
    instant unchanged.
    """
    return value.cast("timestamp")
