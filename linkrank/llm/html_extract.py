"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree: elements with the same path of
tags and classes are one node.  A node has presentation features (the
sequence of an element's child tags) and content features (an element's
text).  A feature found once in each of k of the node's m pages has entropy
log k / log m: near 0 for what is special to a page, near 1 for what the whole
site repeats.  A branch is only as important as 1 minus the smaller entropy of
its two features, and branches of low importance are removed from each page.
Equal pages of a host count as one: copies of a page don't make its text common.

Entropy alone can't tell an advert that changes on every page from an
article.  So elements whose tag, role, class or id names them as menus,
adverts, notices, forms or comments are removed first, and if a page marks
its article, only that is read.  A class or id does not remove an element that holds
the page's main element or first article; comments and teasers can be marked
as articles too, and don't count as the first.

What remains is cut into blocks at block-level tags.  White space within a
block becomes one space, and blocks are joined by an empty line.

Defined cases: null and empty pages have empty text; unclosed and stray tags
are repaired as browsers do for paragraphs and list items; a null or broken URL
puts a page on the host ''.  Nodes on fewer than ``min_pages`` pages say nothing
about a site and are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

MIN_PAGES = 10
MIN_IMPORTANCE = 0.05

#: Elements that hold no text of the page, whatever is in them.
RAW = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "svg", "object", "canvas"}
RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>]|$)", re.I) for tag in RAW}
#: Elements without content or end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements and roles around an article, not part of it.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "head",
          "navigation", "banner", "contentinfo", "complementary", "search", "alert"}
#: Words in a class or id that name such parts.
AROUND_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "consent", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav",
                "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing",
                "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
#: Those of them whose parts are often marked as articles of their own.
OTHER_ARTICLES = {"comment", "comments", "disqus", "promo", "related", "sponsor", "sponsored"}
#: What stands between the words of a class or id; "has-sidebar" and "no-ads" don't name the element itself.
BETWEEN_NAMES = re.compile(r"(?:(?<![a-z0-9])(?:has|no|with|without)[-_][a-z0-9]+|[^a-z0-9])+")
#: In a marked article, names tell other parts only on these elements: its headings and paragraphs can have any name.
CONTAINERS = {"div", "section", "ul", "ol", "table", "figure"}
ADVERTS = {"ad", "ads", "advert", "advertisement", "adverts", "sponsored"}
ARTICLE = {"article", "main"}
#: An open element of these ends when another of the same set starts.
SELF_ENDING = ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})
PARAGRAPH_ENDERS = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form",
                    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section",
                    "table", "ul"}

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*>))""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


class _Element:
    __slots__ = ("tag", "path", "hidden", "article", "children", "first_block", "named_at", "other")

    def __init__(self, tag: str, path: str, hidden: bool, article: bool, first_block: int, named_at: int = -1, other: bool = False) -> None:
        self.tag, self.path, self.hidden, self.article, self.first_block = tag, path, hidden, article, first_block
        self.named_at = named_at    # where the element starts, if its class or id hides it
        self.other = other          # whether articles in it are not the page's own
        self.children: list[str] = []


class Page:
    """Blocks of one page and the branches they lie in."""

    def __init__(self, source: str) -> None:
        self._wrappers: set[int] = set()    # starts of elements that hold the main text, whatever their names
        self._begin()
        self._read(source)
        if self._wrappers:
            self._begin()
            self._read(source)

    def _begin(self) -> None:
        self.blocks: list[tuple[str, bool]] = []      # text, whether within a marked article
        self.branches: list[tuple[str, str, int, int]] = []    # path, child tags, first and last block
        self._words: list[str] = []
        self._open = [_Element("", "", False, False, 0)]
        self._has_article = False

    def _end_block(self) -> None:
        if self._words:
            text = " ".join(html.unescape("".join(self._words)).split())
            if text:
                self.blocks.append((text, self._open[-1].article))
            self._words = []

    def _close(self, depth: int) -> None:
        """End all elements that are open at ``depth`` and deeper."""
        if any(e.tag not in INLINE for e in self._open[depth:]):
            self._end_block()
        while len(self._open) > depth:
            e = self._open.pop()
            if not e.hidden and e.tag not in INLINE and len(self.blocks) > e.first_block:
                self.branches.append((e.path, " ".join(e.children), e.first_block, len(self.blocks)))

    def _start(self, tag: str, rest: str, at: int) -> None:
        if tag in PARAGRAPH_ENDERS:
            self._close_last({"p"}, {"table", "button"})
        for group in SELF_ENDING[1:]:
            if tag in group:
                self._close_last(group, {"ul", "ol", "dl", "table", "select"})
        parent = self._open[-1]
        names = {}
        if "=" in rest:
            names = {k.lower(): (a or b or c).lower() for k, a, b, c in NAMES.findall(rest)}
        if tag in EMPTY:
            if tag == "br":
                self._words.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            parent.children.append(tag)
        words = self._names(tag, names, parent.article) if names else set()
        around = tag in AROUND or names.get("role") in AROUND or (tag == "header" and not parent.article)
        named = tag not in ("body", "html", *ARTICLE) and not AROUND_NAMES.isdisjoint(words) and at not in self._wrappers
        hidden = parent.hidden or around or named
        other = parent.other or around or (named and not OTHER_ARTICLES.isdisjoint(words))
        main = tag == "main" or names.get("role") == "main"
        if main or (tag == "article" and not self._has_article and not parent.other):
            self._has_article = True
            if parent.hidden:
                self._wrappers.update(e.named_at for e in self._open if e.named_at >= 0)
        path = parent.path if tag in INLINE else f"{parent.path}/{tag}.{names.get('class', '')}"
        article = parent.article or tag in ARTICLE or main
        self._open.append(_Element(tag, path, hidden, article, len(self.blocks), at if named else -1, other))

    @staticmethod
    def _names(tag: str, names: dict[str, str], in_article: bool) -> set[str]:
        """Words that may name an element as another part of the page."""
        own, label = names.get("class", ""), names.get("id", "")
        if not in_article:
            return set(BETWEEN_NAMES.split(f"{own} {label}"))
        if tag in CONTAINERS:
            return set(BETWEEN_NAMES.split(own)) | {label} & OTHER_ARTICLES
        return set(own.split()) & ADVERTS

    def _close_last(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close(depth)
                return
            if self._open[depth].tag in within:
                return

    def _text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._words.append(text)

    def _read(self, source: str) -> None:
        at = 0
        while (m := TAG.search(source, at)) is not None:
            self._text(source[at:m.start()])
            at = m.end()
            if m[2] is None:
                continue
            tag = m[2].lower()
            if m[1]:
                depth = next((d for d in range(len(self._open) - 1, 0, -1) if self._open[d].tag == tag), 0)
                if depth:
                    self._close(depth)
            elif tag in RAW:
                end = RAW_END[tag].search(source, at)
                close = source.find(">", end.end()) if end else -1
                at = close + 1 if close >= 0 else len(source)
            else:
                self._start(tag, m[3], m.start())
        self._text(source[at:])
        self._close(1)
        self._end_block()

    def features(self) -> Iterator[tuple[int, int, int]]:
        """Of each branch: node, presentation feature, content feature."""
        for path, children, first, last in self.branches:
            text = "\n".join(b for b, _ in self.blocks[first:last])
            yield _digest(path), _digest(f"{path}\0{children}"), _digest(f"{path}\1{text}")

    def main_text(self, common: set[int]) -> str:
        """Text without the branches of which both features are in ``common``.

        A marked article stays, and so does the page's text if nothing else is left.
        """
        keep = [True] * len(self.blocks)
        if common:
            for (_, _, first, last), (_, style, content) in zip(self.branches, self.features()):
                if style in common and content in common:
                    keep[first:last] = [False] * (last - first)
        if any(article for _, article in self.blocks):
            return "\n\n".join(b for b, article in self.blocks if article)
        return "\n\n".join(b for (b, _), k in zip(self.blocks, keep) if k or not any(keep))


def common_features(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``host, common``: features whose importance on their host is under ``min_importance``."""
    pages = pages.select("host", "html", F.xxhash64("html").alias("digest"))
    # Stored, so that Spark knows its size and sends it to the pages if it is small.
    copies = save_table(pages.groupBy("host", "digest").agg(F.count("*").alias("copies")).where("copies > 1"), "page_copies")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int, int], float] = {}
            for host, source, equal in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), batch["copies"].to_pylist()):
                seen = set()
                for node, style, content in Page(source).features():
                    seen.update(((host, node, node), (host, node, style), (host, node, content)))
                for key in seen:
                    found[key] = found.get(key, 0) + 1 / equal
            hosts, nodes, features = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(nodes, pa.int64()), pa.array(features, pa.int64()),
                 pa.array(found.values(), pa.float64())], ["host", "node", "feature", "pages"])

    # The shares of equal pages add up to one, so each sum is a whole number but for rounding.
    counts = (pages.join(copies, ["host", "digest"], "left").select("host", "html", F.coalesce("copies", F.lit(1)).alias("copies"))
              .mapInArrow(of_batches, "host string, node long, feature long, pages double")
              .groupBy("host", "node", "feature").agg(F.round(F.sum("pages")).cast("long").alias("pages")))
    # A feature on k of m pages has importance 1 - log k / log m, so only k > m ** (1 - min_importance) matter.
    often = save_table(counts.where(F.col("pages") > F.pow(F.lit(float(min_pages)), F.lit(1 - min_importance))), "site_features")
    nodes = often.where("feature = node").select("host", "node", F.col("pages").alias("all_pages"))
    low = (often.where("feature != node").join(nodes, ["host", "node"])
           .where((F.col("all_pages") >= min_pages)
                  & (1 - F.log("pages") / F.log("all_pages") < min_importance)))
    # Each is on most pages of its node, so a host has few of them however many pages it has.
    return low.groupBy("host").agg(F.collect_set("feature").alias("common"))


def extract_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``page_id, url, text`` of each page in ``pages`` (``page_id, url, html``)."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract("url", HOST, 1), F.lit(""))).alias("host"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source).main_text(set(common or ()))
                     for source, common in zip(batch["html"].to_pylist(), batch["common"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    # Stored, so that Spark knows its size: it is sent to the pages if small, and else a large host is split.
    common = save_table(common_features(rows, min_pages, min_importance), "common_features")
    return (rows.join(common, "host", "left")
            .select("page_id", "url", "html", "common")
            .mapInArrow(of_batches, f"page_id {kind}, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return (extract_text(read_table(spark, root, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
