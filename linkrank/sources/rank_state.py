"""The saved rank state: text lines ``title⇥rank⇥N⇥link1⇥…⇥linkK``.

A page with no live link writes the single-space link ``' '``; a page that
has links and is also dangling writes its links and then ``' '``, so that the
number of link fields is always the page's divisor.  When loading, a line is
*good* when it has at least four tab-separated fields, a non-empty title, a
rank that is a finite decimal number (E notation allowed) and ``N`` a
positive integer.  Identical good lines count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.wiki import DANGLING_PLACEHOLDER
from linkrank.sources import results

TAB = "\t"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def state_lines(state: DataFrame) -> DataFrame:
    """``line`` per row of a state frame ``title, rank, n, outlinks, divisor``."""
    pad = F.array_repeat(F.lit(DANGLING_PLACEHOLDER),
                         (F.col("divisor") - F.size("outlinks")).cast("int"))
    links = F.concat(F.transform("outlinks", results.checked_title), pad)
    line = F.concat_ws(TAB, results.checked_title(F.col("title")), F.col("rank").cast("string"),
                       F.col("n").cast("string"), F.array_join(links, TAB))
    return state.select(line.alias("line"))


def write_state(state: DataFrame, path: str) -> None:
    """Save a state frame as text lines under ``path``."""
    results.write_lines(state_lines(state), path)


def read_state_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read rank-state text with an explicit one-column schema: ``line``."""
    return results.read_lines(spark, path)


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Add ``good, title, rank, n, outlinks, divisor`` to a frame with ``line``; all but ``good`` are null on damaged lines."""

    def typed(fields: Column) -> Column:
        title, rank_text, n_text = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
        rank = F.when(rank_text.rlike(DECIMAL), rank_text.try_cast("double"))
        n = F.when(n_text.rlike(r"^[0-9]+\z"), n_text.try_cast("bigint"))
        good = F.coalesce((F.size(fields) >= 4) & (title != "") & (F.abs(rank) < float("inf")) & (n > 0), F.lit(False))
        links = F.slice(fields, 4, F.greatest(F.size(fields) - 3, F.lit(1)))
        outlinks = F.array_sort(F.filter(links, lambda x: x != DANGLING_PLACEHOLDER))
        values = {"title": title, "rank": rank, "n": n, "outlinks": outlinks, "divisor": F.size(links).cast("bigint")}
        return F.struct(good.alias("good"), *[F.when(good, v).alias(k) for k, v in values.items()])

    # The lambda binds the fields, so a line is split once however often they are used.
    parsed = F.transform(F.array(F.split("line", TAB, -1)), typed)[0]
    return lines.withColumn("_parsed", parsed).select("*", "_parsed.*").drop("_parsed")


def good_states(parsed: DataFrame) -> DataFrame:
    """One ``title, rank, n, outlinks, divisor`` row per title of the good lines.

    Identical lines count once.  Should a title still have several different
    good lines, the one with the smallest ``line_id`` is used.
    """
    good = parsed.where("good")
    if "line_id" not in parsed.columns:
        return good.select("title", "rank", "n", "outlinks", "divisor").distinct()
    first = good.groupBy("title").agg(F.min_by(
        F.struct("rank", "n", "outlinks", "divisor"), F.col("line_id")).alias("s"))
    return first.select("title", "s.rank", "s.n", "s.outlinks", "s.divisor")
