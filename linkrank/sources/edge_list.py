"""The saved edge list: text lines ``src⇥dst⇥N``.

A page with no links at all is written as ``src⇥<NoOutLinkFlag>⇥N``.  When
loading, a line is *good* when it has exactly three tab-separated fields,
non-empty ``src`` and ``dst``, and ``N`` made of decimal digits only with a
value above 0 (so a trailing CR makes a line damaged).  Other lines are
*damaged*.  Identical good lines count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.wiki import NO_OUTLINK_FLAG
from linkrank.sources import results

TAB = "\t"


def edge_list_lines(edges: DataFrame, dangling: DataFrame, n: int) -> DataFrame:
    """``line`` per edge and per dangling title, each ending in ``⇥N``."""
    suffix = F.lit(f"{TAB}{int(n)}")
    real = edges.select(F.concat(results.checked_title(F.col("src")), F.lit(TAB),
                                 results.checked_title(F.col("dst")), suffix).alias("line"))
    flags = dangling.select(F.concat(results.checked_title(F.col("title")),
                                     F.lit(TAB + NO_OUTLINK_FLAG), suffix).alias("line"))
    return real.unionByName(flags)


def write_edge_list(edges: DataFrame, dangling: DataFrame, n: int, path: str) -> None:
    """Save a graph as edge-list text under ``path``."""
    results.write_lines(edge_list_lines(edges, dangling, n), path)


def read_edge_list_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text with an explicit one-column schema: ``line``."""
    return results.read_lines(spark, path)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``good, src, dst, n`` to a frame with a ``line`` column.

    ``dst`` is null for a flag line; ``src, dst, n`` are null on damaged
    lines.
    """
    def typed(fields: Column) -> Column:
        src, dst, n_text = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
        n = F.when(n_text.rlike(r"^[0-9]+\z"), n_text.try_cast("bigint"))
        good = F.coalesce((F.size(fields) == 3) & (src != "") & (dst != "") & (n > 0), F.lit(False))
        return F.struct(good.alias("good"), F.when(good, src).alias("src"),
                        F.when(good & (dst != NO_OUTLINK_FLAG), dst).alias("dst"), F.when(good, n).alias("n"))

    # The lambda binds the fields, so a line is split once however often they are used.
    parsed = F.transform(F.array(F.split("line", TAB, -1)), typed)[0]
    return lines.withColumn("_parsed", parsed).select("*", "_parsed.*").drop("_parsed")


def good_edge_rows(parsed: DataFrame) -> DataFrame:
    """Distinct ``src, dst, n`` of the good lines of a parsed frame."""
    return parsed.where("good").select("src", "dst", "n").distinct()


def single_page_count(rows: DataFrame) -> int:
    """The one ``n`` shared by all rows; raise when they disagree; 0 when empty."""
    bounds = rows.agg(F.min("n").alias("lo"), F.max("n").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return 0
    if bounds["lo"] != bounds["hi"]:
        raise ValueError(f"lines disagree on N: {bounds['lo']} and {bounds['hi']}")
    return int(bounds["lo"])
