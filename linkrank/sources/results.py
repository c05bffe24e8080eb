"""Text sinks of a ranking run, and reading an ordered text file back.

Result layout under an output root:

* ``outlinks/`` - one line ``title⇥link1⇥…⇥`` per ranked page; a page with no
  live link writes the single-space placeholder, ``title⇥ ⇥``;
* ``n/`` - one file holding the single line ``N⇥``;
* ``iter<k>/`` - one ordered file of ``title⇥rank`` lines, best first.

Lines are written with ``DataFrameWriter.text``, not CSV, so quotes and the
placeholder space are written as they are.  A title that holds a tab or a
newline would break its line; the write fails instead, from inside the
writing tasks, so the bad row is found in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.wiki import DANGLING_PLACEHOLDER

TAB = "\t"


def checked_title(title: Column) -> Column:
    """``title``, or a task failure when it holds a tab or a newline."""
    return F.when(title.rlike("[\t\n]"),
                  F.raise_error(F.concat(F.lit("title holds a tab or newline: "), title))
                  ).otherwise(title)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as ``line``.  Only a newline ends a line: a title may hold a CR."""
    return (spark.read.schema("line string").option("lineSep", "\n").text(path)
            .withColumnRenamed("value", "line"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the one string column of ``lines`` as text lines to ``path``."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("errorifexists").text(path)


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``line`` per page of an adjacency frame (``title, outlinks``)."""
    links = F.when(F.size("outlinks") == 0, F.array(F.lit(DANGLING_PLACEHOLDER))).otherwise(
        F.transform("outlinks", checked_title))
    line = F.concat(checked_title(F.col("title")), F.lit(TAB), F.array_join(links, TAB), F.lit(TAB))
    return adjacency.select(line.alias("line"))


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write ``outlinks/``-style lines; each task writes its own part file."""
    write_lines(adjacency_lines(adjacency), path)


def page_count_line(spark: SparkSession, n: int) -> DataFrame:
    """The one-row frame holding the line ``N⇥``."""
    return spark.createDataFrame([(f"{int(n)}{TAB}",)], "line string")


def write_page_count(spark: SparkSession, n: int, path: str) -> None:
    """Write the single line ``N⇥`` as one file, also when ``N`` is 0."""
    write_lines(page_count_line(spark, n), path, single_file=True)


def ranking_lines(report: DataFrame) -> DataFrame:
    """``position, line`` with ``line = title⇥rank`` for a ``position, title, rank`` report."""
    line = F.concat(checked_title(F.col("title")), F.lit(TAB), F.col("rank").cast("string"))
    return report.select("position", line.alias("line"))


def write_ranking(report: DataFrame, path: str) -> None:
    """Write a report as one file of ``title⇥rank`` lines in position order.

    One ordered file needs one writer.  The rows reach it already numbered,
    and it sorts them with Spark's external sort, which spills; a report
    holds fewer than ``N / factor`` rows because ranks sum to at most 1.
    """
    (ranking_lines(report).repartition(1).sortWithinPartitions("position")
     .select("line").write.mode("errorifexists").text(path))


def number_lines(lines: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the lines of a text frame read from files, in file order.

    Each row's place is found from the file it came from, the start of its
    split in that file and its index within the split, so the numbering is
    right whatever the number of splits.  Only one row per split is
    gathered to compute the offsets.
    """
    tagged = lines.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_rid"))
    blocks = tagged.groupBy("_file", "_block").agg(F.min("_rid").alias("_first"),
                                                   F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file", "_block")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("_file", "_block", "_first",
                            F.coalesce(before, F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["_file", "_block"])
            .withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long"))
            .drop("_file", "_block", "_rid", "_first", "_offset"))


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, title, rank`` from a ranking folder written by ``write_ranking``."""
    lines = number_lines(spark.read.option("lineSep", "\n").text(path))
    parts = F.split(F.col("value"), TAB, 2)
    return lines.select("line_no", parts[0].alias("title"), parts[1].cast("double").alias("rank"))


def write_results(spark: SparkSession, adjacency: DataFrame | None, n: int | None,
                  reports: dict[int, DataFrame], output_root: str) -> None:
    """Route a run's results to their folders under ``output_root``.

    ``adjacency`` goes to ``outlinks/``, ``n`` to ``n/`` and each report
    ``k`` to ``iter<k>/``; a part that is ``None`` (or absent) is skipped.
    """
    if adjacency is not None:
        write_adjacency(adjacency, f"{output_root}/outlinks")
    if n is not None:
        write_page_count(spark, n, f"{output_root}/n")
    for k, report in sorted(reports.items()):
        write_ranking(report, f"{output_root}/iter{k}")
