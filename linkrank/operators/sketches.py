"""Approximate statistics with bounded memory per task.

Each estimate is built from Spark's sketch aggregates, which are partial
aggregates merged across tasks: HyperLogLog for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, the
Karp-Shenker-Papadimitriou frequent-items counters for heavy hitters, and
mergeable HLL sketches (``hll_sketch_agg`` / ``hll_union_agg``) where
per-group sketches must also combine into a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row ``estimate``: HyperLogLog++ count of distinct ``column`` values."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def approx_quantiles(values: DataFrame, column: str, quantiles=QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """``q, value`` per quantile; rank error at most ``1/accuracy`` of the population."""
    qs = list(quantiles)
    summary = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (summary.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("long").alias("value")))


def heavy_hitters(items: DataFrame, column: str, report_share: float = 0.005,
                  candidate_share: float = 0.004) -> DataFrame:
    """``title, estimated_share`` of every value holding at least ``report_share`` of the rows.

    A frequent-items pass (a fixed number of counters per task, merged)
    returns a superset of the values above ``candidate_share``; at most
    ``1/candidate_share`` candidates exist, so they are broadcast to a
    second pass that counts them exactly.  Values below ``report_share``
    are then left out.
    """
    found = items.stat.freqItems([column], candidate_share).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    if not candidates:
        return items.sparkSession.createDataFrame([], "title string, estimated_share double")
    spark = items.sparkSession
    wanted = spark.createDataFrame([(c,) for c in candidates], f"{column} string")
    totals = items.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = (items.join(F.broadcast(wanted), column, "left_semi")
              .groupBy(column).agg(F.count(F.lit(1)).alias("c")))
    share = F.col("c") / F.lit(float(totals))
    return (counts.select(F.col(column).alias("title"), share.alias("estimated_share"))
            .where(F.col("estimated_share") >= report_share))


def mergeable_distinct(df: DataFrame, group: str, column: str, lg_k: int = 14) -> DataFrame:
    """``group, estimate, all_files_estimate`` from per-group HLL sketches.

    Each group's sketch is kept; the union of all of them gives the total
    without another pass over the rows.
    """
    sketches = df.groupBy(group).agg(F.hll_sketch_agg(column, lg_k).alias("sketch")).cache()
    total = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("t")).first()["t"]
    return sketches.select(group, F.hll_sketch_estimate("sketch").cast("double").alias("estimate"),
                           F.lit(float(total or 0)).alias("all_files_estimate"))
