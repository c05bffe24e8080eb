"""Redirect pages: where they lead, which of them are faulty, and links past them.

A title is a redirect when its newest record says so.  Chains of redirects are
followed by pointer doubling: each round joins the redirects with themselves
and doubles how far every one has been followed, so a chain of a million
steps takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import wiki
from linkrank.operators.records import valid_records
from linkrank.sources.staging import drop_saved, save_table


def latest_redirects(records: DataFrame) -> DataFrame:
    """``title, target`` of each title whose newest record (as in ``latest_revisions``) is a redirect."""
    xml = F.col("xml")
    newest = F.max(F.struct(wiki.revision_time(xml), wiki.revision_id(xml), "rec_id", wiki.redirect_target(xml).alias("target")))
    return (valid_records(records).groupBy("title").agg(newest.alias("newest"))
            .select("title", "newest.target").where(F.col("target").isNotNull()))


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """``title, target, final_title, hops``: the first title on the way that is no redirect.

    Both are null for a redirect that leads into a circle.
    """
    state = save_table(redirects.select("title", "target", F.col("target").alias("at"), F.lit(1).cast("long").alias("hops"),
                                        F.lit(True).alias("open")), "redirects")
    under_way = -1
    while True:
        jumps = state.select(F.col("title").alias("at"), F.col("at").alias("_next"), F.col("hops").alias("_more"))
        further = save_table(state.join(jumps, "at", "left").select(
            "title", "target", F.coalesce("_next", "at").alias("at"), (F.col("hops") + F.coalesce("_more", F.lit(0))).alias("hops"),
            F.col("_next").isNotNull().alias("open")), "redirects")
        drop_saved(state)
        state, before = further, under_way
        under_way = state.where("open").count()
        # A chain that is still open has links of every smaller length, so if none has
        # ended in this round, only circles are left.
        if under_way in (0, before):
            ended = ~F.col("open")
            return state.select("title", "target", F.when(ended, F.col("at")).alias("final_title"),
                                F.when(ended, F.col("hops")).cast("int").alias("hops"))


def redirect_problems(chains: DataFrame, titles: DataFrame) -> DataFrame:
    """Followed redirects that go in a circle, end at no page, or take more than one step."""
    live = titles.select(F.col("title").alias("final_title"), F.lit(True).alias("live"))
    problem = (F.when(F.col("final_title").isNull(), "loop").when(F.col("live").isNull(), "broken").when(F.col("hops") > 1, "double"))
    return (chains.join(live, "final_title", "left").select("title", "target", problem.alias("problem"), "final_title", "hops")
            .where(F.col("problem").isNotNull()))


def links_past_redirects(edges: DataFrame, chains: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` between pages: redirects link nowhere, and links to them reach the page they stand for."""
    live = titles.select(F.col("title").alias("final_title"), F.col("title").alias("end"))
    ends = chains.join(live, "final_title", "left").select(F.col("title").alias("dst"), "end", F.lit(True).alias("moved"))
    return (edges.join(chains.select(F.col("title").alias("src")), "src", "left_anti").join(ends, "dst", "left")
            .select("src", F.when(F.col("moved"), F.col("end")).otherwise(F.col("dst")).alias("dst"))
            .where(F.col("dst").isNotNull()).distinct())
