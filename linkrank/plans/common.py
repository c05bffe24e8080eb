"""Shared steps of the jobs: reading the page records and building the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import LinkGraph, build_link_graph
from linkrank.operators import rank as rk
from linkrank.sources.tables import read_table


def records_of(spark: SparkSession, root: str, columns: tuple[str, ...] = ("rec_id", "xml")) -> DataFrame:
    """The ``wiki_records`` table of ``root``, pruned to ``columns``."""
    return read_table(spark, root, "wiki_records").select(*columns)


def graph_of(spark: SparkSession, root: str) -> LinkGraph:
    """The GRAPH rule's sets over the ``wiki_records`` table of ``root``."""
    return build_link_graph(records_of(spark, root))


def table_columns(spark: SparkSession, root: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    """Table ``name`` of ``root`` pruned to ``columns``."""
    return read_table(spark, root, name).select(*columns)
