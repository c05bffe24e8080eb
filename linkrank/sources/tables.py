"""Readers for the Parquet tables a job starts from.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Jobs take the folder as an argument and
read only the columns they use, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``root``."""
    return spark.read.parquet(table_path(root, name))
