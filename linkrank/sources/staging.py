"""Intermediate tables in the cluster's checkpoint directory.

Iterative jobs store loop-invariant inputs and chosen rank vectors as
*bucketed* Parquet tables under ``spark.checkpoint.dir``.  A bucketed scan
reports the same hash partitioning that a shuffle on the bucket column would
produce, so joins between such tables, or between one and a shuffle with the
same partition count, need no exchange on the stored side.  The files are on
shared storage: they cut the lineage and survive the loss of executors.
A plain ``checkpoint()`` would cut the lineage too, but under adaptive
execution it forgets the partitioning.

A table that a later one replaces is dropped with :func:`drop_saved`, which
removes only what this module wrote in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import scratch_path

# Folder (and catalog table, if any) of each frame saved in this run, by the
# frame's identity in the session.
_saved: dict[str, tuple[str, str | None]] = {}


def _remember(df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    df.staged_at = path
    _saved[path] = (path, table)
    return df


def save_bucketed(df: DataFrame, key: str, buckets: int, name: str = "stage", path: str | None = None) -> DataFrame:
    """Write ``df`` bucketed by ``key`` into ``buckets`` buckets and read it back.

    The frame is hash-partitioned by ``key`` first (no exchange when it
    already is), so each bucket is written as one file.  ``path`` is a new
    folder of the caller's choice, for tables that a later run reads.
    """
    spark = df.sparkSession
    table = f"linkrank_{name}_{uuid.uuid4().hex}"
    path = path or scratch_path(spark, name)
    (df.repartition(buckets, key).write.format("parquet")
     .bucketBy(buckets, key).option("path", path)
     .saveAsTable(table))
    return _remember(spark.table(table), path, table)


def save_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return _remember(spark.read.schema(df.schema).parquet(path), path)


def drop_saved(df: DataFrame) -> None:
    """Delete the files of a frame that ``save_table`` or ``save_bucketed`` returned.

    Frames from anywhere else, and frames derived from a saved one, are left
    alone.  The caller makes sure nothing reads the table any more.
    """
    path, table = _saved.pop(getattr(df, "staged_at", ""), (None, None))
    if path is None:
        return
    spark = df.sparkSession
    if table:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    remove_folder(spark, path)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders in ``parent`` whose table was written to its end, in order; none if ``parent`` doesn't exist."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName() for f in found or ())


def remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
