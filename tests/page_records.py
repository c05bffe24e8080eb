"""Small tables of page records for tests."""

from __future__ import annotations


def records_frame(spark, blocks: list[str]):
    """A ``rec_id, xml`` frame of the given page blocks."""
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(blocks)], "rec_id long, xml string")
