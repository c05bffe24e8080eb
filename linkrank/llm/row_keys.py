"""Keys that tell rows apart by their content, wide enough for any number of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_fields(fields: list[Column]) -> Column:
    """All fields as one text, each with its length in bytes; null is ``-``.  Different fields give different texts."""
    texts = [f.cast("string") for f in fields]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def row_key(*names: str) -> Column:
    """A 128-bit key (binary) of the named columns; equal rows have equal keys."""
    return F.unhex(F.md5(written_fields([F.col(n) for n in names])))
