"""Sort keys for rank vectors.

Ranks that are equal on paper can differ in the last bits, depending on the
order in which partial sums were added.  Ordering by the rank rounded to 12
significant digits, then by title, gives the same order whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_DIGITS = 12


def rank_key(rank: Column) -> tuple[Column, Column]:
    """``(exponent, mantissa)`` of ``rank`` with 12 significant digits; null for rank <= 0."""
    exponent = F.floor(F.log10(F.when(rank > 0, rank)))
    mantissa = F.round(rank / F.pow(F.lit(10.0), exponent), SIGNIFICANT_DIGITS - 1)
    return exponent, mantissa


def rank_order(rank: Column, title: Column) -> list[Column]:
    """Sort columns: rank descending (12 significant digits), then title ascending."""
    exponent, mantissa = rank_key(rank)
    return [exponent.desc_nulls_last(), mantissa.desc_nulls_last(), title.asc_nulls_last()]
