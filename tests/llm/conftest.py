"""Helpers for small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a ``documents`` table from ``(doc_id, text)`` pairs, with an extra column of a clashing name."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    return build
