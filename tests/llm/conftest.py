"""Helpers for small hand-made tables."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table of (doc_id, text) rows; other columns have names the jobs also use inside."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "made-up", None, 7) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, key int",
        ).repartition(3)

    return build
