"""Small document tables for the corpus jobs."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a table of ``doc_id`` and ``text``, with more columns if asked for."""

    def make(rows, more: str = ""):
        return spark.createDataFrame(rows, "doc_id long, text string" + more)

    return make
