"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, lang, source); ``row`` clashes with names that operators use."""

    def make(*rows):
        return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), "x") for r in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture()
def words():
    """Made-up texts of numbered words."""
    return lambda start, n: " ".join(f"w{start + i}" for i in range(n))
