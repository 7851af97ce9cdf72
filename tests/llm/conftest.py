"""Tables for the corpus tests."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from salesline.llm.tables import share_package


@pytest.fixture(scope="session")
def documents(spark):
    share_package(spark)

    def build(rows, **columns):
        """A table of (doc_id, text) rows with the other columns of documents, and more with clashing names."""
        data = [(i, t, "en", "s1", 0, "extra", 1) for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long, component_id string, size int")

    return build
