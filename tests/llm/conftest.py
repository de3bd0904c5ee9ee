"""Builders of small document tables; every text in these tests is made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    def build(rows, schema=DOCUMENTS):
        full = [(*r, *[None] * (5 - len(r))) for r in rows] if schema == DOCUMENTS else rows
        return spark.createDataFrame(full, schema)

    return build
