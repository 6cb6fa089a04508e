"""Helpers for the corpus tests: small documents tables and texts with odd rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows], DOCUMENTS)
    return make
