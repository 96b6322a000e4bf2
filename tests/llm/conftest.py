"""Tables that the corpus tests build for themselves."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Make a documents table from ``(doc_id, text[, source[, lang]])`` rows over a few partitions.

    Extra columns carry names that the operators use themselves.
    """
    def make(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return (spark.createDataFrame(full, DOCUMENT).selectExpr("*", "1 AS start", "'x' AS print", "2 AS size")
                .repartition(3))
    return make
