"""The corpus pipeline from end to end on the smallest sample tables and on odd ones."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stages_narrow_the_corpus_down(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns and 0.5 * before < docs.count() <= before, name
        before = docs.count()
    report = corpus_pipeline.run(spark, data_dir)
    assert report.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and report.count() > 0
