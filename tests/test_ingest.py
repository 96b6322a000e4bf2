"""Raw-line validation, ingestion checks and the batch merge."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewlens.operators import ingest as ops
from reviewlens.plans import ingest as jobs
from reviewlens.sources.tables import REVIEW_LINE_SCHEMA
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.ingest_review_lines, jobs.INGEST_REVIEW_LINES_SQL),
    (jobs.reject_review_lines, jobs.REJECT_REVIEW_LINES_SQL),
    (jobs.review_line_batch_summary, jobs.REVIEW_LINE_BATCH_SUMMARY_SQL),
    (jobs.duplicate_review_lines, jobs.DUPLICATE_REVIEW_LINES_SQL),
    (jobs.compare_file_deliveries, jobs.COMPARE_FILE_DELIVERIES_SQL),
    (jobs.late_review_lines, jobs.LATE_REVIEW_LINES_SQL),
    (jobs.merge_review_batches, jobs.MERGE_REVIEW_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_medium"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


# A review line made up for the test; the variations below corrupt it on purpose.
T = "\t"
GOOD = T.join(["product/productId: 0000000042", "review/userId: U1",
               'review/profileName: Test "T" User', "review/helpfulness: 2/4",
               "review/score: 5.0", "review/time: 1200000000",
               "review/summary: Verdict: fine", "review/text: good film"])


def _lines(spark, texts):
    at = dt.datetime(2011, 1, 1)
    rows = [("f.txt", i + 1, 1, at, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, REVIEW_LINE_SCHEMA)


def test_merge_is_independent_of_grouping(spark, odd_dir):
    lines = jobs.review_lines(spark, odd_dir)
    at_once = ops.current_reviews_of(lines)
    merged = jobs.merge_review_batches(spark, odd_dir)
    assert sorted(map(tuple, at_once.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_merge_reads_touched_partitions_and_quarantines_winners(spark, tmp_path):
    # Deliveries made up for the test; b.txt arrives again, first damaged on purpose, then mended.
    def delivery(batch, names, line):
        at = dt.datetime(2011, 1, 1, batch)
        return spark.createDataFrame([(name, i, batch, at, line) for name in names for i in range(3)], REVIEW_LINE_SCHEMA)

    table = str(tmp_path / "log")
    ops.merge_batch(spark, table, delivery(1, [f"f{i}.txt" for i in range(40)] + ["b.txt"], GOOD), first=True)
    ops.merge_batch(spark, table, delivery(2, ["b.txt"], "cut short"), first=False)
    again = delivery(3, ["b.txt"], GOOD)
    whole, touched = spark.read.parquet(table), ops.touched_log(spark, table, again)
    assert len(touched.inputFiles()) <= len(whole.inputFiles())
    assert touched.select("bucket").distinct().count() == 1 < whole.select("bucket").distinct().count()
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    lost = ops.quarantined_lines(spark, table).collect()
    assert sorted(r.line_no for r in lost) == [0, 1, 2] and {(r.file_name, r.batch_id, r.reason) for r in lost} == {("b.txt", 2, "too_few_fields")}
    assert ops.current_reviews(spark, table).count() == 120
    ops.merge_batch(spark, table, again, first=False)
    assert ops.quarantined_lines(spark, table).isEmpty() and ops.current_reviews(spark, table).count() == 123


def test_strict_ingest_fails_on_invalid_line(spark):
    with pytest.raises(ValueError):
        jobs.ingest_lines(spark, _lines(spark, [GOOD, ""]), strict=True)
