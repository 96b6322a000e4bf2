"""Rating and ranking jobs against their DuckDB statements, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from reviewlens.operators import ratings as ops
from reviewlens.plans import ratings as jobs
from reviewlens.sources.tables import REVIEW_SCHEMA
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.overall_average_score, jobs.OVERALL_AVERAGE_SCORE_SQL),
    (jobs.product_average_score, jobs.PRODUCT_AVERAGE_SCORE_SQL),
    (jobs.product_average_score_exact, jobs.PRODUCT_AVERAGE_SCORE_EXACT_SQL),
    (jobs.top_products_by_average, jobs.TOP_PRODUCTS_BY_AVERAGE_SQL),
    (jobs.highest_average_product, jobs.HIGHEST_AVERAGE_PRODUCT_SQL),
    (jobs.top_products_by_review_count, jobs.TOP_PRODUCTS_BY_REVIEW_COUNT_SQL),
    (jobs.most_reviewed_product, jobs.MOST_REVIEWED_PRODUCT_SQL),
    (jobs.best_product_with_min_reviews, jobs.BEST_PRODUCT_WITH_MIN_REVIEWS_SQL),
    (jobs.distinct_product_count, jobs.DISTINCT_PRODUCT_COUNT_SQL),
    (jobs.top_helpful_users, jobs.TOP_HELPFUL_USERS_SQL),
    (jobs.product_review_summary, jobs.PRODUCT_REVIEW_SUMMARY_SQL),
    (jobs.user_review_summary, jobs.USER_REVIEW_SUMMARY_SQL),
    (jobs.malformed_helpfulness_values, jobs.MALFORMED_HELPFULNESS_VALUES_SQL),
    (jobs.repeated_review_pairs, jobs.REPEATED_REVIEW_PAIRS_SQL),
    (jobs.review_volume_by_month, jobs.REVIEW_VOLUME_BY_MONTH_SQL),
    (jobs.product_score_histogram, jobs.PRODUCT_SCORE_HISTOGRAM_SQL),
    (jobs.reviewer_activity_tiers, jobs.REVIEWER_ACTIVITY_TIERS_SQL),
    (jobs.pick_helpful_reviews, jobs.PICK_HELPFUL_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_small_scale(spark, sf_medium, job, sql):
    assert_matches_sql(job(spark, sf_medium), sf_medium, sql)


def _reviews(spark, rows):
    full = [Row(product_id=p, user_id=u, profile_name=None, helpfulness=h, score=s,
                review_time=t, summary=None, text=x) for p, u, h, s, t, x in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


# Seven reviews made up for the test, covering substring ids, zero votes and empty texts.
SEVEN = [
    ("P1", "U1", "2/4", 5.0, 100, "good film"),
    ("P1", "U2", "0/0", 4.0, 200, "good  plot"),
    ("P1", "U2", "1/1", 4.0, 300, "Good film "),
    ("P10", "U1", "1/2", 2.0, 400, " bad"),
    ("P10", "U3", "3/0", 3.0, 500, ""),
    ("P2", "U3", "0/5", 5.0, 600, "film."),
    ("P3", "U4", "0/0", 5.0, 700, "  "),
]


def test_seven_reviews(spark):
    df = _reviews(spark, SEVEN)
    assert ops.overall_average_score(df).first()[0] == 4.0
    assert ops.product_average_score(df, "P1").first()["avg_score"] == 3.6
    assert ops.product_average_score_exact(df, "P1").first()["avg_score"] == 4.33333
    assert ops.product_average_score(df, "X").first()["avg_score"] == 0.0
    top = [tuple(r) for r in ops.top_products_by_average(df, 3).collect()]
    assert top == [(1, "P2", 5.0), (2, "P3", 5.0), (3, "P1", 4.33333)]
    counts = [tuple(r) for r in ops.top_products_by_review_count(df, 10).collect()]
    assert counts == [(1, "P1", 3), (2, "P10", 2), (3, "P2", 1), (4, "P3", 1)]
    assert [tuple(r) for r in ops.best_product_with_min_reviews(df, 3).collect()] == [("P1", 4.33333, 3)]
    assert ops.best_product_with_min_reviews(df, 4).count() == 0
    assert ops.distinct_product_count(df).first()[0] == 4
    helpful = [tuple(r) for r in ops.top_helpful_users(df, 10).collect()]
    assert helpful == [(1, "U2", 1.0), (2, "U1", 0.5), (3, "U3", 0.0)]
    assert ops.top_products_by_average(df, 0).count() == 0


def test_rounding_is_half_up_on_the_binary_value(spark):
    df = _reviews(spark, [("A", "U1", "23/320", 4.000001, 1, "x"), ("B", "U2", "0/0", 4.000004, 2, "y")])
    assert ops.top_helpful_users(df, 5).first()["helpfulness"] == 0.07187
    assert [r.product_id for r in ops.top_products_by_average(df, 2).collect()] == ["A", "B"]


def test_empty_table(spark):
    df = _reviews(spark, [])
    assert ops.overall_average_score(df).first()[0] == 0.0
    assert ops.distinct_product_count(df).first()[0] == 0
    assert ops.highest_average_product(df).count() == 0
    assert ops.most_reviewed_product(df).count() == 0


def test_large_k_uses_distributed_ranking(spark, sf_medium):
    from reviewlens.operators import ranking
    df = jobs.reviews(spark, sf_medium)
    small = ops.top_products_by_review_count(df, 10_000).collect()
    saved = ranking.SMALL_K
    ranking.SMALL_K = 5
    try:
        big = ops.top_products_by_review_count(df, 10_000).collect()
    finally:
        ranking.SMALL_K = saved
    assert [tuple(r) for r in small] == sorted((tuple(r) for r in big), key=lambda r: r[0])
