"""Rating, ranking and review-statistics jobs over the ``reviews`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import ratings as ops
from reviewlens.sources.tables import reviews

TOP_PRODUCTS_K = 4
MIN_REVIEWS_N = 20
TOP_HELPFUL_K = 100
PRODUCT_PATTERN = "B00"

# DuckDB statements of the same results, over a view named ``reviews``, for testing.
ROUND5 = "floor({x} * 100000 + 0.5) / 100000"
VOTES_SQL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)/[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

OVERALL_AVERAGE_SCORE_SQL = f"""
SELECT coalesce({ROUND5.format(x='avg(score)')}, 0.0) AS avg_score FROM reviews
"""

PRODUCT_AVERAGE_SCORE_SQL = f"""
SELECT '{PRODUCT_PATTERN}' AS pattern,
       coalesce({ROUND5.format(x='avg(score)')}, 0.0) AS avg_score
FROM reviews WHERE contains(product_id, '{PRODUCT_PATTERN}')
"""

PRODUCT_AVERAGE_SCORE_EXACT_SQL = f"""
WITH target AS (
  SELECT product_id FROM reviews GROUP BY product_id
  ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT t.product_id,
       coalesce({ROUND5.format(x='avg(r.score)')}, 0.0) AS avg_score
FROM target t LEFT JOIN reviews r ON r.product_id = t.product_id
GROUP BY t.product_id
"""

PRODUCT_AVERAGES_CTE = f"""
WITH p AS (
  SELECT product_id, {ROUND5.format(x='avg(score)')} AS avg_score, count(*) AS review_count
  FROM reviews WHERE score IS NOT NULL GROUP BY product_id)
"""

TOP_PRODUCTS_BY_AVERAGE_SQL = PRODUCT_AVERAGES_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, product_id) AS INTEGER) AS position,
       product_id, avg_score
FROM p ORDER BY avg_score DESC, product_id LIMIT {TOP_PRODUCTS_K}
"""

HIGHEST_AVERAGE_PRODUCT_SQL = PRODUCT_AVERAGES_CTE + """
SELECT product_id, avg_score FROM p ORDER BY avg_score DESC, product_id LIMIT 1
"""

BEST_PRODUCT_WITH_MIN_REVIEWS_SQL = PRODUCT_AVERAGES_CTE + f"""
SELECT product_id, avg_score, review_count FROM p
WHERE review_count >= {MIN_REVIEWS_N}
ORDER BY avg_score DESC, product_id LIMIT 1
"""

TOP_PRODUCTS_BY_REVIEW_COUNT_SQL = f"""
WITH c AS (SELECT product_id, count(*) AS review_count FROM reviews GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, product_id) AS INTEGER) AS position,
       product_id, review_count
FROM c ORDER BY review_count DESC, product_id LIMIT {TOP_PRODUCTS_K}
"""

MOST_REVIEWED_PRODUCT_SQL = """
SELECT product_id, count(*) AS review_count FROM reviews
GROUP BY product_id ORDER BY review_count DESC, product_id LIMIT 1
"""

DISTINCT_PRODUCT_COUNT_SQL = """
SELECT count(DISTINCT product_id) AS product_count FROM reviews
"""

HELPFUL_VOTES_CTE = f"""
WITH v AS (
  SELECT user_id,
         CAST(regexp_extract(helpfulness, '^(.*)/([^/]*)$', 1) AS DOUBLE) AS helpful,
         CAST(regexp_extract(helpfulness, '^(.*)/([^/]*)$', 2) AS DOUBLE) AS total
  FROM reviews WHERE regexp_full_match(helpfulness, '{VOTES_SQL_PATTERN}'))
"""

TOP_HELPFUL_USERS_SQL = HELPFUL_VOTES_CTE + f"""
, u AS (
  SELECT user_id, {ROUND5.format(x='sum(helpful) / sum(total)')} AS helpfulness
  FROM v WHERE total <> 0 GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY helpfulness DESC, user_id) AS INTEGER) AS position,
       user_id, helpfulness
FROM u ORDER BY helpfulness DESC, user_id LIMIT {TOP_HELPFUL_K}
"""

PRODUCT_REVIEW_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS review_count, count(score) AS scored_count,
       {ROUND5.format(x='avg(score)')} AS avg_score,
       count(DISTINCT user_id) AS distinct_users
FROM reviews GROUP BY product_id
"""

USER_REVIEW_SUMMARY_SQL = f"""
WITH v AS (
  SELECT user_id, product_id, score,
         CASE WHEN regexp_full_match(helpfulness, '{VOTES_SQL_PATTERN}')
              THEN CAST(regexp_extract(helpfulness, '^(.*)/([^/]*)$', 1) AS DOUBLE) END AS helpful,
         CASE WHEN regexp_full_match(helpfulness, '{VOTES_SQL_PATTERN}')
              THEN CAST(regexp_extract(helpfulness, '^(.*)/([^/]*)$', 2) AS DOUBLE) END AS total
  FROM reviews)
SELECT user_id, count(*) AS review_count, count(DISTINCT product_id) AS distinct_products,
       {ROUND5.format(x='avg(score)')} AS avg_score,
       coalesce(sum(helpful), 0.0) AS helpful_votes,
       coalesce(sum(total), 0.0) AS total_votes
FROM v GROUP BY user_id
"""

MALFORMED_HELPFULNESS_VALUES_SQL = f"""
SELECT helpfulness, count(*) AS row_count FROM reviews
WHERE helpfulness IS NOT NULL AND NOT regexp_full_match(helpfulness, '{VOTES_SQL_PATTERN}')
GROUP BY helpfulness
"""

REPEATED_REVIEW_PAIRS_SQL = """
SELECT product_id, user_id, sum(copies) AS "rows",
       sum(copies) - count(*) AS exact_copies,
       count(DISTINCT score) AS distinct_scores
FROM (SELECT product_id, user_id, profile_name, helpfulness, score, review_time, summary, text,
             count(*) AS copies
      FROM reviews GROUP BY ALL) per_row
GROUP BY product_id, user_id HAVING sum(copies) >= 2
"""


def overall_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star score over all review rows."""
    return ops.overall_average_score(reviews(spark, data_dir))


def product_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of the reviews whose product id contains the default pattern."""
    return ops.product_average_score(reviews(spark, data_dir), PRODUCT_PATTERN)


def product_average_score_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of one product by exact id: the most reviewed product."""
    table = reviews(spark, data_dir)
    top = ops.most_reviewed_product(table).select("product_id").first()
    if top is None:
        return ops.product_average_score_exact(table, "").limit(0)
    return ops.product_average_score_exact(table, top["product_id"])


def top_products_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products with the highest rounded mean score."""
    return ops.top_products_by_average(reviews(spark, data_dir), TOP_PRODUCTS_K)


def highest_average_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single product with the highest rounded mean score."""
    return ops.highest_average_product(reviews(spark, data_dir))


def top_products_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products with the most review rows."""
    return ops.top_products_by_review_count(reviews(spark, data_dir), TOP_PRODUCTS_K)


def most_reviewed_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product with the most review rows."""
    return ops.most_reviewed_product(reviews(spark, data_dir))


def best_product_with_min_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best rounded mean among products with at least MIN_REVIEWS_N scored rows."""
    return ops.best_product_with_min_reviews(reviews(spark, data_dir), MIN_REVIEWS_N)


def distinct_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct product ids reviewed."""
    return ops.distinct_product_count(reviews(spark, data_dir))


def top_helpful_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewers with the highest ratio of helpful to total votes."""
    return ops.top_helpful_users(reviews(spark, data_dir), TOP_HELPFUL_K)


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product row count, scored count, rounded mean and distinct reviewers."""
    return ops.product_review_summary(reviews(spark, data_dir))


def user_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reviewer rows, distinct products, mean score and summed votes."""
    return ops.user_review_summary(reviews(spark, data_dir))


def malformed_helpfulness_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness values that cannot be read as votes, with their row counts."""
    return ops.malformed_helpfulness_values(reviews(spark, data_dir))


def repeated_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer/product pairs with more than one review row."""
    return ops.repeated_review_pairs(reviews(spark, data_dir))


REVIEW_VOLUME_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS DATE)
         AS month,
       count(*) AS reviews, count(DISTINCT user_id) AS reviewers, count(score) AS scored,
       {ROUND5.format(x='avg(score)')} AS avg_score
FROM reviews GROUP BY 1
"""

PRODUCT_SCORE_HISTOGRAM_SQL = """
SELECT product_id, count(score) AS scored,
       count(*) FILTER (WHERE score = 1.0) AS stars_1, count(*) FILTER (WHERE score = 2.0) AS stars_2,
       count(*) FILTER (WHERE score = 3.0) AS stars_3, count(*) FILTER (WHERE score = 4.0) AS stars_4,
       count(*) FILTER (WHERE score = 5.0) AS stars_5
FROM reviews GROUP BY product_id
"""


def review_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers and mean score per UTC month: seasonality and growth."""
    return ops.review_volume_by_month(reviews(spark, data_dir))


def product_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many scored rows gave each star value."""
    return ops.product_score_histogram(reviews(spark, data_dir))


REVIEWER_ACTIVITY_TIERS_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS n, count(score) AS scored, sum(score) AS total
           FROM reviews GROUP BY user_id)
SELECT CASE WHEN n >= 20 THEN '20+' WHEN n >= 5 THEN '5-19' WHEN n >= 2 THEN '2-4' ELSE '1' END AS tier,
       count(*) AS reviewers, sum(n) AS reviews,
       {ROUND5.format(x='sum(total) / sum(scored)')} AS avg_score
FROM u GROUP BY 1
"""


def reviewer_activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers, reviews and mean score per reviewer-activity tier."""
    return ops.reviewer_activity_tiers(reviews(spark, data_dir))


PICK_HELPFUL_REVIEWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM reviews),
v AS (SELECT *, TRY_CAST(regexp_extract(helpfulness, '^(.*)/', 1) AS DOUBLE) AS h,
             TRY_CAST(regexp_extract(helpfulness, '/([^/]*)$', 1) AS DOUBLE) AS t
      FROM d WHERE regexp_matches(helpfulness, '{VOTES_SQL_PATTERN}') AND trim(text, ' ') <> ''),
c AS (SELECT *, {ROUND5.format(x="((h/t + 1.96*1.96/(2*t) - 1.96*sqrt(h/t*(1-h/t)/t + 1.96*1.96/(4*t*t))) / (1 + 1.96*1.96/t))")} AS certainty
      FROM v WHERE h > 0 AND h <= t)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY certainty DESC, t DESC, h DESC,
         review_time DESC, score DESC NULLS LAST, user_id, text) AS INTEGER) AS position,
       user_id, review_time, score, h AS helpful_votes, t AS total_votes, certainty, text
FROM c QUALIFY position <= 3
"""


def pick_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reviews to show first for every product, by readers' votes."""
    return ops.pick_helpful_reviews(reviews(spark, data_dir))
