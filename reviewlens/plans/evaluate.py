"""Splits and evaluation jobs with the deterministic stand-in score.

The stand-in ranks a user's unseen training products by the product's
rounded mean training score, so list building, hit matching and average
precision can be checked exactly without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import evaluate as ev
from reviewlens.operators import recommend as rec
from reviewlens.operators import splits
from reviewlens.operators.ratings import scored
from reviewlens.sources.tables import holdout_reviews, reviews

SPLIT_SEED = 42
DEPTH = ev.EVALUATION_DEPTH

TRAIN_TEST_CTE = """
WITH train AS (SELECT * FROM reviews WHERE score IS NOT NULL),
test AS (SELECT * FROM holdout_reviews WHERE score IS NOT NULL),
"""

EVAL_USERS_CTE = """
eu AS (SELECT DISTINCT user_id FROM train INTERSECT SELECT DISTINCT user_id FROM test),
rel AS (SELECT user_id, product_id, score FROM test
        WHERE score >= 3 AND user_id IN (SELECT user_id FROM eu)),
"""

STANDIN_LISTS_CTE = f"""
pred AS (SELECT product_id, floor(avg(score) * 100000 + 0.5) / 100000 AS prediction
         FROM train GROUP BY product_id),
seen AS (SELECT DISTINCT user_id, product_id FROM train),
cand AS (SELECT eu.user_id, pred.product_id, pred.prediction FROM eu CROSS JOIN pred
         WHERE NOT EXISTS (SELECT 1 FROM seen s
                           WHERE s.user_id = eu.user_id AND s.product_id = pred.product_id)),
lst AS (SELECT user_id, product_id,
               row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, product_id) AS pos
        FROM cand QUALIFY pos <= {DEPTH}),
hits AS (SELECT l.user_id, l.pos, l.product_id,
                row_number() OVER (PARTITION BY l.user_id ORDER BY l.pos) AS hit_no
         FROM lst l JOIN rel r USING (user_id, product_id)),
ap AS (SELECT r.user_id, r.n_relevant, coalesce(h.n_hits, 0) AS n_hits,
              coalesce(h.s, 0.0) / r.n_relevant AS ap
       FROM (SELECT user_id, count(*) AS n_relevant FROM rel GROUP BY user_id) r
       LEFT JOIN (SELECT user_id, count(*) AS n_hits, sum(hit_no / pos) AS s
                  FROM hits GROUP BY user_id) h USING (user_id))
"""

EVALUATION_USERS_SQL = """
SELECT DISTINCT user_id FROM reviews WHERE score IS NOT NULL
INTERSECT
SELECT DISTINCT user_id FROM holdout_reviews WHERE score IS NOT NULL
"""

RELEVANT_TEST_ITEMS_SQL = """
SELECT user_id, product_id, score FROM holdout_reviews
WHERE score >= 3 AND user_id IN (SELECT user_id FROM reviews WHERE score IS NOT NULL)
"""

RANKED_HITS_STANDIN_SQL = TRAIN_TEST_CTE + EVAL_USERS_CTE + STANDIN_LISTS_CTE + """
SELECT user_id, CAST(hit_no AS INTEGER) AS hit_no, CAST(pos AS INTEGER) AS list_position, product_id
FROM hits
"""

AVERAGE_PRECISION_STANDIN_SQL = TRAIN_TEST_CTE + EVAL_USERS_CTE + STANDIN_LISTS_CTE + """
SELECT user_id, n_relevant, n_hits, ap FROM ap
"""

MEAN_AVERAGE_PRECISION_STANDIN_SQL = TRAIN_TEST_CTE + EVAL_USERS_CTE + STANDIN_LISTS_CTE + """
SELECT coalesce(avg(ap), 0.0) AS map, count(*) AS n_users FROM ap
"""

MEAN_AVERAGE_PRECISION_DISTINCT_STANDIN_SQL = (
    TRAIN_TEST_CTE
    + EVAL_USERS_CTE.replace("SELECT user_id, product_id, score FROM test",
                             "SELECT DISTINCT user_id, product_id FROM test")
    + STANDIN_LISTS_CTE + """
SELECT coalesce(avg(ap), 0.0) AS map, count(*) AS n_users FROM ap
""")

BEST_POSSIBLE_MAP_SQL = TRAIN_TEST_CTE + EVAL_USERS_CTE + f"""
k AS (SELECT user_id, product_id, count(*) AS m,
             CASE WHEN (user_id, product_id) IN (SELECT (user_id, product_id) FROM train) THEN 'seen'
                  WHEN product_id NOT IN (SELECT product_id FROM train) THEN 'unknown' ELSE 'reachable' END AS kind
      FROM rel GROUP BY user_id, product_id),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY m DESC, product_id) AS pos FROM k WHERE kind = 'reachable'),
n AS (SELECT l.user_id, l.pos, row_number() OVER (PARTITION BY l.user_id ORDER BY l.pos) AS number
      FROM l JOIN rel USING (user_id, product_id) WHERE l.pos <= {DEPTH}),
a AS (SELECT user_id, coalesce((SELECT sum(number / pos) FROM n WHERE n.user_id = k.user_id), 0.0) / sum(m) AS ap FROM k GROUP BY user_id)
SELECT (SELECT count(*) FROM a) AS n_users, CAST(coalesce(sum(m), 0) AS BIGINT) AS relevant_rows,
       CAST(coalesce(sum(m) FILTER (WHERE kind = 'seen'), 0) AS BIGINT) AS seen_rows,
       CAST(coalesce(sum(m) FILTER (WHERE kind = 'unknown'), 0) AS BIGINT) AS unknown_rows,
       CAST(coalesce(sum(m) FILTER (WHERE kind = 'reachable'), 0) AS BIGINT) AS reachable_rows,
       coalesce((SELECT avg(ap) FROM a), 0.0) AS best_map
FROM k
"""

TIME_CUTOFF_CTE = """
WITH c AS (SELECT review_time, sum(count(*)) OVER (ORDER BY review_time) AS at_or_before,
                  sum(count(*)) OVER () AS total
           FROM {table} GROUP BY review_time),
cut AS (SELECT min(review_time) AS cutoff FROM c WHERE at_or_before * 10 >= total * 7)
"""

TIME_SPLIT_SQL = TIME_CUTOFF_CTE.format(table="reviews") + """
SELECT product_id, user_id, profile_name, helpfulness, score, review_time, summary, text,
       CASE WHEN review_time <= (SELECT cutoff FROM cut) THEN 'train' ELSE 'test' END AS split
FROM reviews
"""

STANDIN_MAP_TIME_SPLIT_SQL = (
    TIME_CUTOFF_CTE.format(table="(SELECT * FROM reviews WHERE score IS NOT NULL)")
    + """, train AS (SELECT * FROM reviews WHERE score IS NOT NULL
                  AND review_time <= (SELECT cutoff FROM cut)),
test AS (SELECT * FROM reviews WHERE score IS NOT NULL AND review_time > (SELECT cutoff FROM cut)),
""" + EVAL_USERS_CTE + STANDIN_LISTS_CTE + """
SELECT (SELECT cutoff FROM cut) AS cutoff, count(*) AS n_users, coalesce(avg(ap), 0.0) AS map FROM ap
""")


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return scored(reviews(spark, data_dir)), scored(holdout_reviews(spark, data_dir))


def standin_positions(train: DataFrame, relevant: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(user_id, list_position, product_id) of the relevant products in the stand-in top lists."""
    return rec.list_positions(relevant, train, rec.standin_scores(train), depth)


def standin_average_precision(train: DataFrame, test: DataFrame, distinct: bool = False) -> DataFrame:
    """Per-user average precision of stand-in top-100 lists on the test rows."""
    relevant = ev.relevant_items(test, ev.evaluation_users(train, test), distinct)
    return ev.average_precision(standin_positions(train, relevant), relevant)


def evaluation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers present in both the training and the held-out reviews."""
    return ev.evaluation_users(*_train_test(spark, data_dir))


def relevant_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with score >= 3 of users also in training."""
    train, test = _train_test(spark, data_dir)
    return ev.relevant_items(test, ev.evaluation_users(train, test))


def ranked_hits_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant listed products numbered in list order (stand-in score)."""
    train, test = _train_test(spark, data_dir)
    relevant = ev.relevant_items(test, ev.evaluation_users(train, test))
    return ev.ranked_hits(standin_positions(train, relevant), relevant)


def average_precision_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per evaluation user (stand-in score)."""
    return standin_average_precision(*_train_test(spark, data_dir))


def mean_average_precision_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision with repeated relevant rows counted (stand-in score)."""
    return ev.mean_average_precision(standin_average_precision(*_train_test(spark, data_dir)))


def mean_average_precision_distinct_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision with relevant rows deduplicated (stand-in score)."""
    train, test = _train_test(spark, data_dir)
    return ev.mean_average_precision(standin_average_precision(train, test, distinct=True))


def best_possible_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest mean average precision that any recommender of unseen products could reach."""
    return ev.best_possible_map(*_train_test(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews split 70:30 by one global review-time cut-off."""
    return splits.time_split(reviews(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews split 80:20 at random, reproducibly for the seed."""
    return splits.random_split(reviews(spark, data_dir), SPLIT_SEED)


def approx_time_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 70th-percentile review time with exact side counts."""
    return splits.approx_time_cutoff(reviews(spark, data_dir))


def standin_map_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-split the scored reviews 70:30 and score stand-in lists on the later part."""
    rows = scored(reviews(spark, data_dir))
    cutoff = splits.time_cutoff(rows)
    labelled = splits.label_by_cutoff(rows, cutoff)
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    result = ev.mean_average_precision(standin_average_precision(train, test))
    return result.select(F.lit(cutoff).cast("bigint").alias("cutoff"), "n_users", "map")
