"""Rating-model jobs: id indexes, fitting, serving and evaluation with ALS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import evaluate as ev
from reviewlens.operators import rating_model as rm_ops
from reviewlens.operators import recommend as rec
from reviewlens.operators import splits
from reviewlens.operators.ratings import scored
from reviewlens.session import reliable_checkpoint, run_folder
from reviewlens.sources.sinks import write_text_report, write_text_reports
from reviewlens.sources.tables import holdout_reviews, recommend_requests, reviews

SERVE_N = 10
EVALUATION_DEPTH = ev.EVALUATION_DEPTH
SPLIT_SEED = 42
TUNED_RANKS = (5, 10, 20)
TUNED_REG_PARAMS = (0.01, 0.1, 0.3)

USER_ID_INDEX_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
FROM (SELECT DISTINCT user_id FROM reviews WHERE score IS NOT NULL)
"""

PRODUCT_ID_INDEX_SQL = """
SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS product_idx
FROM (SELECT DISTINCT product_id FROM reviews WHERE score IS NOT NULL)
"""

ENCODE_RATINGS_SQL = f"""
WITH u AS ({USER_ID_INDEX_SQL}), p AS ({PRODUCT_ID_INDEX_SQL})
SELECT u.user_idx, p.product_idx, r.score
FROM reviews r JOIN u USING (user_id) JOIN p USING (product_id)
WHERE r.score IS NOT NULL
"""


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(reviews(spark, data_dir))


def user_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based reviewer indexes in ascending id order."""
    return rec.dense_index(_train(spark, data_dir), "user_id", "user_idx")


def product_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based product indexes in ascending id order."""
    return rec.dense_index(_train(spark, data_dir), "product_id", "product_idx")


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with dense reviewer and product indexes."""
    train = _train(spark, data_dir)
    users, products = rm_ops.id_indexes(train)
    return rec.encode_ratings(train, users, products)


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product factors of ALS fitted on all scored reviews."""
    return rm_ops.factor_table(rm_ops.fit_rating_model(_train(spark, data_dir)))


def score_unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model predictions for every unseen product of each resolved requested reviewer."""
    train = _train(spark, data_dir)
    users = rec.resolve_requested_users(recommend_requests(spark, data_dir), train)
    model = rm_ops.fit_rating_model(train)
    candidates = rec.unseen_candidates(rm_ops.with_user_factors(model, users), train, rm_ops.with_product_factors(model))
    return rm_ops.predict(model, candidates).select("user_id", "product_id", "prediction")


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 unseen products per resolved requested reviewer from one fitted model.

    Writes the lists (Parquet) and one text report per request, users in id
    order, and returns the stored lists.
    """
    train = _train(spark, data_dir)
    resolved = rec.resolve_requested_users(recommend_requests(spark, data_dir), train)
    model = rm_ops.fit_rating_model(train)
    ranked = rm_ops.recommend_unseen(model, resolved, train, SERVE_N)
    lists = (resolved.join(ranked, "user_id")
             .select("request_id", "user_id", "rank", "product_id", "prediction"))
    folder = run_folder(spark, "serve_recommendations")
    (lists.repartition("request_id").sortWithinPartitions("request_id", "user_id", "rank")
     .write.mode("errorifexists").parquet(f"{folder}/lists"))
    stored = spark.read.parquet(f"{folder}/lists")
    # A user named in several requests has the same list in each; the reports need it once.
    per_user = stored.select("user_id", "rank", "product_id").distinct()
    write_text_reports(rec.recommendation_lines(resolved, per_user),
                       f"{folder}/reports")
    return stored


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 unseen products for every training reviewer, written to a results folder."""
    train = _train(spark, data_dir)
    model = rm_ops.fit_rating_model(train)
    ranked = rm_ops.recommend_unseen(model, train.select("user_id"), train, SERVE_N)
    folder = run_folder(spark, "recommend_all_users")
    ranked.write.mode("errorifexists").parquet(f"{folder}/lists")
    return spark.read.parquet(f"{folder}/lists")


def recommend_new_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 products for every reviewer who first appears in the held-out reviews, without fitting again."""
    train = _train(spark, data_dir)
    model = rm_ops.fit_rating_model(train)
    return rm_ops.recommend_new_users(model, train, scored(holdout_reviews(spark, data_dir)), SERVE_N)


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of nine model settings on the latest 30% of the reviews, and the best one's on the held-out reviews.

    The best setting is fitted again on all scored reviews before that test.
    """
    rows = _train(spark, data_dir)
    labelled = splits.label_by_cutoff(rows, splits.time_cutoff(rows))
    train, later = (labelled.filter(F.col("split") == part).drop("split") for part in ("train", "test"))
    trials = rm_ops.try_settings(train, later, TUNED_RANKS, TUNED_REG_PARAMS)
    best = trials[0]
    model = rm_ops.fit_rating_model(rows, rank=best.rank, reg_param=best.reg_param)
    final = rm_ops.holdout_rmse(model, rows, scored(holdout_reviews(spark, data_dir))).first()["rmse"]
    return spark.createDataFrame(
        [(t.rank, t.reg_param, t.rows, t.rmse, t.baseline_rmse, t is best, final if t is best else None) for t in trials],
        "model_rank int, regularisation double, validation_rows bigint, rmse double, baseline_rmse double, chosen boolean, holdout_rmse double")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products the top-10 lists of all training reviewers hold, and what share of all products."""
    return rm_ops.recommendation_coverage(recommend_all_users(spark, data_dir), _train(spark, data_dir))


def rating_model_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the fitted model on held-out ratings of known reviewers and products."""
    train = _train(spark, data_dir)
    test = scored(holdout_reviews(spark, data_dir))
    model = rm_ops.fit_rating_model(train)
    return rm_ops.holdout_rmse(model, train, test)


def model_average_precision(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per-user average precision of top-100 ALS lists (fitted on ``train``) on ``test``."""
    model = rm_ops.fit_rating_model(train)
    users = ev.evaluation_users(train, test)
    lists = (rm_ops.recommend_unseen(model, users, train, EVALUATION_DEPTH)
             .select("user_id", F.col("rank").alias("list_position"), "product_id"))
    return ev.average_precision(lists, ev.relevant_items(test, users))


def evaluate_recommender_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP of ALS top-100 lists on the held-out reviews."""
    train = _train(spark, data_dir)
    test = scored(holdout_reviews(spark, data_dir))
    return ev.mean_average_precision(model_average_precision(train, test)).select("map", "n_users")


def write_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the MAP on the held-out reviews as a one-line text report; returns it with its line."""
    result = evaluate_recommender_map(spark, data_dir).select("n_users", "map")
    report = reliable_checkpoint(result.withColumn("line", F.concat(F.lit("Map score: "), F.col("map").cast("string"))))
    write_text_report(report, run_folder(spark, "write_map_report"), order="line")
    return report


def evaluate_map_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split scored reviews 70:30 by time, fit on the earlier part, MAP on the later."""
    rows = _train(spark, data_dir)
    cutoff = splits.time_cutoff(rows)
    labelled = splits.label_by_cutoff(rows, cutoff)
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    result = ev.mean_average_precision(model_average_precision(train, test))
    return result.select(F.lit(cutoff).cast("bigint").alias("cutoff"), "n_users", "map")


def evaluate_map_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split scored reviews 80:20 at random, fit on the larger part, MAP on the smaller."""
    labelled = splits.random_split(_train(spark, data_dir), SPLIT_SEED)
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    sizes = labelled.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                         F.count(F.when(F.col("split") == "test", 1)).alias("test_rows")).first()
    result = ev.mean_average_precision(model_average_precision(train, test))
    return result.select(F.lit(sizes["train_rows"]).cast("bigint").alias("train_rows"),
                         F.lit(sizes["test_rows"]).cast("bigint").alias("test_rows"),
                         "n_users", "map")
