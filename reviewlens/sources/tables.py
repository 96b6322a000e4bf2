"""Loading the review tables from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight review fields, in the order of a raw review line.
REVIEW_COLUMNS = [
    "product_id", "user_id", "profile_name", "helpfulness",
    "score", "review_time", "summary", "text",
]

REVIEW_SCHEMA = (
    "product_id string, user_id string, profile_name string, helpfulness string, "
    "score double, review_time bigint, summary string, text string"
)

REVIEW_LINE_SCHEMA = (
    "file_name string, line_no bigint, batch_id bigint, arrived_at timestamp, line string"
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows: the input of the query, graph and recommender jobs."""
    return load_table(spark, data_dir, "reviews")


def holdout_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later review rows held out for judging recommendations."""
    return load_table(spark, data_dir, "holdout_reviews")


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered review lines, one row per text line."""
    return load_table(spark, data_dir, "review_lines")


def recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies of recommendation request files: one requested user id per line."""
    return load_table(spark, data_dir, "recommend_requests")


def query_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies of query command files: one command per line."""
    return load_table(spark, data_dir, "query_requests")
