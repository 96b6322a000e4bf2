"""Command-file jobs over ``query_requests``: validation and the per-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import commands as ops
from reviewlens.session import run_folder
from reviewlens.sources.sinks import write_text_reports
from reviewlens.sources.tables import query_requests, reviews

VALIDATE_QUERY_REQUESTS_SQL = r"""
WITH p AS (
  SELECT request_id, position,
         string_split(rtrim(command, ' '), ' ') AS parts
  FROM query_requests WHERE command <> ''),
v AS (
  SELECT request_id, position, coalesce(parts[1], '') AS verb, parts,
         CASE coalesce(parts[1], '')
           WHEN 'totalMoviesAverageScore' THEN 0 WHEN 'movieWithHighestAverage' THEN 0
           WHEN 'mostReviewedProduct' THEN 0 WHEN 'moviesCount' THEN 0
           WHEN 'topYMoviesReviewTopXWordsCount' THEN 2 ELSE 1 END AS arity
  FROM p),
r AS (
  SELECT *,
    CASE
      WHEN verb NOT IN ('totalMoviesAverageScore', 'totalMovieAverage', 'getTopKMoviesAverage',
                        'movieWithHighestAverage', 'reviewCountPerMovieTopKMovies',
                        'mostReviewedProduct', 'mostPopularMovieReviewedByKUsers',
                        'moviesReviewWordsCount', 'topYMoviesReviewTopXWordsCount',
                        'topKHelpfullUsers', 'moviesCount') THEN 'unknown_verb'
      WHEN len(parts) < arity + 1 THEN 'missing_argument'
      WHEN verb NOT IN ('totalMovieAverage') AND arity >= 1
           AND NOT (regexp_full_match(parts[2], '^[+-]?[0-9]+$') AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL)
        THEN 'bad_number'
      WHEN arity = 2
           AND NOT (regexp_full_match(parts[3], '^[+-]?[0-9]+$') AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL)
        THEN 'bad_number'
    END AS reason
  FROM v)
SELECT request_id, position, verb, reason IS NULL AS valid, reason FROM r
"""


def validate_query_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty command line checked against the command language."""
    checked = ops.validate_commands(query_requests(spark, data_dir))
    return checked.select("request_id", "position", "verb", "valid", "reason")


def command_report_lines(requests: DataFrame, review_rows: DataFrame) -> DataFrame:
    """(request_id, line_no, line) of every file's report; invalid lines are left out."""
    valid = ops.validate_commands(requests).filter(F.col("valid"))
    return ops.number_report_lines(ops.evaluate_commands(valid, review_rows))


def run_query_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every command file over the reviews and write one text report per file."""
    lines = command_report_lines(query_requests(spark, data_dir), reviews(spark, data_dir))
    folder = run_folder(spark, "run_query_commands")
    lines.write.mode("errorifexists").parquet(f"{folder}/lines")
    stored = spark.read.parquet(f"{folder}/lines")
    write_text_reports(stored, f"{folder}/reports")
    return stored
