"""Review text files: one review per line, eight tab-separated ``label: value`` fields.

``read_review_text`` turns text files into rows shaped like ``review_lines``,
so the same validation, quarantine and ingestion jobs apply to them.
``write_review_text`` writes typed reviews back in that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import REVIEW_COLUMNS

# Field labels of a review line, in field order.
REVIEW_LABELS = [
    "product/productId", "review/userId", "review/profileName", "review/helpfulness",
    "review/score", "review/time", "review/summary", "review/text",
]


def read_review_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of review text files as (file_name, line_no, batch_id, arrived_at, line).

    The file path comes from the file metadata and arrived_at from its
    modification time; text files carry no line numbers or batch ids, so
    those stay null.
    """
    raw = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_modification_time")
    return raw.select(F.col("file_path").alias("file_name"),
                      F.lit(None).cast("bigint").alias("line_no"),
                      F.lit(None).cast("bigint").alias("batch_id"),
                      F.col("file_modification_time").alias("arrived_at"),
                      F.col("value").alias("line"))


def review_line_text(reviews: DataFrame) -> DataFrame:
    """One ``line`` per review in the text layout.

    The layout cannot carry tabs or line breaks inside a value, so they are
    written as spaces; nulls are written as empty values.
    """
    def value(c: str) -> F.Column:
        return F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"[\t\r\n]", " ")

    fields = [F.concat(F.lit(f"{label}: "), value(c)) for label, c in zip(REVIEW_LABELS, REVIEW_COLUMNS)]
    return reviews.select(F.concat_ws("\t", *fields).alias("line"))


def write_review_text(reviews: DataFrame, path: str) -> str:
    """Write reviews as text files in the review line layout; returns the path."""
    review_line_text(reviews).write.mode("errorifexists").text(path)
    return path
