"""Ingestion checks and the merge of re-delivered review-line batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import epoch_day, floor_div
from reviewlens.session import reliable_checkpoint
from reviewlens.sources.review_lines import rejection_reason, review_values
from reviewlens.sources.tables import REVIEW_COLUMNS

MERGE_KEY = ["file_name", "line_no"]
LOG_BUCKETS = 64


def review_line_batch_summary(lines: DataFrame) -> DataFrame:
    """Per arrival batch: files, lines, valid and rejected lines, first and last arrival."""
    flagged = lines.select("batch_id", "file_name", "arrived_at",
                           rejection_reason("line").isNull().cast("int").alias("ok"))
    return (flagged.groupBy("batch_id").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("ok").cast("bigint").alias("valid_lines"),
        F.sum(1 - F.col("ok")).cast("bigint").alias("rejected_lines"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival")))


def duplicate_review_lines(lines: DataFrame) -> DataFrame:
    """Lines that arrived more than once: copies and the distinct batches they came in."""
    return (lines.groupBy("file_name", "line_no", "line")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("batch_id").alias("batches"))
            .filter(F.col("copies") > 1))


def compare_file_deliveries(lines: DataFrame) -> DataFrame:
    """Per delivery of a file (file_name, batch_id): its lines, those new to it and those gone since the one before.

    Every distinct (line_no, line) looks at the deliveries before and after
    that hold it too: it is new where the one before is not the file's previous delivery, and gone from
    the file's next delivery where that is not the one after.  Contents thus meet only themselves.
    """
    held = reliable_checkpoint(lines.select("file_name", "batch_id", "line_no", "line").distinct())
    order = Window.partitionBy("file_name").orderBy("batch_id")
    deliveries = held.select("file_name", "batch_id").distinct().select(
        "file_name", "batch_id", F.lag("batch_id").over(order).alias("previous"), F.lead("batch_id").over(order).alias("next"))
    same = Window.partitionBy("file_name", "line_no", "line").orderBy("batch_id")
    placed = held.withColumns({"before": F.lag("batch_id").over(same), "after": F.lead("batch_id").over(same)}).join(
        deliveries, ["file_name", "batch_id"])
    new = (~F.col("before").eqNullSafe(F.col("previous"))).cast("bigint")
    gone = (F.col("next").isNotNull() & ~F.col("after").eqNullSafe(F.col("next"))).cast("bigint")
    counts = placed.groupBy("file_name", "batch_id", "next").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(new).alias("new_lines"), F.sum(gone).alias("gone"))
    lost = counts.select("file_name", F.col("next").alias("batch_id"), F.col("gone").alias("gone_lines")).filter("batch_id IS NOT NULL")
    status = (F.when(F.col("gone_lines").isNull(), "first")
              .when((F.col("new_lines") == 0) & (F.col("gone_lines") == 0), "same").otherwise("changed"))
    return counts.join(lost, ["file_name", "batch_id"], "left").select(
        "file_name", "batch_id", "lines", F.when(F.col("gone_lines").isNull(), F.col("lines")).otherwise(F.col("new_lines")).alias("new_lines"),
        F.coalesce("gone_lines", F.lit(0)).cast("bigint").alias("gone_lines"), status.alias("status"))


def late_review_lines(lines: DataFrame, lateness_days: int) -> DataFrame:
    """Valid lines reviewed more than ``lateness_days`` before arrival, or after it.

    lag_days is the UTC day of arrival minus the UTC day of the review, both
    computed from epoch values so the session time zone does not matter.
    """
    values = review_values("line")
    parsed = lines.select("file_name", "line_no", "batch_id", "arrived_at",
                          rejection_reason("line").alias("reason"),
                          values[5].alias("review_time"))
    lagged = (parsed.filter(F.col("reason").isNull())
              .withColumn("lag_days",
                          floor_div(F.unix_seconds("arrived_at"), 86400) - epoch_day("review_time")))
    return (lagged
            .withColumn("kind", F.when(F.col("lag_days") > lateness_days, F.lit("late"))
                        .when(F.col("lag_days") < 0, F.lit("early")))
            .filter(F.col("kind").isNotNull())
            .select("file_name", "line_no", "batch_id", "review_time", "arrived_at",
                    "lag_days", "kind"))


# --- merge of arriving batches -------------------------------------------------
#
# The review table is kept as an append-only log of candidate rows, one per
# key and merge, carrying what decides between deliveries (batch_id, then
# arrived_at, then the line text).  The current table is the greatest
# candidate per key, dropped when that candidate is invalid.  A merge appends
# only the keys whose winner changed, so it never rewrites stored files, and
# since "greatest" is associative the result is the same whether batches are
# merged one by one or all at once.

def _candidates(lines: DataFrame) -> DataFrame:
    """One candidate per key: the greatest (batch_id, arrived_at, line)."""
    ranked = lines.select(*MERGE_KEY, F.struct("batch_id", "arrived_at", "line").alias("rank"))
    return ranked.groupBy(*MERGE_KEY).agg(F.max("rank").alias("rank"))


def _with_parsed(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *MERGE_KEY,
        F.col("rank.batch_id").alias("batch_id"),
        F.col("rank.arrived_at").alias("arrived_at"),
        F.col("rank.line").alias("line"),
        rejection_reason("rank.line").alias("reason"),
        *review_values("rank.line"))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(LOG_BUCKETS)).cast("int").alias("bucket")


def touched_log(spark: SparkSession, table_path: str, incoming: DataFrame) -> DataFrame:
    """The part of the stored log that can hold keys of ``incoming``.

    The log is partitioned by a hash of the file name, and the distinct hashes
    of a batch, at most ``LOG_BUCKETS``, become a filter on its folders.
    """
    buckets = [r[0] for r in incoming.select(_bucket()).distinct().collect()]
    return spark.read.parquet(table_path).filter(F.col("bucket").isin(buckets))


def merge_batch(spark: SparkSession, table_path: str, incoming: DataFrame, first: bool) -> None:
    """Merge one group of arriving lines into the stored review log.

    Only the log's partitions that ``incoming`` touches are read, and only changed winners are
    appended.  Winning invalid lines are appended too, as tombstones; the
    quarantine is read off them, so that one append makes a merge complete.
    """
    new = _candidates(incoming)
    if first:
        changed = new
    else:
        stored = (touched_log(spark, table_path, incoming)
                  .select(*MERGE_KEY, F.struct("batch_id", "arrived_at", "line").alias("stored"))
                  .join(new.select(*MERGE_KEY), MERGE_KEY, "left_semi")
                  .groupBy(*MERGE_KEY).agg(F.max("stored").alias("stored")))
        changed = (new.join(stored, MERGE_KEY, "left")
                   .filter(F.col("stored").isNull() | (F.col("rank") > F.col("stored")))
                   .drop("stored"))
    # Materialised first: the log is appended to below, and a recomputation
    # after that append would compare the batch with itself.  The hint splits a large file over tasks.
    rows = reliable_checkpoint(_with_parsed(changed).withColumn("bucket", _bucket()))
    rows.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(table_path)


def quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The keys of the log whose winning line is invalid, with that line and the reason."""
    best = spark.read.parquet(table_path).groupBy(*MERGE_KEY).agg(
        F.max(F.struct("batch_id", "arrived_at", "line", "reason")).alias("row"))
    return best.filter(F.col("row.reason").isNotNull()).select(*MERGE_KEY, "row.batch_id", "row.line", "row.reason")


def current_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The current review table: each key's greatest stored row, if valid."""
    log = spark.read.parquet(table_path)
    ranked = log.select(*MERGE_KEY, F.struct(
        F.struct("batch_id", "arrived_at", "line").alias("rank"),
        F.col("reason"), *[F.col(c) for c in REVIEW_COLUMNS]).alias("row"))
    best = ranked.groupBy(*MERGE_KEY).agg(F.max("row").alias("row"))
    return (best.filter(F.col("row.reason").isNull())
            .select(*MERGE_KEY, F.col("row.rank.batch_id").alias("batch_id"),
                    *[F.col(f"row.{c}").alias(c) for c in REVIEW_COLUMNS]))


def current_reviews_of(lines: DataFrame) -> DataFrame:
    """The current review table of a set of lines merged at once (no storage)."""
    best = _with_parsed(_candidates(lines))
    return (best.filter(F.col("reason").isNull())
            .select(*MERGE_KEY, "batch_id", *REVIEW_COLUMNS))
