"""Train/test splits of review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import explode_positions, running_sum
from reviewlens.session import reliable_checkpoint
from reviewlens.sources.tables import REVIEW_COLUMNS

_UNIT = float(1 << 53)


def random_split(reviews: DataFrame, seed: int, train_fraction: float = 0.8) -> DataFrame:
    """Label each row 'train' with probability ``train_fraction``, else 'test'.

    The draw is a hash of the seed, the row's eight values and its number among
    the copies of that row, so every copy is drawn for itself and the split does
    not depend on partitioning, file layout or row order.
    """
    counted = reliable_checkpoint(reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    copies = explode_positions(counted, "copies", "copy")
    draw = (F.xxhash64(F.lit(seed), *[F.col(c) for c in REVIEW_COLUMNS], F.col("copy"))
            .bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_UNIT))
    return copies.select(*REVIEW_COLUMNS,
                          F.when(draw < train_fraction, "train").otherwise("test").alias("split"))


def time_cutoff(reviews: DataFrame, train_fraction: float = 0.7) -> int | None:
    """The smallest review_time with at least ``train_fraction`` of all rows at or before it.

    Rows are counted per distinct time, and the running count is computed over
    range partitions, so neither the rows nor the distinct times ever meet in
    one task.
    """
    per_time = reviews.groupBy("review_time").agg(F.count(F.lit(1)).alias("n"))
    total = per_time.agg(F.sum("n")).first()[0]
    if not total:
        return None
    cumulative = running_sum(per_time, [F.asc("review_time")], "n", "at_or_before")
    # Compare in exact integers: at_or_before / total >= fraction.
    scale = 1_000_000
    need = F.lit(int(round(train_fraction * scale)) * int(total)).cast("decimal(38,0)")
    have = F.col("at_or_before").cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    return (cumulative.filter(have >= need)
            .agg(F.min("review_time")).first()[0])


def label_by_cutoff(reviews: DataFrame, cutoff: int | None) -> DataFrame:
    """Rows at or before the cut-off are 'train', the rest 'test'."""
    split = F.when(F.col("review_time") <= F.lit(cutoff), "train").otherwise("test")
    return reviews.select(*REVIEW_COLUMNS, split.alias("split"))


def time_split(reviews: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Split rows by one global review-time cut-off; equal times share a side."""
    return label_by_cutoff(reviews, time_cutoff(reviews, train_fraction))


def approx_time_cutoff(reviews: DataFrame, train_fraction: float = 0.7,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate cut-off (a present value, rank error about 1/accuracy) with exact side counts."""
    cutoff = reviews.agg(F.percentile_approx("review_time", train_fraction, accuracy).alias("c")).first()[0]
    counts = reviews.agg(
        F.count(F.when(F.col("review_time") <= F.lit(cutoff), 1)).alias("train_rows"),
        F.count(F.lit(1)).alias("n"))
    return counts.select(F.lit(cutoff).cast("bigint").alias("cutoff"), "train_rows",
                         (F.col("n") - F.col("train_rows")).alias("test_rows"))
