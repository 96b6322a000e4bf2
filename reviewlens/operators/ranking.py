"""Ranking building blocks that stay distributed at any size.

* ``top_k`` keeps the k best rows.  Small k runs as Spark's
  TakeOrderedAndProject (each task keeps k rows, no full sort); large k runs
  as an exact distributed ranking, so no single task ever holds more than a
  bounded number of rows.
* ``global_positions`` numbers all rows 1..n in a total order without moving
  them to one partition: rows are range-partitioned, each partition is
  numbered locally and shifted by the row count of the partitions before it.
* ``explode_positions`` turns a per-row limit into rows 1..limit, generating
  large limits in chunks spread over many tasks.  It lets "the first m items
  of a ranked list" be written as an equi-join on the position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import reliable_checkpoint

# Above this k a top-k is answered by a distributed ranking instead of
# TakeOrderedAndProject, whose final merge runs in one task.
SMALL_K = 50_000
# Largest number of positions one generated row expands to in one task.
POSITION_CHUNK = 10_000


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _with_position_first(df: DataFrame, position_col: str) -> DataFrame:
    cols = [position_col] + [c for c in df.columns if c != position_col]
    return df.select(*cols)


def global_positions(df: DataFrame, order: Sequence[Column | str],
                     position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number every row 1..n (bigint) in the given total order.

    The order must be total (end with a unique key) so that equal sort keys
    never pile into one range partition.  The range partitioning is sampled,
    so it is checkpointed before the per-partition counts are taken: every
    later job then sees the same assignment of rows to partitions.
    """
    order_cols = _order_columns(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *order_cols).withColumn("_rl_part", F.spark_partition_id()))
    counts = ranged.groupBy("_rl_part").agg(F.count(F.lit(1)).alias("_rl_rows"))
    # One row per partition: a window over it is bounded by the partition count.
    offsets = counts.select(
        "_rl_part",
        F.coalesce(
            F.sum("_rl_rows").over(
                Window.orderBy("_rl_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_rl_offset"))
    local = ranged.withColumn(
        "_rl_local", F.row_number().over(Window.partitionBy("_rl_part").orderBy(*order_cols)))
    numbered = (local.join(F.broadcast(offsets), "_rl_part")
                .withColumn(position_col, (F.col("_rl_offset") + F.col("_rl_local")).cast("bigint"))
                .drop("_rl_part", "_rl_offset", "_rl_local"))
    return _with_position_first(numbered, position_col)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          position_col: str = "position") -> DataFrame:
    """The first k rows of ``df`` in ``order`` with an int position 1..k.

    k <= 0 gives no rows; k above the row count gives every row.
    """
    order_cols = _order_columns(order)
    if k <= 0:
        empty = df.limit(0).withColumn(position_col, F.lit(0).cast("int"))
        return _with_position_first(empty, position_col)
    if k <= SMALL_K:
        best = df.orderBy(*order_cols).limit(k)
        # At most SMALL_K rows reach this window, so one partition is bounded.
        ranked = best.withColumn(position_col, F.row_number().over(Window.orderBy(*order_cols)))
        return _with_position_first(ranked, position_col)
    ranked = global_positions(df, order_cols, position_col)
    return (ranked.filter(F.col(position_col) <= k)
            .withColumn(position_col, F.col(position_col).cast("int")))


def explode_positions(df: DataFrame, limit_col: str, position_col: str = "position",
                      max_limit: int | None = None, chunk: int | None = None) -> DataFrame:
    """One output row per input row and position 1..limit (limit <= 0: none).

    Limits above ``chunk`` are first split into chunk rows, which are
    repartitioned over tasks before each chunk is expanded, so a single huge
    limit never makes one task generate all of its positions.  ``max_limit``
    (an upper bound of the limits, when the caller knows one) skips that
    repartition when no limit can exceed a chunk.
    """
    chunk = chunk or POSITION_CHUNK
    limit = F.col(limit_col)
    starts = df.withColumn(
        "_rl_chunk",
        F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), (limit - 1) / chunk).cast("bigint")))
    ).filter(limit > 0)
    if max_limit is None:
        needs_spread = df.filter(limit > chunk).limit(1).count() > 0
    else:
        needs_spread = max_limit > chunk
    if needs_spread:
        starts = starts.repartition("_rl_chunk", *[c for c in df.columns if c != limit_col][:1])
    lo = F.col("_rl_chunk") * chunk + 1
    hi = F.least(limit.cast("bigint"), (F.col("_rl_chunk") + 1) * chunk)
    return (starts.withColumn(position_col, F.explode(F.sequence(lo, hi)))
            .drop("_rl_chunk"))


def running_sum(df: DataFrame, order: Sequence[Column | str], value_col: str,
                out_col: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value_col`` in a total order, without one partition.

    Same scheme as ``global_positions``: range partitions, per-partition
    totals, and offsets from the partitions before.
    """
    order_cols = _order_columns(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *order_cols).withColumn("_rl_part", F.spark_partition_id()))
    totals = ranged.groupBy("_rl_part").agg(F.sum(value_col).alias("_rl_total"))
    offsets = totals.select(
        "_rl_part",
        F.coalesce(F.sum("_rl_total").over(
            Window.orderBy("_rl_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_rl_offset"))
    local = ranged.withColumn("_rl_local", F.sum(value_col).over(
        Window.partitionBy("_rl_part").orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (local.join(F.broadcast(offsets), "_rl_part")
            .withColumn(out_col, F.col("_rl_offset") + F.col("_rl_local"))
            .drop("_rl_part", "_rl_offset", "_rl_local"))
