"""Exact best-n search over the factors of a rating model, without scoring every pair.

A prediction is the product of two vectors, so it is at most the product of
their lengths.  Products are put into blocks by descending length.  Users meet
the first block, then the next two, the next four and so on, but only blocks
whose longest product could still enter their list: once the n-th best prediction
is above that bound, the rest of the catalog is skipped unseen.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.ranking import global_positions
from reviewlens.session import reliable_checkpoint

log = logging.getLogger(__name__)

BLOCK_PRODUCTS = 4096
USERS_PER_TASK = 20_000
SCORED_AT_ONCE = 1 << 21
# Predictions are rounded to 32 bits, so a bound must be passed by more than that error.
SLACK = 1 + 1e-5


def _length() -> F.Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _best_in_block(users: np.ndarray, seen: list[np.ndarray], ids: np.ndarray, factors: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Row, product and prediction of each user's ``n`` best products of a block; ``ids`` ascend."""
    scores = np.zeros((len(users), len(ids)))
    for k in range(factors.shape[1]):  # added in a fixed order, so that equal factors give equal predictions
        scores += np.multiply.outer(users[:, k], factors[:, k])
    scores = scores.astype(np.float32)
    for row, products in enumerate(seen):
        scores[row, np.searchsorted(ids, products)] = -np.inf
    least = np.partition(scores, -n, axis=1)[:, -n] if n < len(ids) else np.full(len(users), -np.inf, np.float32)
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    found = scores[rows, columns]
    order = np.lexsort((columns, -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
    return rows[kept], ids[columns[kept]], found[kept]


def _search(n: int):
    """Score rows sorted by block: its products first, then the users that meet it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, factors, ready = None, [], [], False
        for batch in batches:
            place = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(place)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(place)] if len(place) else []):
                part, is_user = batch.slice(a, b - a), place[a] % 2 == 1
                own = part.column(1).to_numpy()
                values = part.column(2).flatten().to_numpy().astype(np.float64).reshape(len(part), -1)
                if not is_user:
                    if place[a] != at:
                        at, ids, factors = place[a], [], []
                    ids.append(own)
                    factors.append(values)
                    ready = False
                    continue
                if not ready:
                    every, table = np.concatenate(ids), np.concatenate(factors)
                    order = np.argsort(every)
                    every, table, ready = every[order], table[order], True
                seen = part.column(3)
                step = max(1, SCORED_AT_ONCE // len(every))
                for i in range(0, len(own), step):
                    skip = [np.array(x.as_py() or [], np.int32) for x in seen[i:i + step]]
                    rows, products, found = _best_in_block(values[i:i + step], skip, every, table, n)
                    yield pa.RecordBatch.from_arrays([pa.array(own[i:i + step][rows]), pa.array(products), pa.array(found)],
                                                     ["user_idx", "product_idx", "prediction"])

    return run


def best_unseen(users: DataFrame, products: DataFrame, seen: DataFrame, n: int, block: int | None = None) -> DataFrame:
    """Per user, the ``n`` products with the greatest predictions among those not seen.

    ``users`` and ``products`` hold an int id (``user_idx``, ``product_idx``)
    and ``features``; ``seen`` distinct pairs of ids.  Returns ``user_idx, rank,
    product_idx, prediction`` (float), ties by product; shorter lists where fewer remain.
    """
    block = block or BLOCK_PRODUCTS
    placed = global_positions(products.select("product_idx", "features", _length().alias("length")),
                              [F.desc("length"), "product_idx"], "place")
    placed = reliable_checkpoint(placed.select("product_idx", "features", "length", F.floor((F.col("place") - 1) / block).cast("int").alias("block")))
    users = reliable_checkpoint(users.select("user_idx", "features", _length().alias("reach")))
    n_users, n_blocks = users.count(), (placed.agg(F.max("block")).first()[0] or 0) + 1
    bounds = placed.groupBy("block").agg(F.max("length").alias("longest"))
    seen_there = reliable_checkpoint(seen.join(placed.select("product_idx", "block"), "product_idx")
                                     .groupBy("user_idx", "block").agg(F.collect_list("product_idx").alias("seen")))
    groups = -(-n_users // USERS_PER_TASK) or 1
    best, lists, start, visits = Window.partitionBy("user_idx").orderBy(F.desc("prediction"), "product_idx"), None, 0, 0
    while start < n_blocks:
        stop = min(n_blocks, 2 * start + 1)
        active = users
        if lists is not None:
            last = lists.where(F.col("rank") == n).select("user_idx", F.col("prediction").alias("worst"))
            active = users.join(last, "user_idx", "left")
        met = active.withColumn("block", F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))).join(bounds, "block")
        if lists is not None:
            met = met.where(F.col("worst").isNull() | (F.col("reach") * F.col("longest") * SLACK >= F.col("worst")))
        group = F.pmod(F.xxhash64("user_idx"), F.lit(groups)).cast("bigint")
        met = reliable_checkpoint(met.join(seen_there, ["user_idx", "block"], "left").select(
            ((F.col("block") * groups + group) * 2 + 1).alias("place"), F.col("user_idx").alias("id"), "features", "seen"))
        count = met.count()
        if not count:
            break
        visits += count
        catalog = placed.where(F.col("block").between(start, stop - 1)).select(
            F.explode(F.sequence(F.col("block").cast("bigint") * groups, F.col("block").cast("bigint") * groups + groups - 1)).alias("part"),
            "product_idx", "features").select((F.col("part") * 2).alias("place"), F.col("product_idx").alias("id"), "features",
                                              F.lit(None).cast("array<int>").alias("seen"))
        found = (catalog.union(met).repartition((stop - start) * groups, F.shiftright("place", 1)).sortWithinPartitions("place")
                 .mapInArrow(_search(n), "user_idx int, product_idx int, prediction float"))
        if lists is not None:
            found = found.union(lists.drop("rank"))
        lists = reliable_checkpoint(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n))
        start = stop
    log.info("scored %d of %d pairs of a user and a block", visits, n_users * n_blocks)
    return lists.select("user_idx", "rank", "product_idx", "prediction")
