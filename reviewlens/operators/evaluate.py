"""Ranking evaluation: relevant held-out rows, hits and (mean) average precision.

Lists arrive as (user_id, list_position, product_id).  Everything is a join
or a keyed aggregate over all users at once; no user is evaluated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.ranking import explode_positions
from reviewlens.session import reliable_checkpoint

RELEVANT_SCORE = 3.0
EVALUATION_DEPTH = 100


def evaluation_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct user ids present in both the training and the test rows."""
    return train.select("user_id").intersect(test.select("user_id"))


def relevant_items(test: DataFrame, users: DataFrame, distinct: bool = False) -> DataFrame:
    """Test rows of evaluation users with score >= 3, repeats kept unless ``distinct``.

    Products absent from training or already seen stay: they count in the
    denominator though no list can contain them.
    """
    rows = (test.filter(F.col("score") >= RELEVANT_SCORE)
            .join(users, "user_id", "left_semi")
            .select("user_id", "product_id", "score"))
    if distinct:
        return rows.select("user_id", "product_id").distinct()
    return rows


def listed_hits(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Listed products that are relevant, with their relevant-row count m and first hit number.

    A product listed at some position and matching m relevant rows yields m
    hits numbered first_hit .. first_hit + m - 1.  Copies are counted first
    (a keyed count with map-side combining), so the running offset is a window
    over at most the list depth of rows per user, however many copies exist.
    """
    copies = relevant.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    hits = lists.join(copies, ["user_id", "product_id"])
    before = Window.partitionBy("user_id").orderBy("list_position").rowsBetween(
        Window.unboundedPreceding, -1)
    return hits.withColumn("first_hit", F.coalesce(F.sum("m").over(before), F.lit(0)) + 1)


def ranked_hits(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Each listed product paired with each matching relevant row, numbered by list position.

    Repeated relevant rows of one product give consecutive hit numbers.
    """
    hits = explode_positions(listed_hits(lists, relevant), "m", "j")
    return hits.select("user_id", (F.col("first_hit") + F.col("j") - 1).cast("int").alias("hit_no"),
                       F.col("list_position").cast("int"), "product_id")


def average_precision(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Per user with a relevant row: n_relevant, n_hits and ap = Σ(hit_no / position) / n_relevant.

    The hits of one listed product add (m * first + m * (m - 1) / 2) / position.
    With repeated relevant rows ap can exceed 1; a user without hits has ap 0.
    """
    n_relevant = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    m, first = F.col("m"), F.col("first_hit")
    hits = (listed_hits(lists, relevant).groupBy("user_id")
            .agg(F.sum("m").alias("n_hits"),
                 F.sum((m * first + m * (m - 1) / 2) / F.col("list_position")).alias("precision_sum")))
    joined = n_relevant.join(hits, "user_id", "left")
    return joined.select(
        "user_id", "n_relevant",
        F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
        (F.coalesce("precision_sum", F.lit(0.0)) / F.col("n_relevant")).alias("ap"))


def mean_average_precision(per_user: DataFrame) -> DataFrame:
    """One row: the unweighted mean of ap (0.0 when no user) and the user count."""
    return per_user.agg(F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"),
                        F.count(F.lit(1)).alias("n_users"))


def best_possible_map(train: DataFrame, test: DataFrame, depth: int = EVALUATION_DEPTH) -> DataFrame:
    """The mean average precision of perfect lists, and which relevant rows no list can hold.

    A relevant row is ``seen`` if its user reviewed the product in training,
    ``unknown`` if nobody did, else reachable.  Perfect lists hold the
    reachable products, those with most relevant rows first.
    """
    relevant = reliable_checkpoint(relevant_items(test, evaluation_users(train, test)))
    rows = relevant.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    seen = train.select("user_id", "product_id").distinct().withColumn("seen", F.lit(True))
    known = train.select("product_id").distinct().withColumn("known", F.lit(True))
    kinds = reliable_checkpoint(rows.join(seen, ["user_id", "product_id"], "left").join(known, "product_id", "left").select(
        "user_id", "product_id", "m",
        F.when(F.col("seen"), "seen").when(F.col("known"), "reachable").otherwise("unknown").alias("kind")))
    order = Window.partitionBy("user_id").orderBy(F.desc("m"), F.asc("product_id"))
    lists = (kinds.filter(F.col("kind") == "reachable").withColumn("list_position", F.row_number().over(order))
             .filter(F.col("list_position") <= depth).select("user_id", "list_position", "product_id"))
    best = mean_average_precision(average_precision(lists, relevant)).withColumnRenamed("map", "best_map")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("m"))), F.lit(0)).cast("bigint").alias(f"{kind}_rows")

    counts = kinds.agg(F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("relevant_rows"), *map(total, ["seen", "unknown", "reachable"]))
    return best.join(counts, F.lit(True)).select(  # one row each
        "n_users", "relevant_rows", "seen_rows", "unknown_rows", "reachable_rows", "best_map")
