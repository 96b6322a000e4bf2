"""Recommendation: request resolution, candidates, dense ids and ranked lists.

Ranked lists never enumerate users x products.  For a user who has seen s
products, the best n unseen products lie within the best n + s products of a
ranking, so each user is expanded only to those n + s positions.  With a
score shared by all users (the stand-in mean score) that ranking is one
global product ranking and the candidates are an equi-join on the position;
with a fitted model, ``rating_model`` asks the model for the best n + s
products of users grouped by history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import round5
from reviewlens.operators.ranking import explode_positions, global_positions
from reviewlens.operators.ratings import scored
from reviewlens.session import reliable_checkpoint

INT_MAX = 2147483647
POSITION_BLOCK = 4096
CANDIDATE_BLOCK = 1000


def training_users(train: DataFrame) -> DataFrame:
    """Distinct user ids of training rows."""
    return train.select("user_id").distinct()


def resolve_requested_users(requests: DataFrame, train: DataFrame) -> DataFrame:
    """(request_id, user_id) for request lines equal to a training user id, byte for byte.

    Unknown, empty, padded or differently cased ids drop out; repeats collapse.
    """
    return (requests.select("request_id", "user_id")
            .join(training_users(train), "user_id", "left_semi")
            .select("request_id", "user_id").distinct())


def unknown_requested_users(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Request lines that name no training user, with reason 'empty' or 'unknown'."""
    return (requests.join(training_users(train), "user_id", "left_anti")
            .select("request_id", "position", "user_id",
                    F.when(F.col("user_id") == "", "empty").otherwise("unknown").alias("reason")))


def dense_index(ids: DataFrame, id_col: str, idx_col: str) -> DataFrame:
    """Number distinct ids 0..n-1 in ascending byte order, as int.

    Range partitions are numbered locally and shifted by the counts of earlier
    partitions.  Fails instead of wrapping past 2^31 - 1.
    """
    ranked = global_positions(ids.select(id_col).distinct(), [F.asc(id_col)], "_pos")
    idx = F.col("_pos") - 1
    checked = F.when(idx > INT_MAX, F.raise_error(F.lit(f"more than {INT_MAX} distinct {id_col} values")))
    return ranked.select(id_col, F.coalesce(checked.cast("bigint"), idx).cast("int").alias(idx_col))


def encode_ratings(train: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Training rows with both ids replaced by their dense indexes; repeats kept."""
    return (train.join(users, "user_id").join(products, "product_id")
            .select("user_idx", "product_idx", "score"))


def standin_scores(train: DataFrame) -> DataFrame:
    """Stand-in prediction per training product: its rounded mean training score."""
    return scored(train).groupBy("product_id").agg(round5(F.avg("score")).alias("prediction"))


def seen_products(train: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs of training rows."""
    return train.select("user_id", "product_id").distinct()


def _catalog(scores: DataFrame) -> tuple[DataFrame, int]:
    """Products numbered 1..P by prediction descending, then product id, and P."""
    ranked = global_positions(scores, [F.desc("prediction"), F.asc("product_id")], "g")
    return ranked, ranked.count()


def ranked_unseen_shared_score(users: DataFrame, train: DataFrame, scores: DataFrame,
                               n: int | None) -> DataFrame:
    """Per user, unseen training products ranked by a score shared by all users.

    ``n`` None lists every unseen product.  Output (user_id, rank, product_id,
    prediction) with rank 1..min(n, unseen).
    """
    catalog, size = _catalog(scores)
    users = users.select("user_id").distinct()
    seen = (seen_products(train).join(users, "user_id", "left_semi")
            .join(catalog.select("product_id", "g"), "product_id"))
    seen_count = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("s"))
    reach = F.lit(size) if n is None else F.least(F.lit(size), F.lit(n) + F.coalesce("s", F.lit(0)))
    limits = users.join(seen_count, "user_id", "left").select("user_id", reach.alias("lim"))
    positions = explode_positions(limits, "lim", "g", max_limit=size)
    unseen = positions.join(seen.select("user_id", "g"), ["user_id", "g"], "left_anti")
    ordered = unseen.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("g")))
    if n is not None:
        ordered = ordered.filter(F.col("rank") <= n)
    return (ordered.join(catalog.select("g", "product_id", "prediction"), "g")
            .select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "prediction"))


def list_positions(pairs: DataFrame, train: DataFrame, scores: DataFrame, depth: int, block: int = POSITION_BLOCK) -> DataFrame:
    """Where the given (user_id, product_id) pairs stand in the users' lists of unseen products, without the lists.

    A product's position is its place in the ranking that all users share, less
    the products before it that the user has seen.  These are counted per user
    and block of the ranking first, then within the block, so that a user who
    has seen most products is counted by many tasks.  Returns (user_id,
    list_position, product_id) of the unseen products up to ``depth``.
    """
    catalog, _ = _catalog(scores)
    places = catalog.select("product_id", "g", F.floor(F.col("g") / block).alias("block"))
    wanted = pairs.select("user_id", "product_id").distinct().join(places, "product_id")
    seen = seen_products(train).join(wanted.select("user_id").distinct(), "user_id", "left_semi").join(places, "product_id")
    marked = reliable_checkpoint(wanted.withColumn("seen", F.lit(0)).unionByName(seen.withColumn("seen", F.lit(1)))
                                 .groupBy("user_id", "product_id", "g", "block").agg(F.max("seen").alias("seen"), F.min("seen").alias("asked")))
    so_far = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = marked.groupBy("user_id", "block").agg(F.sum("seen").alias("n")).select(
        "user_id", "block", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("earlier"))
    here = F.sum("seen").over(Window.partitionBy("user_id", "block").orderBy("g"))
    placed = marked.withColumn("here", here).filter((F.col("seen") == 0) & (F.col("asked") == 0)).join(earlier, ["user_id", "block"])
    position = (F.col("g") - F.col("earlier") - F.col("here")).cast("int")
    return placed.select("user_id", position.alias("list_position"), "product_id").filter(F.col("list_position") <= depth)


def unseen_candidates(users: DataFrame, train: DataFrame, products: DataFrame | None = None, block: int = CANDIDATE_BLOCK) -> DataFrame:
    """Every (user, training product) pair the user has no training row for.

    Given ``products``, a table with one row per training product, its further
    columns and those of ``users`` come along.  The catalog is dealt into blocks
    of about ``block`` products.  A user meets each block as a whole, less the
    products of it that they have seen, so only users and blocks are shuffled,
    never the pairs.  Merge joins and a given number of partitions are used
    because these small rows expand to very many, which their size doesn't tell.
    """
    if products is None:
        users, products = users.select("user_id"), train.select("product_id").distinct()
    blocks = max(1, -(-products.count() // block))
    number = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int").alias("block")
    catalog = products.groupBy(number).agg(F.collect_list(F.struct(*products.columns)).alias("products"))
    users = users.dropDuplicates(["user_id"])
    seen = (seen_products(train).join(users, "user_id", "left_semi")
            .groupBy("user_id", number).agg(F.collect_list("product_id").alias("seen")))
    asked = users.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = asked.join(seen.hint("merge"), ["user_id", "block"], "left").repartition(tasks, "block")
    return (met.join(catalog.hint("merge"), "block")
            .select(*users.columns, "seen", F.inline("products"))
            .filter(~F.coalesce(F.array_contains("seen", F.col("product_id")), F.lit(False))).drop("seen"))


def recommendation_lines(resolved: DataFrame, ranked: DataFrame) -> DataFrame:
    """Text report lines per request: for each resolved user in id order a
    header, one 'rank. product' line per rank, and a rule of 38 '='.

    line_no is computed from per-user line counts and a running offset over a
    request's users, so a request's lines are never numbered in one window.
    """
    per_user = (ranked.groupBy("user_id")
                .agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("items")))
    users = resolved.join(per_user, "user_id", "left").select(
        "request_id", "user_id",
        F.coalesce("items", F.array().cast("array<struct<rank:int,product_id:string>>")).alias("items"))
    sized = users.withColumn("n_lines", F.size("items") + 2)
    offsets = sized.withColumn("offset", F.coalesce(F.sum("n_lines").over(
        Window.partitionBy("request_id").orderBy("user_id")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    body = F.transform("items", lambda it: F.format_string("%d. %s", it["rank"], it["product_id"]))
    lines = F.concat(F.array(F.format_string("Recommendations for %s:", F.col("user_id"))),
                     body, F.array(F.lit("=" * 38)))
    return (offsets.select("request_id", "offset", F.posexplode(lines).alias("i", "line"))
            .select("request_id", (F.col("offset") + F.col("i") + 1).cast("int").alias("line_no"), "line"))
