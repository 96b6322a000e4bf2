"""The co-review graph and PageRank over it.

Two reviewers are linked when both reviewed one product.  Links, their counts
and the most similar products are found block by block (see ``overlap``), so
no row per pair is shuffled.

PageRank of the co-review graph keeps products with their reviewers in place
of edges (see ``neighbours``); that of any other graph keeps adjacency lists.  Ranks are
checkpointed to the shared checkpoint folder every few iterations, which keeps
the plan small and lets a lost executor recompute at most those iterations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import round5
from reviewlens.operators.neighbours import Neighbours, array_row
from reviewlens.operators.overlap import (
    BLOCK_ROWS, NUMBERED_BLOCK_ROWS, SKETCH_POSITIONS, half_shared, link_counts, linked_estimates, links, most_similar, overlaps)
from reviewlens.operators.ranking import top_k
from reviewlens.operators.recommend import dense_index
from reviewlens.session import reliable_checkpoint, session_conf

PAGERANK_ITERATIONS = 100
DAMPING = 0.85
CHECKPOINT_EVERY = 5
EDGES_PER_PARTITION = 5_000_000
ADJACENCY_CHUNK = 50_000
HOT_SOURCE_EDGES = 1_000_000
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def reviewer_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (product_id, user_id) pairs: repeated rows add nothing to the graph."""
    return reviews.select("product_id", "user_id").distinct()


def _reviewer_rows(reviews: DataFrame) -> DataFrame:
    """The table's distinct pairs as rows whose members are reviewers; read twice, hence stored."""
    return reliable_checkpoint(reviewer_pairs(reviews)).select(
        F.col("product_id").alias("item"), F.col("user_id").alias("member"), F.lit(1).cast("bigint").alias("weight"))


def co_review_edges(reviews: DataFrame, chunk: int = BLOCK_ROWS) -> DataFrame:
    """One (src, dst) edge per direction between different users sharing a product."""
    return overlaps(_reviewer_rows(reviews), links, "src string, dst string", chunk)


def new_co_review_edges(fresh: DataFrame, stored: DataFrame, chunk: int = BLOCK_ROWS) -> DataFrame:
    """The (src, dst) edges that ``fresh`` pairs of product and reviewer add to those of the ``stored`` pairs.

    Both tables are distinct and have no pair in common.  An edge is new if its
    reviewers share no product by stored pairs, so no edges need to be kept.
    Only products of the reviewers in ``fresh`` are looked at.
    """
    pairs = fresh.select("product_id", "user_id", F.lit(False).alias("old")).union(
        stored.select("product_id", "user_id", F.lit(True)))
    touched = pairs.join(fresh.select("user_id").distinct(), "user_id", "left_semi").select("product_id").distinct()
    rows = reliable_checkpoint(pairs.join(touched, "product_id", "left_semi"))
    return overlaps(rows.select(F.col("product_id").alias("item"), F.col("user_id").alias("member"), F.lit(1).cast("bigint").alias("weight"), "old"),
                    links, "src string, dst string", chunk)


def _numbered(rows: DataFrame, column: str, count: str) -> DataFrame:
    """The distinct values of ``column``, a number for each (``<column>_id``) and how many rows have it."""
    return reliable_checkpoint(rows.groupBy(column).agg(F.count(F.lit(1)).alias(count))
                               .withColumn(f"{column}_id", F.monotonically_increasing_id()))


def co_reviewer_degree(reviews: DataFrame) -> DataFrame:
    """Per user: distinct products reviewed and distinct co-reviewers (out-degree).

    Rows are sent once per block of reviewers, so they hold numbers in place of
    ids, and products with a single reviewer are left out.  A null user has no co-reviewers.
    """
    rows = _reviewer_rows(reviews)
    users, items = _numbered(rows, "member", "products"), _numbered(rows, "item", "reviewers").filter(F.col("reviewers") > 1)
    numbered = reliable_checkpoint(
        rows.join(items, rows["item"].eqNullSafe(items["item"])).select("item_id", "member", "weight").alias("r")
        .join(users.alias("u"), F.col("r.member").eqNullSafe(F.col("u.member")))
        .select(F.col("item_id").alias("item"), F.col("member_id").alias("member"), "weight"))
    degree = (overlaps(numbered, link_counts, "src bigint, n bigint", NUMBERED_BLOCK_ROWS)
              .groupBy("src").agg(F.sum("n").alias("co_reviewers")))
    return (users.join(degree, F.col("member_id") == F.col("src"), "left")
            .select(F.col("member").alias("user_id"), "products",
                    F.when(F.col("member").isNull() | F.col("co_reviewers").isNull(), 0)
                    .otherwise(F.col("co_reviewers")).cast("bigint").alias("co_reviewers")))


def vertex_ids(users: DataFrame, column: str = "user_id") -> DataFrame:
    """(user_id, vid): dense int ids for the distinct values of ``column``."""
    return reliable_checkpoint(dense_index(users.select(F.col(column).alias("user_id")), "user_id", "vid"))


def _product_items(pairs: DataFrame) -> DataFrame:
    """(product_id, item): dense int ids for the products of ``pairs``."""
    return vertex_ids(pairs, "product_id").select(F.col("user_id").alias("product_id"), F.col("vid").alias("item"))


def pagerank(edges: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING,
             checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Unnormalised fixed-iteration PageRank of a directed edge list (src, dst strings).

    Every vertex with an out-edge starts at 1.0; each iteration sets
    r(v) = (1 - d) + d * Σ r(u) / outdeg(u) over edges u -> v for vertices that
    receive from a ranked vertex.  Vertices that receive nothing drop out, as
    do sinks' contributions.  Returns (user_id, pagerank).
    """
    links = edges.select("src", "dst").distinct()
    ids = vertex_ids(links.select(F.col("src").alias("user_id"))
                     .unionByName(links.select(F.col("dst").alias("user_id"))))
    src_ids = ids.select(F.col("user_id").alias("src"), F.col("vid").alias("src_vid"))
    dst_ids = ids.select(F.col("user_id").alias("dst"), F.col("vid").alias("dst_vid"))
    indexed = (links.join(src_ids, "src").join(dst_ids, "dst")
               .select(F.col("src_vid").alias("src"), F.col("dst_vid").alias("dst")))
    ranks = pagerank_indexed(indexed, iterations, damping, checkpoint_every)
    return ranks.join(ids, "vid").select("user_id", "pagerank")


def pagerank_indexed(edges: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING,
                     checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """PageRank of distinct int edges (src, dst); returns (vid, pagerank).

    Edges are stored once as adjacency lists (src, out-degree, destinations),
    split into lists of at most ADJACENCY_CHUNK ids, hash-partitioned by source
    and checkpointed.  Ranks stay hash-partitioned on the vertex with the same
    partition count, so every iteration is a co-partitioned hash join over
    vertices, an explode of the lists and one shuffle of per-vertex partial
    sums; the edges never move again.  Adaptive re-planning is paused inside
    the loop because coalescing the rank shuffle would break that
    co-partitioning.  Ranks are checkpointed every ``checkpoint_every``
    iterations, bounding the plan and any recomputation.

    Sources with more than HOT_SOURCE_EDGES out-edges would make one task
    handle all of their edges every iteration, so their edges are instead
    split into slots of about that many, and their ranks are repeated once per
    slot.  Both sides are hashed by (source, slot), for any number of such
    sources.
    """
    spark = edges.sparkSession
    edges = reliable_checkpoint(edges)  # read for the degrees and again for the lists
    degree = reliable_checkpoint(edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")))
    sent = F.col("pagerank") / F.col("n")
    slots = F.ceil(F.col("n") / HOT_SOURCE_EDGES).cast("int")
    hot = degree.filter(F.col("n") > HOT_SOURCE_EDGES).select(F.col("src").alias("vid"), slots.alias("slots"))
    any_hot = not hot.isEmpty()
    with_degree = edges.join(degree, "src")
    cold = with_degree.filter(F.col("n") <= HOT_SOURCE_EDGES)
    chunked = cold.withColumn("_chunk", F.pmod(F.xxhash64("dst"), F.ceil(F.col("n") / ADJACENCY_CHUNK)))
    lists = reliable_checkpoint(chunked.groupBy("src", "_chunk").agg(
        F.first("n").alias("n"), F.collect_list("dst").alias("dsts")))
    n_edges = degree.agg(F.sum("n")).first()[0] or 0
    parts = loop_partitions(n_edges, spark.sparkContext.defaultParallelism)
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false",
                              "spark.sql.shuffle.partitions": str(parts)}):
        placed = reliable_checkpoint(lists.select("src", "n", "dsts").repartition(parts, "src"))
        spread = reliable_checkpoint(
            with_degree.filter(F.col("n") > HOT_SOURCE_EDGES)
            .select("src", F.pmod(F.xxhash64("dst"), slots).cast("int").alias("slot"), "dst", "n")
            .repartition(parts, "src", "slot")) if any_hot else None
        ranks = reliable_checkpoint(
            degree.select(F.col("src").alias("vid"), F.lit(1.0).alias("pagerank"))
            .repartition(parts, "vid"))
        for i in range(1, iterations + 1):
            current = ranks.hint("shuffle_hash")
            contributions = placed.join(current, placed.src == current.vid).select(
                "pagerank", "n", F.explode("dsts").alias("dst")).select("dst", sent.alias("c"))
            if spread is not None:
                hot_ranks = ranks.join(hot, "vid").select(
                    F.col("vid").alias("src"), "pagerank", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
                contributions = contributions.unionByName(
                    spread.join(hot_ranks.hint("shuffle_hash"), ["src", "slot"]).select(
                        "dst", sent.alias("c")))
            ranks = contributions.groupBy("dst").agg(
                (F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("pagerank")
            ).withColumnRenamed("dst", "vid")
            if i % checkpoint_every == 0 or i == iterations:
                ranks = reliable_checkpoint(ranks)
    return ranks


def reviewer_classes(pairs: DataFrame) -> DataFrame:
    """Group reviewers who reviewed exactly the same products: ``user_id, member_of, size``.

    ``member_of`` is the smallest user id of the class.  Sets are compared by
    their size and two 64-bit digests that don't depend on the order, so no reviewer's products are gathered.
    """
    keys = ["products", "digest", "other"]
    sets = reliable_checkpoint(pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("products"), F.bit_xor(F.xxhash64("product_id")).alias("digest"),
        F.bit_xor(F.xxhash64(F.lit("other"), "product_id")).alias("other")))
    classes = sets.groupBy(*keys).agg(F.min("user_id").alias("member_of"), F.count(F.lit(1)).alias("size"))
    return sets.join(classes, keys).select("user_id", "member_of", "size")


def co_review_pagerank(reviews: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING,
                       checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """PageRank of the co-review graph of ``reviews``: (user_id, pagerank).

    Reviewers of the same set of products have the same neighbours and hence
    equal ranks, so the graph has one vertex for each such class, with its
    size.  Each iteration sums up what the neighbours of every vertex send (see
    ``neighbours``); only blocks of ranks are shuffled, and their files are
    removed as soon as the next ranks are stored.
    """
    spark = reviews.sparkSession
    pairs = reliable_checkpoint(reviewer_pairs(reviews))
    classes = reliable_checkpoint(reviewer_classes(pairs))
    first = classes.filter(F.col("user_id") == F.col("member_of")).select("user_id", "size")
    ids = vertex_ids(first)
    rows = reliable_checkpoint(pairs.join(first, "user_id").join(ids, "user_id").join(_product_items(pairs), "product_id")
                               .select("item", F.col("vid").alias("member"), F.col("size").alias("weight")))

    def shares(block: int, degree: np.ndarray, size: np.ndarray) -> pa.Table:
        degree = np.round(degree)  # a whole number but for the last digits
        return array_row(block, np.divide(size, degree, out=np.zeros(len(size)), where=degree > 0))

    def sent(block: int, received: np.ndarray, share: np.ndarray) -> pa.Table:
        return array_row(block, (1 - damping + damping * received) * share)

    with session_conf(spark, {SHUFFLE_CLEANUP_CONF: "true", "spark.sql.adaptive.enabled": "false"}):
        graph = Neighbours(rows, ids.count())
        sizes = graph.arrays(first.join(ids, "user_id").select(F.col("vid").alias("member"), F.col("size").alias("value")))
        with session_conf(spark, {"spark.sql.shuffle.partitions": str(graph.blocks ** 2), BATCH_ROWS_CONF: "8"}):
            share = reliable_checkpoint(graph.summed(sizes, sizes, shares).repartitionById(graph.blocks ** 2, "block"))
            ranks = share  # every vertex starts at 1
            for i in range(1, iterations):
                ranks = graph.summed(ranks, share, sent)
                if i % checkpoint_every == 0:
                    ranks = reliable_checkpoint(ranks)
            ranks = reliable_checkpoint(graph.summed(ranks, share, graph.listed(
                lambda received, share: np.where(share > 0, 1 - damping + damping * received, np.nan)), "member int, value double"))
    named = ranks.join(ids, F.col("member") == F.col("vid")).select(F.col("user_id").alias("member_of"), F.col("value").alias("pagerank"))
    return classes.join(named, "member_of").select("user_id", "pagerank")


def loop_partitions(n_edges: int, cores: int) -> int:
    """Partitions for the PageRank loop: one per core of the cluster, or more
    when that would put over EDGES_PER_PARTITION edges in one."""
    return max(1, cores, -(-n_edges // EDGES_PER_PARTITION))


def top_by_pagerank(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The k vertices with the greatest rounded rank, ties by id; rank kept unrounded."""
    keyed = ranks.withColumn("_rounded", round5("pagerank"))
    best = top_k(keyed, [F.desc("_rounded"), F.asc("user_id")], k)
    return best.select("position", "user_id", "pagerank")


def pagerank_lines(top: DataFrame) -> DataFrame:
    """Report lines (line_no, line) of reviewers ranked by PageRank, ranks rounded to five decimals."""
    digits = F.regexp_replace(round5("pagerank").cast("decimal(38,5)").cast("string"), r"(\.\d+?)0+$", "$1")
    return top.select(F.col("position").alias("line_no"), F.concat(
        F.lit("PersonPageRank{UserId='"), "user_id", F.lit("', PageRank="), digits, F.lit("}")).alias("line"))


def related_products(reviews: DataFrame, k: int = 10, anonymous: str = "unknown") -> DataFrame:
    """Per product, the k products most similar to it by the reviewers they share.

    Similarity is the shared reviewers' part of all reviewers of either
    product; the ``anonymous`` reviewer names nobody and is left out.  Ties go
    to the smaller id.  Each pair of product blocks passes on only the best k
    of its products, so the pairs themselves are never shuffled.
    """
    pairs = reliable_checkpoint(reviewer_pairs(reviews.filter(F.col("user_id") != anonymous)))
    sizes = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("weight"))
    rows = reliable_checkpoint(pairs.join(sizes, "product_id").select(
        F.col("user_id").alias("item"), F.col("product_id").alias("member"), "weight"))
    similar = overlaps(rows, most_similar(k), "src string, dst string, shared bigint, similarity double")
    order = Window.partitionBy("src").orderBy(F.desc("similarity"), F.asc("dst"))
    return (similar.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
            .select(F.col("src").alias("product_id"), "position", F.col("dst").alias("related_product_id"),
                    F.col("shared").alias("shared_reviewers"), "similarity"))


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(vid, root): per vertex of the symmetric edges (src, dst), the smallest vertex it can reach.

    Each pass takes the smallest root among the neighbours, then the root's own
    root, so that a long chain needs few passes.
    """
    edges = reliable_checkpoint(edges)
    roots = reliable_checkpoint(edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("root")).withColumnRenamed("src", "vid"))
    total = None
    while (now := roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]) != total:  # roots only ever get smaller
        total = now
        near = (edges.join(roots, F.col("dst") == F.col("vid")).groupBy("src").agg(F.min("root").alias("near")))
        nearest = reliable_checkpoint(roots.join(near, F.col("vid") == F.col("src")).select("vid", F.least("root", "near").alias("root")))
        roots = reliable_checkpoint(nearest.join(nearest.select(F.col("vid").alias("root"), F.col("root").alias("top")), "root")
                                    .select("vid", F.col("top").alias("root")))
    return roots


def reviewer_rings(reviews: DataFrame, min_shared: int = 3, anonymous: str = "unknown") -> DataFrame:
    """Reviewers connected by links between people who review largely the same products.

    A link needs ``min_shared`` common products that are at least half of all
    products of either reviewer.  Such a pair also shares one of the rarest
    products of each, about half of them, so only these are paired up and
    popular products hardly ever are.  Pairs are made and checked block by
    block, and only links are passed on.  Reviewers of equal product sets are
    compared as one.  Returns ``user_id, ring_id, ring_size, links, products``.
    """
    pairs = reliable_checkpoint(reviewer_pairs(reviews.filter(F.col("user_id") != anonymous)))
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("products")).filter(F.col("products") >= min_shared)
    classes = reliable_checkpoint(reviewer_classes(pairs).join(counts, "user_id"))
    ids = vertex_ids(classes.select("member_of"), "member_of")
    sets = reliable_checkpoint(classes.filter(F.col("user_id") == F.col("member_of")).join(ids, "user_id")
                               .select("user_id", "vid", "size", "products"))
    readers = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers")).join(_product_items(pairs), "product_id")
    held = pairs.join(sets, "user_id").join(readers, "product_id").select(
        "item", F.col("vid").alias("member"), F.col("products").alias("weight"), "reviewers")
    rarest = Window.partitionBy("member").orderBy("reviewers", "item")
    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("weight") / 2))
    marked = reliable_checkpoint(held.withColumn("rare", F.row_number().over(rarest) <= F.col("weight") - needed + 1).drop("reviewers"))
    left, right = (sets.select("vid", "size").toDF(end, f"{end}_size") for end in ("src", "dst"))
    linked = reliable_checkpoint(half_shared(marked, min_shared)).join(left, "src").join(right, "dst")
    edges = reliable_checkpoint(linked.select("src", "dst", F.col("dst_size").alias("size")).union(
        linked.select("dst", "src", "src_size")))
    roots = smallest_reachable(edges.select("src", "dst"))
    outside = edges.groupBy(F.col("src").alias("vid")).agg(F.sum("size").alias("outside"))
    placed = (sets.select(F.col("user_id").alias("member_of"), "vid").join(roots, "vid", "left").join(outside, "vid", "left")
              .withColumn("root", F.coalesce("root", "vid")))
    rows = reliable_checkpoint(classes.join(placed, "member_of").withColumn(
        "links", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).cast("bigint")).filter(F.col("links") > 0))
    rings = rows.groupBy("root").agg(F.min("user_id").alias("ring_id"), F.count(F.lit(1)).alias("ring_size"))
    return rows.join(rings, "root").select("user_id", "ring_id", "ring_size", "links", "products")


def approx_distinct_co_reviewers(reviews: DataFrame, positions: int = SKETCH_POSITIONS) -> DataFrame:
    """Estimated distinct co-reviewers per user, without building the edge list.

    Each product gets a sketch of its reviewers; a user's sketch is the union
    of the sketches of its products, whose estimate counts the user itself
    once.  Sketches stay in the task that makes them (see
    ``linked_estimates``).  Only products with two or more reviewers take part,
    which also makes the set of users exact.
    """
    pairs = reliable_checkpoint(reviewer_pairs(reviews))
    shared = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("product_id")
    ids = vertex_ids(pairs)
    rows = reliable_checkpoint(pairs.join(shared, "product_id").join(ids, "user_id").join(_product_items(pairs), "product_id")
                               .select("item", F.col("vid").alias("member")))
    return linked_estimates(rows, positions).join(ids, F.col("member") == F.col("vid")).select(
        "user_id", F.greatest(F.lit(1), F.round(F.col("n") - 1)).cast("bigint").alias("co_reviewers"))


def approx_distinct_reviewers_per_product(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per product (HyperLogLog++), at least 1."""
    return reviews.groupBy("product_id").agg(
        F.greatest(F.lit(1), F.approx_count_distinct("user_id", rsd)).cast("bigint")
        .alias("distinct_users"))


def approx_distinct_products(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct product ids in one pass (0 on an empty table)."""
    return reviews.agg(F.approx_count_distinct("product_id", rsd).cast("bigint").alias("product_count"))
