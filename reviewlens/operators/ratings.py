"""Score averages, review counts, top-k product lists and helpfulness.

Every aggregate is a keyed ``groupBy().agg`` that Spark runs with map-side
partial aggregation, so a hot product or reviewer is pre-aggregated in each
task before the shuffle and never gathered whole.  Rounding is applied before
ranking (``round5``), so near-equal means tie and fall to the id, and ties are
broken by the id in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import (
    epoch_day,
    helpful_votes,
    helpfulness_parses,
    round5,
    total_votes,
)
from reviewlens.operators.ranking import top_k
from reviewlens.sources.tables import REVIEW_COLUMNS



def by_average() -> list[F.Column]:
    """Rounded mean descending, then product id ascending."""
    return [F.desc("avg_score"), F.asc("product_id")]


def by_review_count() -> list[F.Column]:
    """Review rows descending, then product id ascending."""
    return [F.desc("review_count"), F.asc("product_id")]


def by_helpfulness() -> list[F.Column]:
    """Helpfulness ratio descending, then user id ascending."""
    return [F.desc("helpfulness"), F.asc("user_id")]


def scored(reviews: DataFrame) -> DataFrame:
    """Rows that carry a score: the rows every average and the recommender use."""
    return reviews.filter(F.col("score").isNotNull())


def _mean_or_zero() -> F.Column:
    return F.coalesce(round5(F.avg("score")), F.lit(0.0)).alias("avg_score")


def overall_average_score(reviews: DataFrame) -> DataFrame:
    """Rounded mean score over all scored rows (not a mean of product means); 0.0 if none."""
    return reviews.agg(_mean_or_zero())


def product_average_score(reviews: DataFrame, pattern: str) -> DataFrame:
    """Rounded mean score of rows whose product id contains ``pattern``.

    A substring match: 'P1' also matches 'P10' and '' matches every row.
    0.0 when nothing matches.
    """
    matched = reviews.filter(F.col("product_id").contains(pattern))
    return matched.agg(_mean_or_zero()).select(F.lit(pattern).alias("pattern"), "avg_score")


def product_average_score_exact(reviews: DataFrame, product_id: str) -> DataFrame:
    """Rounded mean score of one product matched by exact id; 0.0 if it has no scored row."""
    matched = reviews.filter(F.col("product_id") == product_id)
    return matched.agg(_mean_or_zero()).select(F.lit(product_id).alias("product_id"), "avg_score")


def product_averages(reviews: DataFrame) -> DataFrame:
    """(product_id, avg_score) for every product with a scored row."""
    return scored(reviews).groupBy("product_id").agg(round5(F.avg("score")).alias("avg_score"))


def top_products_by_average(reviews: DataFrame, k: int) -> DataFrame:
    """The k products with the highest rounded mean score, ties by id."""
    return top_k(product_averages(reviews), by_average(), k)


def highest_average_product(reviews: DataFrame) -> DataFrame:
    """The single product with the highest rounded mean; no rows without scores."""
    return top_products_by_average(reviews, 1).drop("position")


def product_review_counts(reviews: DataFrame) -> DataFrame:
    """(product_id, review_count) over all rows, repeats and null scores included."""
    return reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))


def top_products_by_review_count(reviews: DataFrame, k: int) -> DataFrame:
    """The k products with the most review rows, ties by id."""
    return top_k(product_review_counts(reviews), by_review_count(), k)


def most_reviewed_product(reviews: DataFrame) -> DataFrame:
    """The product with the most review rows; no rows on an empty table."""
    return top_products_by_review_count(reviews, 1).drop("position")


def best_product_with_min_reviews(reviews: DataFrame, n: int) -> DataFrame:
    """Among products with at least n scored rows, the one with the best rounded mean."""
    stats = (scored(reviews).groupBy("product_id")
             .agg(round5(F.avg("score")).alias("avg_score"),
                  F.count(F.lit(1)).alias("review_count"))
             .filter(F.col("review_count") >= n))
    return top_k(stats, by_average(), 1).select("product_id", "avg_score", "review_count")


def distinct_product_count(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct product ids (0 on an empty table)."""
    return reviews.agg(F.count_distinct("product_id").alias("product_count"))


def user_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per user: Σhelpful / Σtotal over rows whose votes parse and total is not 0.

    A ratio of sums, rounded; values above 1 stay.  Users whose rows are all
    skipped, or whose total votes add up to 0, are absent.
    """
    votes = (reviews
             .select("user_id",
                     helpful_votes("helpfulness").alias("helpful"),
                     total_votes("helpfulness").alias("total"))
             .filter(F.col("total").isNotNull() & (F.col("total") != 0)))
    return (votes.groupBy("user_id")
            .agg(round5(F.try_divide(F.sum("helpful"), F.sum("total"))).alias("helpfulness"))
            .filter(F.col("helpfulness").isNotNull()))


def top_helpful_users(reviews: DataFrame, k: int) -> DataFrame:
    """The k users with the highest helpfulness ratio, ties by id."""
    return top_k(user_helpfulness(reviews), by_helpfulness(), k)


def product_review_summary(reviews: DataFrame) -> DataFrame:
    """Per product: rows, scored rows, rounded mean (null if none) and distinct users."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("score").alias("scored_count"),
        round5(F.avg("score")).alias("avg_score"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def user_review_summary(reviews: DataFrame) -> DataFrame:
    """Per user: rows, distinct products, rounded mean score and summed votes.

    Votes are summed over rows whose helpfulness parses, zero totals included.
    """
    return (reviews
            .select("user_id", "product_id", "score",
                    helpful_votes("helpfulness").alias("helpful"),
                    total_votes("helpfulness").alias("total"))
            .groupBy("user_id").agg(
                F.count(F.lit(1)).alias("review_count"),
                F.count_distinct("product_id").alias("distinct_products"),
                round5(F.avg("score")).alias("avg_score"),
                F.coalesce(F.sum("helpful"), F.lit(0.0)).alias("helpful_votes"),
                F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_votes"),
            ))


def malformed_helpfulness_values(reviews: DataFrame) -> DataFrame:
    """Non-null helpfulness values that do not parse as votes, with their row counts."""
    bad = reviews.filter(F.col("helpfulness").isNotNull() & ~helpfulness_parses("helpfulness"))
    return bad.groupBy("helpfulness").agg(F.count(F.lit(1)).alias("row_count"))


def repeated_review_pairs(reviews: DataFrame) -> DataFrame:
    """(product, user) pairs with several rows: row count, exact copies, distinct scores.

    Whole rows are first counted per distinct row (a map-side combined
    aggregate, so a heavily copied row never travels as its copies), then
    rolled up per pair.
    """
    per_row = reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("product_id", "user_id")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("score").alias("distinct_scores"))
            .filter(F.col("rows") >= 2)
            .select("product_id", "user_id", "rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
                    "distinct_scores"))


def review_volume_by_month(reviews: DataFrame) -> DataFrame:
    """Per UTC month of review_time: rows, distinct reviewers, scored rows and rounded mean."""
    month = F.trunc(F.date_from_unix_date(epoch_day("review_time")), "month")
    return (reviews.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"),
        F.count("score").alias("scored"),
        round5(F.avg("score")).alias("avg_score")))


STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)


def product_score_histogram(reviews: DataFrame) -> DataFrame:
    """Per product: scored rows and the number of rows at each star value 1 to 5."""
    return reviews.groupBy("product_id").agg(
        F.count("score").alias("scored"),
        *[F.count(F.when(F.col("score") == s, 1)).alias(f"stars_{int(s)}") for s in STAR_VALUES])


# Activity tiers by a reviewer's number of review rows: (label, smallest count).
ACTIVITY_TIERS = [("1", 1), ("2-4", 2), ("5-19", 5), ("20+", 20)]


def reviewer_activity_tiers(reviews: DataFrame) -> DataFrame:
    """Reviewers grouped by how many reviews they wrote: reviewers, reviews and mean score per tier.

    Rows are first summed per reviewer (map-side combined, so a very active
    reviewer is one partial row per task), then per tier.
    """
    per_user = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"))
    tier = F.lit(ACTIVITY_TIERS[0][0])
    for label, low in ACTIVITY_TIERS[1:]:
        tier = F.when(F.col("n") >= low, F.lit(label)).otherwise(tier)
    return (per_user.withColumn("tier", tier).groupBy("tier").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.sum("n").alias("reviews"),
        round5(F.sum("total") / F.sum("scored")).alias("avg_score")))


def pick_helpful_reviews(reviews: DataFrame, k: int = 3, z: float = 1.96) -> DataFrame:
    """Per product, the k reviews that readers' votes most surely mark as helpful.

    ``certainty`` is the lower end of the Wilson interval of the helpful share,
    so that 1 of 1 votes says less than 90 of 100.  Exact copies of a row count
    once; reviews without text or without a helpful vote are left out.
    """
    h, t = F.col("helpful_votes"), F.col("total_votes")
    share = h / t
    low = ((share + z * z / (2 * t) - z * F.sqrt(share * (1 - share) / t + z * z / (4 * t * t))) / (1 + z * z / t))
    voted = (reviews.filter(F.trim("text") != "").dropDuplicates()
             .withColumns({"helpful_votes": helpful_votes("helpfulness"), "total_votes": total_votes("helpfulness")})
             .filter((h > 0) & (h <= t)).withColumn("certainty", round5(low)))
    order = Window.partitionBy("product_id").orderBy(
        F.desc("certainty"), F.desc("total_votes"), F.desc("helpful_votes"), F.desc("review_time"),
        F.desc_nulls_last("score"), F.asc("user_id"), F.asc("text"))
    return voted.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k).select(
        "product_id", "position", "user_id", "review_time", "score", "helpful_votes", "total_votes", "certainty", "text")
