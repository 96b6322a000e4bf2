"""Token counts over review texts.

Texts are exploded into tokens (``functions.tokens``) and counted with a keyed
aggregate.  Spark combines counts inside each task before the shuffle, so a
very common token (or the empty token) costs one partial row per task, not
one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.expressions import round5, tokens
from reviewlens.operators.ranking import top_k
from reviewlens.operators.ratings import top_products_by_review_count
from reviewlens.session import reliable_checkpoint


def by_word_count() -> list[F.Column]:
    """Occurrences descending, then the word ascending in byte order."""
    return [F.desc("word_count"), F.asc("word")]


def word_counts(reviews: DataFrame) -> DataFrame:
    """(word, word_count) over every non-null review text; summaries are not counted."""
    words = (reviews.filter(F.col("text").isNotNull())
             .select(F.explode(tokens("text")).alias("word")))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(reviews: DataFrame, k: int) -> DataFrame:
    """The k most frequent tokens with position 1..k."""
    return top_k(word_counts(reviews), by_word_count(), k)


def top_words_in_top_products(reviews: DataFrame, products: int, words: int) -> DataFrame:
    """The ``words`` most frequent tokens pooled over the ``products`` most reviewed products.

    The product list is at most ``products`` rows, so the semi-join that keeps
    their reviews is a broadcast when that list is small.
    """
    if products <= 0 or words <= 0:
        return top_k(word_counts(reviews), by_word_count(), 0)
    chosen = top_products_by_review_count(reviews, products).select("product_id")
    pooled = reviews.join(chosen, "product_id", "left_semi")
    return top_k(word_counts(pooled), by_word_count(), words)


def word_counts_per_product(reviews: DataFrame) -> DataFrame:
    """Per product and token: total occurrences and the number of rows containing it.

    Every token of a row contributes (1, 0) and every distinct token of a row
    (0, 1); the two streams are unioned into one keyed sum, so one shuffle,
    with map-side partial sums, gives both counts.
    """
    texts = reviews.filter(F.col("text").isNotNull()).select("product_id", tokens("text").alias("t"))
    occurrences = texts.select("product_id", F.explode("t").alias("word"),
                               F.lit(1).alias("occ"), F.lit(0).alias("row"))
    containing = texts.select("product_id", F.explode(F.array_distinct("t")).alias("word"),
                              F.lit(0).alias("occ"), F.lit(1).alias("row"))
    return (occurrences.unionByName(containing).groupBy("product_id", "word")
            .agg(F.sum("occ").cast("bigint").alias("word_count"),
                 F.sum("row").cast("bigint").alias("review_count")))


COMMON_WORDS = 20_000


def product_keywords(reviews: DataFrame, k: int = 10, common: int = COMMON_WORDS) -> DataFrame:
    """Per product, the k words that set its review texts apart (TF-IDF over products).

    Words are the non-empty pieces between spaces.  A word weighs its
    occurrences in the product times the logarithm of all products over those
    whose texts hold it; words of every product are left out.

    Words that hold over one in ``common`` of all (product, word) rows are
    fewer than ``common`` at any size, so they are broadcast and their rows,
    most of the table, stay in place; only rows of rarer words are shuffled by word.
    """
    words = reviews.select("product_id", F.explode(F.filter(F.split("text", " "), lambda w: w != "")).alias("word"))
    counts = reliable_checkpoint(words.groupBy("product_id", "word").agg(F.count(F.lit(1)).alias("word_count")))
    products = counts.agg(F.count_distinct("product_id")).first()[0]
    spread = reliable_checkpoint(counts.groupBy("word").agg(F.count(F.lit(1)).alias("product_count")))
    is_common = F.col("product_count") * common > (spread.agg(F.sum("product_count")).first()[0] or 0)
    often = F.broadcast(spread.filter(is_common))
    found = counts.join(often, "word").unionByName(
        counts.join(often, "word", "left_anti").join(spread.filter(~is_common), "word")).filter(F.col("product_count") < products)
    weight = round5(F.col("word_count") * F.log(F.lit(products) / F.col("product_count")))
    order = Window.partitionBy("product_id").orderBy(F.desc("weight"), F.asc("word"))
    return (found.withColumn("weight", weight)
            .withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
            .select("product_id", "position", "word", "word_count", "product_count", "weight"))


# --- approximate heavy hitters ------------------------------------------------------

TRACKED_WORDS = 100_000


def approx_top_words(reviews: DataFrame, k: int, tracked: int = TRACKED_WORDS) -> DataFrame:
    """The k most frequent tokens with approximate counts, in one pass.

    Spark's mergeable frequent-items sketch follows ``tracked`` tokens; its
    counts are off by at most 3.5 / tracked of all tokens.  Rows are ordered by
    estimate, then word.
    """
    words = (reviews.filter(F.col("text").isNotNull())
             .select(F.explode(tokens("text")).alias("word")))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").alias("word_count"))
            .orderBy(F.desc("word_count"), "word"))
