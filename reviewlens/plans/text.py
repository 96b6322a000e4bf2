"""Word-count jobs over review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import text as ops
from reviewlens.sources.tables import reviews

TOP_WORDS_K = 100
TOP_PRODUCTS_Y = 100
TOP_PRODUCT_WORDS_X = 100

# DuckDB form of the token rule: '' -> one empty token, spaces only -> none,
# otherwise drop trailing spaces and split at every space.
TOKENS_SQL = ("CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] "
              "ELSE string_split(rtrim(text, ' '), ' ') END")

WORD_COUNTS_CTE = f"""
WITH w AS (SELECT unnest({TOKENS_SQL}) AS word FROM reviews WHERE text IS NOT NULL),
c AS (SELECT word, count(*) AS word_count FROM w GROUP BY word)
"""

TOP_WORDS_SQL = WORD_COUNTS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS position,
       word, word_count
FROM c ORDER BY word_count DESC, word LIMIT {TOP_WORDS_K}
"""

TOP_WORDS_IN_TOP_PRODUCTS_SQL = f"""
WITH p AS (SELECT product_id FROM reviews GROUP BY product_id
           ORDER BY count(*) DESC, product_id LIMIT {TOP_PRODUCTS_Y}),
w AS (SELECT unnest({TOKENS_SQL}) AS word FROM reviews
      WHERE text IS NOT NULL AND product_id IN (SELECT product_id FROM p)),
c AS (SELECT word, count(*) AS word_count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS position,
       word, word_count
FROM c ORDER BY word_count DESC, word LIMIT {TOP_PRODUCT_WORDS_X}
"""

WORD_COUNTS_PER_PRODUCT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, product_id, {TOKENS_SQL} AS toks
           FROM reviews WHERE text IS NOT NULL),
w AS (SELECT rid, product_id, unnest(toks) AS word FROM r)
SELECT product_id, word, count(*) AS word_count, count(DISTINCT rid) AS review_count
FROM w GROUP BY product_id, word
"""

PRODUCT_KEYWORDS_SQL = """
WITH w AS (SELECT product_id, unnest(string_split(text, ' ')) AS word FROM reviews WHERE text IS NOT NULL),
c AS (SELECT product_id, word, count(*) AS word_count FROM w WHERE word <> '' GROUP BY ALL),
p AS (SELECT word, count(*) AS product_count FROM c GROUP BY word),
n AS (SELECT count(DISTINCT product_id) AS n FROM c),
s AS (SELECT product_id, word, word_count, product_count,
             floor(word_count * ln(n / product_count) * 100000 + 0.5) / 100000 AS weight
      FROM c JOIN p USING (word), n WHERE product_count < n)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY weight DESC, word) AS INTEGER) AS position,
       word, word_count, product_count, weight
FROM s QUALIFY position <= 10
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent tokens in review texts."""
    return ops.top_words(reviews(spark, data_dir), TOP_WORDS_K)


def top_words_in_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent tokens pooled over the most reviewed products."""
    return ops.top_words_in_top_products(reviews(spark, data_dir), TOP_PRODUCTS_Y, TOP_PRODUCT_WORDS_X)


def word_counts_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full token counts of review texts for every product."""
    return ops.word_counts_per_product(reviews(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent tokens with approximate counts from bounded per-task summaries."""
    return ops.approx_top_words(reviews(spark, data_dir), TOP_WORDS_K)


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each product's reviews apart from those of others."""
    return ops.product_keywords(reviews(spark, data_dir))
