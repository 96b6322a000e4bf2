"""Token rule and word-count jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from reviewlens.functions.expressions import tokens
from reviewlens.operators import text as ops
from reviewlens.plans import text as jobs
from reviewlens.session import session_conf
from reviewlens.sources.tables import REVIEW_SCHEMA
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.top_words, jobs.TOP_WORDS_SQL),
    (jobs.top_words_in_top_products, jobs.TOP_WORDS_IN_TOP_PRODUCTS_SQL),
    (jobs.product_keywords, jobs.PRODUCT_KEYWORDS_SQL),
    (jobs.word_counts_per_product, jobs.WORD_COUNTS_PER_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_medium"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_token_rule(spark):
    texts = ["", "  ", "a b", " a", "a  b", "a b  ", "a b", "a\tb", "Good, film."]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(tokens("text")).collect()]
    assert got == [[""], [], ["a", "b"], ["", "a"], ["a", "", "b"], ["a", "b"],
                   ["a b"], ["a\tb"], ["Good,", "film."]]


def _reviews(spark, rows):
    full = [Row(product_id=p, user_id=u, profile_name=None, helpfulness=None, score=None,
                review_time=0, summary="ignored summary", text=x) for p, u, x in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_counts_keep_empty_tokens(spark):
    # Review texts made up for the test, with leading, doubled and trailing spaces.
    df = _reviews(spark, [("P1", "U1", "good film"), ("P1", "U2", "good  plot"),
                          ("P1", "U2", "Good film "), ("P10", "U1", " bad"), ("P10", "U3", ""),
                          ("P2", "U3", "film."), ("P3", "U4", "  "), ("P3", "U5", None)])
    top = [(r.word, r.word_count) for r in ops.top_words(df, 10).collect()]
    assert top == [("", 3), ("film", 2), ("good", 2), ("Good", 1), ("bad", 1), ("film.", 1), ("plot", 1)]
    pooled = [(r.word, r.word_count) for r in ops.top_words_in_top_products(df, 1, 2).collect()]
    assert pooled == [("film", 2), ("good", 2)]
    per = {(r.product_id, r.word): (r.word_count, r.review_count)
           for r in ops.word_counts_per_product(df).collect()}
    assert per[("P1", "good")] == (2, 2) and per[("P1", "")] == (1, 1) and per[("P10", "")] == (2, 2)
    assert ops.top_words_in_top_products(df, 0, 5).count() == 0


@pytest.mark.parametrize("tracked", [100_000, 5_000])
def test_approx_top_words_error_bounds(spark, sf_medium, tracked):
    reviews = jobs.reviews(spark, sf_medium).repartition(6)
    exact = {r.word: r.word_count for r in ops.word_counts(reviews).collect()}
    k = 100
    got = ops.approx_top_words(reviews, k, tracked).collect()
    bound = 0.001 * sum(exact.values())
    assert len(got) == min(k, len(exact))
    assert all(abs(r.word_count - exact[r.word]) <= bound for r in got)
    kth = sorted(exact.values(), reverse=True)[k - 1]
    listed = {r.word for r in got}
    assert all(w in listed for w, f in exact.items() if f > kth + 2 * bound)
    order = [(-r.word_count, r.word) for r in got]
    assert order == sorted(order)


def test_keywords_are_the_same_for_common_and_rare_words(spark):
    rows = [(f"p{i % 9}", "u", " ".join(f"w{i * j % (7 + i % 5)}" for j in range(12))) for i in range(60)]
    rows += rows[:20] + [("p1", "u", None), ("p2", "u", "  "), ("p3", "u", "only  here here"), ("alone", "u", "new new"), ("empty", "u", "")]
    reviews = _reviews(spark, rows)
    rare, some, every = (sorted(map(tuple, ops.product_keywords(reviews, 4, common).collect())) for common in (1, 12, 10**6))
    assert rare == some == every and len(rare) > 30
    assert ("alone", 1, "new", 2, 1, 4.60517) in rare
    assert ops.product_keywords(_reviews(spark, [("p", "u", None)])).collect() == []


def test_counts_of_common_words_are_joined_in_place(spark):
    reviews = _reviews(spark, [(f"p{i}", "u", f"a b w{i}") for i in range(9)])
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = ops.product_keywords(reviews, common=12)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [word" in plan and plan.count("SortMergeJoin") == 1
