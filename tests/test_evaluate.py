"""Splits, stand-in lists, request resolution and average precision."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import evaluate as ev
from reviewlens.operators import recommend as rec
from reviewlens.operators import splits
from reviewlens.plans import evaluate as jobs
from tests.oracle import duckdb_result


def test_average_precision_counts_repeated_rows(spark):
    # Lists and held-out rows made up for the test.
    lists = spark.createDataFrame(
        [(u, pos, p) for u in ["U1", "U2", "U3", "U4"] for pos, p in [(1, "A"), (2, "B"), (3, "C")]],
        "user_id string, list_position int, product_id string")
    test = spark.createDataFrame(
        [("U1", "A", 5.0), ("U1", "C", 3.0), ("U1", "X", 4.0), ("U1", "Y", 4.0),
         ("U2", "A", 5.0), ("U2", "A", 4.0), ("U3", "A", 2.0), ("U4", "X", 5.0), ("U9", "A", 5.0)],
        "user_id string, product_id string, score double")
    users = spark.createDataFrame([(u,) for u in ["U1", "U2", "U3", "U4"]], "user_id string")
    ap = {r.user_id: r.ap for r in ev.average_precision(lists, ev.relevant_items(test, users)).collect()}
    assert set(ap) == {"U1", "U2", "U4"}
    assert math.isclose(ap["U1"], (1 / 1 + 2 / 3) / 4) and ap["U2"] == 1.5 and ap["U4"] == 0.0
    mean = ev.mean_average_precision(ev.average_precision(lists, ev.relevant_items(test, users))).first()
    assert round(mean["map"], 5) == 0.63889 and mean["n_users"] == 3
    distinct = ev.average_precision(lists, ev.relevant_items(test, users, distinct=True))
    assert round(ev.mean_average_precision(distinct).first()["map"], 5) == 0.47222


def test_random_split_laws(spark, sf_medium):
    reviews = jobs.reviews(spark, sf_medium)
    labelled = splits.random_split(reviews, 42)
    n = reviews.count()
    train = labelled.filter(F.col("split") == "train").count()
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    assert labelled.drop("split").exceptAll(reviews).count() == 0
    assert reviews.exceptAll(labelled.drop("split")).count() == 0
    again = splits.random_split(reviews.repartition(7), 42)
    assert labelled.exceptAll(again).count() == 0 and again.exceptAll(labelled).count() == 0


def test_random_split_of_one_row_with_many_copies(spark, odd_dir):
    rows = jobs.reviews(spark, odd_dir).limit(1).crossJoin(spark.range(25_000)).drop("id")
    found = {r.split: r["count"] for r in splits.random_split(rows, 7).groupBy("split").count().collect()}
    assert sum(found.values()) == 25_000 and abs(found["train"] - 20_000) <= 4 * math.sqrt(0.16 * 25_000)


def test_approx_cutoff_within_rank_error(spark, sf_medium):
    row = jobs.approx_time_split_cutoff(spark, sf_medium).first()
    _, [(below, at_or_below, n)] = duckdb_result(
        sf_medium, f"SELECT count(*) FILTER (review_time < {row.cutoff}), "
                   f"count(*) FILTER (review_time <= {row.cutoff}), count(*) FROM reviews")
    assert below / n <= 0.705 and at_or_below / n >= 0.695
    assert row.train_rows == at_or_below and row.test_rows == n - at_or_below


def test_time_split_ties_and_share(spark):
    df = spark.createDataFrame([(t,) for t in [100, 200, 300, 400, 500, 600, 700]], "review_time long")
    assert splits.time_cutoff(df) == 500


def test_unseen_candidates_expand_after_all_joins(spark, odd_dir):
    train = jobs.scored(jobs.reviews(spark, odd_dir))
    users = train.select("user_id")
    whole = rec.unseen_candidates(users, train)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[:plan.index("Generate")] and "Exchange" not in plan[:plan.index("Generate")]
    expected = {(u.user_id, p.product_id) for u in users.distinct().collect() for p in train.select("product_id").distinct().collect()}
    expected -= {(r.user_id, r.product_id) for r in train.collect()}
    for pairs in (whole, rec.unseen_candidates(users, train, block=3)):
        rows = [tuple(r) for r in pairs.collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_unseen_candidates_with_chunked_positions(spark, odd_dir):
    from reviewlens.operators import ranking
    train = jobs.scored(jobs.reviews(spark, odd_dir))
    users = train.select("user_id").distinct().orderBy("user_id").limit(20)
    whole = set(map(tuple, rec.unseen_candidates(users, train).collect()))
    saved = ranking.POSITION_CHUNK
    ranking.POSITION_CHUNK = 7
    try:
        chunked = set(map(tuple, rec.unseen_candidates(users, train).collect()))
    finally:
        ranking.POSITION_CHUNK = saved
    assert whole == chunked
    products = {r[0] for r in train.select("product_id").distinct().collect()}
    seen = {(r[0], r[1]) for r in train.select("user_id", "product_id").distinct().collect()}
    for (u,) in users.collect():
        assert {p for uu, p in whole if uu == u} == {p for p in products if (u, p) not in seen}


def test_positions_are_those_of_the_lists(spark, odd_dir):
    train = jobs.scored(jobs.reviews(spark, odd_dir))
    users, scores = train.select("user_id").distinct(), rec.standin_scores(train)
    lists = {(r.user_id, r["rank"], r.product_id) for r in rec.ranked_unseen_shared_score(users, train, scores, 15).collect()}
    pairs = users.crossJoin(scores.select("product_id"))  # every pair, seen and unseen, of a few made for the test
    got = rec.list_positions(pairs.union(pairs.limit(50)), train, scores, 15, block=7).collect()
    assert len(got) == len(lists) > 100 and set(map(tuple, got)) == lists
