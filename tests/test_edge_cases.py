"""Ties in model lists, repeated requests, crashed stream writes, copied rows and odd votes."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.expressions import WHOLE_PATTERN
from reviewlens.operators import ratings, recommend, splits
from reviewlens.plans.recommend import serve_recommendations
from reviewlens.sources.tables import REVIEW_SCHEMA


def review_rows(spark, rows):
    """Made-up reviews from (product, user, helpfulness, score)."""
    return spark.createDataFrame([(p, u, None, h, s, 0, "", "text") for p, u, h, s in rows], REVIEW_SCHEMA)


def test_reports_name_each_product_once(spark, sf_medium):
    stored = serve_recommendations(spark, sf_medium)
    folder = stored.inputFiles()[0].rpartition("/lists/")[0]
    named = Counter(r.user_id for r in stored.select("request_id", "user_id").distinct().collect())
    assert max(named.values()) > 1  # somebody is named in two requests
    reports = spark.read.text(f"{folder}/reports").select("value").collect()
    heads = sum(r.value.startswith("Recommendations for ") for r in reports)
    assert heads == sum(named.values())
    assert len(reports) == stored.count() + 2 * heads


def test_copies_of_a_row_are_split_one_by_one(spark):
    rows = review_rows(spark, [("p", "u", None, 5.0)]).crossJoin(spark.range(10_000)).drop("id")
    count = lambda df: {r.split: r["count"] for r in splits.random_split(df, 42).groupBy("split").count().collect()}
    assert abs(count(rows)["train"] - 8000) < 4 * 40
    assert count(rows) == count(rows.repartition(7))


def test_votes_that_cancel_out_and_line_breaks_after_numbers(spark):
    rows = review_rows(spark, [("p", "a", "1/2", 5.0), ("p", "a", "1/-2", 5.0), ("p", "b", "1/2", 5.0), ("p", "c", "3/7\n", 5.0)])
    assert [(r.user_id, r.helpfulness) for r in ratings.top_helpful_users(rows, 5).collect()] == [("b", 0.5)]
    values = spark.createDataFrame([("4",), ("4\r",), ("4\n",)], "v string")
    assert [r[0] for r in values.select(F.col("v").rlike(WHOLE_PATTERN)).collect()] == [True, False, False]


def test_too_many_ids_fail(spark, monkeypatch):
    monkeypatch.setattr(recommend, "INT_MAX", 3)
    with pytest.raises(Exception, match="more than 3 distinct"):
        recommend.dense_index(spark.range(9).selectExpr("string(id) AS i"), "i", "n").collect()
