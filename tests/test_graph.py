"""Co-review graph, PageRank and the sketch estimates."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import graph as ops


def _pairs(spark, pairs):
    return spark.createDataFrame([(p, u) for p, u in pairs], "product_id string, user_id string")


def test_null_users_and_products_count_as_one_each(spark):
    pairs = [("a", "u"), ("a", "v"), ("a", None), (None, "w"), (None, "v"), (None, "v"), ("b", "x"), ("c", None)]
    assert sorted(map(tuple, ops.co_reviewer_degree(_pairs(spark, pairs)).collect()), key=str) == [
        ("u", 1, 2), ("v", 2, 3), ("w", 1, 1), ("x", 1, 0), (None, 2, 0)]
    assert ops.co_reviewer_degree(_pairs(spark, [])).collect() == []


def test_four_cliques(spark):
    # Four products shared by 99 users; user 46 links the two largest groups.
    groups = {"A": range(0, 47), "B": range(46, 72), "C": range(72, 88), "D": range(88, 99)}
    df = _pairs(spark, [(p, f"{u:03d}") for p, users in groups.items() for u in users])
    ranks = {r.user_id: r.pagerank for r in ops.pagerank(ops.co_review_edges(df)).collect()}
    assert len(ranks) == 99
    assert round(ranks["046"], 5) == 1.80902
    assert round(ranks["000"], 5) == 1.01887
    assert round(ranks["080"], 5) == 1.0
    assert round(ranks["050"], 5) == 0.93292
    assert abs(sum(ranks.values()) - 99) < 1e-9


def test_directed_chain_loses_vertices(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    one = {r.user_id: r.pagerank for r in ops.pagerank(edges, iterations=1).collect()}
    assert one == {"b": 1.0, "c": 1.0}
    two = {r.user_id: r.pagerank for r in ops.pagerank(edges, iterations=2).collect()}
    assert two == {"c": 1.0}
    assert ops.pagerank(edges, iterations=3).count() == 0


def test_one_time_reviewers_need_no_pairs(spark):
    # 100,000 people review only A; two of them would already pair up with everyone else as single vertices.
    crowd = spark.range(100_000).select(F.lit("A").alias("product_id"), F.format_string("u%06d", "id").alias("user_id"))
    few = _pairs(spark, [("A", "x"), ("B", "x"), ("B", "y"), ("C", "alone"), ("D", "p"), ("D", "q")])
    ranks = ops.co_review_pagerank(crowd.union(few).union(few), iterations=20)
    got = ranks.groupBy(F.round("pagerank", 9).alias("rank")).agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first"))
    rows = {r["first"]: (r["rank"], r["n"]) for r in got.collect()}
    assert set(rows) == {"u000000", "x", "y", "p"} and rows["u000000"][1] == 100_000 and rows["p"] == (1.0, 2)
    n, u, x, y = 100_000, 1.0, 1.0, 1.0
    for _ in range(20):
        u, x, y = 0.15 + 0.85 * ((n - 1) * u / n + x / (n + 1)), 0.15 + 0.85 * (n * u / n + y), 0.15 + 0.85 * x / (n + 1)
    assert [rows[k][0] for k in ("u000000", "x", "y")] == pytest.approx([u, x, y], abs=1e-8)


def test_rings_join_chains_and_copies(spark):
    films = [f"P{i}" for i in range(12)]
    sets = {"a": films[:6], "b": films[1:7], "c": films[2:8], "d": films[4:10], "e": films[:6], "f": films[:2], "g": films[:2],
            "unknown": films[:6], "h": films[9:]}
    rows = [(p, u) for u, products in sets.items() for p in [*products, products[0]]]
    got = {r.user_id: tuple(r)[1:] for r in ops.reviewer_rings(spark.createDataFrame(rows, "product_id string, user_id string")).collect()}
    # a, b, c and d hang together link by link; a and e review the same six films.
    assert got == {"a": ("a", 5, 3, 6), "e": ("a", 5, 3, 6), "b": ("a", 5, 3, 6), "c": ("a", 5, 4, 6), "d": ("a", 5, 1, 6)}


def test_smallest_reachable_vertex_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src int, dst int")
    assert {tuple(r) for r in ops.smallest_reachable(edges).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_new_edges_need_no_stored_edges(spark):
    pick = random.Random(3)
    pairs = sorted({(f"p{pick.randrange(40)}", f"u{pick.randrange(60)}") for _ in range(260)})
    pick.shuffle(pairs)

    def edges(rows):
        return {(a, b) for p, a in rows for q, b in rows if p == q and a != b}

    for known in (0, 130, 250):
        stored, fresh = (spark.createDataFrame(rows, "product_id string, user_id string") for rows in (pairs[:known], pairs[known:]))
        got = [tuple(row) for row in ops.new_co_review_edges(fresh, stored, chunk=60).collect()]
        assert len(got) == len(set(got)) and set(got) == edges(pairs) - edges(pairs[:known])


def _held_sets(pick, members, items):
    return {u: set(pick.sample(range(items), pick.randint(1, 9))) for u in range(members)}
