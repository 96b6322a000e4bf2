"""Dense indexes, ALS fitting and exact top-n unseen lists."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reviewlens.operators import factor_search
from reviewlens.operators import recommend as rec
from reviewlens.plans import recommend as jobs
from tests.oracle import assert_matches_sql, duckdb_result

CASES = [
    (jobs.user_id_index, jobs.USER_ID_INDEX_SQL),
    (jobs.product_id_index, jobs.PRODUCT_ID_INDEX_SQL),
    (jobs.encode_ratings, jobs.ENCODE_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_dense_index_over_many_partitions(spark, odd_dir):
    idx = rec.dense_index(jobs._train(spark, odd_dir).repartition(13), "user_id", "user_idx")
    rows = sorted((r.user_id, r.user_idx) for r in idx.collect())
    assert [i for _, i in rows] == list(range(len(rows)))


def test_all_user_lists_obey_laws(spark, odd_dir):
    lists = jobs.recommend_all_users(spark, odd_dir)
    train = jobs._train(spark, odd_dir)
    seen = train.select("user_id", "product_id").distinct()
    assert lists.join(seen, ["user_id", "product_id"]).count() == 0
    n_products = train.select("product_id").distinct().count()
    expected = (seen.groupBy("user_id").count()
                .select("user_id", F.least(F.lit(10), F.lit(n_products) - F.col("count")).alias("want")))
    got = lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"),
                                       F.count_distinct("product_id").alias("distinct_products"))
    for r in expected.join(got, "user_id", "left").collect():
        if r["want"] == 0:
            assert r["n"] is None
        else:
            assert r["n"] == r["top"] == r["distinct_products"] == r["want"]
    w = Window.partitionBy("user_id").orderBy("rank")
    increasing = lists.withColumn("prev", F.lag("prediction").over(w)).filter(
        F.col("prev") < F.col("prediction"))
    assert increasing.count() == 0


def test_map_report_reads_back(spark, odd_dir, tmp_path):
    spark.conf.set("spark.reviewlens.output.dir", str(tmp_path))
    try:
        report = jobs.write_map_report(spark, odd_dir).first()
    finally:
        spark.conf.unset("spark.reviewlens.output.dir")
    assert float(report.line.removeprefix("Map score: ")) == report.map
    written = [r.value for r in spark.read.text(f"{tmp_path}/write_map_report/*").collect()]
    assert written == [report.line]


def test_search_equals_scoring_all_pairs_and_skips_blocks(spark, caplog):
    # Made-up factors with lengths from 1 to 20, twins among the products, and one user who has seen nearly all.
    pick = np.random.default_rng(4)
    users = pick.normal(size=(40, 4)).astype(np.float32)
    products = (pick.normal(size=(300, 4)) * pick.uniform(0.2, 4, (300, 1)) ** 2).astype(np.float32)
    products[100:110] = products[200:210]
    seen = {(u, int(p)) for u in range(40) for p in pick.integers(0, 300, 12)} | {(7, p) for p in range(296)}
    frames = (spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(table)], f"{name} int, features array<float>")
              for table, name in ((users, "user_idx"), (products, "product_idx")))
    pairs = spark.createDataFrame(list(seen), "user_idx int, product_idx int")
    with caplog.at_level("INFO", factor_search.__name__):
        found = factor_search.best_unseen(*frames, pairs, 10, block=16).collect()
    lists = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.user_idx, r.rank)):
        assert r.rank == len(lists[r.user_idx]) + 1
        lists[r.user_idx].append(r.product_idx)
    for u in range(40):
        score = sum(users[u, k].astype(float) * products[:, k].astype(float) for k in range(4)).astype(np.float32)
        assert lists[u] == sorted({p for p in range(300) if (u, p) not in seen}, key=lambda p: (-score[p], p))[:10]
    scored, pairs = map(int, re.findall(r"\d+", caplog.messages[-1])[:2])
    assert pairs == 40 * 19 and scored < 0.6 * pairs


def test_tuned_settings(spark, sf_small):
    rows = jobs.tune_rating_model(spark, sf_small).collect()
    assert {(r.model_rank, r.regularisation) for r in rows} == {(k, g) for k in (5, 10, 20) for g in (0.01, 0.1, 0.3)}
    [best] = [r for r in rows if r.chosen]
    assert best.rmse == min(r.rmse for r in rows) and best.holdout_rmse > 0
    assert all(r.holdout_rmse is None for r in rows if not r.chosen)
    _, [(n, baseline)] = duckdb_result(sf_small, """
        WITH r AS (SELECT * FROM reviews WHERE score IS NOT NULL),
        cut AS (SELECT quantile_disc(review_time, 0.7) AS t FROM r),
        a AS (SELECT * FROM r WHERE review_time <= (SELECT t FROM cut)), b AS (SELECT * FROM r WHERE review_time > (SELECT t FROM cut))
        SELECT count(*), sqrt(avg(power(score - (SELECT avg(score) FROM a), 2))) FROM b
        WHERE user_id IN (SELECT user_id FROM a) AND product_id IN (SELECT product_id FROM a)""")
    assert all(r.validation_rows == n and abs(r.baseline_rmse - baseline) < 1e-9 for r in rows)


def test_scored_candidates_are_not_shuffled(spark, odd_dir):
    plan = jobs.score_unseen_candidates(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Generate inline")]
