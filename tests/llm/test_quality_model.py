"""Held-out accuracy of the quality classifier on made-up texts and on the sample tables."""

from __future__ import annotations

import random

from reviewlens.llm.jobs import classify_documents, read_table
from reviewlens.llm.quality_model import classify_quality, keep_good_documents


def made_up(pick, good):
    stems = ["lan", "mori", "tes", "kavu", "del"] if good else ["XX", "BUY", "$$$", "win", "QQ"]
    return " ".join(pick.choice(stems) + pick.choice(["a", "os", "ing", "e"]) for _ in range(pick.randrange(20, 80)))


def test_learns_from_subwords_and_scores_odd_texts(documents, spark):
    pick = random.Random(1)
    truth = {i: int(i % 4 > 0) for i in range(400)}
    rows = [(i, made_up(pick, good)) for i, good in truth.items()] + [(900, None), (901, ""), (902, "x" * 50_000), (None, "lana"), (5, "again")]
    labels = spark.createDataFrame([*truth.items(), (None, 1), (7, None), (3, 1)], "doc_id bigint, quality int")
    got = classify_quality(documents(rows), labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    judged = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(judged) > 40 and all(r.predicted == truth[r.doc_id] for r in judged)
    table = documents(rows[:400])
    kept = keep_good_documents(table, labels)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} >= {i for i, good in truth.items() if good and i != 5}


def test_without_labels_or_documents(documents, spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in classify_quality(documents([(1, "a b")]), none).collect()] == [0.5]
    assert classify_quality(documents([]), none).collect() == []


def test_held_out_accuracy_on_sample_tables(spark, sf_medium):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_medium, "labels").collect()}
    judged = [r for r in classify_documents(spark, sf_medium).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in judged) > 0.9 * len(judged)
