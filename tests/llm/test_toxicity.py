"""Held-out accuracy of the toxicity classifier, misspellings and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm import toxicity
from reviewlens.llm.jobs import score_toxicity
from reviewlens.llm.toxicity import classify_toxicity, subword_bag, subword_rows
from reviewlens.sources.tables import load_table

# Made-up words that stand for insults, so that the test needs no real ones.
INSULTS = ["grobnak", "fizzletwit", "mudwump", "snorkface"]
STEMS = ["lan", "mori", "tes", "kavu", "del", "oru", "pin"]


def made_up(pick, toxic, words=60):
    text = [pick.choice(STEMS) + pick.choice(STEMS) for _ in range(words)]
    for _ in range(3 * toxic):
        text.insert(pick.randrange(len(text)), pick.choice(INSULTS))
    return " ".join(text)


def held(column="doc_id"):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def test_learns_insults_and_their_misspellings(documents, spark):
    pick = random.Random(3)
    truth = {i: int(i % 5 == 0) for i in range(900)}
    rows = [(i, made_up(pick, toxic)) for i, toxic in truth.items()]
    clean = made_up(pick, 0)
    odd = [(2001, None), (2002, ""), (2003, " \n .,"), (2004, "x" * 50_000), (None, clean), (5, rows[5][1]),
           (2005, clean + " GROBNAKK! mudwummp, snorkfaze grobbnak."), (2006, made_up(pick, 0, 200_000))]
    labels = spark.createDataFrame([*truth.items(), (None, 1), (7, None), (5, 0), (9, 4)], "doc_id bigint, toxic int")
    table = documents(rows + odd).withColumns({"label": F.lit(1), "toxic": F.lit("x"), "rows": F.lit(3), "id_key": F.lit(0)})
    got = classify_toxicity(table, labels, held()).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got)
    judged = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(judged) > 200 and sum(r.predicted == truth[r.doc_id] for r in judged) >= 0.98 * len(judged)
    score = {r.doc_id: r.score for r in got}
    assert score[2005] > 0.7 > 0.3 > score[None] and score[2006] < 0.3
    assert score[2001] == score[2002] == score[2003]


def test_without_labels_documents_or_one_class(documents, spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    one = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    for labels in (none, one):
        assert [r.score for r in classify_toxicity(documents([(1, "a b")]), labels, F.lit(False)).collect()] == [0.5]
    assert classify_toxicity(documents([]), none, F.lit(False)).collect() == []


def test_bag_is_the_mean_of_the_word_vectors():
    text = "One fish, two fish; ünder".encode()
    table = np.random.default_rng(1).random((toxicity.BUCKETS, 3))
    words = [b"one", b"fish", b"two", b"fish", "ünder".encode()]
    mean = sum(table[subword_rows(word)].mean(axis=0) for word in words) / (len(words) + toxicity.NEUTRAL_WORDS)
    rows, weights = subword_bag(text)
    assert np.allclose(weights @ table[rows], mean, atol=1e-6)


def test_held_out_documents_of_the_sample_tables(spark, sf_medium):
    labels = {r.doc_id: r.toxic for r in load_table(spark, sf_medium, "labels").collect()}
    judged = [r for r in score_toxicity(spark, sf_medium).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.score for r in judged if labels[r.doc_id]]
    clean = [r.score for r in judged if not labels[r.doc_id]]
    assert sum(a > b for a in toxic for b in clean) > 0.65 * len(toxic) * len(clean)
    assert sum(s >= 0.7 for s in clean) <= 0.05 * len(clean)
