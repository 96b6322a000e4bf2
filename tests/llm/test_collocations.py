"""Collocations against counting every phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import collocations as module
from reviewlens.llm.collocations import collocations, merged
from reviewlens.llm.jobs import find_collocations, read_table


def brute_force(rows, longest=5, least=100, listed=2000):
    """The listed phrases of ``(text, lang)`` rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(found)


@pytest.mark.parametrize("most_bits", [1 << 27, 1 << 15])
def test_equals_counting_every_phrase(documents, monkeypatch, most_bits):
    monkeypatch.setattr(module, "MERGED_AT_ONCE", 500)
    pick = random.Random(5)
    words = ["a", "B", "cç", "Don't", "É", "\x85", "new york", "word9", "x"]
    rows = [(i, "".join(pick.choice(words[:3 + i % 7]) + pick.choice("      \t,.\n") for _ in range(pick.randrange(60))), "web",
             pick.choice(["en", "fr", None])) for i in range(300)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (None, "a b a b", "web", "en"), (5, "solid as rock " * 3_000, "web", "de")] + rows[:40]
    table = documents(rows).withColumns({"keys": F.lit(1), "key": F.lit("x"), "n": F.lit(2), "phrase": F.lit(3)})
    got = collocations(table, longest=4, least=6, listed=70, most_bits=most_bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute_force([(r[1], r[3] if len(r) > 3 else "en") for r in rows], 4, 6, 70)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 150


def test_scores_beyond_64_bits(spark):
    counts = (3 * 10**12, 10**14 + 7, 4 * 10**12, 5 * 10**12 + 1)
    row = spark.createDataFrame([(counts[0], counts[1], [counts[2], counts[0]], [counts[3], counts[0]])],
                                "n bigint, total bigint, firsts array<bigint>, lasts array<bigint>")
    assert row.select(module._weakest_cut(2).alias("cut")).first().cut.score == 1000 * counts[0] * counts[1] // (counts[2] * counts[3])


def test_empty_table_and_keys(documents):
    assert collocations(documents([])).collect() == []
    assert collocations(documents([(1, None), (2, "a b")])).collect() == []
    keys = merged(np.array([5, 9, 0, 9, 5, 9, 0], np.int64))
    assert keys[0] == keys[4] != keys[3] != 0 and not keys[[1, 2, 5, 6]].any()


def test_sample_tables(spark, sf_medium):
    rows = [(r.text, r.lang) for r in read_table(spark, sf_medium, "documents").collect()]
    assert sorted(map(tuple, find_collocations(spark, sf_medium).collect())) == brute_force(rows)


def test_words_of_any_length(documents):
    words = [letter * size for letter in ("a", "é") for size in (1, 4, 7, 8, 9, 16, 63, 64, 65, 200)] + ["a" * 8 + "b", "a" * 64 + "b", "a" * 64 + "c"]
    rows = [(i, " ".join(words[i % 5:] + words[:7]), "web", ("en", "fr")[i % 2]) for i in range(20)]
    got = collocations(documents(rows), longest=3, least=5)
    assert sorted(map(tuple, got.collect())) == brute_force([(row[1], row[3]) for row in rows], 3, 5)


def test_stored_phrases_take_no_room_for_rare_ones(spark):
    texts = [np.array(keys, np.int64).tobytes() for keys in ([7, 1, 1, 1, 7, 8, 0, 1, 0], [1, 1, 0], [8, 0])]
    relation = spark.createDataFrame([(text,) for text in texts], "keys binary").coalesce(1)
    left = module._texts(relation, lambda keys: np.where(keys > 1, keys, 0)).collect()
    assert sorted(np.frombuffer(row.keys, np.int64).tolist() for row in left) == [[7, 0, 7, 8, 0], [8, 0]]


def test_rare_phrases_of_a_frequent_group_are_dropped(documents, monkeypatch):
    monkeypatch.setattr(module, "GROUP_BITS", 15)
    pick = random.Random(8)
    rows = [(i, " ".join(f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(80)), "web", "en") for i in range(300)]
    got = collocations(documents(rows), longest=3, least=4)
    assert sorted(map(tuple, got.collect())) == brute_force([(row[1], row[3]) for row in rows], 3, 4)


def test_only_the_first_bits_of_phrases_are_counted_at_first(spark):
    keys = np.array([1, 2, 3, 0, 1, 2, 0], np.int64)
    relation = spark.createDataFrame([(keys.tobytes(),)], "keys binary")
    assert [tuple(row) for row in module._grouped(relation, 2).collect()] == [(int(merged(keys).view(np.uint64)[0]) >> 32,)]
