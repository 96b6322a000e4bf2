"""The source mix: targets, permutations, and what is taken of whom."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from reviewlens.llm.mixing import BLOCK_WORDS, mix_documents, mix_report, mixed_blocks, permuted, source_targets


def made_up_rows():
    pick = random.Random(2)
    rows = [(i, " ".join(f"{i}w{j}" for j in range(pick.choice([0, 1, 30, 400, 1500]))), pick.choice(["a", "b", "b", "b", None])) for i in range(300)]
    return rows + [(400, None, "a"), (401, "once more", "b"), (401, "once more", "b"), (None, "no id here", "b"), (402, " ", "empty")]


def test_targets_share_out_by_weight_and_stop_at_the_passes():
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": 250 * 2 / 3, None: 250 / 3}
    assert source_targets({"b": 10, "a": 0}) == {"a": 0.0, "b": 15.0}
    assert source_targets({}) == {}


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1024, 5000])
def test_permutations_reach_every_index_once(size):
    assert sorted(permuted(np.arange(size), size, 3).tolist()) == list(range(size))


def test_taken_words_meet_targets_and_reruns_agree(documents):
    rows = made_up_rows()
    got = mix_report(documents(rows)).collect()
    source = {r[0]: r[2] for r in rows}
    assert len(got) == len(rows)
    taken, target, size = defaultdict(int), {}, {}
    for r in got:
        assert r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert target == source_targets(size)
    for name in target:
        assert abs(taken[name] - target[name]) <= 2 * BLOCK_WORDS
    again = mix_report(documents(rows[::-1])).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_blocks_and_documents_hold_the_same_words(documents):
    rows = made_up_rows()
    taken = defaultdict(int)
    for r in mix_report(documents(rows)).collect():
        taken[r.doc_id] += r.taken
    in_blocks = defaultdict(int)
    for r in mixed_blocks(documents(rows)).collect():
        assert 0 < sum(p.words for p in r.pieces) <= BLOCK_WORDS
        for p in r.pieces:
            in_blocks[p.doc_id] += p.words
    assert in_blocks == {i: n for i, n in taken.items() if n}
    table = documents(rows)
    mixed = mix_documents(table)
    assert mixed.columns == table.columns
    texts, in_texts = {r[0]: r[1] for r in rows}, defaultdict(int)
    for r in mixed.collect():
        words = r.text.split()
        assert r.n_chars == len(r.text) and set(words) <= set(texts[r.doc_id].split())
        in_texts[r.doc_id] += len(words)
    assert in_texts == in_blocks


def test_copies_and_clashing_names(documents):
    rows = [(1, " ".join(f"w{i}" for i in range(900)), "a")] * 6 + [(i, "some other words", "b") for i in range(2, 40)]
    table = documents(rows).selectExpr("*", "7 AS id_key", "'y' AS text_key", "8 AS picked")
    report = sum(r.taken for r in mix_report(table).collect())
    mixed = mix_documents(table).collect()
    assert sum(len(r.text.split()) for r in mixed) == report > 0
    assert {(r.id_key, r.text_key, r.picked) for r in mixed} == {(7, "y", 8)}


def test_no_documents(documents):
    assert mix_report(documents([])).collect() == [] == mix_documents(documents([])).collect()
