"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reviewlens.llm.repeats import merged, remove_repeats


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)


def made_up_texts(seed):
    """Random texts with shared passages of lengths around the limit, copies with edits, and monotonous ones."""
    pick = random.Random(seed)
    fresh = lambda n: "".join(pick.choices("abcdefghijé \n", k=n))
    shared = [fresh(n) for n in (380, 399, 400, 401, 420, 700, 1500)]
    texts = []
    for _ in range(60):
        parts = [fresh(pick.randrange(900))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(shared)
            cut = pick.randrange(60)
            parts += [passage[cut:] if pick.random() < 0.5 else passage, fresh(pick.randrange(300))]
        texts.append("".join(parts))
    texts += [texts[0], texts[1][:500] + "X" + texts[1][500:], "a" * 1200, "ab" * 350, "line again\n" * 90, "", None, "short"]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_matches_a_count_of_every_window(documents, seed):
    texts = made_up_texts(seed)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeats(documents(list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(plain_removal(texts, 400)))
    assert sum(r[1] for r in got.values()) > 10_000


def test_repeated_rows_are_occurrences(documents):
    text = "".join(random.Random(3).choices("abcdefgh ", k=450))
    got = remove_repeats(documents([(1, text), (1, text), (None, "x" + text[:420])])).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(421, 420), (450, 450), (450, 450)]


def test_a_table_without_rows(documents):
    assert remove_repeats(documents([])).collect() == []


def test_spans_that_touch_become_one():
    assert merged([(5, 9), (0, 2), (2, 4), (6, 7)]) == [(0, 4), (5, 9)]
