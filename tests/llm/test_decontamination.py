"""Benchmark items planted in made-up documents are found, and nothing else."""

from __future__ import annotations

import random

import pytest

from reviewlens.llm import decontamination
from reviewlens.llm.decontamination import common_subsequence, decontaminate, find_items

PICK = random.Random(8)
COMMON = ["the", "of", "and", "in", "to", "is"]
RARE = ["".join(PICK.choices("abdegiklmnorstuv", k=PICK.randrange(4, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(PICK.choice(COMMON if PICK.random() < 0.4 else RARE) for _ in range(n))


def test_planted_items_are_found_in_every_form(documents, spark):
    items = {i: prose(n) for i, n in enumerate([15, 20, 35, 60, 25])}
    words = items[2].split()
    words[4:6] = ["changed", "words"]
    planted = {0: (items[0],), 1: (items[1].upper(),), 2: (" ".join(words),), 3: (items[3].replace(" ", " ,\n"),), 4: (items[4], items[0])}
    rows = [(i, prose(400)) for i in range(100, 300)]
    rows += [(i, f"{prose(37 * i)} {' and '.join(texts)} {prose(91)}") for i, texts in planted.items()]
    rows += [(50, None), (51, ""), (52, "the of and in"), (None, f"Q: {items[1]}"), (53, items[1]), (53, items[1])]
    benchmark = spark.createDataFrame([*items.items(), (77, None), (78, ""), (79, "?!")], "item_id bigint, text string")
    expected = {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 0), (None, 1), (53, 1)}
    got = find_items(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) + 1
    table = documents(rows)
    kept = decontaminate(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {i for i, _ in expected}


def test_without_items_or_documents(documents, spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    one = spark.createDataFrame([(1, "some words here")], "item_id bigint, text string")
    assert find_items(documents([(1, "a")]), none).collect() == [] == find_items(documents([]), one).collect()


def test_subsequence_length():
    bits = {1: 0b1001, 2: 0b0010, 3: 0b0100}  # the item 1 2 3 1
    assert common_subsequence(bits, 4, [1, 9, 2, 3, 1]) == 4
    assert common_subsequence(bits, 4, [3, 2, 1]) == 2
    assert common_subsequence(bits, 4, []) == 0


@pytest.mark.parametrize("block", [20_000, 7])
def test_items_with_replaced_words_are_found(documents, spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", block)
    pick = random.Random(3)
    items = {i: prose(pick.randrange(20, 60)) for i in range(40)}
    rows = [(i, prose(pick.randrange(50, 900))) for i in range(100, 500)]
    for i, text in items.items():
        words = [pick.choice(RARE) if pick.random() < 0.3 else word for word in text.split()]
        rows.append((i, f"{prose(pick.randrange(300))} {' '.join(words)} {prose(pick.randrange(300))}"))
    got = find_items(documents(rows), spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()
    assert {r.doc_id for r in got} <= set(items) and all(r.doc_id == r.item_id for r in got)
    assert len({r.doc_id for r in got}) >= 36
