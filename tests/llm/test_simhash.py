"""SimHash groups against fingerprints and links worked out one pair at a time."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reviewlens.llm.components import connected_components
from reviewlens.llm.decontamination import decontaminate
from reviewlens.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, print_links


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_texts(seed, groups=12, size=6):
    """Made-up texts: groups that share most of their words."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    for _ in range(groups):
        base = pick.choices(words, k=300)
        for _ in range(size):
            copy = list(base)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(300)] = pick.choice(words)
            yield " ".join(copy)


def test_fingerprints_follow_the_definition():
    for text in ["", None, " \t\n", "one", "One two", "a b c", "a b c a b c", "Ä Ö\x0bÜ É", *near_texts(1, 2, 2)]:
        assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_groups_match_a_comparison_of_all_pairs(documents):
    texts = [*near_texts(3), "", None, "  ", "same text here", "same text here", "x\n" * 5000]
    expected = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(i, j) for i, j in itertools.combinations(expected, 2) if (expected[i] ^ expected[j]).bit_count() <= 3]
    roots = plain_components(links, expected)
    got = near_duplicates(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (expected[i], roots[i]) for i in expected}
    assert len(set(roots.values())) < len(texts) - 10


@pytest.mark.parametrize("block", [20_000, 7])
def test_links_connect_random_prints_as_all_pairs_do(spark, block):
    random_ = np.random.default_rng(5)
    centres = random_.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in random_.integers(0, 64, random_.integers(0, 4))) for c in centres for _ in range(8)}
    prints |= {0, 1, 7, 15, (1 << 64) - 1}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in signed], "print bigint")
    found = [tuple(r) for r in print_links(table, block=block).collect()]
    assert set(map(frozenset, found)) <= set(map(frozenset, links))
    assert plain_components(found, signed) == plain_components(links, signed)


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (201, 200), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for a, b in links for n in (a, b)}
    assert {r.node: r.component for r in got} == {n: c for n, c in plain_components(links, nodes).items() if n != c}


def test_one_of_each_group_stays(documents):
    table = documents([(5, "the same words again"), (3, "the same words again"), (9, "something else entirely"), (None, "no id")])
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {3, 9, None}


def test_one_row_stays_where_ids_are_missing_or_shared(documents):
    table = documents([(None, "the same words again"), (None, "the same words again"), (None, "The same words again"),
                       (1, "one more text of its own"), (7, "one more text of its own"), (7, "nothing like the others here"),
                       (8, "a row that came twice"), (8, "a row that came twice")])
    kept = [(r.doc_id, r.text.lower()) for r in drop_near_duplicates(table).collect()]
    assert sorted(kept, key=str) == [(1, "one more text of its own"), (7, "nothing like the others here"),
                                     (8, "a row that came twice"), (None, "the same words again")]


def test_empty_tables(documents):
    assert near_duplicates(documents([])).collect() == []
    assert drop_near_duplicates(documents([])).collect() == []


def test_caller_columns_stay_as_they_are(documents, spark):
    table = documents([(1, "one two three four"), (2, "one two three four"), (3, "quite another text"), (3, "quite another text")]).selectExpr(
        "*", "7 AS id_key", "'y' AS Text_Key")
    items = spark.createDataFrame([(1, "nothing of the kind is in there")], "item_id bigint, text string")
    for kept, ids in ((drop_near_duplicates(table), [1, 3]), (decontaminate(table, items), [1, 2, 3, 3])):
        assert kept.columns == table.columns
        rows = kept.collect()
        assert sorted(r.doc_id for r in rows) == ids and {(r.id_key, r.Text_Key) for r in rows} == {(7, "y")}
