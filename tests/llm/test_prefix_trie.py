"""The conversation trie against a plain in-memory one, with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.prefix_trie import end_digests, ordered_turns, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(conversations):
    """Rows of a trie built from a dict of id to a list of (role, text)."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def total(path):
        below = [total(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(x for x, _ in below) or 1, own + sum(x for _, x in below)

    found = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        found.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children[path]), *total(path),
                   sha256(ends.encode()).hexdigest() if ends else None))
    return found


def built(turns, conversations=None, listed=3):
    nodes, ends = prefix_trie(turns, conversations)
    return {tuple(r) for r in nodes.join(end_digests(ends, listed), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_size", "digest").collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_trie_in_memory(spark, seed):
    # Made-up turns: few different ones, so that many prefixes are shared, and one long conversation.
    pick = random.Random(seed)
    turns = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", "ççç"), ("user", "")]
    chats = {pick.randrange(-50, 500): [pick.choice(turns[:2 + seed]) for _ in range(pick.randrange(1, 9))] for _ in range(60)}
    chats[700] = [turns[i % 5] for i in range(37)]
    chats[701], chats[3] = chats[700][:21] + [turns[0]], list(chats[700])
    rows = [(c, t, role or None, text or None) for c, all_turns in chats.items() for t, (role, text) in enumerate(all_turns)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"digest": F.lit(1), "node": F.lit("x"), "depth": F.lit(0)}).repartition(5)
    others = spark.createDataFrame([(800,), (-90 * seed,), (None,)], "conv_id bigint")
    assert built(ordered_turns(table), others) == brute_force(chats | {800: [], -90 * seed: []})


def test_order_of_odd_turns(spark):
    rows = [(1, 5, "u", "late"), (1, None, "u", "first"), (1, 2, "u", "same"), (1, 2, "u", "same"), (None, 1, "u", "lost"),
            (2, 9, "u", "first"), (2, 10, "u", "x" * 100_000)]
    got = ordered_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r["size"]) for r in got] == [(1, 0, 5), (1, 1, 4), (1, 2, 4), (1, 3, 4), (2, 0, 5), (2, 1, 100_000)]
    assert got[0].digest == got[4].digest and got[1].digest == got[2].digest != got[3].digest


def test_no_conversations_or_no_turns(spark):
    none = ordered_turns(spark.createDataFrame([], SCHEMA))
    assert built(none) == set()
    assert built(none, spark.createDataFrame([(7,), (4,)], "conv_id bigint")) == brute_force({4: [], 7: []})
