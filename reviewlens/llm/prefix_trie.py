"""Trie of conversation prefixes, built by van Emde Boas recursion.

A node is a sequence of first turns that some conversation starts with; its
name is the smallest id of these conversations, its members, together with its depth.
Conversations are cut at half the depth of the deepest one.  The cut prefixes
get their names first; then the trie above the cut and the forest below each
named prefix are cut and named the same way, all of them in one pass over the
data.  After as many passes as the depth has binary digits every prefix has a
name, and each was named once, by its last cut piece and the name before it.
Totals travel the other way: the shallowest tries are summed first, and the
sums below each cut are then grafted onto the prefixes above it.

No conversation is ever gathered in one task: the digest of a piece of turns
is made of those of its halves, two rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.operators.ranking import global_positions

LISTED_IDS = 10_000


def _digest(*parts):
    return F.unhex(F.sha2(F.concat(*parts), 256))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns of every conversation and replace their contents by a digest.

    Takes ``conv_id, turn, role, text``; returns ``conv_id, place`` (from 0),
    ``digest`` of role and text and ``size``, the code points of the text.
    Turns go by ``turn``, null first; equal numbers go by digest, and repeated
    rows follow each other.  Null roles and texts count as empty; rows without
    ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        _digest(F.octet_length(role).cast("string"), F.lit(" "), role, text).alias("digest"),
        F.char_length(text).cast("bigint").alias("size"), F.monotonically_increasing_id().alias("row"))
    numbered = stored(global_positions(turns, ["conv_id", F.asc_nulls_first("turn"), "digest", "row"])
                      .select("conv_id", "position", "digest", "size"), "trie-numbered")
    starts = numbered.groupBy("conv_id").agg(F.min("position").alias("start"))
    return numbered.join(starts, "conv_id").select(
        "conv_id", (F.col("position") - F.col("start")).cast("int").alias("place"), "digest", "size")


def _digests(turns: DataFrame, levels: int) -> list[DataFrame]:
    """Per level k the digests of all complete pieces of 2^k turns: ``conv_id, piece, digest``."""
    made = [turns.select("conv_id", F.col("place").alias("piece"), "digest")]
    for _ in range(1, levels):
        left, right = (F.max(F.when(F.col("piece") % 2 == half, F.col("digest"))) for half in (0, 1))
        made.append(stored(made[-1].groupBy("conv_id", (F.col("piece") / 2).cast("int").alias("half"))
                           .agg(left.alias("left"), right.alias("right")).where("right IS NOT NULL")
                           .select("conv_id", F.col("half").alias("piece"), _digest("left", "right").alias("digest")),
                           "trie-digests"))
    return made


def _names(turns: DataFrame, levels: int, root: int) -> DataFrame:
    """The node of every prefix of every conversation: ``conv_id, depth, node, n_convs``."""
    digests, named = _digests(turns, levels), []
    for level in reversed(range(levels)):
        size = 1 << level
        ends = digests[level].where("piece % 2 = 0").select(
            "conv_id", ((F.col("piece") + 1) * size).alias("depth"), (F.col("piece") * size).alias("above"), "digest")
        if named:
            known = reduce(DataFrame.union, named).select("conv_id", F.col("depth").alias("above"), F.col("node").alias("upper"))
            ends = ends.join(known, ["conv_id", "above"], "left")
        else:
            ends = ends.withColumn("upper", F.lit(None).cast("bigint"))
        ends = stored(ends.select("conv_id", "depth", F.coalesce("upper", F.lit(root)).alias("upper"), "digest"), "trie-cuts")
        keys = ["upper", "depth", "digest"]
        groups = stored(ends.groupBy(*keys).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs")), "trie-groups")
        named.append(stored(ends.join(groups, keys).select("conv_id", "depth", "node", "n_convs"), "trie-names"))
    return reduce(DataFrame.union, named)


def _grafted(nodes: DataFrame, names: DataFrame, levels: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved`` over the subtree of every node shared by several conversations.

    ``names`` are the prefixes at these nodes.  A cut at level k sends the sums
    of its nodes to the 2^k - 1 depths above it, up to the next higher cut.
    """
    totals = nodes.select("node", "depth", "n_leaves", "saved")
    for level in range(levels):
        size = 1 << level
        above = names.where(F.col("depth").bitwiseAND(size) == 0).select(
            "conv_id", F.shiftright("depth", level + 1).alias("part"), "depth", "node")
        cuts = totals.where(F.col("depth").bitwiseAND(2 * size - 1) == size).select(
            F.col("node").alias("conv_id"), F.shiftright("depth", level + 1).alias("part"), "n_leaves", "saved")
        sent = above.join(cuts, ["conv_id", "part"]).select("node", "depth", "n_leaves", "saved")
        totals = stored(totals.union(sent).groupBy("node", "depth").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")), "trie-totals")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all prefixes of the given conversations.

    ``turns`` is what ``ordered_turns`` returns: places run from 0 without
    gaps.  ``conversations`` may name more (``conv_id``), which have no turns.
    Returns two tables.  Nodes, one row each: ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree) and
    ``saved_size``: what storing every turn of the subtree once saves, in the
    unit of ``size``.  Ends: for every conversation the node (``conv_id,
    depth``) where it ends, and its own id as ``member``.  Without any
    conversation both are empty.
    """
    turns = stored(turns.select("conv_id", "place", "digest", "size"), "trie-turns")
    lengths = turns.groupBy("conv_id").agg(F.count("*").cast("int").alias("length"))
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(0).alias("length"))
        lengths = lengths.union(others).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = stored(lengths, "trie-lengths")
    root, longest, n_convs = lengths.agg(F.min("conv_id"), F.max("length"), F.count("*")).first()
    levels = (longest or 0).bit_length()
    if levels:
        names = _names(turns, levels, root)
    else:
        names = lengths.limit(0).select("conv_id", F.lit(0).alias("depth"), F.col("conv_id").alias("node"), F.lit(0).cast("bigint").alias("n_convs"))

    own = names.where("conv_id = node").select("node", "depth", "n_convs")
    parents = names.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    sizes = turns.select(F.col("conv_id").alias("node"), (F.col("place") + 1).alias("depth"), "size")
    nodes = stored(own.join(parents, ["node", "depth"], "left").join(sizes, ["node", "depth"]).select(
        "node", "depth", F.coalesce("parent", F.lit(root)).cast("bigint").alias("parent"), "n_convs",
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    # Below a node with one member lies a single path: one leaf and nothing to save.
    nodes = stored(nodes.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when((F.col("n_convs") == 1) | F.col("n_children").isNull(), 1).otherwise(F.col("single")).cast("bigint").alias("n_leaves"), "saved"),
        "trie-nodes")
    shared = nodes.where("n_convs > 1")
    totals = _grafted(shared, names.where("n_convs > 1"), (shared.agg(F.max("depth")).first()[0] or 0).bit_length())
    below = nodes.drop("n_leaves", "saved").join(
        totals.union(nodes.where("n_convs = 1").select("node", "depth", "n_leaves", "saved")), ["node", "depth"])
    top = nodes.where("depth = 1").select("node", "depth").join(below, ["node", "depth"]).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    top = top.where(F.lit(root is not None)).select(
        F.lit(root).cast("bigint").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.lit(n_convs).cast("bigint").alias("n_convs"), "n_children", F.coalesce("n_leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_size"))
    trie = top.union(below.select("node", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved"))
    last = names.select(F.col("conv_id"), F.col("depth").alias("length"), "node")
    ends = lengths.join(last, ["conv_id", "length"], "left").select(
        F.coalesce("node", F.lit(root)).cast("bigint").alias("conv_id"), F.col("length").alias("depth"), F.col("conv_id").alias("member"))
    return trie, ends


def end_digests(ends: DataFrame, listed: int = LISTED_IDS) -> DataFrame:
    """SHA-256 of the members that end at each node, as ascending decimal ids joined by commas.

    Tells whether two tries hold the same conversations without storing the
    lists.  The ids are sorted and joined in runs of up to ``listed`` by many
    tasks; the one that hashes a node's list reads only these runs.
    Returns ``conv_id, depth, digest`` for nodes where a conversation ends.
    """
    keys = ["conv_id", "depth"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, depth, member = (batch.column(i).to_numpy() for i in range(3))
            new = np.flatnonzero((np.diff(node) != 0) | (np.diff(depth) != 0)) + 1
            cuts = np.union1d(np.concatenate(([0], new)), np.arange(0, len(node), listed)).astype(int)[:len(node)]
            texts = [",".join(map(str, member[a:b].tolist())) for a, b in zip(cuts, [*cuts[1:], len(node)])]
            yield pa.RecordBatch.from_arrays([pa.array(node[cuts]), pa.array(depth[cuts]), pa.array(member[cuts]), pa.array(texts, pa.string())],
                                             [*keys, "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if at == (node, depth):
                    state.update(b"," + ids.encode())
                    continue
                done += [(*at, state.hexdigest())] if at else []
                at, state = (node, depth), sha256(ids.encode())
            yield rows(done)
        if at:
            yield rows([(*at, state.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.string()))], [*keys, "digest"])

    runs = stored(ends.select(*keys, "member").repartitionByRange(*keys, "member").sortWithinPartitions(*keys, "member")
                  .mapInArrow(joined, "conv_id bigint, depth int, first bigint, ids string"), "trie-ends")
    return runs.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(hashed, "conv_id bigint, depth int, digest string")
