"""Near-duplicate detection by 64-bit SimHash fingerprints.

Fingerprints that differ in at most three bits are linked.  At most one of two
31-bit halves then differs in more than one bit, so each half is compared
through a covering code: the Hamming code of length 31, in which every word
lies within one bit of a codeword.  A fingerprint goes to every codeword
(anchor) within two bits of each of its halves, the covering radius plus the
one bit by which a partner may differ, and is compared with those it meets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlens.llm.components import connected_components
from reviewlens.llm.storage import document_keys, free_names, small_batches, stored

HASH_SEED = 42
HALF_BITS = 31
MAX_BITS = 3
BLOCK = 20_000

_HALF_MASK = np.uint64((1 << HALF_BITS) - 1)
# Bit p of a half has the number p + 1; the syndrome of a word is the XOR of its numbers.
_PARITY = [np.uint64(sum(1 << p for p in range(HALF_BITS) if (p + 1) >> b & 1)) for b in range(5)]


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned SimHash of a UTF-8 text over its word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))[:len(words) - width + 1].tolist()
    stops = stops[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, keys: Iterable[Column] = ()) -> DataFrame:
    """``doc_id``, its fingerprint as a signed 64-bit number and the given bigint keys, one row per document."""
    small_batches(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), *keys)
    names = rows.columns[2:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "print", *names])

    return rows.mapInArrow(run, ", ".join(f"{name} bigint" for name in ["doc_id", "print", *names]))


def _anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, fingerprint) pairs of the given fingerprints."""
    anchors, members = [], []
    for half in range(2):
        word = prints >> np.uint64(HALF_BITS * half) & _HALF_MASK
        syndrome = sum((np.bitwise_count(word & mask) & 1).astype(np.int64) << b for b, mask in enumerate(_PARITY))
        tag = np.uint64(half << HALF_BITS)
        nearest = np.where(syndrome > 0, word ^ (np.uint64(1) << np.maximum(syndrome - 1, 0).astype(np.uint64)), word)
        anchors.append(nearest | tag)
        members.append(prints)
        for first in range(1, HALF_BITS + 1):  # two bits whose numbers XOR to the syndrome lead to a codeword
            second = syndrome ^ first
            ok = (syndrome > 0) & (second > first)
            flips = np.uint64(1 << (first - 1)) | np.uint64(1) << (second[ok] - 1).astype(np.uint64)
            anchors.append(word[ok] ^ flips | tag)
            members.append(prints[ok])
    return np.concatenate(anchors).view(np.int64), np.concatenate(members).view(np.int64)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected at ``max_bits``, without loops.

    A reached fingerprint leaves the list to compare with, so a dense group
    costs little more than one pass over it.
    """
    rest, links = np.unique(prints).view(np.uint64), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                links += [(int(one.view(np.int64)), int(x)) for x in found.view(np.int64)]
    return links


def _links_per_anchor(max_bits: int, block: int):
    """Compare the members of each anchor in rows sorted by anchor.

    Anchors of more than ``block`` members are passed on in numbered chunks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = members = np.empty(0, np.int64)
        chunk = 0

        def rows(links, anchor=None, number=None):
            a, b = (links, [None] * len(links)) if anchor is not None else ([x[0] for x in links], [x[1] for x in links])
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([anchor] * len(a), pa.int64()),
                 pa.array([number] * len(a), pa.int32())], ["a", "b", "anchor", "chunk"])

        def compared(anchors, members):
            cuts = np.flatnonzero(np.diff(anchors)) + 1
            starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(anchors)]))
            pair = starts[stops - starts == 2]
            close = np.bitwise_count((members[pair] ^ members[pair + 1]).view(np.uint64)) <= max_bits
            links = list(zip(members[pair[close]].tolist(), members[pair[close] + 1].tolist()))
            for a, b in zip(starts[stops - starts > 2], stops[stops - starts > 2]):
                links += spanning_links(members[a:b], max_bits)
            return rows(links)

        for batch in batches:
            anchors = np.concatenate((anchors, batch.column(0).to_numpy()))
            members = np.concatenate((members, batch.column(1).to_numpy()))
            if not len(anchors):
                continue
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last and chunk:  # the rest of an anchor that was passed on in chunks
                first = int(np.searchsorted(anchors, anchors[0], "right"))
                yield rows(members[:first].tolist(), int(anchors[0]), chunk)
                anchors, members, last, chunk = anchors[first:], members[first:], last - first, 0
            if last:
                yield compared(anchors[:last], members[:last])
                anchors, members = anchors[last:], members[last:]
            while len(anchors) > block:
                yield rows(members[:block].tolist(), int(anchors[0]), chunk)
                anchors, members, chunk = anchors[block:], members[block:], chunk + 1
        if len(anchors):
            yield rows(members.tolist(), int(anchors[0]), chunk) if chunk else compared(anchors, members)

    return run


def print_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``print``, distinct)
    reachable in steps of at most ``max_bits`` (up to 3) differing bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the covering holds for at most 3 differing bits")

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, members = _anchors(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(members)], ["anchor", "print"])

    met = stored(prints.select("print").mapInArrow(covered, "anchor bigint, print bigint")
                 .repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(_links_per_anchor(max_bits, block), "a bigint, b bigint, anchor bigint, chunk int"),
                 "simhash-links")
    links = met.where("anchor IS NULL").select("a", "b")
    chunks = met.where("anchor IS NOT NULL").select("anchor", "chunk", F.col("a").alias("print"))
    if chunks.isEmpty():
        return links
    counts = chunks.groupBy("anchor").agg(F.max("chunk").alias("last"))
    pairs = (chunks.join(counts, "anchor")
             .select("anchor", "print", "chunk", F.explode(F.sequence(F.lit(0), "last")).alias("with"))
             .select("anchor", F.least("chunk", "with").alias("low"), F.greatest("chunk", "with").alias("high"), "print"))

    def between(table: pa.Table) -> pa.Table:
        found = spanning_links(table.column("print").to_numpy(), max_bits)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return links.union(pairs.groupBy("anchor", "low", "high").applyInArrow(between, "a bigint, b bigint"))


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every distinct fingerprint with its smallest ``doc_id`` and the ``root`` of its group."""
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(print_links(distinct, max_bits))
    return stored(distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
                  .select("print", "first_id", F.coalesce("component", "print").alias("root")), "simhash-roots")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Words are runs of anything but ASCII white space, A-Z in lower case;
    shingles are counted with repeats.  A text with fewer words than a shingle
    has one shingle of all its words; null, empty and blank texts have the
    fingerprint zero and are linked like any other.  Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached (null only if all are null).
    """
    prints = stored(fingerprints(documents, shingle_words), "simhash-prints")
    rooted = _rooted(prints, max_bits)
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-smallest")
    groups = stored(rooted.join(smallest, "root").select("print", "component_id"), "simhash-groups")
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of every group of near duplicates: the smallest id, then the smallest text hash.

    Rows without an id come last.  Of rows that repeat both id and text any one stays.
    """
    keys = ["id_key", "text_key"]
    prints = stored(fingerprints(documents, shingle_words, document_keys()), "simhash-prints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "id_key"))
    firsts = prints.groupBy("print").agg(first.alias("first"))
    rooted = stored(_rooted(prints, max_bits).select("print", "root").join(firsts, "print"), "simhash-firsts")
    chosen = stored(rooted.groupBy("root").agg(F.min("first").alias("first")), "simhash-chosen")
    groups = stored(rooted.select("print", "root").join(chosen, "root").select(
        "print", F.col("first.id_key").alias("first_id_key"), F.col("first.text_key").alias("first_text_key")), "simhash-groups")
    stays = (F.col("id_key") == F.col("first_id_key")) & (F.col("text_key") == F.col("first_text_key"))
    others = stored(prints.join(groups, "print").groupBy(*keys).agg(F.first(stays).alias("stays"), F.count("*").alias("rows"))
                    .where("NOT stays OR rows > 1"), "simhash-others")
    repeated = stored(others.where("stays").select(*keys), "simhash-repeated")
    own = free_names(documents, *keys)
    keyed = documents.withColumns(dict(zip(own, document_keys())))
    kept = keyed.join(others.select(*keys).toDF(*own), own, "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    return kept.union(keyed.join(repeated.toDF(*own), own, "left_semi").dropDuplicates(own).select(documents.columns))
