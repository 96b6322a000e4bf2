"""URL rules tested through Bloom filter cascades instead of joins.

A cascade gives exact membership for a known universe of keys.  Its first
filter holds the listed keys; the second holds the universe's keys that the
first lets through by mistake; the third the listed keys that the second holds
by mistake; and so on until a level has no mistakes.  A key belongs to the list
if the first level that lacks it is an even one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest


class BloomFilter:
    """Bit map over keys given as two 64-bit hashes each."""

    def __init__(self, keys: np.ndarray, error: float, level: int):
        self.level = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
        self.hashes = max(1, round(-np.log2(error)))
        self.size = max(64, int(np.ceil(len(keys) * self.hashes / np.log(2))))
        self.bits = np.zeros(-(-self.size // 8), np.uint8)
        at = self._places(keys).ravel()
        np.bitwise_or.at(self.bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))

    def _places(self, keys: np.ndarray) -> np.ndarray:
        first, second = (keys[:, 0] ^ self.level) * np.uint64(0xD6E8FEB86659FD93), keys[:, 1] | np.uint64(1)
        steps = np.arange(self.hashes, dtype=np.uint64)
        mixed = first[:, None] + second[:, None] * steps
        return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(self.size)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self._places(keys)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)


class Cascade:
    """The levels; ``holds`` is exact for listed keys and for those of the universe."""

    def __init__(self) -> None:
        self.levels: list[BloomFilter] = []

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), len(self.levels) % 2 == 1)
        left = np.arange(len(keys))
        for number, level in enumerate(self.levels):
            inside = level.holds(keys[left])
            found[left[~inside]] = number % 2 == 1
            left = left[inside]
        return found


def key_hashes(keys: list[str]) -> np.ndarray:
    """Two hashes per key, the same as :func:`hashed` gives in Spark."""
    return np.array([[xxh64_intdigest(k.encode(), 42), xxh64_intdigest(k[::-1].encode(), 42)] for k in keys],
                    np.uint64).reshape(-1, 2)


def hashed(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("first"), F.xxhash64(F.reverse(key)).alias("second"))


def _passed(universe: DataFrame, levels: list[BloomFilter]) -> DataFrame:
    """Distinct keys of the universe that all the levels let through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy().view(np.uint64) for i in range(2)])
            keys = np.unique(keys[reduce(np.logical_and, (level.holds(keys) for level in levels))], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, i].view(np.int64)) for i in range(2)], ["first", "second"])

    return universe.mapInArrow(run, "first bigint, second bigint").distinct()


def build_cascade(listed: list[str], universe: DataFrame) -> Cascade:
    """Encode the listed keys exactly with respect to ``universe`` (``first, second`` hashes).

    The first level's error rate follows from the universe's size, so that about
    as many keys as are listed pass by mistake; only these come to the driver.
    The cascade thus takes a few bytes a listed key, always less than the list
    that the caller holds already, and may be broadcast wherever that list fits.
    """
    cascade, inside = Cascade(), np.unique(key_hashes(listed), axis=0)
    if not len(inside):
        return cascade
    size = universe.agg(F.approx_count_distinct(F.xxhash64("first", "second"))).first()[0]
    cascade.levels.append(BloomFilter(inside, min(0.5, len(inside) / (2 * size + 1)), 0))
    known = {tuple(key) for key in inside.tolist()}
    passed = _passed(universe, cascade.levels).collect()
    outside = [key for row in passed if (key := (row[0] % (1 << 64), row[1] % (1 << 64))) not in known]
    mistakes, others = np.array(outside, np.uint64).reshape(-1, 2), inside  # what the next level holds, and what it must not
    while len(mistakes):
        level = BloomFilter(mistakes, 0.5, len(cascade.levels))
        cascade.levels.append(level)
        mistakes, others = others[level.holds(others)], mistakes
    return cascade


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Apply host-and-path rules to every ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its host
    and all subdomains if the url's path starts with the rule's; the longest
    that fits decides, of equally long ones that with the longer host.  A url without one is on no list and allowed.  Returns
    per row ``page_id, host, path, rule, verdict``.

    The keys of a url are its domains with as many labels as some rule's host,
    each with the path prefixes as long as some rule's path.  One cascade tells which keys are rules, a second which
    rules block.
    """
    lengths = sorted({len(rule) - rule.index("/") for rule in rules}) or [1]
    host, path = split_url(F.col("url"))
    parts = pages.select(F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path"))
    labels = F.split("host", "\\.")
    depths = sorted({rule.split("/")[0].count(".") + 1 for rule in rules}, reverse=True) or [1]
    domains = F.filter(F.array(*(F.when(F.size(labels) >= n, F.concat_ws(".", F.slice(labels, -n, n))) for n in depths)),
                       lambda d: d.isNotNull())
    prefixes = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)),
                        lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    keyed = parts.withColumn("keys", keys)
    universe = keyed.select(F.explode("keys").alias("key")).select(hashed(F.col("key")).alias("h")).select("h.*")
    listed = build_cascade(list(rules), universe)
    spark = pages.sparkSession
    known = spark.createDataFrame([(rule,) for rule in rules] or [("",)], "key string").select(
        hashed(F.col("key")).alias("h")).select("h.*")
    blocked = build_cascade([rule for rule, verdict in rules.items() if verdict == "block"], known)
    shared = spark.sparkContext.broadcast((listed, blocked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, blocked = shared.value
        for batch in batches:
            lists = batch.column(3).to_pylist()
            flat = [key for keys in lists for key in keys]
            hashes = key_hashes(flat)
            member = listed.holds(hashes)
            blocks = np.zeros(len(flat), bool)
            blocks[member] = blocked.holds(hashes[member])
            chosen, at = [], 0
            for keys in lists:
                found = [i for i in range(at, at + len(keys)) if member[i]]
                chosen.append(max(found, key=lambda i: len(flat[i])) if found else None)
                at += len(keys)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)),
                 pa.array([None if i is None else flat[i] for i in chosen], pa.string()),
                 pa.array(["allow" if i is None or not blocks[i] else "block" for i in chosen])],
                ["page_id", "host", "path", "rule", "verdict"])

    return keyed.mapInArrow(run, "page_id bigint, host string, path string, rule string, verdict string")
