"""Exact removal of long repeated passages by prefix-free parsing.

A window of ``length`` bytes is repeated if the same bytes start anywhere else
in the corpus.  A rolling hash over short grams sets triggers: each window
belongs to the smallest gram in it, so equal windows have equal triggers
wherever they occur.  The windows of one trigger make up a phrase; phrases
overlap by a window, so no window lies across two phrases.

Phrases that occur twice in the parse are repeated throughout, and one
occurrence stays in the dictionary.  Of the rest, those whose trigger occurs
only once hold no repeated window and are dropped; the others are parsed again,
with the dictionary, by longer grams, down to single windows.  What remains is the part of the dictionary's suffix order that
matters: suffixes brought together by the fingerprint of their first
``length`` bytes, where equal neighbours are repeated windows.  All keys are
spread by Spark, and only counts meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import document_keys, small_batches, stored

CHUNK = 1 << 18
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, hence invertible modulo 2**64
_PHRASE = "id_key bigint, text_key bigint, start bigint, low bigint, high bigint, gram bigint, key1 bigint, key2 bigint"
_PIECE = "id_key bigint, text_key bigint, start bigint, data binary"


@lru_cache(maxsize=4)
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per base: random values of the 256 bytes, powers of the base, and their inverses."""
    tables = []
    for base in _BASES:
        values = np.random.default_rng(base).integers(1, 1 << 63, 256, dtype=np.uint64)
        powers = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size + 1, factor, np.uint64)
            steps[0] = 1
            powers.append(np.cumprod(steps))
        tables.append((values, *powers))
    return tables


def phrases(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts laid end to end into phrases.

    ``ends`` are the texts' ends in ``data``.  Yields arrays: text number,
    first and last window start in ``data``, trigger hash, two phrase hashes.
    """
    span = length - gram + 1  # grams in a window
    for at in range(0, max(0, len(data) - length + 1), CHUNK):
        part = data[at:at + CHUNK + length - 1]
        windows = np.arange(len(part) - length + 1)
        text = np.searchsorted(ends, windows + at, "right")
        inside = windows + at + length <= ends[text]
        if not inside.any():
            continue
        prefixes = []
        tables = _powers(CHUNK + length)
        for values, powers, _ in tables:
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * powers[:len(part)], out=sums[1:])
            prefixes.append(sums)
        grams = (prefixes[0][gram:] - prefixes[0][:-gram]) * tables[0][2][:len(part) - gram + 1]
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        if span > 1:  # the smallest gram of each window, the last of equal ones
            place = np.uint64((1 << 20) - 1)
            least = grams & ~place | place - np.arange(len(grams), dtype=np.uint64)
            width = 1
            while width < span:
                step = min(width, span - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            trigger = (place - (least & place)).astype(np.int64)
        else:
            trigger = windows
        new = np.ones(len(windows), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
        low = np.flatnonzero(new & inside)
        last = np.append(np.flatnonzero(new)[1:], len(windows)) - 1  # before the next phrase or gap
        high = last[np.searchsorted(np.flatnonzero(new), low)]
        high = np.minimum(high, ends[text[low]] - length - at)
        keys = [(p[high + length] - p[low]) * inverse[low] for p, (_, _, inverse) in zip(prefixes, tables)]
        yield text[low], low + at, high + at, grams[trigger[low]], *keys


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and ends of a binary column without nulls."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))


def _parsed(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Phrases of every piece; ``low`` and ``high`` are window starts in the piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _flat(batch.column(3))
            starts = np.concatenate(([0], ends))
            for text, low, high, *keys in phrases(data, ends, length, gram):
                row = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).take(row) for i in range(3)]
                    + [pa.array(low - starts[text]), pa.array(high - starts[text])]
                    + [pa.array(key.view(np.int64)) for key in keys],
                    ["id_key", "text_key", "start", "low", "high", "gram", "key1", "key2"])

    return pieces.mapInArrow(run, _PHRASE)


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    return stored(rows.groupBy(*keys).count().where("count > 1").select(*keys), "repeated-keys")


def _open_phrases(rows: DataFrame) -> DataFrame:
    """Phrases to parse again: those that occur once, and one occurrence of each
    repeated phrase that has its trigger in common with any of them."""
    place = ["id_key", "text_key", "start", "low", "high"]
    once = rows.where("NOT same")
    entries = rows.where("same").groupBy("key1", "key2").agg(F.min(F.struct(*place, "gram")).alias("entry")).select("entry.*")
    return once.select(place).unionByName(entries.join(once.select("gram").distinct(), "gram", "left_semi").select(place))


def _cut(pieces: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The parts of the pieces that hold the windows of ``spans``."""
    listed = spans.groupBy("id_key", "text_key", "start").agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for low, high in merged((s["low"], s["high"] + 1) for s in row["spans"]):
                    rows.append((row["id_key"], row["text_key"], row["start"] + low, row["data"][low:high + length - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.binary()])],
                ["id_key", "text_key", "start", "data"])

    return pieces.join(listed, ["id_key", "text_key", "start"]).mapInArrow(run, _PIECE)


def merged(spans) -> list[tuple[int, int]]:
    """Sorted half-open spans with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def repeated_spans(documents: DataFrame, length: int = 400, grams: tuple[int, ...] = (64, 340)) -> DataFrame:
    """Byte spans covered by repeated windows: ``id_key, text_key, low, high``
    (end exclusive, may overlap) for the documents identified by those hashes."""
    small_batches(documents.sparkSession)
    pieces = documents.where(F.octet_length("text") >= length).select(
        *document_keys(), F.lit(0).cast("bigint").alias("start"), F.col("text").cast("binary").alias("data"))
    found = []
    for gram in (*(g for g in grams if g < length), length):
        rows = stored(_parsed(pieces, length, gram), "phrases")
        if gram < length:
            rows = stored(rows.join(_repeated(rows, ["gram"]), "gram"), "phrases-likely")
        same = _repeated(rows, ["key1", "key2"])
        rows = stored(rows.join(same.withColumn("same", F.lit(True)), ["key1", "key2"], "left")
                      .withColumn("same", F.coalesce("same", F.lit(False))),
                      "phrases-judged")
        found.append(rows.where("same").select("id_key", "text_key", (F.col("start") + F.col("low")).alias("low"),
                                               (F.col("start") + F.col("high") + length).alias("high")))
        if gram < length:
            pieces = stored(_cut(pieces, _open_phrases(rows), length), "phrase-pieces")
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    All occurrences go, the first too, judged on the input texts.  Repeated
    rows are occurrences like any other.  Null texts count as empty.  Returns
    per row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes, which may cut characters in two.
    """
    spans = repeated_spans(documents, length)
    listed = stored(spans.groupBy("id_key", "text_key").agg(F.collect_set(F.struct("low", "high")).alias("spans")),
                    "repeated-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, gone = data or b"", merged((s["low"], s["high"]) for s in spans or ())
                at = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(at[::2], at[1::2]))
                out.append((len(data), len(data) - len(kept), len(gone), kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in out], kind)
                                    for i, kind in enumerate([pa.int64()] * 3 + [pa.binary()]))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("data"), *document_keys())
            .join(listed, ["id_key", "text_key"], "left").select("doc_id", "data", "spans")
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
