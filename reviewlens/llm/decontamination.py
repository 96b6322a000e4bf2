"""Find benchmark items in documents by latent semantic retrieval.

The documents' passages and the benchmark's items are rows of a TF-IDF matrix
over the benchmark's words.  A randomised singular value decomposition finds
the space in which they vary; each task sums up its share of the sketch.
Passages near an item in that space are candidates.  Of these, the ones count
that hold enough of the item's words in order (longest common subsequence) and
of its answer words, the rarest third of the item.  Enough is little more than half for a
long item, so that it is also found with other words put in for some of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import document_keys, free_names, small_batches, stored

RANK = 64
STRIDE = 24  # words; a passage is two strides long
MIN_COSINE = 0.5
MIN_SHARE = 0.5
SHORT_ITEM_WORDS = 3  # needed on top of that share, since a few words meet by chance,
MAX_SHARE = 0.8  # but never more than this share in all
MIN_ANSWER_SHARE = 0.4
ITEMS_PER_BLOCK = 20_000
GROUP_WORDS = 100_000
FOUND = "id_key bigint, text_key bigint, doc_id bigint, item_id bigint, cosine double, share double"
_SPACES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    text = text or b""
    return (text if text.isascii() else text.decode().lower().encode()).lower().translate(_SPACES).split()


class Vocabulary(dict):
    """Numbers of the benchmark's words; -1 for others."""

    def __missing__(self, word: bytes) -> int:
        return -1


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and an item of ``size``
    words, whose places each word's mask holds as bits."""
    full = (1 << size) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            both = row & mask
            row = (row + both | row - both) & full
    return size - row.bit_count()


def _groups(batch: pa.RecordBatch, column: int, vocabulary: Vocabulary) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Row numbers and word numbers of the batch's texts, about ``GROUP_WORDS`` words at a time."""
    rows, texts, n = [], [], 0
    for i, text in enumerate(batch.column(column).to_pylist()):
        words = words_of(text)
        rows.append(i)
        texts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
        n += len(words)
        if n >= GROUP_WORDS:
            yield rows, texts
            rows, texts, n = [], [], 0
    if rows:
        yield rows, texts


def _strides(texts: list[np.ndarray], stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known words with their stride, numbered through with a gap after each text; the texts' first strides."""
    counts = np.array([-(-len(text) // stride) + 1 for text in texts])
    first = np.cumsum(counts) - counts
    words = np.concatenate(texts)
    place = np.concatenate([start + np.arange(len(text)) // stride for start, text in zip(first, texts)])
    return words[words >= 0], place[words >= 0], np.append(first, counts.sum())


def _sums(values: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each key; the keys must be sorted."""
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(keys):
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        out[keys[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _gram_sketch(words: np.ndarray, rows: np.ndarray, n_rows: int, weights: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """A'A times the random probe, for A with the weighted words of normalised rows."""
    norms = np.bincount(rows, weights[words] ** 2, n_rows)
    share = (weights[words] / np.sqrt(np.maximum(norms, 1e-9))[rows]).astype(np.float32)
    projected = _sums(share[:, None] * probe[words], rows, n_rows)
    order = np.argsort(words, kind="stable")
    return _sums(share[order, None] * projected[rows[order]], words[order], len(weights))


def fit_space(documents: DataFrame, items: list[np.ndarray], vocabulary: Vocabulary, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """Weight and latent vector of every word of the vocabulary, from all documents.

    The sketch and the word counts come from one pass.  The items weigh as much
    as all passages together, so that the space tells them apart.
    """
    size, spark = len(vocabulary), documents.sparkSession
    item_words, item_rows = np.concatenate(items), np.repeat(np.arange(len(items)), [len(i) for i in items])
    in_items = np.bincount(np.unique(np.column_stack([item_rows, item_words]), axis=0)[:, 1], minlength=size)
    first_weights = np.log1p(len(items) / np.maximum(in_items, 1))
    probe = np.random.default_rng(5).standard_normal((size, rank)).astype(np.float32)
    shared = spark.sparkContext.broadcast((vocabulary, first_weights, probe))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, probe = shared.value
        sketch, counts, passages = np.zeros(probe.shape), np.zeros(len(weights), np.int64), 0
        for batch in batches:
            for _, texts in _groups(batch, 0, vocabulary):
                words, place, first = _strides(texts, 2 * STRIDE)
                sketch += _gram_sketch(words, place, first[-1], weights, probe)
                counts += np.bincount(words, minlength=len(weights))
                passages += int(first[-1]) - len(texts)
        for at in range(0, len(weights), 256):
            yield pa.RecordBatch.from_pydict({
                "part": [at], "passages": [passages], "counts": [counts[at:at + 256].tobytes()],
                "sketch": [sketch[at:at + 256].astype("<f4").tobytes()]})

    def total(table: pa.Table) -> pa.Table:
        add = lambda name, kind: sum(np.frombuffer(x, kind) for x in table.column(name).to_pylist()).tobytes()
        return pa.table({"part": table.column("part")[:1], "passages": [sum(table.column("passages").to_pylist())],
                         "counts": [add("counts", np.int64)], "sketch": [add("sketch", "<f4")]})

    schema = "part bigint, passages bigint, counts binary, sketch binary"
    # Each task sends one sketch, so there are no more tasks than keep the cores busy.
    tasks = 4 * spark.sparkContext.defaultParallelism
    parts = (documents.select(F.col("text").cast("binary")).coalesce(tasks).mapInArrow(run, schema)
             .groupBy("part").applyInArrow(total, schema).orderBy("part").collect())
    passages = sum(row.passages for row in parts[:1])
    counts = np.concatenate([np.frombuffer(row.counts, np.int64) for row in parts]) if parts else np.zeros(size, np.int64)
    sketch = (np.concatenate([np.frombuffer(row.sketch, "<f4") for row in parts]).reshape(size, rank) if parts
              else np.zeros((size, rank), np.float32)).astype(np.float64)
    sketch += max(1, passages) / len(items) * _gram_sketch(item_words, item_rows, len(items), first_weights, probe)
    weights = np.log1p((passages + len(items)) / (counts + in_items + 1.0))
    basis, _ = np.linalg.qr(sketch * (weights / first_weights)[:, None])
    return weights, (weights[:, None] * basis).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def find_items(documents: DataFrame, benchmark: DataFrame, min_cosine: float = MIN_COSINE, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (``item_id, text``).

    Returns ``id_key, text_key, doc_id, item_id, cosine, share``, one row per
    document and item found; ``share`` is the part of the item's words found in
    order.  Case, white space and ASCII punctuation don't matter.  Items and
    documents without words match nothing.  All items share one space; they are
    compared ``ITEMS_PER_BLOCK`` at a time, so that a batch of passages never meets more at once.
    """
    spark = documents.sparkSession
    small_batches(spark)
    vocabulary, ids, items = Vocabulary(), [], []
    rows = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        if words := words_of(bytes(row.text)):
            ids.append(row.item_id)
            items.append(np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words]))
    if not items:
        return spark.createDataFrame([], FOUND)
    space = spark.sparkContext.broadcast((vocabulary, *fit_space(documents, items, vocabulary)))
    blocks = [slice(at, at + ITEMS_PER_BLOCK) for at in range(0, len(items), ITEMS_PER_BLOCK)]
    return reduce(DataFrame.unionByName, (_find_block(documents, space, ids[b], items[b], min_cosine, min_share) for b in blocks))


def needed_share(size: int, min_share: float = MIN_SHARE) -> float:
    """The part of an item of ``size`` words that a passage must hold in order."""
    return max(min_share, min(MAX_SHARE, min_share + SHORT_ITEM_WORDS / size))


def _find_block(documents: DataFrame, space: Broadcast, item_ids: list[int], items: list[np.ndarray],
                min_cosine: float, min_share: float) -> DataFrame:
    """Documents that hold one of the given items, by the words and vectors of ``space``."""
    _, _, vectors = space.value
    targets = _unit(np.stack([vectors[item].sum(axis=0) for item in items]))
    block = documents.sparkSession.sparkContext.broadcast((targets, item_ids, items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocabulary, weights, vectors), (targets, item_ids, items) = space.value, block.value
        masks: dict[int, tuple[dict[int, int], set[int]]] = {}
        for batch in batches:
            rows, ids, cosines, shares = [], [], [], []
            for numbers, texts in _groups(batch, 3, vocabulary):
                words, place, first = _strides(texts, STRIDE)
                strides = _sums(vectors[words], place, int(first[-1]) + 1)
                nearness = _unit(strides[:-1] + strides[1:]) @ targets.T
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for passage, item in zip(*np.nonzero(nearness >= min_cosine)):
                    text = int(np.searchsorted(first, passage, "right")) - 1
                    if item not in masks:
                        bits: dict[int, int] = {}
                        for i, word in enumerate(items[item].tolist()):
                            bits[word] = bits.get(word, 0) | 1 << i
                        masks[item] = bits, set(sorted(bits, key=lambda w: -weights[w])[:max(3, len(bits) // 3)])
                    bits, answer = masks[item]
                    size, at = len(items[item]), int(passage - first[text]) * STRIDE
                    near = texts[text][max(0, at - size):at + 2 * STRIDE + size].tolist()
                    if len(answer.intersection(near)) < MIN_ANSWER_SHARE * len(answer):
                        continue
                    share = common_subsequence(bits, size, near) / size
                    if share >= needed_share(size, min_share):
                        old = best.get((text, item), (0.0, 0.0))
                        best[text, item] = max(old[0], float(nearness[passage, item])), max(old[1], share)
                for (text, item), (cosine, share) in best.items():
                    rows.append(numbers[text])
                    ids.append(item_ids[item])
                    cosines.append(cosine)
                    shares.append(share)
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(taken) for i in range(3)), pa.array(ids, pa.int64()),
                 pa.array(cosines, pa.float64()), pa.array(shares, pa.float64())],
                ["id_key", "text_key", "doc_id", "item_id", "cosine", "share"])

    return documents.select(*document_keys(), F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, FOUND)


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; keep all others as they are.

    Null and empty texts hold none.  All copies of a repeated row share its fate.
    """
    names = free_names(documents, "id_key", "text_key")
    found = stored(find_items(documents, benchmark).select("id_key", "text_key").distinct(), "contaminated")
    return documents.withColumns(dict(zip(names, document_keys()))).join(found.toDF(*names), names, "left_anti").select(documents.columns)
