"""Toxicity classifier: bags of subword embeddings under a linear softmax.

A word stands for several hashed rows of an embedding table: one of its own
and one for each of its character n-grams.  Its vector is their mean, and a
document's vector the mean over its words.  Table and softmax layer are
trained jointly, so a misspelling never seen in training shares most rows
with the word that it hides.  Since mean and layer are linear, each row of a
trained table comes down to one number, its share in the log odds.

The tasks that read the texts turn the training examples into weighted rows, so
a text of any length can be one, and their number (``ROWS_PER_CLASS``) bounds
what reaches the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import document_keys, small_batches

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4)
NEUTRAL_WORDS = 10
EPOCHS = 10
RATE = 3.0
DAMPING = 1e-2
LEAST_SHARE = 0.005
ROWS_PER_CLASS = 3_000
TOXIC_SCORE = 0.7
CACHED_WORDS = 500_000
CACHED_BYTES = 64

# Words are what is left between white space, control characters and ASCII punctuation; A-Z count as a-z.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

Bag = tuple[np.ndarray, np.ndarray]


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text, in order."""
    return (text or b"").translate(_LETTERS).split()


def subword_rows(word: bytes) -> list[int]:
    """Table rows of a word: its own, then those of its character n-grams."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    parts = (marked, *(marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)))
    return [crc32(part.encode()) % BUCKETS for part in parts]


class WordCache(dict):
    """What ``found`` says of a word, kept for the words met last."""

    def __init__(self, found: Callable[[bytes], object]):
        super().__init__()
        self.found = found

    def __missing__(self, word: bytes):
        value = self.found(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_BYTES:
            self[word] = value
        return value


def subword_bag(text: bytes | None, rows_of: Callable[[bytes], list[int]] = subword_rows) -> Bag:
    """The distinct rows of a text in ascending order, and their weights in its mean.

    ``NEUTRAL_WORDS`` zero vectors take part in every mean, so that a single
    word can't decide on a text of a few words.
    """
    counts = Counter(words_of(text))
    if not counts:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    found = [rows_of(word) for word in counts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    share = np.fromiter(counts.values(), np.float64, len(found)) / sizes / (counts.total() + NEUTRAL_WORDS)
    rows, place = np.unique(np.concatenate(found), return_inverse=True)
    return rows.astype(np.int32), np.bincount(place, np.repeat(share, sizes)).astype(np.float32)


def train(bags: list[Bag], labels: list[int], epochs: int = EPOCHS, rate: float = RATE, seed: int = 11) -> tuple[np.ndarray, float]:
    """Fit table and layer by stochastic gradient descent.

    A row's steps shrink with the root of its summed squared gradients; rows
    that fewer than ``LEAST_SHARE`` of the examples hold stay zero.  Returns
    each row's share in the log odds of the toxic class and their constant
    part; without examples of both classes these are 0.
    """
    kept = [(rows, weights, label) for (rows, weights), label in zip(bags, labels) if len(rows)]
    if len({label for *_, label in kept}) < 2:
        return np.zeros(BUCKETS, np.float32), 0.0
    holders = np.zeros(BUCKETS, np.int64)
    for rows, *_ in kept:
        holders[rows] += 1
    common = holders >= LEAST_SHARE * len(kept)
    kept = [(rows[common[rows]], weights[common[rows]], label) for rows, weights, label in kept]
    random = np.random.default_rng(seed)
    table = random.uniform(-1e-3, 1e-3, (BUCKETS, DIMENSIONS)).astype(np.float32) * common[:, None]
    layer, bias = random.normal(0, 10, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    past, layer_past = np.full(BUCKETS, DAMPING, np.float32), 1e-6
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(kept)):
            rows, weights, label = kept[i]
            mean = weights @ table[rows]
            scores = mean @ layer + bias
            slope = np.exp(scores - scores.max())
            slope /= slope.sum()
            slope[label] -= 1
            back, outer = layer @ slope, np.outer(mean, slope)
            past[rows] += weights * weights * (back @ back)
            table[rows] -= np.outer(step * weights / np.sqrt(past[rows]), back)
            layer_past += float((outer * outer).sum() + slope @ slope)
            layer -= step * outer / np.sqrt(layer_past)
            bias -= step * slope / np.sqrt(layer_past)
    return table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def training_bags(documents: DataFrame, labels: DataFrame, rows: int = ROWS_PER_CLASS) -> tuple[list[Bag], list[int]]:
    """Features and labels of up to ``rows`` labelled documents of each class, chosen by a hash of id and text.

    Only the keys of the labelled documents are sorted and only features reach the driver.
    """
    keys = ["id_key", "text_key"]
    named = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    keyed = documents.select("doc_id", "text", *document_keys())
    labelled = keyed.drop("text").join(named, "doc_id").select(*keys, "label").distinct()
    chosen = labelled.where("label = 0").orderBy(*keys).limit(rows).union(labelled.where("label = 1").orderBy(*keys).limit(rows))
    texts = (keyed.join(F.broadcast(chosen), keys).groupBy(*keys)
             .agg(F.first("label").cast("int").alias("label"), F.first(F.col("text").cast("binary")).alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = WordCache(subword_rows).__getitem__
        for batch in batches:
            bags = [subword_bag(text, rows_of) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in (*keys, "label")), pa.array([bag[0] for bag in bags], pa.list_(pa.int32())),
                 pa.array([bag[1] for bag in bags], pa.list_(pa.float32()))], [*keys, "label", "rows", "weights"])

    table = texts.mapInArrow(run, "id_key bigint, text_key bigint, label int, rows array<int>, weights array<float>").toArrow()
    table = table.sort_by([(key, "ascending") for key in keys])
    bags = [(rows.values.to_numpy(), weights.values.to_numpy()) for rows, weights in zip(table.column("rows"), table.column("weights"))]
    return bags, table.column("label").to_pylist()


def toxic_score(spark: SparkSession, odds: np.ndarray, constant: float) -> Callable[[Column], Column]:
    """Expression for the toxicity of a text, from 0 to 1."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(odds)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        per_row = shared.value.tolist()

        def word_odds(word: bytes) -> float:
            rows = subword_rows(word)
            return sum(map(per_row.__getitem__, rows)) / len(rows)

        known = WordCache(word_odds).__getitem__
        for batch in batches:
            texts = (words_of(text) for text in batch.to_pylist())
            log_odds = np.fromiter((constant + sum(map(known, words)) / (len(words) + NEUTRAL_WORDS) for words in texts),
                                   np.float64, len(batch))
            yield pa.array(1 / (1 + np.exp(-np.clip(log_odds, -500, 500))))

    return lambda text: score(text.cast("binary"))


def classify_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, toxic_from: float = TOXIC_SCORE) -> DataFrame:
    """Train on the labelled documents that aren't ``held_out``, then score all.

    Returns one row per input row, repeated ones included: ``doc_id, held_out,
    score, predicted`` (1 from ``toxic_from`` up).  Null, empty and wordless
    texts have the score of the model's constant part.  Labels that are null
    or neither 0 nor 1 are ignored, an id labelled both ways counts as toxic,
    and a null ``held_out`` as false.
    """
    held = F.coalesce(held_out, F.lit(False))
    odds, constant = train(*training_bags(documents.where(~held), labels))
    score = toxic_score(documents.sparkSession, odds, constant)
    return documents.select(F.col("doc_id").cast("bigint"), held.alias("held_out"), score(F.col("text")).alias("score")
                            ).withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))
