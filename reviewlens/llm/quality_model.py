"""Text quality classifier on supervised subword embeddings.

Words and their character n-grams are hashed to rows of an embedding table.  A
document is the average of its words' vectors, a word that of its own rows; a
word that repeats the one before it counts once more as a word of its own kind.
A softmax layer gives the class.  Table and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.  Since
both steps are linear, a trained model is one number per hashed row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import document_keys, small_batches

BUCKETS = 1 << 17
DIMENSIONS = 16
NGRAMS = (3, 4)
EPOCHS = 6
RATE = 0.2
TRAINING_ROWS = 6_000
KEPT_SCORE = 0.3
AGAIN = b" "
CACHE_SIZE = 1_000_000
TRAINING_CACHE = 50_000


def word_rows(word: bytes) -> list[int]:
    """Table rows of a word: its own and those of its character n-grams."""
    marked = b"<%b>" % word
    if marked.isascii():
        parts = [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    else:
        text = marked.decode("utf-8", "replace")
        parts = [text[i:i + n].encode() for n in NGRAMS for i in range(len(text) - n + 1)]
    return [crc32(part) % BUCKETS for part in (marked, *parts)]


def counted_words(text: bytes | None) -> list[bytes]:
    """Words of a text, and ``AGAIN`` for each that repeats the word before it."""
    words = (text or b"").split()
    return words + [AGAIN] * sum(map(eq, words, islice(words, 1, None)))


def _features(text: bytes, known: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct rows and their weights, which add up to 1."""
    counts = Counter(counted_words(text))
    parts = []
    for word in counts:
        if word not in known:
            known[word] = np.array(word_rows(word), np.int32)
        parts.append(known[word])
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    share = np.fromiter(counts.values(), np.float64, len(parts)) / sizes / counts.total()
    rows, place = np.unique(np.concatenate(parts), return_inverse=True)
    return rows, np.bincount(place, np.repeat(share, sizes)).astype(np.float32)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` of (id_key, text_key, quality, text) rows by its features."""
    known: dict[bytes, np.ndarray] = {}
    for batch in batches:
        found = []
        for text in batch.column(3).to_pylist():
            if len(known) >= TRAINING_CACHE:
                known.clear()
            found.append(_features(text, known) if (text or b"").split() else ([], []))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([rows for rows, _ in found], pa.list_(pa.int32())),
             pa.array([weights for _, weights in found], pa.list_(pa.float32()))], ["id_key", "text_key", "quality", "rows", "weights"])


@dataclass
class QualityModel:
    """Per row its share in the log odds of the good class, and their constant part."""

    odds: np.ndarray
    constant: float


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = RATE, seed: int = 7) -> QualityModel:
    """Fit on ``(rows, weights, label)`` examples; without any, every score is one half.

    Each table row and the layer divide their steps by the root of their summed
    squared gradients, so that rare subwords learn as fast as common ones.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = random.uniform(-0.5, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    constant, past, layer_past = np.zeros(2, np.float32), np.full(BUCKETS, 1e-12, np.float32), 1e-6
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            rows, weights, label = examples[i]
            hidden = weights @ table[rows]
            logits = hidden @ layer + constant
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            back, outer = layer @ error, np.outer(hidden, error)
            layer_past += float((outer * outer).sum() + (error * error).sum())
            past[rows] += weights * weights * (back @ back)
            table[rows] -= np.outer(rate * weights / np.sqrt(past[rows]), back)
            layer -= rate * outer / np.sqrt(layer_past)
            constant -= rate * error / np.sqrt(layer_past)
    if not examples:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(constant[1] - constant[0]))


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on up to ``rows`` labelled documents, chosen by a hash of their id.  This bound holds for training alone.

    The documents are chosen by their keys.  The tasks that read the chosen
    texts, however long, turn them into features, and only these reach the driver.
    """
    keys = ["id_key", "text_key"]
    named = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    keyed = documents.select("doc_id", "text", *document_keys())
    chosen = keyed.drop("text").join(named, "doc_id").select(*keys, "quality").distinct().orderBy(*keys).limit(rows)
    sample = (keyed.join(F.broadcast(chosen), keys).groupBy(*keys)
              .agg(F.first("quality").alias("quality"), F.first(F.col("text").cast("binary")).alias("text"))
              .mapInArrow(_with_features, "id_key bigint, text_key bigint, quality int, rows array<int>, weights array<float>").toArrow()
              .sort_by([(key, "ascending") for key in keys]))
    return train([(own.values.to_numpy(), weights.values.to_numpy(), label) for own, weights, label in zip(
        sample.column("rows"), sample.column("weights"), sample.column("quality").to_pylist()) if len(own)])


class WordOdds(dict):
    """Log odds of the words a worker has met."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.odds = model.odds.tolist()

    def __missing__(self, word: bytes) -> float:
        rows = word_rows(word)
        odds = sum(map(self.odds.__getitem__, rows)) / len(rows)
        if len(self) >= CACHE_SIZE:
            self.clear()
        if len(word) <= 64:
            self[word] = odds
        return odds


def text_score(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """Expression for the score of a text, from 0 to 1; the higher, the better.

    Null, empty and blank texts have the score that the model's constant gives.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, constant = WordOdds(shared.value), shared.value.constant
        for batch in batches:
            odds = np.empty(len(batch))
            for i, text in enumerate(batch.to_pylist()):
                words = counted_words(text)
                odds[i] = constant + (sum(map(known.__getitem__, words)) / len(words) if words else 0)
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return lambda text: score(text.cast("binary"))


def held_out() -> Column:
    """A fifth of the documents, by their id, never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify_quality(documents: DataFrame, labels: DataFrame, kept_score: float = KEPT_SCORE) -> DataFrame:
    """Train on the labelled documents that aren't held out, then score all.

    Returns per row ``doc_id, held_out, score, predicted`` (1 from ``kept_score`` up).
    """
    score = text_score(documents.sparkSession, train_on(documents.where(~held_out()), labels))
    return documents.select(F.col("doc_id").cast("bigint"), held_out().alias("held_out"), score(F.col("text")).alias("score")
                            ).withColumn("predicted", (F.col("score") >= kept_score).cast("int"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, kept_score: float = KEPT_SCORE) -> DataFrame:
    """The documents that score at least ``kept_score``, with all their columns."""
    score = text_score(documents.sparkSession, train_on(documents.where(~held_out()), labels))
    return documents.where(score(F.col("text")) >= kept_score)
