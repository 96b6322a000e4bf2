"""Token counts of whole texts by a two-tier lookup on the map side.

A byte-level tokenizer never merges across the point where a word ends and
white space begins, so a text is the sum of its pre-tokens (white space and the
word after it).  The lengths of frequent pre-tokens are broadcast in one small
table; the others are encoded once per worker and remembered there from task to task.  No
pre-token is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.storage import small_batches

PRE_TOKEN = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+\Z")
# White space outside ASCII (and \x1c-\x1f), which may form one run with the ASCII white space after it.
OTHER_SPACE = re.compile(rb"(?:[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[\t-\r ]")
TABLE_SIZE = 32_768
TASK_LIST = 4_096
SAMPLE_TASKS = 16
CACHE_SIZE = 1_000_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class Lengths(dict):
    """Token counts of pre-tokens: the broadcast ones, then those met by this worker."""

    def __init__(self, frequent: dict[bytes, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, tokenizer

    _of_worker: tuple[str, Lengths] | None = None

    @classmethod
    def of_worker(cls, frequent: Broadcast, path: str) -> Lengths:
        """The table that this worker process fills, kept for its later tasks of the same job."""
        key = f"{frequent.value[0]} {path}"
        if cls._of_worker is None or cls._of_worker[0] != key:
            cls._of_worker = key, cls(frequent.value[1], load_tokenizer(path))
        return cls._of_worker[1]

    def __missing__(self, piece: bytes) -> int:
        count = len(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids)
        if len(self) >= CACHE_SIZE:
            self.clear()
            self.update(self.frequent)
        if len(piece) <= 64:
            self[piece] = count
        return count


def token_length(text: bytes, lengths: Lengths) -> int:
    """Number of tokens of a UTF-8 text, as the tokenizer gives for the whole."""
    if OTHER_SPACE.search(text) or b"<|" in text:  # a run of mixed white space, or maybe a special token
        return len(lengths.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
    return sum(map(lengths.__getitem__, PRE_TOKEN.findall(text)))


def frequent_pre_tokens(documents: DataFrame, size: int = TABLE_SIZE) -> list[bytes]:
    """The pre-tokens that lead the lists of ``SAMPLE_TASKS`` tasks, at most ``size``.

    The table only saves work: a pre-token that it lacks is counted all the
    same.  So the lists of the first tasks to have any are enough, and taking a
    fixed number of rows runs no others and shuffles nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist() if len(seen) < 50 * TASK_LIST else ():
                seen.update(PRE_TOKEN.findall(text or b""))
        top = [(piece, n) for piece, n in seen.most_common(TASK_LIST) if len(piece) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())],
                                         ["piece", "n"])

    total: Counter = Counter()
    for row in documents.select(F.col("text").cast("binary")).mapInArrow(run, "piece binary, n bigint").take(SAMPLE_TASKS * TASK_LIST):
        total[bytes(row.piece)] += row.n
    return [piece for piece, _ in total.most_common(size)]


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text with a byte-level BPE tokenizer file.

    Strings of special tokens in a text count as the library treats them by
    default; none are added.  Null texts count as empty.  Returns per row
    ``doc_id, n_bytes, n_tokens`` and ``over_limit`` (more tokens than ``limit``).
    """
    small_batches(documents.sparkSession)
    tokenizer = load_tokenizer(tokenizer_path)
    table = {piece: len(tokenizer.encode(piece.decode(), add_special_tokens=False).ids)
             for piece in frequent_pre_tokens(documents)}
    frequent = documents.sparkSession.sparkContext.broadcast((uuid4().hex, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths.of_worker(frequent, tokenizer_path)
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array([token_length(text, lengths) for text in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
