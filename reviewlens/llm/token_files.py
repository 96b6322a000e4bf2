"""Token ids in binary files with Elias-Fano encoded document boundaries.

Each part of the output is one ``.ids`` file, the little-endian ids of all its
documents end to end (two bytes each if the vocabulary allows, else four), and
one ``.ef`` file with two Elias-Fano sequences: the documents' ends in the id
array and their ``doc_id``.  An Elias-Fano sequence keeps the low bits of each
number packed and the high bits as a bit map with one 1 per number; the i-th
number is found by a select on that map, helped by the place of every 64th 1.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import open_store, small_batches, stored
from reviewlens.llm.token_counts import load_tokenizer
from reviewlens.session import run_folder

END_ID = 1
SAMPLE = 64
KNOWN_WORDS = 1_500_000
_PUNCTUATION = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
_HEADER = struct.Struct("<qqqB")  # count, least number, bytes of the high map, low bits


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, count: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.least, self.low_bits = count, least, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        count = len(numbers)
        least = int(numbers[0]) if count else 0
        rest = numbers.astype(np.int64).astype(np.uint64) - np.uint64(least % (1 << 64))
        low_bits = max(0, (int(rest[-1]) // count).bit_length() - 1) if count else 0
        low = ((rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, least, low_bits, np.packbits(low.ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype(np.int64))

    def _low(self, index: np.ndarray) -> np.ndarray:
        bits = index[:, None] * self.low_bits + np.arange(self.low_bits)
        taken = self.low[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
        return (taken.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def __getitem__(self, index: int) -> int:
        """The number at ``index``: select on the high bits from the nearest sample."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        at, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        while left:
            at += 1
            left -= int(self.high[at >> 3]) >> (at & 7) & 1
        return self.least + ((at - index) << self.low_bits) + int(self._low(np.array([index]))[0])

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        index = np.arange(self.count)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return self.least + ((ones - index) << self.low_bits) + self._low(index)

    def to_bytes(self) -> bytes:
        return (_HEADER.pack(self.count, self.least, len(self.high), self.low_bits)
                + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<i8").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at ``at`` and the place after it."""
        count, least, n_high, low_bits = _HEADER.unpack_from(data, at)
        parts, at = [], at + _HEADER.size
        for size, kind in (((count * low_bits + 7) // 8, np.uint8), (n_high, np.uint8), (8 * -(-count // SAMPLE), "<i8")):
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
            at += size
        return cls(count, least, low_bits, *parts), at


def _only_letters(word: str) -> bool:
    """Whether a word has nothing but letters once normalised: a capital İ leaves a mark that joins what follows."""
    return word.isalpha() and normalize("NFC", word).lower().isalpha()


class WordIds:
    """Ids, as bytes, of the words a worker has met; white space never lies within a token.

    The letters of a word and the punctuation after them are encoded apart, as
    the tokenizer does.  Words new in a batch are encoded in one call and told
    apart by the ids that end a word.
    """

    def __init__(self, path: str, kind: str):
        self.tokenizer, self.kind = load_tokenizer(path), kind
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.letters: dict[bytes, bytes] = {b"": b""}

    def _alone(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.kind).tobytes()

    def _learn_letters(self, words: list[bytes]) -> None:
        joined = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        ids = np.array(joined, self.kind)
        stops = np.flatnonzero(self.last[ids]) + 1 if len(ids) else np.empty(0, int)
        if len(stops) != len(words):
            self.letters.update((word, self._alone(word)) for word in words)
            return
        data, width, at = ids.tobytes(), ids.itemsize, 0
        for word, stop in zip(words, (stops * width).tolist()):
            self.letters[word] = data[at:stop]
            at = stop

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """Ids of every text."""
        # The tokenizer works in lower case; a special token must keep the case it has.
        split = [(text if b"<|" in text else text.lower()).split() if text else [] for text in texts]
        if len(self.known) + len(self.letters) >= KNOWN_WORDS:
            self.known, self.letters = {}, {b"": b""}
        parts = {}
        for word in set().union(*split).difference(self.known):
            letters = word if word.isalpha() else word.rstrip(_PUNCTUATION)
            if letters.isalpha() or not letters.isascii() and _only_letters(letters.decode()):
                parts[word] = letters.lower(), word[len(letters):]
            else:
                self.known[word] = self._alone(word)
        if new := list({letters for letters, _ in parts.values()}.difference(self.letters)):
            self._learn_letters(new)
        for rest in {rest for _, rest in parts.values()}.difference(self.letters):
            self.letters[rest] = self._alone(rest)
        ids = self.letters
        self.known.update((word, ids[letters] + ids[rest] if rest else ids[letters]) for word, (letters, rest) in parts.items())
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str, kind: str) -> WordIds:
    """The words known to this worker process, kept from task to task."""
    return WordIds(path, kind)


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text and write the files, in ascending ``doc_id`` order.

    The tokenizer must drop white space, as word-level BPE does; ``end_id`` is
    appended to each document.  Null texts count as empty; rows without a
    ``doc_id`` come first and carry the smallest bigint.  Returns a table of
    the files: ``part, path`` (without its ending), ``width`` (bytes an id),
    ``n_docs, n_ids, start`` (ids in earlier parts).  A task that runs again
    writes new files; only those in the table count.
    """
    spark = documents.sparkSession
    small_batches(spark)
    folder = run_folder(spark, "token-files")
    width = 2 if max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, kind = f"{base}/{uuid.uuid4().hex}", f"<u{width}"
        words, closing = word_ids(tokenizer_path, kind), np.array([end_id], kind).tobytes()
        sizes, ids = [], []
        with store.open_output_stream(f"{name}.ids") as out:
            for batch in batches:
                ids += batch.column(0).to_pylist()
                for data in words.encode(batch.column(1).to_pylist()):
                    data += closing
                    sizes.append(len(data) // width)
                    out.write(data)
        if not ids:
            return
        with store.open_output_stream(f"{name}.ef") as out:
            out.write(EliasFano.encode(np.cumsum(sizes)).to_bytes() + EliasFano.encode(np.array(ids)).to_bytes())
        yield pa.RecordBatch.from_pydict({
            "first_id": [ids[0]], "last_id": [ids[-1]], "path": [f"{folder.rstrip('/')}/{name.rpartition('/')[2]}"],
            "width": pa.array([width], pa.int32()), "n_docs": [len(ids)], "n_ids": [sum(sizes)]})

    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63)).alias("doc_id")
    parts = stored(documents.select(order, F.col("text").cast("binary")).repartitionByRange("doc_id")
                   .sortWithinPartitions("doc_id")
                   .mapInArrow(run, "first_id bigint, last_id bigint, path string, width int, n_docs bigint, n_ids bigint"),
                   "token-parts")
    parts.createOrReplaceTempView("token_parts")
    return spark.sql("""
        SELECT row_number() OVER files AS part, path, width, n_docs, n_ids, (sum(n_ids) OVER files) - n_ids AS start
        FROM token_parts WINDOW files AS (ORDER BY first_id, last_id, path ROWS UNBOUNDED PRECEDING)""")


def read_token_files(parts: DataFrame) -> DataFrame:
    """Per document of the listed files: ``doc_id, start`` (ids before it in all
    parts), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    small_batches(parts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, base = open_store(row["path"])
                with store.open_input_file(f"{base}.ef") as file:
                    data = file.read()
                ends, at = EliasFano.from_bytes(data)
                doc_ids, ends = EliasFano.from_bytes(data, at)[0].numbers(), ends.numbers()
                starts = np.concatenate(([0], ends[:-1]))
                with store.open_input_stream(f"{base}.ids") as file:
                    for a in range(0, len(ends), 500):
                        own = slice(a, a + 500)
                        ids = [np.frombuffer(file.read(int(n) * row["width"]), f"<u{row['width']}").astype("<u4").tobytes()
                               for n in ends[own] - starts[own]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids[own]), pa.array(starts[own] + row["start"]), pa.array(ends[own] - starts[own]),
                             pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = stored(parts, "token-parts")
    return files.repartition(max(1, files.count()), "part").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary").withColumn(
        "doc_id", F.expr("nullif(doc_id, -9223372036854775807 - 1)"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
