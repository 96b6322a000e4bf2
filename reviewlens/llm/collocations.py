"""Phrases whose words occur together more often than chance, mined as relations.

The occurrences of all words are stored once as a relation in text order.
Phrases grow by a word at a time: the relation of phrases of one length is
merged with itself on piece and adjacent position, the longer phrases are
counted by group, and only occurrences of frequent ones are kept and stored
for the next length, since a frequent phrase has no rare part.

A row of a stored relation is a text: the 64-bit keys of the phrases that start
at each position, as bytes, with a 0 where a piece ends or no frequent phrase
starts.  Equal position and piece thus lie side by side, the merge needs no
shuffle, and only counts per phrase travel between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlens.llm.storage import small_batches, stored

LONGEST = 5
LEAST_COUNT = 100
LISTED = 2_000
NO_LANGUAGE = "und"
LONG_WORD = 64
READ_AT_ONCE = 4_000_000
KNOWN_WORDS = 1_000_000
MERGED_AT_ONCE = 4_000_000
KEY_BITS = 16
GROUP_BITS = 32
MOST_FILTER_BITS = 1 << 27
BITMAP_BITS = 1 << 15

# Pieces end at . , ; : ! ? and line breaks, words at spaces and tabs; A-Z count as a-z.
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b",;:!?\n\v\f\r\t", b"." * 9 + b" "))


class _Words:
    """The words of many texts at once: where each starts and ends in ``letters``, its language and its key."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        parts = texts.to_pylist()
        self.letters = b".".join([b"", *parts, b"." * 8]).translate(_PLAIN)
        self.bytes = np.frombuffer(self.letters, np.uint8)
        inside = (self.bytes != ord(".")) & (self.bytes != ord(" "))
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, np.cumsum([1, *(len(part) + 1 for part in parts)]))
        langs = langs.dictionary_encode()
        self.names = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(self.first))
        self.keys = self._keys()

    def _keys(self) -> np.ndarray:
        """64-bit hashes of language and word, mixed from eight bytes at a time."""
        seeds = np.array([xxh64_intdigest(name.encode()) for name in self.names.to_pylist()], np.uint64)
        sizes = self.ends - self.starts
        keys = _mixed(seeds[self.lang] + sizes.astype(np.uint64))
        eights = np.ndarray(len(self.letters) - 7, "<u8", self.letters, strides=(1,))
        left = np.flatnonzero(sizes <= LONG_WORD)
        for at in range(0, LONG_WORD, 8):
            unused = np.maximum(8 - (sizes[left] - at), 0).astype(np.uint64) * np.uint64(8)
            keys[left] = _mixed(keys[left] ^ (eights[self.starts[left] + at] << unused))
            left = left[sizes[left] > at + 8]
        for i in np.flatnonzero(sizes > LONG_WORD):
            keys[i] = xxh64_intdigest(self.letters[self.starts[i]:self.ends[i]], int(keys[i]))
        return np.where(keys == 0, np.uint64(1), keys).view(np.int64)

    def texts(self) -> pa.Array:
        """Per text the keys of its words in order, with 0 after every piece."""
        piece = np.cumsum(self.bytes == ord("."), dtype=np.int32)[self.starts]
        ends = np.append(0, np.cumsum(np.diff(piece, append=-1) != 0))
        at = np.arange(len(ends)) + ends
        keys = np.zeros(at[-1], np.int64)
        keys[at[:-1]] = self.keys
        return _rows(keys, at[self.first])

    def counted(self) -> pa.Table:
        """``key, lang, phrase, n`` of the distinct words."""
        keys, first, n = np.unique(self.keys, return_index=True, return_counts=True)
        starts, sizes = self.starts[first], (self.ends - self.starts)[first]
        offsets = np.append(0, np.cumsum(sizes))
        letters = self.bytes[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        phrases = pa.Array.from_buffers(pa.string(), len(keys), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        return pa.table([pa.array(keys), self.names.take(pa.array(self.lang[first])), phrases, pa.array(n)], ["key", "lang", "phrase", "n"])


def _rows(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the keys between two offsets each."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(keys)])


def _keys(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(texts.to_pylist()), np.int64)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts with at most about ``READ_AT_ONCE`` bytes, or a single text."""
    for batch in batches:
        portion = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64) // READ_AT_ONCE
        begins = np.flatnonzero(np.diff(portion, prepend=-1))
        for begin, end in zip(begins, np.append(begins[1:], len(batch))):
            yield batch.slice(begin, end - begin)


def _word_relation(documents: DataFrame) -> DataFrame:
    """Two kinds of rows: the word keys of a text (``keys``), and words counted by a task."""
    def counted(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        words = pa.concat_tables(tables)
        keys = words["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1))
        n = np.add.reduceat(words["n"].to_numpy()[order], first)
        words = words.take(pa.array(order[first])).set_column(3, "n", pa.array(n))
        yield from words.add_column(0, "keys", pa.nulls(len(words), pa.binary())).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = [], 0
        for batch in _portions(batches):
            words = _Words(batch.column(0), batch.column(1))
            if not len(words.keys):
                continue
            texts = words.texts()
            yield pa.RecordBatch.from_arrays([texts, *(pa.nulls(len(texts), kind) for kind in (pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                             ["keys", "key", "lang", "phrase", "n"])
            tables.append(words.counted())
            size += len(tables[-1])
            if size > KNOWN_WORDS:
                yield from counted(tables)
                tables, size = [], 0
        if tables:
            yield from counted(tables)

    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    return stored(texts.mapInArrow(run, "keys binary, key bigint, lang string, phrase string, n bigint"), "phrase-words")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def merged(keys: np.ndarray) -> np.ndarray:
    """Keys of the phrases made of two that start at adjacent positions; 0 where one is missing."""
    after = np.append(keys[1:], 0)
    pairs = _mixed(keys.view(np.uint64) ^ _mixed(after.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))).view(np.int64)
    return np.where((keys != 0) & (after != 0), pairs, 0)


def _texts(relation: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The relation with other keys, without the texts that have none left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = change(_keys(batch.column(0)))
            ends = np.append(0, np.cumsum(pc.binary_length(batch.column(0)).to_numpy() // 8))
            used = (keys != 0) | (np.append(0, keys[:-1]) != 0)  # one 0 is enough to part two phrases
            offsets = np.unique(np.append(0, np.cumsum(used))[ends])
            yield pa.RecordBatch.from_arrays([_rows(keys[used], offsets)], ["keys"])

    return stored(relation.mapInArrow(run, "keys binary"), "phrase-relation")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The keys of many texts at once."""
    parts, size = [], 0
    for batch in batches:
        parts.append(_keys(batch.column(0)))
        size += len(parts[-1])
        if size > MERGED_AT_ONCE:
            yield np.concatenate(parts)
            parts, size = [], 0
    if size:
        yield np.concatenate(parts)


def _grouped(relation: DataFrame, least: int) -> DataFrame:
    """Count groups of the phrases one word longer than those of the relation; ``key`` of the frequent groups.

    Phrases whose keys start with the same ``GROUP_BITS`` bits are a group, so
    none in a rare group is frequent.  Most phrases met here are rare, so
    nothing but these bits and the count is shuffled, in ascending order, which compresses well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads in _runs(batches):
            phrases = merged(heads)
            found, n = np.unique(_first_bits(phrases[phrases != 0], GROUP_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["key", "n"])

    return stored(relation.mapInArrow(run, "key bigint, n bigint").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= least).select("key"), "phrase-groups")


def _first_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)


def _counted(relation: DataFrame, keep: Callable[[np.ndarray], np.ndarray], least: int) -> DataFrame:
    """The frequent phrases among those that ``keep`` leaves: ``key, n`` and the keys of their parts without the
    last (``head``) and without the first word (``tail``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads in _runs(batches):
            phrases = keep(merged(heads))
            at = np.flatnonzero(phrases)
            found, first, n = np.unique(phrases[at], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(heads[at[first]]), pa.array(heads[at[first] + 1]), pa.array(n)],
                                             ["key", "head", "tail", "n"])

    return relation.mapInArrow(run, "key bigint, head bigint, tail bigint, n bigint").groupBy("key").agg(
        F.min("head").alias("head"), F.min("tail").alias("tail"), F.sum("n").alias("n")).where(F.col("n") >= least)


def _semi_join(frequent: DataFrame, most_bits: int, bits: int = 64) -> Callable[[np.ndarray], np.ndarray]:
    """Function that blanks the keys of phrases that are not frequent, where ``frequent`` has the first ``bits`` bits of keys.

    It holds a Bloom filter of at most ``most_bits`` bits, however many phrases
    there are.  A rare phrase that passes only costs time, since every length is counted anew.
    """
    width = max(15, min(bits, most_bits.bit_length() - 1, (KEY_BITS * frequent.count()).bit_length()))
    mask = (1 << width) - 1
    places = frequent.select(F.explode(F.array(F.col("key").bitwiseAND(mask), F.shiftrightunsigned("key", bits - width))).alias("bit"))
    bitmaps = places.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bitmap")).toArrow()
    filled = np.zeros((1 << width) // 8, np.uint8)
    for number, bitmap in zip(bitmaps.column("number").to_pylist(), bitmaps.column("bitmap").to_pylist()):
        at = (number - 1) * BITMAP_BITS // 8
        filled[at:at + BITMAP_BITS // 8] = np.frombuffer(bitmap, np.uint8)
    shared = frequent.sparkSession.sparkContext.broadcast(filled)

    def keep(keys: np.ndarray) -> np.ndarray:
        table, found = shared.value, keys != 0
        for bit in (_first_bits(keys, bits) & mask, _first_bits(keys, width)):
            found &= table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
        return np.where(found, keys, 0)

    return keep


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                     most_bits: int = MOST_FILTER_BITS) -> tuple[list[DataFrame], DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``least`` occurrences, a table for each length, and
    the number of words per language (``lang, total``).

    Columns: ``lang, phrase, n``, ``firsts`` and ``lasts`` (the counts of the
    phrase's first and last 1, 2, ... words), ``last`` (word), ``key``, ``head``, ``tail``.
    """
    small_batches(documents.sparkSession)
    words = _word_relation(documents)
    counts = stored(words.where("key IS NOT NULL").groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")), "phrase-word-counts")
    none = F.lit(None).cast("bigint")
    tables = [stored(counts.where(F.col("n") >= least).select(
        "lang", F.make_valid_utf8("phrase").alias("phrase"), "n", F.array("n").alias("firsts"), F.array("n").alias("lasts"),
        F.make_valid_utf8("phrase").alias("last"), "key", none.alias("head"), none.alias("tail")), "phrases")]
    relation = _texts(words.where("keys IS NOT NULL").select("keys"), _semi_join(tables[0], most_bits))
    for length in range(2, longest + 1):
        keep = _semi_join(_grouped(relation, least), most_bits, GROUP_BITS)
        head = tables[-1].select(F.col("key").alias("head"), "lang", "phrase", "firsts")
        tail = tables[-1].select(F.col("key").alias("tail"), "lasts", "last")
        tables.append(stored(_counted(relation, keep, least).join(head, "head").join(tail, "tail").select(
            "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "n", F.concat("firsts", F.array("n")).alias("firsts"),
            F.concat("lasts", F.array("n")).alias("lasts"), "last", "key", "head", "tail"), "phrases"))
        if length < longest:
            relation = _texts(relation, lambda keys, keep=keep: keep(merged(keys)))
    return tables, counts.groupBy("lang").agg(F.sum("n").alias("total"))


def _weakest_cut(length: int) -> Column:
    """Score, place and both counts of the cut into two parts with the least score."""
    def cut(k: int) -> Column:
        first, rest = F.col("firsts")[k - 1], F.col("lasts")[length - k - 1]
        wide = [x.cast("decimal(38,0)") for x in (F.lit(1000), F.col("n"), F.col("total"), first, rest)]
        score = F.call_function("div", wide[0] * wide[1] * wide[2], wide[3] * wide[4])
        return F.struct(score.alias("score"), F.lit(k).alias("k"), first.alias("l"), rest.alias("r"))

    return F.array_min(F.array(*(cut(k) for k in range(1, length))))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, listed: int = LISTED,
                 most_bits: int = MOST_FILTER_BITS) -> DataFrame:
    """The ``listed`` phrases of each language that stick together most.

    A phrase of 2 to ``longest`` words with ``a`` occurrences scores
    1000 * a * n / (l * r), rounded down, where n is the number of words of the
    language and l and r count the two parts of the cut that gives the least.  A phrase
    that never occurs but inside a longer candidate is left out.  Ties go to
    the more frequent phrase, then by its bytes.

    Null and blank texts hold no phrases; a null language is ``und``; repeated
    documents count each time.  Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    tables, totals = frequent_phrases(documents, longest, least, most_bits)
    scored = []
    for length, table in enumerate(tables[1:], 2):
        if length < longest:
            inside = tables[length].select(F.explode(F.array("head", "tail")).alias("key"), F.col("n").alias("longer"))
            table = table.join(inside.groupBy("key").agg(F.max("longer").alias("longer")), "key", "left").where("longer IS NULL OR longer < n")
        scored.append(table.join(totals, "lang").select("lang", "phrase", "n", "total", _weakest_cut(length).alias("cut")))
    every = scored[0]
    for more in scored[1:]:
        every = every.union(more)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), F.asc("phrase"))
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")
