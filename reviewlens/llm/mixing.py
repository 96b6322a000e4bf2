"""Mix sources to target weights out of fixed-length blocks.

The words of a source's documents, laid end to end, are packed into blocks.
Each source gets the number of slots that its target needs, spread over the
output shards by a multinomial draw.  Its slots run through its blocks by a
pseudorandom permutation of their indexes, a new one for each pass, and blocks
are joined to slots by index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewlens.llm.storage import free_names, small_batches, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 4_096
RUN_DOCUMENTS = 50_000
_WORD = re.compile(rb"[^\t-\r ]+[\t-\r ]*")


def source_targets(sizes: dict[str | None, int], share: float = SHARE, passes: int = PASSES,
                   weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take of each source: ``share`` of all words, split by weight.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``passes`` times the source's size; the excess is split again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, targets, open_sources = share * sum(sizes.values()), {}, list(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > passes * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(passes * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1: a four-round Feistel network whose
    results outside the range go through it again."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    rounds = np.random.default_rng(key).integers(1, 1 << 63, 4, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for number in rounds:
            mixed = (right + number) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(29)) >> np.uint64(17) & mask
        return left << np.uint64(half) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _draws(shards: int, seed: int):
    """Per source and shard, the slots that fall to the shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                random = np.random.default_rng([seed, row["number"]])
                counts = random.multinomial(row["slots"], np.full(shards, 1 / shards))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), row["number"])), pa.array(np.full(len(used), row["blocks"])),
                     pa.array(used), pa.array((np.cumsum(counts) - counts)[used]), pa.array(counts[used])],
                    ["number", "blocks", "shard", "first", "count"])

    return run


def _slots(seed: int):
    """Every slot with the block that fills it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slots = np.arange(row["first"], row["first"] + row["count"])
                turn, index = np.divmod(slots, row["blocks"])
                block = np.empty_like(index)
                for t in np.unique(turn):
                    key = xxh64_intdigest(f"{row['number']} {t}", seed)
                    block[turn == t] = permuted(index[turn == t], row["blocks"], key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slots), row["number"])), pa.array(block),
                     pa.array(np.full(len(slots), row["shard"])), pa.array(slots)], ["number", "block", "shard", "slot"])

    return run


def _row_keys(documents: DataFrame) -> list:
    """Keys that only equal rows share: hashes of the whole row and of its text."""
    whole = F.xxhash64(*(name for name, kind in documents.dtypes if "map<" not in kind and kind != "variant"))
    return [whole.alias("id_key"), F.xxhash64("text").alias("text_key")]


def pack_and_draw(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 11) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pack the documents into blocks and draw the mix.

    Returns three tables: the documents with their place in their source's words
    (``id_key, text_key, doc_id, number, start, size, source_size, target``);
    the pieces of documents that make up the blocks (``number, start, block,
    first, words``, ``first`` being the piece's first word in its document); and
    the slots of the mix (``number, block, shard, slot``).
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = stored(documents.select(*_row_keys(documents), F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                                    words.alias("size")), "mix-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # a row per source
    sizes = {row.source: row["size"] for row in found}
    targets, table = source_targets(sizes), []
    for number, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        blocks = -(-sizes[source] // block_words)
        slots = min(PASSES * blocks, round(targets[source] * blocks / sizes[source])) if blocks else 0
        table.append((number, source, sizes[source], targets[source], blocks, slots))
    sources = spark.createDataFrame(
        table, "number bigint, source string, source_size bigint, target double, blocks bigint, slots bigint")

    # Running totals in two steps, so that no source is summed up in one task.
    runs = max([1, *(-(-row.n // RUN_DOCUMENTS) for row in found)])
    placed = sized.join(sources.drop("blocks", "slots").withColumnRenamed("source", "name"),
                        F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "run", F.pmod(F.xxhash64("text_key", "id_key"), F.lit(runs)))
    placed.createOrReplaceTempView("mix_placed")
    packed = stored(spark.sql("""
        WITH totals AS (SELECT number, run, sum(size) AS size FROM mix_placed GROUP BY number, run),
        before AS (SELECT number, run, sum(size) OVER (PARTITION BY number ORDER BY run ROWS UNBOUNDED PRECEDING) - size AS ahead
                   FROM totals)
        SELECT p.id_key, p.text_key, p.doc_id, number, p.size, p.source_size, p.target, b.ahead + sum(p.size) OVER (
                 PARTITION BY number, run ORDER BY p.id_key, p.text_key ROWS UNBOUNDED PRECEDING) - p.size AS start
        FROM mix_placed p JOIN before b USING (number, run)"""), "mix-packed")
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    low = F.greatest(F.col("block") * block_words, F.col("start"))
    high = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    pieces = packed.where("size > 0").select("number", "start", "size", block.alias("block")).select(
        "number", "start", "block", (low - F.col("start")).alias("first"), (high - low).alias("words"))
    shards = max(1, round(sum(row[5] for row in table) / SHARD_SLOTS))
    drawn = sources.where("slots > 0").mapInArrow(
        _draws(shards, seed), "number bigint, blocks bigint, shard bigint, first bigint, count bigint")
    slots = stored(drawn.repartition("number", "shard").mapInArrow(
        _slots(seed), "number bigint, block bigint, shard bigint, slot bigint"), "mix-slots")
    return packed, pieces, slots


def _taken(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """The pieces whose block is in the mix, and how often."""
    return pieces.join(slots.groupBy("number", "block").agg(F.count("*").alias("times")), ["number", "block"])


def mix_report(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    Sizes are words; null texts have none, and null is a source of its own.
    Repeated rows are packed one after another, each on its own.
    """
    packed, pieces, slots = pack_and_draw(documents)
    taken = stored(_taken(pieces, slots).groupBy("number", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken")),
                   "mix-taken")
    place = F.when(F.col("size") > 0, F.col("start"))
    return (packed.withColumn("start", place).join(taken, ["number", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def mixed_blocks(documents: DataFrame) -> DataFrame:
    """The mix in output order: ``shard, slot, number`` (of the source) and the
    ``pieces`` of its block, each with ``doc_id``, first word and number of words."""
    packed, pieces, slots = pack_and_draw(documents)
    filled = pieces.join(packed.where("size > 0").select("number", "start", "doc_id"), ["number", "start"]).groupBy(
        "number", "block").agg(F.sort_array(F.collect_list(F.struct("start", "doc_id", "first", "words"))).alias("pieces"))
    return slots.join(filled, ["number", "block"]).select("shard", "slot", "number", "pieces")


def _words_between(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    words = _WORD.findall(text)
    return b"".join(b"".join(words[a:b]) for a, b in spans)


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of ``documents``.

    A document has a row for each pass that takes words from it, with the text
    those blocks hold: the whole text, or its words in the blocks taken.
    ``n_chars``, where present, is the length of that text.  Null and blank
    texts give no rows; each copy of a repeated row gives what its own place
    among the blocks takes.
    """
    small_batches(documents.sparkSession)
    packed, pieces, slots = pack_and_draw(documents)
    lists = _taken(pieces, slots).groupBy("number", "start").agg(
        F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("pieces"))
    names, own = documents.columns, free_names(documents, "id_key", "text_key", "picked")
    picked = stored(packed.where("size > 0").join(lists, ["number", "start"]).select(
        "id_key", "text_key", F.struct("size", "pieces").alias("picked")).toDF(*own), "mix-picked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for i, (text, picked) in enumerate(zip(batch.column("text").to_pylist(), batch.column(own[2]).to_pylist())):
                for turn in range(max(p["times"] for p in picked["pieces"])):
                    spans = [(p["first"], p["first"] + p["words"]) for p in picked["pieces"] if p["times"] > turn]
                    whole = sum(b - a for a, b in spans) == picked["size"]
                    rows.append(i)
                    texts.append(text if whole else _words_between(text.encode(), spans).decode())
            taken = batch.take(pa.array(rows, pa.int64()))
            columns = {name: taken.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.withColumns(dict(zip(own, _row_keys(documents))))
    repeated = stored(packed.where("size > 0").groupBy("id_key", "text_key").count().where("count > 1")
                      .select("id_key", "text_key").toDF(*own[:2]), "mix-repeated")
    if not repeated.isEmpty():  # one copy meets the places of all
        copies = stored(rows.join(repeated, own[:2], "left_semi").dropDuplicates(own[:2]), "mix-copies")
        rows = rows.join(repeated, own[:2], "left_anti").select(*copies.columns).union(copies)
    mixed = rows.join(picked, own[:2]).select(*names, own[2]).mapInArrow(run, documents.schema)
    return mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in names else mixed
