"""Corpus jobs over a data folder: each applies one operator to a whole table.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``),
``labels`` (``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) and
``pages`` (``page_id, url, html``) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.collocations import collocations
from reviewlens.llm.decontamination import find_items
from reviewlens.llm.mixing import mix_report
from reviewlens.llm.quality_model import classify_quality
from reviewlens.llm.quality_rules import judge_texts
from reviewlens.llm.repeats import remove_repeats
from reviewlens.llm.simhash import near_duplicates
from reviewlens.llm.token_counts import count_tokens
from reviewlens.llm.token_files import read_token_files, tokenizer_file, write_token_files
from reviewlens.llm.toxicity import classify_toxicity
from reviewlens.llm.url_filter import judge_urls
from reviewlens.llm.warc import normalise_archives, read_archives, write_archives

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes found elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the host and path rules on every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    return token_report(read_table(spark, data_dir, "documents"))


def token_report(documents: DataFrame) -> DataFrame:
    """Write token files and read back each document's place, length and checksum."""
    files = write_token_files(documents, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_texts(read_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 512)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise these and read every record back."""
    folder = write_archives(read_table(spark, data_dir, "pages"))
    return read_archives(normalise_archives(spark, folder))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return mix_report(read_table(spark, data_dir, "documents"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "cosine", "share")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of two thirds."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return classify_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), third)


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations(read_table(spark, data_dir, "documents"))
