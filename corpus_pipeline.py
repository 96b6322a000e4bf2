"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; its result is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.decontamination import decontaminate
from reviewlens.llm.jobs import read_table, token_report
from reviewlens.llm.mixing import mix_documents
from reviewlens.llm.quality_model import keep_good_documents
from reviewlens.llm.simhash import drop_near_duplicates
from reviewlens.llm.storage import stored


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mix_documents(docs)


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and report each document's place in them."""
    return token_report(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
    ("token files", token_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``data_dir``; returns the last one's report."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
