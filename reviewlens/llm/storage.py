"""Intermediate tables, joins on uneven keys and files in the shared results folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import run_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it again.

    Cuts the lineage, survives lost executors, and hides how the rows were
    partitioned, so that a later join shuffles both sides and adaptive
    execution can split a hot key.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Keep the batches sent to Python small, since one text can be very long."""
    if int(spark.conf.get(BATCH_ROWS)) > rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def document_keys() -> list:
    """Two hashes that tell documents apart even where ids are null or repeated."""
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given column names, changed where ``df`` has them already."""
    taken = {column.lower() for column in df.columns}
    return [next(free for i in range(len(taken) + 1) if (free := name + "_" * i) not in taken) for name in names]


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder or file, for use inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
