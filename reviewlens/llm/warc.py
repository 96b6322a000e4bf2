"""Web pages in WARC archives: written as whole-file gzip streams, then normalised.

Spark's text writer compresses each output file as one gzip stream, from which
no record can be read alone.  The normaliser inflates such a stream once,
rewrites every record as a gzip member of its own, as the format asks for, and
writes a sidecar index of offsets, by which single records are read back.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.storage import open_store, stored
from reviewlens.session import run_folder

RECORDS_PER_FILE = 50_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: five hex digits make four of base 32."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> str:
    """Write one record per row of ``pages`` (``page_id, url, html``); return the folder.

    Of the pages with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest ``page_id`` is a response and the others are revisits that
    refer to it and leave the payload out.  Smaller payloads, repeated rows of
    that page, and payloads found only under null ids are responses too.  Null
    html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select(F.col("page_id").cast("bigint"), F.coalesce(F.translate("url", "\r\n", ""), F.lit("")).alias("url"),
                       F.coalesce("html", F.lit("")).alias("html"), base32_sha1(payload).alias("digest"))
    newest = stored(own.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-newest")
    rows = own.join(newest, "digest", "left").withColumn(
        "revisit", F.coalesce(~F.col("page_id").eqNullSafe(F.col("newest")) & F.col("newest").isNotNull(), F.lit(False)))
    block = F.when(F.col("revisit"), F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    fields = [
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), _record_id(F.col("newest"), F.col("digest")))),
        ("Refers-To-Page", F.when(F.col("revisit"), F.col("newest").cast("string"))),
        ("Page", F.col("page_id").cast("string")),
        ("Payload-Length", F.octet_length("html").cast("string")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)
    folder = run_folder(pages.sparkSession, "warc")
    # A record ends with two line breaks, which the writer puts after each row.
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))
    return folder


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Next record of an inflated stream: its fields, its head and its block; None at the end."""
    head = stream.readline()
    if not head:
        return None
    fields = {}
    while (line := stream.readline()) != b"\r\n":
        if not line:
            raise ValueError("the archive ends within a record's head")
        head += line
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    size = int(fields["content-length"])
    block = stream.read(size)
    if len(block) < size or stream.read(4) != b"\r\n\r\n":
        raise ValueError("the archive ends within a record")
    return fields, head + b"\r\n", block


def normalise_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite every ``.gz`` archive of ``folder`` with one gzip member per record.

    Each is read as a stream, so memory holds one record at a time.  Returns
    ``archive, records``; beside every archive lies ``<archive>.index`` with a
    line ``offset length record-id`` per record.  A task that runs again writes
    a new archive; only those in the table count.
    """
    target = run_folder(spark, "warc-members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                store, path = open_store(source)
                out_store, base = open_store(target)
                out_store.create_dir(base, recursive=True)
                name, at, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream, \
                        out_store.open_output_stream(f"{base}/{name}", compression=None) as out, \
                        out_store.open_output_stream(f"{base}/{name}.index") as index:
                    while record := read_record(stream):
                        fields, head, block = record
                        packer = zlib.compressobj(wbits=31)
                        member = packer.compress(head + block + b"\r\n\r\n") + packer.flush()
                        out.write(member)
                        index.write(f"{at} {len(member)} {fields['warc-record-id']}\n".encode())
                        at, count = at + len(member), count + 1
                yield pa.RecordBatch.from_pydict({"archive": [f"{target.rstrip('/')}/{name}"], "records": [count]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return stored(files.repartition(max(1, files.count())).mapInArrow(run, "archive string, records bigint"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record by its index entry: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``; a payload that doesn't have its digest is an error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = open_store(archive)
                with store.open_input_stream(f"{path}.index") as file:
                    entries = [line.split() for line in file.read().splitlines()]
                rows = []
                with store.open_input_file(path) as file:
                    for offset, length, _ in entries:
                        file.seek(int(offset))
                        fields, _, block = read_record(BytesIO(gzip.decompress(file.read(int(length)))))
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response" and digest != b32encode(
                                hashlib.sha1(block.partition(b"\r\n\r\n")[2]).digest()).decode():
                            raise ValueError(f"{archive}: the payload at {int(offset)} differs from its digest")
                        rows.append({"page_id": int(fields["page"]) if "page" in fields else None,
                                     "payload_bytes": int(fields["payload-length"]), "payload_digest": digest,
                                     "record_type": fields["warc-type"],
                                     "refers_to": int(fields["refers-to-page"]) if "refers-to-page" in fields else None})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(
        run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
