"""WARC archives: round trip of made-up pages."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode

from reviewlens.llm.storage import open_store
from reviewlens.llm.warc import normalise_archives, read_archives, write_archives

PAGES = [(1, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (9, None, "<p>same</p>"), (4, "http://c/\r\nX: y", "é\r\n\r\nWARC/1.1\r\n"),
         (5, "http://d/", None), (6, "http://e/", ""), (7, "http://f/", "z" * 300_000), (None, "http://g/", "<p>same</p>"), (8, "u", "ab"), (10, "u", "ab")]


def archived(spark, rows, min_bytes=0):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' AS digest", "1 AS revisit")
    return normalise_archives(spark, write_archives(pages.repartition(2), min_bytes))


def expected(rows, min_bytes=0):
    newest = {}
    for page, _, html in rows:
        if page is not None:
            newest[html or ""] = max(page, newest.get(html or "", page))
    for page, _, html in rows:
        data, first = (html or "").encode(), newest.get(html or "")
        revisit = first is not None and page != first and len(data) >= min_bytes
        yield (page, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
               first if revisit else None)


def test_every_page_comes_back(spark):
    key = lambda r: (r[0] is None, r[0])
    for min_bytes in (0, 3):
        got = [tuple(r) for r in read_archives(archived(spark, PAGES, min_bytes)).collect()]
        assert sorted(got, key=key) == sorted(expected(PAGES, min_bytes), key=key)


def test_each_record_is_a_gzip_member_found_by_the_index(spark):
    total = 0
    for row in archived(spark, PAGES).collect():
        store, path = open_store(row.archive)
        with store.open_input_file(path) as file:
            data = file.read()
        with store.open_input_file(f"{path}.index") as file:
            entries = [line.split() for line in file.read().decode().splitlines()]
        at = 0
        for offset, length, name in entries:
            assert int(offset) == at
            record = gzip.decompress(data[at:at + int(length)])
            assert record.startswith(b"WARC/1.1\r\n") and name.encode() in record
            at += int(length)
        assert at == len(data) and len(entries) == row.records
        total += row.records
    assert total == len(PAGES)


def test_no_pages(spark):
    assert read_archives(archived(spark, [])).collect() == []
