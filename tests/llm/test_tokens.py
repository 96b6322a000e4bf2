"""Token counts and token files against the tokenizer applied to whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from reviewlens.llm.token_counts import count_tokens, load_tokenizer
from reviewlens.llm.token_files import EliasFano, read_token_files, tokenizer_file, write_token_files

# Made-up texts with odd white space, special tokens, contractions and several scripts.
TEXTS = ["", None, " ", "\n\n", "Hello world", "  two  spaces ", "it's we'll  DON'T\tstop\r\n\r\nnow", "a\u00a0 b\u2003  c\x1c  d \x85 e",
         "end<|endoftext|>more <|endoftext|>", "ΑΣ ΣΑΣ İstanbul e\u0301 \u0301x", "ÜNİVERSİTESİ, TEMSİLCİSİ. İ! ÇOK; Ǆ? ŉ, ΐ.", "数字123 漢字 かな  テスト", "👩‍👩‍👧 ok!!! ...", "x" * 5000,
         "word " * 3000, "<|startoftext|>a", "tab\tnew\nline \x0b\x0c end   "]


def whole(path, text):
    return load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_counts_are_those_of_the_whole_text(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r.doc_id: r for r in count_tokens(documents(list(enumerate(TEXTS))), path).collect()}
    for i, text in enumerate(TEXTS):
        expected = len(whole(path, text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), expected, expected > 512)


def test_files_give_back_every_document_in_order(documents):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(7 * i - 20, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (3, "Same id"), (3, "Same id")]
    files = write_token_files(documents(rows), path)
    got = read_token_files(files).collect()
    ids = {i: [*whole(path, text), 1] for i, text in rows}
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in got) == sorted((i is not None, i or 0) for i, _ in rows)
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == at and row.n_tokens == len(ids[row.doc_id])
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(ids[row.doc_id], "<u4").tobytes())
        at += row.n_tokens
    order = [r.doc_id for r in sorted(got, key=lambda r: r.start) if r.doc_id is not None]
    assert order == sorted(order)


def test_empty_tables(documents):
    assert count_tokens(documents([]), tokenizer_file("byte_bpe_50k.json")).collect() == []
    assert read_token_files(write_token_files(documents([]), tokenizer_file("word_bpe_49k.json"))).collect() == []


@pytest.mark.parametrize("numbers", [[], [0], [5, 5, 5], [-(1 << 63), -4, 0, 9], list(range(0, 3000, 7)), [0] * 99 + [1 << 40]])
def test_elias_fano_round_trip(numbers):
    sequence, end = EliasFano.from_bytes(EliasFano.encode(np.array(numbers, np.int64)).to_bytes())
    assert sequence.numbers().tolist() == numbers
    assert [sequence[i] for i in range(len(numbers))] == numbers
    assert end == len(EliasFano.encode(np.array(numbers, np.int64)).to_bytes())


def test_elias_fano_takes_little_space():
    numbers = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert len(EliasFano.encode(numbers).to_bytes()) < 2 * len(numbers)
