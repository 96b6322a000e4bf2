"""Text statistics against plain counts; outliers on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from reviewlens.llm.quality_rules import judge_texts

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tesu", "ra") for b in ("n", "ri", "to", "vel", "s", "mano")]


def plain(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def prose(pick, n):
    return " ".join(pick.choice(WORDS) for _ in range(n))


def test_statistics_and_outliers(documents):
    pick = random.Random(4)
    rows = [(i, prose(pick, pick.randrange(60, 300)), "web" if i % 3 else "news", "en" if i % 2 else None) for i in range(900)]
    odd = [None, "", " \n ", "a b", "x y z\n" * 40, "é ü ö " * 20 + prose(pick, 200), "a\nb\na\n\n \n \nb\tc", "one two three four one two three"]
    rows += [(2000 + i, text) for i, text in enumerate(odd)]
    symbols = " ".join(w + "#$%&<>|*" * 3 for w in prose(pick, 200).split())  # made-up junk
    rows += [(3000, symbols, "web", "en"), (3000, symbols, "web", "en"), (None, prose(pick, 100), None, None)]
    got = judge_texts(documents(rows)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for row in got:
        assert tuple(row)[1:7] == plain(texts[row.doc_id])
        assert not (row.base_failed and row.kept)
    assert [r.kept for r in got if r.doc_id == 3000] == [False, False]
    clean = [r.kept for r in got if r.doc_id is None or r.doc_id < 900]
    assert all(clean)


def test_few_documents_are_not_outliers(documents):
    pick = random.Random(5)
    got = judge_texts(documents([(1, prose(pick, 80)), (2, prose(pick, 90) + "#" * 500)])).collect()
    assert [r.kept for r in got] == [True, True]
    assert judge_texts(documents([])).collect() == []


@pytest.mark.parametrize("others", [40, 300])
def test_small_groups_are_held_against_all_documents(documents, others):
    pick = random.Random(6)
    rows = [(i, prose(pick, pick.randrange(60, 300)), "web") for i in range(others)]
    rows += [(1000 + i, prose(pick, pick.randrange(60, 300)), "rare") for i in range(5)]
    rows += [(2000 + i, prose(pick, 100) + "#$%" * 40, "rare") for i in range(8)]  # made-up junk
    got = judge_texts(documents(rows)).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(2000, 2008))


def test_repeats_count_by_text_length(documents):
    pick = random.Random(7)

    def text(n):  # two syllable words in one, so that hardly any three words recur by chance
        return " ".join(pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n))

    rows = [(i, text(pick.randrange(60, 1500))) for i in range(300)]
    line = text(15)
    rows.append((1000, f"{line}\n{text(50)}\n{line}"))  # one repeated line in a short text
    lines = [text(10) for _ in range(12)]
    rows.append((2000, "\n".join([*lines * 4, text(560)])))  # a long text with just under half its words repeated
    got = {r.doc_id: r for r in judge_texts(documents(rows)).collect()}
    assert not got[1000].base_failed and not got[2000].base_failed
    assert [i for i, r in got.items() if not r.kept] == [2000]
