"""The rules' measures against plain Python, and the verdicts on invented clean and junk texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from marketlens.llm.quality_rules import estimate_votes, judge_quality, text_measures
from tests.llm.samples import ODD_TEXTS, prose


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_equal_plain_python(spark):
    texts = [*ODD_TEXTS, "a b", "a b c", "a a a a", "a b c x a b c", prose(1, 700), prose(2, 40) * 30, "#*$%&|<> x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in text_measures(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measures(texts[r.doc_id]), texts[r.doc_id]


@pytest.fixture(scope="module")
def judged(spark):
    clean = [prose(k, 60 + 7 * k) for k in range(60)]
    symbols = [" ".join(w + "***" for w in prose(100 + k, 90).split()) for k in range(8)]
    shouted = [" ".join(w.upper() + "!!" for w in prose(200 + k, 90).split()) for k in range(8)]
    short = ["too short", "", None]
    texts = [*clean, *symbols, *shouted, *short]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in judge_quality(docs).collect()}


def test_clean_texts_stay_and_junk_goes(judged):
    assert len(judged) == 79
    assert all(judged[k].kept for k in range(60))
    assert not any(judged[k].kept for k in range(60, 79))
    assert all(judged[k].base_failed for k in range(76, 79))


def test_votes_are_estimated_from_patterns():
    share, chances = estimate_votes({(2, 2, 2): 90, (0, 0, 1): 6, (0, 0, 2): 4}, 3)
    assert 0.85 < share < 0.95
    assert chances[0][0][1] > 0.7 > 0.1 > chances[0][0][0]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs).collect() == []
    assert estimate_votes({}, 2)[0] == 0.8
