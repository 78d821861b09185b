"""Words of unhappy buyers against plain counting with Unicode categories, and known distances."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from marketlens.plans.complaints import low_score_words
from marketlens.sources.tables import Marketplace
from tests.tables import write_tables


def words_of(text):
    words, word = set(), ""
    for char in (text or "") + "\n":
        kind = unicodedata.category(char)[0]
        if kind == "L" or (kind == "M" and word):
            word += char
        elif word:
            words.add(word.lower())
            word = ""
    return words


def counted_plainly(reviews):
    low, high, n_low, n_high = Counter(), Counter(), 0, 0
    for r in reviews:
        words = words_of(r.review_comment_title) | words_of(r.review_comment_message)
        if words and r.review_score in (1, 2):
            low.update(words)
            n_low += 1
        if words and r.review_score in (4, 5):
            high.update(words)
            n_high += 1
    ratio = {w: low[w] / n_low / (high[w] / n_high) if n_low and high[w] else None for w in low | high}
    return {w: (low[w], high[w], ratio[w] and pytest.approx(ratio[w])) for w in ratio}


def check(spark, folder):
    got = {r.word: (r.low_reviews, r.high_reviews, r.ratio) for r in low_score_words(spark, folder).collect()}
    assert got == counted_plainly(Marketplace(spark, folder).reviews.collect())
    return got


def test_words_of_given_reviews(spark, sf_dir):
    assert check(spark, sf_dir)


def test_accents_marks_and_missing_groups(spark):
    texts = [(1, "Não chegou", "NÃO chegou!"), (2, None, "café café ́x 3dias"), (3, "neutral", None), (5, "ótimo_produto", "não"), (5, "", "!!"), (None, "x", "y")]
    reviews = [
        {"review_id": str(k), "order_id": "o", "review_score": s, "review_comment_title": t, "review_comment_message": m}
        for k, (s, t, m) in enumerate(texts)
    ]
    got = check(spark, write_tables(spark, reviews=reviews))
    assert got["não"] == (1, 1, 0.5)
    assert "café" in got and "café" in got and "dias" in got
    assert check(spark, write_tables(spark, reviews=reviews[:2]))["chegou"] == (1, 0, None)
