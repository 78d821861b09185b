"""Phrases against counting every run of words one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlens.llm.phrases import collocations
from tests.llm.samples import ODD_TEXTS


def counted_plainly(rows, least, top):
    """The expected result from all runs of up to five words of every piece."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        n = sum(c for phrase, c in own.items() if len(phrase) == 1)
        frequent = {phrase: c for phrase, c in own.items() if len(phrase) > 1 and c >= least}
        inside = {}
        for longer, c in frequent.items():
            for k in range(2, len(longer)):
                for i in range(len(longer) - k + 1):
                    part = longer[i : i + k]
                    inside[part] = max(inside.get(part, 0), c)
        found = []
        for phrase, a in frequent.items():
            if inside.get(phrase, 0) >= a:
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("group_suffixes", [1_000_000, 40])
def test_phrases_match_plain_counting(spark, group_suffixes):
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "the", "the", "a", "é", "\x1cx", "☃", "rare%d"]

    def text():
        picked = [w % rng.randrange(99) if "%" in w else w for w in rng.choices(words, k=rng.randrange(60))]
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!\x0b"]) for w in picked)

    rows = [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(300)]
    rows += [("en", "the same passage stands in very many texts here")] * 80
    rows += [("fr", t) for t in ODD_TEXTS] + [("fr", "a a a a a a a a. " * 9)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as path", "2 as word", "'x' as n")
    got = collocations(docs.repartition(5), least=8, top=30, group_suffixes=group_suffixes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == counted_plainly(rows, 8, 30)


def test_no_rows_and_no_frequent_words(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
