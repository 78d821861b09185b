"""The language model's scores on invented texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from marketlens.llm import pseudo_likelihood
from marketlens.llm.pseudo_likelihood import CLASSES, WindowNetwork, build_vocabulary, pseudo_log_likelihood, word_counts
from tests.llm.samples import ODD_TEXTS, prose


def test_shares_within_classes_sum_to_one(spark):
    texts = spark.createDataFrame([(prose(k, 400),) for k in range(20)], "text string")
    counts = word_counts(texts)
    assert {bytes(r.word).decode(): r.n for r in counts.collect()} == Counter(w for k in range(20) for w in prose(k, 400).split())
    vocabulary = build_vocabulary(counts)
    shares = np.zeros(CLASSES)
    for rank in vocabulary.ranks.values():
        shares[vocabulary.classes[rank]] += np.exp(vocabulary.log_shares[rank])
    assert np.allclose(shares[shares > 0], 1)


def test_the_network_learns_from_both_sides():
    """The middle class is the sum of its neighbours: neither side alone tells it."""
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 4, (2, 40_000))
    around = np.stack([np.full(40_000, CLASSES), left, right, np.full(40_000, CLASSES)])
    wanted = (left + right) % 4
    network = WindowNetwork()
    for _ in range(30):
        for k in range(0, 40_000, 500):
            network.learn(around[:, k : k + 500], wanted[k : k + 500], 1.0)
    assert (network.forward(around)[1].argmax(axis=1) == wanted).mean() > 0.9


def test_scores_equal_a_plain_calculation(spark, monkeypatch):
    weights = WindowNetwork(seed=5).weights * 7
    monkeypatch.setattr(pseudo_likelihood, "train_network", lambda *_: weights)
    texts = [prose(k, 20 + k) for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(word for text in texts for word in text.lower().split())
    vocabulary, network = build_vocabulary(word_counts(docs)), WindowNetwork(weights)
    class_of = {word: int(vocabulary.classes[vocabulary.ranks[word.encode()]]) for word in counts}
    in_class = Counter()
    for word, n in counts.items():
        in_class[class_of[word]] += n
    for row in pseudo_log_likelihood(docs).collect():
        words = texts[row.doc_id].lower().split()
        framed = [CLASSES, CLASSES, *[class_of[word] for word in words], CLASSES, CLASSES]
        total = 0.0
        for k, word in enumerate(words):
            around = [framed[k], framed[k + 1], framed[k + 3], framed[k + 4]]
            hidden = np.tanh(sum(network.embeddings[side][c].astype(float) for side, c in enumerate(around)))
            odds = np.exp(hidden @ network.output + network.bias)
            total += np.log(odds[class_of[word]] / odds.sum()) + np.log(counts[word] / in_class[class_of[word]])
        assert np.isclose(row.log_likelihood, total, rtol=1e-4)


def test_ordered_text_scores_above_the_same_words_shuffled(spark):
    rng = random.Random(4)
    cycle = [f"w{k}" for k in range(12)]
    ordered = [" ".join(cycle[(s + k) % 12] for k in range(400)) for s in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), 400)) for t in ordered[:3]]
    texts = [*ordered, *shuffled, *ODD_TEXTS]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in pseudo_log_likelihood(docs).collect()}
    assert len(got) == len(texts)
    assert min(got[k].per_word for k in range(60)) > max(got[k].per_word for k in range(60, 63))
    assert (got[63].n_words, got[63].log_likelihood, got[63].per_word) == (0, 0.0, None)
    assert pseudo_log_likelihood(docs.limit(0)).collect() == []


def test_words_beyond_the_known_ones_keep_their_own_share(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "KNOWN_WORDS", 2)
    texts = ["the and " * 30, *["the nine and"] * 9, "the once and", "the once and".replace("once", "single")]
    docs = spark.createDataFrame([(None if k == 3 else 7, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = sorted(r.log_likelihood for r in pseudo_log_likelihood(docs).collect() if r.n_words == 3)
    assert len(got) == 11
    assert np.allclose(got[:2], got[0]) and np.allclose(got[2:], got[0] + np.log(9))
