"""Scoring texts by masked pseudo-likelihood: every word predicted from the words on both sides.

A word's probability has two factors.  A small network sees the classes of two
words before and two after it and predicts its class; within the class the
word has its share of all occurrences in the corpus.  The logarithms of these
conditional probabilities, summed over a text, are its score.

* Word counts cover every document, and every word has its own share.  Tasks
  hold those of the most frequent words.  All others form one class; their
  shares come from the stored counts by a join, however many words there are.
* The network is trained on every document.  Each task follows the gradient
  over its own documents from common weights; the weights are then averaged
  in proportion to the words each task read, and the next round starts there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import map_texts, read_table, stage, texts_by_id
from marketlens.llm.shingles import split_words

KNOWN_WORDS = 50_000  # words at most whose shares every task holds
CLASSES = 128  # the last one holds all other words
EDGE = CLASSES  # stands before the first and after the last word
SIDES = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 4096
ROUNDS = 2
COUNTER_WORDS = 500_000  # distinct words a task counts before it hands them on


@dataclass
class Vocabulary:
    """Class and log share within the class of every known word."""

    classes: np.ndarray  # by rank, the class of all other words last
    log_shares: np.ndarray  # by rank, 0 for the others
    ranks: dict[bytes, int]
    others: int  # occurrences of all other words


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py()))
                if len(counts) > COUNTER_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The known words, the frequent ones in classes of their own and the rest in classes of like frequency."""
    # Words by the size of their count tell where to cut, so only the known ones leave the cluster.
    level = F.floor(F.log("n") * 64)
    levels = sorted(((row.level, row["count"]) for row in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    fitting = [name for (name, _), so_far in zip(levels, np.cumsum([n for _, n in levels]), strict=True) if so_far <= KNOWN_WORDS]
    known = counts.filter(level >= min(fitting, default=np.iinfo(np.int64).max)).collect()
    known.sort(key=lambda row: (-row.n, row.word))
    n = np.array([row.n for row in known], np.float64)
    occurrences = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    single = min(len(known), CLASSES // 2)
    rest = np.cumsum(n[single:]) / max(1.0, n[single:].sum())
    classes = np.concatenate([np.arange(single), single + np.minimum((rest * (CLASSES - 1 - single)).astype(int), CLASSES - 2 - single)])
    within = np.bincount(classes, n, minlength=CLASSES)
    log_shares = np.log(n / within[classes])
    names = [bytes(row.word) for row in known]
    others = occurrences - sum(row.n for row in known)
    return Vocabulary(
        np.append(classes, CLASSES - 1).astype(np.int64), np.append(log_shares, 0.0), {w: k for k, w in enumerate(names)}, others
    )


class WindowNetwork:
    """Class embeddings per side, summed and squashed, then a softmax over the classes."""

    def __init__(self, weights: np.ndarray | None = None, seed: int = 3):
        sides = len(SIDES) * (CLASSES + 1) * WIDTH
        if weights is None:
            rng = np.random.default_rng(seed)
            weights = np.concatenate([rng.normal(0, 0.1, sides + WIDTH * CLASSES), np.zeros(CLASSES)])
        self.weights = weights.astype(np.float32)
        self.embeddings = self.weights[:sides].reshape(len(SIDES), CLASSES + 1, WIDTH)
        self.output = self.weights[sides : sides + WIDTH * CLASSES].reshape(WIDTH, CLASSES)
        self.bias = self.weights[sides + WIDTH * CLASSES :]

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and class probabilities for rows of neighbouring classes."""
        hidden = np.tanh(sum(self.embeddings[k][around[k]] for k in range(len(SIDES))))
        odds = hidden @ self.output + self.bias
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        return hidden, odds / odds.sum(axis=1, keepdims=True)

    def log_chances(self, around: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each wanted class."""
        hidden = np.tanh(sum(self.embeddings[k][around[k]] for k in range(len(SIDES))))
        odds = hidden @ self.output + self.bias
        odds -= odds.max(axis=1, keepdims=True)
        own = odds[np.arange(len(wanted)), wanted]
        return own - np.log(np.exp(odds, out=odds).sum(axis=1))

    def learn(self, around: np.ndarray, wanted: np.ndarray, rate: float) -> None:
        """One step down the gradient of the log loss, summed per class over the batch."""
        hidden, error = self.forward(around)
        error[np.arange(len(wanted)), wanted] -= 1
        back = (error @ self.output.T) * (1 - hidden**2)
        step = rate / len(wanted)
        self.output -= step * (hidden.T @ error)
        self.bias -= step * error.sum(axis=0)
        for k in range(len(SIDES)):
            for d in range(WIDTH):
                self.embeddings[k, :, d] -= step * np.bincount(around[k], back[:, d], minlength=CLASSES + 1)


def neighbours(classes: np.ndarray) -> np.ndarray:
    """For every word the classes at each of SIDES; ``classes`` has two edges at either end."""
    return np.stack([classes[2 + side : len(classes) - 2 + side] for side in SIDES])


def framed(ranks: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The classes of a text's words between two edges at either end."""
    classes = np.full(len(ranks) + 4, EDGE, np.int64)
    classes[2:-2] = vocabulary.classes[ranks]
    return classes


def ranked_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text as the ranks of its words (``ranks``, four bytes each), and how often it has each of its ``others``."""

    def make() -> Callable:
        ranks, unknown = vocabulary.ranks, len(vocabulary.ranks)

        def rank(text: str | None) -> list[tuple]:
            words = split_words(text)
            found = np.fromiter((ranks.get(word, unknown) for word in words), np.int32, len(words))
            others = Counter(words[k] for k in np.flatnonzero(found == unknown).tolist())
            return [(found.tobytes(), [{"word": word, "n": n} for word, n in others.items()])]

        return rank

    return map_texts(texts, make, "ranks binary, others array<struct<word: binary, n: long>>")


def training_round(ranked: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, rate: float) -> np.ndarray:
    """The weights after every task has learned from its texts, averaged by the words each has read.

    The average is taken in the cluster, block by block; the driver receives one set of weights.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, read, held, size = WindowNetwork(weights), 0, [], 0

        def step() -> None:
            classes = np.concatenate(held)
            around, wanted = neighbours(classes), classes[2:-2]
            real = wanted != EDGE
            around, wanted = around[:, real], wanted[real]
            for start in range(0, len(wanted), BATCH):
                network.learn(around[:, start : start + BATCH], wanted[start : start + BATCH], rate)

        for batch in batches:
            for text in batch.column(0):
                ranks = np.frombuffer(text.as_py(), np.int32)
                if len(ranks):
                    held.append(framed(ranks, vocabulary))
                    size += len(ranks)
                    read += len(ranks)
                if size >= 16 * BATCH:
                    step()
                    held, size = [], 0
        if held:
            step()
        if read:
            blocks = np.array_split(network.weights.astype(np.float64) * read, 16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(16), pa.int32()), pa.array([read] * 16, pa.int64()), pa.array([b.tolist() for b in blocks])],
                ["block", "n_words", "sums"],
            )

    parts = ranked.select("ranks").mapInArrow(learn, "block int, n_words long, sums array<double>")
    each = parts.select("block", "n_words", F.posexplode("sums"))
    means = each.groupBy("block", "pos").agg((F.sum("col") / F.sum("n_words")).alias("mean")).orderBy("block", "pos")
    found = means.select("mean").toArrow().column(0).to_numpy()
    return found if len(found) else weights


def train_network(ranked: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights after ROUNDS rounds; each round reads another share of the documents, all of them once in the end."""
    weights = WindowNetwork().weights
    for turn in range(ROUNDS):
        share = ranked.filter(F.pmod(F.xxhash64("id", F.octet_length("ranks")), F.lit(ROUNDS)) == turn)
        weights = training_round(share, vocabulary, weights, rate=2.0 / (1 + turn))
    return weights


def pseudo_log_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well every whole text follows the corpus it stands in.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``,
    ``log_likelihood`` (summed over the words, 0.0 without words) and
    ``per_word`` (its mean, null without words).
    """
    texts = texts_by_id(docs, id_col, text_col)
    counts = stage(word_counts(texts), "word_counts")
    vocabulary = build_vocabulary(counts)
    # Ids may be missing or repeated, so the rows are told apart by a number of their own.
    numbered = texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text")
    ranked = stage(ranked_texts(numbered, vocabulary), "ranked_texts")
    weights = train_network(ranked, vocabulary)
    id_type = ranked.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(weights)
        for batch in batches:
            sizes, totals = [], []
            for text in batch.column(1):
                ranks = np.frombuffer(text.as_py(), np.int32)
                classes = framed(ranks, vocabulary)
                around, wanted = neighbours(classes), classes[2:-2]
                total = float(vocabulary.log_shares[ranks].sum())
                for start in range(0, len(ranks), BATCH):
                    total += float(network.log_chances(around[:, start : start + BATCH], wanted[start : start + BATCH]).sum(dtype=np.float64))
                sizes.append(len(ranks))
                totals.append(total)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "log_likelihood"])

    scored = ranked.select("id", "ranks").mapInArrow(score, f"id {id_type}, n_words long, log_likelihood double")
    scored = scored.select("id.id", "id.row", "n_words", "log_likelihood")
    # No word is hot here: each is rarer than all the known ones.
    others = ranked.select("id.row", F.inline("others")).join(counts.withColumnRenamed("n", "in_all"), "word")
    log_share = F.log(F.col("in_all") / F.lit(max(1, vocabulary.others)))
    others = others.groupBy("row").agg(F.sum(F.col("n") * log_share).alias("of_others"))
    total = F.col("log_likelihood") + F.coalesce("of_others", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"),
    )


def document_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all documents."""
    return pseudo_log_likelihood(read_table(spark, folder, "documents"))
