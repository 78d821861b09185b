"""Text quality from rules that vote, weighed by how reliable each turns out to be.

Each rule looks at one property of a text and votes for clean, for junk, or
abstains.  No rule decides alone.  Expectation-maximisation over the counts of
all vote patterns estimates how often each rule votes each way on clean and on
junk text, without any labels, and a text's posterior probability of being
clean follows from its own votes.

Everything that touches texts is built-in Spark functions.  What reaches the
driver is the number of texts per vote pattern: at most three to the power of
the number of rules, whatever the number of texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import read_table, stage, texts_by_id

WHITESPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

JUNK, ABSTAIN, CLEAN = 0, 1, 2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often and deep ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        def of_sorted(places: Column) -> Column:
            repeated = F.filter(
                places,
                lambda p, k: (F.get(places, k - 1)["hash"] == p["hash"]) | (F.get(places, k + 1)["hash"] == p["hash"]),
            )
            each = F.transform(repeated, lambda p: F.array(*[p["at"] + i for i in range(WINDOW_WORDS)]))
            return F.size(F.array_distinct(F.flatten(each)))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, of_sorted))

    def windows(all_words: Column) -> Column:
        last = F.size(all_words) - WINDOW_WORDS
        hashes = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(WINDOW_WORDS)])
        )
        return F.when(last < 1, 0).otherwise(let(hashes, covered))

    return let(words, windows)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules read, for every whole text; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WHITESPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = texts_by_id(docs, id_col, text_col).select(
        F.col("id").alias(id_col),
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_window_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("by_word"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(
            lines,
            lambda v: F.struct(
                F.size(v).cast("long").alias("n_lines"),
                (F.size(v) - F.size(F.array_distinct(v))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("by_line"),
        F.regexp_count(text, F.lit(r"\p{Lu}{3,}")).cast("long").alias("n_shouted"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]{2,}")).cast("long").alias("n_mark_runs"),
        F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,;:]?(?!\S)")).cast("long").alias("n_plain_words"),
    )
    return measured.select(id_col, "by_word.*", "n_symbols", "by_line.*", "n_shouted", "n_mark_runs", "n_plain_words")


@dataclass(frozen=True)
class Rule:
    """A vote from one measure per word (or line): clean at one limit or beyond, junk at the other, abstaining between."""

    name: str
    measure: str
    per: str
    clean: float
    junk: float
    least: int = 1  # fewer words or lines than this: abstain

    def vote(self) -> Column:
        way = 1 if self.junk > self.clean else -1
        share = way * F.col(self.measure) / F.greatest(F.col(self.per), F.lit(1))
        return (
            F.when(F.col(self.per) < self.least, ABSTAIN)
            .when(share >= way * self.junk, JUNK)
            .when(share <= way * self.clean, CLEAN)
            .otherwise(ABSTAIN)
        )


# Each sort of junk breaks several rules: what the rules agree on is what tells reliable ones from others.
RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1, 0.3, least=20),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.05, 0.3, least=4),
    Rule("shouting", "n_shouted", "n_words", 0.05, 0.3),
    Rule("mark_runs", "n_mark_runs", "n_words", 0.02, 0.2),
    Rule("plain_words", "n_plain_words", "n_words", 0.9, 0.7),
    Rule("word_length", "word_chars", "n_words", 9.0, 14.0),
)


def estimate_votes(
    patterns: dict[tuple[int, ...], int], n_rules: int, rounds: int = 100
) -> tuple[float, list[list[tuple[float, float]]]]:
    """Expectation-maximisation over vote patterns and how many texts have each.

    Returns the share of clean texts and, per rule and vote, the vote's
    probability on clean and on junk text.  The start says only which way a
    vote points.  With no texts the starting values are returned.
    """
    clean_share = 0.8
    # Junk comes in several kinds, so a junk text sets off only some of the rules.
    chances = [[(0.005, 0.3), (0.095, 0.1), (0.9, 0.6)] for _ in range(n_rules)]
    total = sum(patterns.values())
    for _ in range(rounds if total else 0):
        # One imagined text per vote and class keeps every probability above zero.
        votes = [[[1.0, 1.0] for _ in range(3)] for _ in range(n_rules)]
        clean_texts = 0.0
        for pattern, count in patterns.items():
            log_odds = math.log(clean_share / (1 - clean_share))
            log_odds += sum(math.log(chances[r][v][0] / chances[r][v][1]) for r, v in enumerate(pattern))
            clean = count / (1 + math.exp(-max(-500.0, min(500.0, log_odds))))
            clean_texts += clean
            for r, v in enumerate(pattern):
                votes[r][v][0] += clean
                votes[r][v][1] += count - clean
        clean_share = (clean_texts + 1) / (total + 2)
        chances = [
            [(c / (clean_texts + 3), j / (total - clean_texts + 3)) for c, j in rule] for rule in votes
        ]
    return clean_share, chances


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures, the posterior probability of being clean, and the verdict of every text.

    Returns one row per row of ``docs``.  ``base_failed`` marks texts under 50
    words, or with more than half of their words in repeated three-word
    windows; they are never kept.  The others are kept when being clean is at
    least as likely as not.  Null and empty texts fail the base check.
    """
    measured = stage(text_measures(docs, id_col, text_col), "text_measures")
    voted = measured.withColumns({f"vote_{rule.name}": rule.vote() for rule in rules})
    votes = [f"vote_{rule.name}" for rule in rules]
    patterns = {tuple(row[v] for v in votes): row["count"] for row in voted.groupBy(*votes).count().collect()}
    clean_share, chances = estimate_votes(patterns, len(rules))
    log_odds = F.lit(math.log(clean_share / (1 - clean_share)))
    for name, rule in zip(votes, chances, strict=True):
        weights = F.array(*[F.lit(math.log(clean / junk)) for clean, junk in rule])
        log_odds = log_odds + F.get(weights, F.col(name))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        voted.withColumn("clean_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("clean_probability") >= 0.5))
    )


def document_quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the weighed quality rules keep, with the counts behind the verdict."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "clean_probability",
    )
