"""Small invented texts that the operators' tests share; none of it is real data."""

from __future__ import annotations

import random

WORDS = "the of river stone and light answer over a small garden window paper morning letter in to machine quiet".split()


def prose(seed: int, n_words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "ed", "ing"]) for _ in range(n_words)]
    return " ".join(w + "." if i % 11 == 10 else w for i, w in enumerate(words))


ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "one",
    "a b a b a b a b",
    "x" * 5000,
    "né ☃ \U0001f600 ü",
    "line one\nline one\nline two\n\nline one",
    "tab\tsplit\x0bwords\x1cnot here nor here",
    "\x00 control \x01",
]
