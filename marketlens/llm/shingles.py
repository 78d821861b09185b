"""Word shingles of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
MAX_KEPT_WORDS = 200_000  # word hashes a worker keeps before it starts afresh


class WordHashes(dict):
    """Hash of a word, computed once per worker and kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


word_hashes = WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and everything else as it is."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_hashes(words: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for every run of ``width`` words in order; fewer words make one shingle, none make none."""
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    runs = len(words) - width + 1
    mixed = np.full(runs, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + runs]
    return mix(mixed)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(shingle_hashes(split_words(text)))
