"""License notices found by how well a template helps to compress the text around them.

Stretches of words that speak of licensing are candidate blocks.  Each block is
compressed once alone and once with every template as the dictionary of the
compressor.  Text that repeats a template nearly vanishes with that dictionary,
whatever stands around it, and templates that save enough are tried in order of
the bytes they save.  A template is then confirmed by its wording: all its words
must stand in the block in order, but for a small share, and the exact
differences are reported.  Blocks are made of words alone, so line breaks,
comment signs and letter case make no difference.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.license_texts import all_templates
from marketlens.llm.rows import map_texts, read_table, texts_by_id

# Every template holds at least one word with a cue.
CUE = re.compile(r"licen[sc]|copyright|redistribut|hereby|creative|gpl|cc0|public domain|unencumbered", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
REACH = 8000  # characters read on either side of a cue, several times the longest template
SHORT_WORDS = 60  # templates up to this length are looked for in short blocks
MAX_MISSING = 0.1  # share of the template's words that a notice may lack, never one with a digit
MAX_ADDED = 0.2  # other words between them, as a share of the template's words
MIN_SAVED = 0.4  # share of the bytes a template saves on itself that it must save on a block
LEVEL = 3


class Notice(NamedTuple):
    """A license notice: places of its first and last character, license, bytes saved and differing words."""

    start: int
    end: int
    license: str
    saved: int
    missing: list[str]
    added: list[str]


@dataclass
class Template:
    license: str
    words: list[str]
    compressor: zstandard.ZstdCompressor
    least: float  # bytes it must save


class NoticeScan:
    """Finds the notices of a text; built once per task."""

    def __init__(self, wordings: Mapping[str, Sequence[str]]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        templates = [self._template(name, text) for name, texts in wordings.items() for text in texts]
        short = [t for t in templates if len(t.words) <= SHORT_WORDS]
        long = [t for t in templates if len(t.words) > SHORT_WORDS]
        # Any notice fits into a stretch of this many words.
        self.sizes = [(int(max(len(t.words) for t in group) * (1 + MAX_ADDED)) + 1, group) for group in (short, long) if group]

    def _template(self, name: str, text: str) -> Template:
        words = WORD.findall(text.lower())
        data = " ".join(words).encode()
        primer = zstandard.ZstdCompressionDict(data.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primer.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=primer)
        return Template(name, words, compressor, MIN_SAVED * (len(self.plain.compress(data)) - len(compressor.compress(data))))

    def notices(self, text: str | None) -> list[Notice]:
        """All notices in order.  Of wordings that overlap, the one with the most words counts."""
        found = []
        for start, end in stretches(text or ""):
            spans = [(m.start() + start, m.end() + start) for m in WORD.finditer(text[start:end])]
            words = [text[a:b].lower() for a, b in spans]
            cues = [k for k, word in enumerate(words) if CUE.search(word)]
            for size, templates in self.sizes:
                for first in blocks(cues, size, len(words)):
                    for saved, template, at, last, missing, added in self._confirmed(words[first : first + 2 * size], templates):
                        a, b = spans[first + at][0], spans[first + last][1]
                        b += text[b : b + 1] == "."
                        rank = (-(len(template.words) - len(missing)), len(missing) + len(added), -saved, template.license, a)
                        found.append((rank, Notice(a, b, template.license, saved, missing, added)))
        kept: list[Notice] = []
        for _, notice in sorted(found):
            place = bisect_left(kept, notice.start, key=lambda n: n.start)
            free_before = place == 0 or kept[place - 1].end <= notice.start
            if free_before and (place == len(kept) or notice.end <= kept[place].start):
                kept.insert(place, notice)
        return kept

    def _confirmed(self, words: list[str], templates: list[Template]) -> Iterator[tuple]:
        """Confirmed templates of a block.

        A notice hides another one that is worded alike, because the second
        compresses well without any template.  Confirmed notices are therefore
        blanked out and the rest is looked at again.
        """
        words, again = list(words), True
        while again:
            data = " ".join(filter(None, words)).encode("utf-8", "surrogatepass")
            alone = len(self.plain.compress(data))
            saved = [(alone - len(t.compressor.compress(data)), k) for k, t in enumerate(templates)]
            # A license that saves enough with one wording is compared with all of its wordings.
            likely = {templates[k].license for less, k in saved if less >= templates[k].least}
            done = []
            for less, k in sorted(saved, reverse=True):
                if templates[k].license in likely:
                    for at, last, missing, added in wording_places(templates[k].words, words):
                        yield less, templates[k], at, last, missing, added
                        done.append((at, last + 1))
            for at, end in done:
                words[at:end] = [""] * (end - at)
            again = bool(done)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the parts of a text within reach of a cue; parts that touch are one."""
    start = end = None
    for cue in CUE.finditer(text):
        if end is not None and cue.start() - REACH > end:
            yield start, end
            start = None
        start = max(cue.start() - REACH, 0) if start is None else start
        end = min(cue.end() + REACH, len(text))
    if start is not None:
        yield start, end


def blocks(cues: list[int], size: int, n_words: int) -> list[int]:
    """First words of the blocks of ``2 * size`` words that hold a cue.

    Blocks start every ``size`` words, so any ``size`` words in a row lie in one block.
    """
    starts = {start for cue in cues for start in (cue // size * size, (cue // size - 1) * size) if start >= 0}
    return sorted(start for start in starts if start < n_words)


def wording_places(template: list[str], words: list[str]) -> Iterator[tuple[int, int, list[str], list[str]]]:
    """(first word, last word, words missing, words added) wherever ``words`` repeat the template closely enough.

    The longest run of words in common shows where a notice lies; what stands
    before and after it is searched again.
    """
    todo = [(0, len(words))]
    matcher = SequenceMatcher(None, template, words, autojunk=False)
    room = int(len(template) * MAX_ADDED)
    while todo:
        low, high = todo.pop()
        run = matcher.find_longest_match(0, len(template), low, high)
        if run.size * (2 + room) < len(template) * (1 - MAX_MISSING):
            continue
        first = max(run.b - run.a - room, low)
        last = min(run.b + len(template) - run.a + room, high)
        runs = [r for r in SequenceMatcher(None, template, words[first:last], autojunk=False).get_matching_blocks() if r.size]
        missing, at = [], 0
        for r in runs:
            missing += template[at : r.a]
            at = r.a + r.size
        missing += template[at:]
        added = [w for one, two in zip(runs, runs[1:], strict=False) for w in words[first + one.b + one.size : first + two.b]]
        close = len(missing) <= int(MAX_MISSING * len(template)) and len(added) <= room
        if close and not any(c.isdigit() for word in missing for c in word):
            begin, end = first + runs[0].b, first + runs[-1].b + runs[-1].size
            yield begin, end - 1, missing, added
        else:
            begin, end = run.b, run.b + run.size
        todo += [(low, begin), (end, high)]


def license_notices(
    docs: DataFrame, wordings: Mapping[str, Sequence[str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License notices in every whole text, one row per notice.

    Returns ``id_col``, ``block_start`` and ``block_end`` (characters),
    ``license``, ``bytes_saved``, ``missing_words`` and ``added_words``
    against the template, and ``exact``.  Texts without a notice, null texts
    among them, have no row; a row that is repeated reports its notices again.
    ``wordings`` gives the templates of each license.
    """
    templates = wordings or all_templates()

    def make() -> Callable:
        return NoticeScan(templates).notices

    schema = (
        "block_start long, block_end long, license string, bytes_saved long, "
        "missing_words array<string>, added_words array<string>"
    )
    found = map_texts(texts_by_id(docs, id_col, text_col), make, schema)
    exact = (F.size("missing_words") == 0) & (F.size("added_words") == 0)
    return found.withColumnRenamed("id", id_col).withColumn("exact", exact)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, folder, "documents"))
