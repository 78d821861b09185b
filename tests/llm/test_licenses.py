"""License notices planted in invented texts."""

from __future__ import annotations

import random
import textwrap

from marketlens.llm.license_texts import NOTICES, TEXTS, all_templates
from marketlens.llm.licenses import CUE, WORD, NoticeScan, license_notices, stretches
from tests.llm.samples import ODD_TEXTS, prose

SCAN = NoticeScan(all_templates())


def found(text):
    return [(n.license, not n.missing and not n.added) for n in SCAN.notices(text)]


def test_every_notice_is_told_from_the_others():
    for name, text in NOTICES.items():
        for block in (text, f"{prose(1, 12)} {text} {prose(2, 9)}"):
            assert found(block) == [(name, True)]


def test_every_wording_is_found_alone_and_in_comments():
    for name, texts in all_templates().items():
        for text in texts:
            assert CUE.search(text)
            lines = textwrap.wrap(" ".join(text.split()), 50)
            for block in (text, f"{prose(3, 70)}\n" + "\n".join(f" * {line}" for line in lines) + f"\n{prose(4, 70)}"):
                assert found(block) == [(name, True)], block


def test_notices_in_documents(spark):
    texts = [f"{prose(k, 50)}\n{text}\n{prose(k, 20)}" for k, text in enumerate(NOTICES.values())]
    near = "This work is licensed under the new GNU General Public License, version 3."
    other = ["A driving license is not a notice.", near, *ODD_TEXTS]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, *other])], "doc_id long, text string, license string")
    got = {r.doc_id: r for r in license_notices(docs).collect()}
    assert {k: r.license for k, r in got.items()} == dict(enumerate(NOTICES)) | {len(texts) + 1: "GPL-3.0"}
    assert got[0].exact
    assert texts[0][got[0].block_start : got[0].block_end] == NOTICES["Apache-2.0"]
    assert (got[len(texts) + 1].added_words, got[len(texts) + 1].exact) == (["new"], False)
    assert license_notices(docs.limit(0)).collect() == []


def test_usual_forms():
    opening = TEXTS["MIT"][0]
    assert found("This file is\nlicensed under the\n    MIT License.") == [("MIT", True)]
    assert found("// SPDX-License-Identifier: BSD-2-Clause\nint x;") == [("BSD-2-Clause", True)]
    assert found(f"Copyright (c) 2031 A. Nobody\n\n{opening}, and so on") == [("MIT", True)]
    assert found("Code is under the MIT License, text is licensed under CC BY 4.0.") == [("MIT", True), ("CC-BY-4.0", True)]
    named = TEXTS["BSD-3-Clause"][0].replace("the copyright holder nor", "the Example Tools Company nor")
    assert found(named) == [("BSD-3-Clause", False)]
    assert found("under the GNU General Public License, version 9") == []


def test_same_notices_as_comparing_every_word_position():
    """Invented texts with wordings planted close together, against a search without compression."""
    wordings = [(name, WORD.findall(text.lower())) for name, texts in all_templates().items() for text in texts]
    draw = random.Random(7)
    for k in range(60):
        parts = [draw.choice([prose(k * 10 + n, draw.randint(1, 90)), " ".join(draw.choice(wordings)[1])]) for n in range(8)]
        words = " ".join(parts).split()
        places = sorted(
            (-len(w), name, at) for name, w in wordings for at in range(len(words)) if words[at : at + len(w)] == w
        )
        taken, want = set(), []
        for size, name, at in places:
            if not taken & set(range(at, at - size)):
                taken |= set(range(at, at - size))
                want.append((at, name))
        text = "\n".join(words)
        got = [(text[: n.start].count("\n"), n.license) for n in SCAN.notices(text) if not n.missing and not n.added]
        assert got == sorted(want)


def test_a_very_long_line_is_read_around_its_cues_only():
    text = f"{'a ' * 50000}licensed under the MIT License{' b' * 50000}{' license' * 3}"
    (one, two) = stretches(text)
    assert one[1] - one[0] < 20000 and two[1] == len(text)
    assert found(text) == [("MIT", True)]
