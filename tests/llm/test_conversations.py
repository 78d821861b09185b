"""Repairs against trying every list of edits; all conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
import time
from collections import defaultdict

from marketlens.llm.conversations import ConversationRepair, repair

SOUND = re.compile("(s?(ua)+)?")


def by_search(codes: str) -> tuple[int, str]:
    """The first sound conversation that a search over all edits by cost, then alphabet, arrives at."""
    turns = [codes[k : k + 2] for k in range(0, len(codes), 2)]
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, roles = heapq.heappop(queue)
        # Only the last role and whether there is any decide what may follow.
        state = i, roles[-1:], len(roles) % 2 if "s" not in roles else -1
        if state in seen:
            continue
        seen.add(state)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        options = [(2, "I", i, role) for role in "ua"]
        if i < len(turns):
            initial, fault = turns[i]
            options.append((3, "D", i + 1, ""))
            if fault in "t.":
                late = fault == "t"
                options += [(late, "K", i + 1, initial)] if initial in "sua" else []
                options += [(2 + late, "R", i + 1, role) for role in "ua" if role != initial]
        for more, edit, after, role in options:
            if not role or re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, after, roles + role))
    raise AssertionError("every conversation can be emptied")


def test_repairs_match_a_search_over_all_edits():
    rng = random.Random(4)
    for n in [0, 1, 1, 2, 2, 3, *range(3, 12)] * 60 + [17, 33, 40] * 15:
        codes = "".join(rng.choice("uuaas?") + rng.choice("...tbd") for _ in range(n))
        assert repair(codes) == by_search(codes), codes
    assert repair("u.a.u.a.") == (0, "KKKK")


def test_very_long_conversations_take_time_in_proportion():
    rng = random.Random(6)
    codes = "".join(rng.choice("uuaas") + rng.choice(".....tbd") for _ in range(20_000))
    start = time.process_time()
    cost, edits = repair(codes)
    assert cost > 0 and len(edits) - edits.count("I") == 20_000
    assert time.process_time() - start < 120


def turns_frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string, edit string")


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 5, "assistant", "Late answer."), (2, 3, "user", "And then"), (2, 5, "assistant", "Late answer."), (2, 9, "user", " \n"),
        (3, None, None, None), (3, None, "user", "No number."), (3, 4, "robot", "Beep! \t"),
        (None, 0, "user", "No conversation."),
        (4, -(2**63), "user", "First."), (4, 2**63 - 1, "assistant", "Last."),
    ]
    repair = ConversationRepair(turns_frame(spark, [(*row, "own", "own") for row in rows]))
    report = {row.conv_id: row for row in repair.report().collect()}
    assert [tuple(report[1])[1:]] == [(0, 0, 0, 0, 0, 0, "KKK")]
    assert tuple(report[2])[1:] == (4, 1, 1, 1, 1, 7, "KKDD")
    assert tuple(report[3])[1:] == (0, 1, 0, 0, 2, 5, "DKR")
    assert tuple(report[None])[1:] == (0, 0, 0, 0, 0, 2, "KI")
    assert report[4].audit == "KK"
    turns = defaultdict(list)
    for row in sorted(repair.turns().collect(), key=lambda r: r.place):
        turns[row.conv_id].append((row.edit, row.role, row.text))
    assert turns[1] == [("K", "system", "Be kind."), ("K", "user", "Why?"), ("K", "assistant", "Because.")]
    assert turns[2] == [("K", "user", "And then"), ("K", "assistant", "Late answer.")]
    assert turns[3] == [("K", "user", "No number."), ("R", "assistant", "Beep! \t")]
    assert turns[None] == [("K", "user", "No conversation."), ("I", "assistant", "")]


def test_long_conversation_and_no_rows(spark):
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", "", "") for k in range(3000) if k != 1501]
    repair = ConversationRepair(turns_frame(spark, rows))
    report = repair.report().first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert [row.text for row in repair.turns().orderBy("place").collect()] == [
        "" if k == 1501 else f"Turn {k}." for k in range(3000)
    ]
    nothing = ConversationRepair(turns_frame(spark, rows).limit(0))
    assert nothing.report().count() == 0 and nothing.turns().count() == 0
