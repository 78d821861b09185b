"""Repairing the structure of conversations at the lowest cost.

A sound conversation is one optional system turn, then user and assistant in
turn, ending with an assistant.  Turns may be kept, given another role, deleted
or inserted.  Blank turns and repeats of an earlier turn have to go.

The turns are aligned with every length that a sound conversation could have, by
edit distance over the table of turns and wanted roles (Wagner-Fischer).  The
cheapest repair found so far limits the next ones: table cells that cannot lie on
a path as cheap are never filled (Ukkonen's band), and lengths too far from the
number of usable turns are never tried.  Of equally cheap repairs the one whose
list of edits comes first in the alphabet counts.

A conversation's edits depend only on a code of two letters per turn.  Texts are
never gathered by conversation: turns are numbered in parts of bounded length and
the edits are joined to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.rows import stage

PART_BITS = 8  # a task puts 256 turn numbers in order at a time
PIECE_TURNS = 16  # longer conversations are aligned piece by piece
OUT_ROWS = 4096

DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1  # costs; the last one for a truncated turn that stays
BLANK, REPEAT, TRUNCATED, SOUND = "b", "d", "t", "."
# What the next turn may be: anything, the first user, the next user, or an assistant.
START, FIRST_USER, USER, ASSISTANT = range(4)
AFTER = {"s": FIRST_USER, "u": ASSISTANT, "a": USER}
COMPLETE = (START, USER)


def least_cost(extra: int) -> int:
    """What it takes to make up for ``extra`` wanted turns (or, below zero, for turns too many)."""
    return INSERT * extra if extra >= 0 else -DELETE * extra


def align(turns: list[str], wanted: str, limit: float) -> tuple[int, str] | None:
    """The cheapest edits, by cost and alphabet, that turn the coded ``turns`` into ``wanted`` roles within ``limit``."""
    usable = [turn[1] in (TRUNCATED, SOUND) for turn in turns]
    excess = len(wanted) - sum(usable)
    room = limit - DELETE * (len(turns) - sum(usable))
    # How far wanted roles may run ahead of usable turns on a path within the limit.
    ahead = [d for d in range(-sum(usable), len(wanted) + 1) if least_cost(d) + least_cost(excess - d) <= room]
    if not ahead:
        return None
    size, never = len(wanted), float("inf")
    below = [never] * (size + 2)
    table = [below]
    left = sum(usable)
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            left -= usable[i]
        row = [never] * (size + 2)
        for j in range(min(size, left + ahead[-1]), max(0, left + ahead[0]) - 1, -1):
            cost = 0 if i == len(turns) and j == size else never
            if j < size and wanted[j] != "s":
                cost = min(cost, INSERT + row[j + 1])
            if i < len(turns):
                cost = min(cost, DELETE + below[j])
                if usable[i] and j < size and (wanted[j] == turns[i][0] or wanted[j] != "s"):
                    own = (turns[i][1] == TRUNCATED) * UNFINISHED + (wanted[j] != turns[i][0]) * REROLE
                    cost = min(cost, own + below[j + 1])
            row[j] = cost
        table.append(row)
        below = row
    table.reverse()
    if table[0][0] > limit or table[0][0] == never:
        return None
    edits, i, j = [], 0, 0
    while i < len(turns) or j < size:
        cost = table[i][j]
        if i < len(turns) and cost == DELETE + table[i + 1][j]:
            edits.append("D")
            i += 1
        elif j < size and wanted[j] != "s" and cost == INSERT + table[i][j + 1]:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if wanted[j] == turns[i][0] else "R")
            i, j = i + 1, j + 1
    return table[0][0], "".join(edits)


@lru_cache(maxsize=100_000)
def ways(codes: str, before: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits of a piece for every state it can end in, from the state ``before`` it."""
    turns = [codes[k : k + 2] for k in range(0, len(codes), 2)]
    usable = sum(turn[1] in (TRUNCATED, SOUND) for turn in turns)
    best: dict[int, tuple[int, str]] = {}
    forced = DELETE * (len(turns) - usable)
    openings = [""] + ["s"] * (before == START and any(turn[0] == "s" for turn in turns))
    ends = COMPLETE if last else range(4)
    # A state that is dearer to reach may still save deleting a system turn in the next piece.
    slack = 0 if last else DELETE
    # Lengths by their distance from the number of usable turns, until none can be as cheap as what is found.
    for distance in range(usable + len(turns) + 5):
        tried = False
        for length in {usable - distance, usable + distance}:
            cheapest = forced + least_cost(length - usable)
            worst = max((best[e][0] if e in best else float("inf")) for e in (USER, ASSISTANT) if e in ends)
            if length < 0 or cheapest > worst + slack and distance > 2:
                continue
            tried = True
            for opening in openings:
                if len(opening) > length:
                    continue
                pairs = "au" if before == ASSISTANT else "ua"
                wanted = (opening + pairs * (length // 2 + 1))[:length]
                after = AFTER[wanted[-1]] if wanted else before
                if after in ends:
                    found = align(turns, wanted, best[after][0] if after in best else float("inf"))
                    if found and (after not in best or found < best[after]):
                        best[after] = found
        if not tried:
            break
    return best


def repair(codes: str) -> tuple[int, str]:
    """Cost and edits (D, I, K or R in order) of the cheapest repair of a coded conversation."""
    step = 2 * PIECE_TURNS
    pieces = [codes[k : k + step] for k in range(0, len(codes), step)] or [""]
    agreed, states = [], {START: (0, "")}
    for k, piece in enumerate(pieces):
        best: dict[int, tuple[int, str]] = {}
        for before, (cost, edits) in states.items():
            for after, (more, further) in ways(piece, before, k == len(pieces) - 1).items():
                found = cost + more, edits + further
                best[after] = min(best.get(after, found), found)
        # What all open repairs begin with needs no more comparing.
        common = commonprefix([edits for _, edits in best.values()])
        agreed.append(common)
        states = {after: (cost, edits[len(common) :]) for after, (cost, edits) in best.items()}
    cost, edits = min(states[end] for end in COMPLETE if end in states)
    return cost, "".join(agreed) + edits


def edited_turns(parts: list[dict], edits: str) -> Iterator[tuple[int, str, int | None, int | None, str | None]]:
    """(place, edit, part, number in the part, new role) of every turn that is left after the edits."""
    turns = ((part["part"], k // 2, part["codes"][k]) for part in parts for k in range(0, len(part["codes"]), 2))
    place, user = 0, True
    for edit in edits:
        part, at, initial = (None, None, None) if edit == "I" else next(turns)
        if edit == "D":
            continue
        yield place, edit, part, at, None if edit == "K" else "user" if user else "assistant"
        user = initial == "s" and edit == "K" or not user
        place += 1


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


class ConversationRepair:
    """The cheapest repair of every conversation in a table of turns.

    Turns count in the order of their numbers, those without a number first;
    turns of one number go by role and text.  A null role or text is empty.  A
    role that begins with none of ``s``, ``u`` and ``a`` cannot be kept.  Rows
    without a conversation id form one conversation.
    """

    def __init__(
        self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
    ):
        self.id_col = id_col
        turn = F.col(turn_col).cast("long").alias("turn")
        part = F.coalesce(F.shiftright(turn, PART_BITS), F.lit(-(2**63)))
        rows = turns.select(F.col(id_col).alias("id"), turn, part.alias("part"), text_of(role_col).alias("role"), text_of(text_col).alias("text"))
        same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
        rows = rows.withColumn("again", F.row_number().over(same) > 1)
        fault = (
            F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
            .when(F.col("again"), REPEAT)
            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
            .otherwise(SOUND)
        )
        initial = F.substring("role", 1, 1)
        code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
        in_order = Window.partitionBy("id", "part").orderBy(F.asc_nulls_first("turn"), "role", "text", "again")
        rows = rows.select("id", "part", (F.row_number().over(in_order) - 1).alias("at"), "turn", "role", "text", code.alias("code"))
        self.rows = stage(rows, "conversation_turns")
        codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "code"))), lambda t: t["code"]), "")
        parts = self.rows.groupBy("id", "part").agg(
            codes.alias("codes"), F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("numbers")
        )
        span = F.max("last").cast("decimal(20,0)") - F.min("first").cast("decimal(20,0)") + 1 - F.sum("numbers")
        conversations = parts.groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("part", "codes"))).alias("parts"), F.least(F.coalesce(span, F.lit(0)), F.lit(2**63 - 1)).cast("long").alias("gaps")
        )
        self.conversations = stage(conversations, "conversation_codes")

    def _map(self, function, columns: str) -> DataFrame:
        """Rows of ``function(parts)`` for every conversation, behind its ``id`` and ``gaps``."""
        schema = f"id {self.conversations.schema['id'].dataType.simpleString()}, gaps long, {columns}"
        arrow = to_arrow_schema(StructType.fromDDL(schema))

        def results(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
            for batch in batches:
                for key, parts, gaps in zip(*(batch.column(k) for k in range(3)), strict=True):
                    for row in function(parts.as_py()):
                        yield key.as_py(), gaps.as_py(), *row

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = []
            for row in results(batches):
                held.append(row)
                if len(held) == OUT_ROWS:
                    yield packed(held)
                    held = []
            if held:
                yield packed(held)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow)

        return self.conversations.select("id", "parts", "gaps").mapInArrow(run, schema)

    def report(self) -> DataFrame:
        """One row per conversation: its faults, and the cost and edits of its repair.

        ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` and
        ``truncated`` count turns by their first fault, ``illegal`` neighbours
        that may not follow each other.  ``audit`` has one letter per edit.
        """

        def judge(parts: list[dict]) -> Iterator[tuple]:
            codes = "".join(part["codes"] for part in parts)
            roles, faults = codes[::2], codes[1::2]
            illegal = sum(roles[k : k + 2] not in ("su", "ua", "au") for k in range(len(roles) - 1))
            yield faults.count(BLANK), faults.count(REPEAT), faults.count(TRUNCATED), illegal, *repair(codes)

        columns = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
        return self._map(judge, columns).withColumnRenamed("id", self.id_col)

    def turns(self) -> DataFrame:
        """The repaired conversations, one row per turn: ``place`` from 0, ``edit``, ``role`` and ``text``."""

        def edit(parts: list[dict]) -> Iterator[tuple]:
            return edited_turns(parts, repair("".join(part["codes"] for part in parts))[1])

        edits = self._map(edit, "place long, edit string, part long, at int, new_role string").drop("gaps")
        own = self.rows.select(F.col("id").alias("of"), F.col("part").alias("own_part"), F.col("at").alias("own_at"), "role", "text")
        same = F.col("id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("own_part")) & (F.col("at") == F.col("own_at"))
        role = F.coalesce("new_role", "role").alias("role")
        return edits.join(own, same, "left").select(F.col("id").alias(self.id_col), "place", "edit", role, text_of("text").alias("text"))
