"""Repair of conversations whose turns were lost, repeated, cut or given a wrong role.

A repaired conversation may begin with a system turn, then user and assistant
take turns, and the assistant speaks last. Each turn is kept (``K``), given the
other role (``R``) or deleted (``D``), and empty turns may be inserted (``I``).
Of all cheapest edits, the one whose letters come first in ASCII order counts.

The edits are found by divide and conquer, as Hirschberg aligns sequences: what
has been written so far matters only through one of four states, so the cheapest
costs of a beginning and of an ending are four numbers each. They meet in the
middle, the state with the least sum is the crossing, and both halves are solved
alone. This needs memory for the turns' codes, one byte each, and for no table.

The same holds for halves in different tasks. Turns are dealt out by ranges in
their order, so a very long conversation lies in several tasks; only the four
by four costs of each part are combined before the parts are repaired alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.session import checkpoint

KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
NEVER = 1 << 60

# What was written last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The state that user and assistant turns lead to, and the edits that complete a conversation.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {"su", "ua", "au"}

FAULTS = ("fine", "truncated", "blank", "duplicate")
PART = "conv_id long, part long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"


class Moves(NamedTuple):
    """The best edits of some turns between each two states.

    ``order`` ranks the end states that a start state reaches by their edits'
    letters. None of these edits is the beginning of another, as all end with a
    turn and have equally many, so letters that follow never change the order.
    """

    costs: tuple[tuple[int, ...], ...]
    order: tuple[tuple[int, ...], ...]


def _turn_edits(initial: str, fault: str, start: int) -> dict[int, tuple[int, str]]:
    """Cheapest edits of one turn, with the insertions before it, by end state."""
    options, state = [], start
    left = LEFT_TRUNCATED if fault == "truncated" else 0
    for inserted in range(3):
        spent, letters = INSERT * inserted, "I" * inserted
        options.append((state, spent + DELETE, letters + "D"))
        if fault in ("fine", "truncated"):
            options.append((NEXT[state], spent + REROLE + left, letters + "R"))
            role = INITIALS.get(initial)
            if role == NEXT[state] or (role == SYSTEM and state == START):
                options.append((role, spent + KEEP + left, letters + "K"))
        state = NEXT[state]
    return {end: min(o[1:] for o in options if o[0] == end) for end in {o[0] for o in options}}


# One byte names a turn's initial and fault.
CODES = {kind: k for k, kind in enumerate(product((*INITIALS, ""), FAULTS))}
EDITS = [[_turn_edits(initial, fault, start) for start in STATES] for initial, fault in CODES]


def _ranked(keys: list) -> tuple[int, ...]:
    places = {k: p for p, k in enumerate(sorted(set(keys)))}
    return tuple(places[k] for k in keys)


def _turn_moves(edits: list[dict[int, tuple[int, str]]]) -> Moves:
    full = [[row.get(end, (NEVER, "")) for end in STATES] for row in edits]
    return Moves(tuple(tuple(cost for cost, _ in row) for row in full), tuple(_ranked([letters for _, letters in row]) for row in full))


TURNS = [_turn_moves(e) for e in EDITS]
NO_TURNS = Moves(tuple(tuple(0 if s == t else NEVER for t in STATES) for s in STATES), ((0,) * 4,) * 4)


def joined(first: Moves, second: Moves) -> Moves:
    """The best edits of turns that follow one another."""
    costs, order = [], []
    for s in STATES:
        best = [min((first.costs[s][m] + second.costs[m][t], first.order[s][m], second.order[m][t]) for m in STATES) for t in STATES]
        costs.append(tuple(min(b[0], NEVER) for b in best))
        order.append(_ranked([b[1:] for b in best]))
    return Moves(tuple(costs), tuple(order))


def moves(codes: bytes) -> Moves:
    """The best edits of a run of turns between each two states."""
    return reduce(joined, (TURNS[c] for c in codes), NO_TURNS)


def _forward(codes: bytes, start: int) -> list[tuple[int, int]]:
    """Cost and rank of the best edits from ``start`` to each state."""
    reached = [(0 if s == start else NEVER, 0) for s in STATES]
    for turn in (TURNS[c] for c in codes):
        best = [min((reached[m][0] + turn.costs[m][t], reached[m][1], turn.order[m][t]) for m in STATES) for t in STATES]
        reached = list(zip((min(b[0], NEVER) for b in best), _ranked([b[1:] for b in best])))
    return reached


def _backward(codes: bytes, end: int) -> list[int]:
    """Least cost from each state to ``end``."""
    costs = [0 if s == end else NEVER for s in STATES]
    for turn in (TURNS[c] for c in reversed(codes)):
        costs = [min(turn.costs[s][t] + costs[t] for t in STATES) for s in STATES]
    return costs


def edits(codes: bytes, start: int, end: int) -> str:
    """Letters of the best edits that lead from one state to another."""
    return _remembered(codes, start, end) if len(codes) <= 16 else _halves(codes, start, end)


def _halves(codes: bytes, start: int, end: int) -> str:
    if len(codes) < 2:
        return EDITS[codes[0]][start][end][1] if codes else ""
    left, right = codes[: len(codes) // 2], codes[len(codes) // 2 :]
    before, ahead = _forward(left, start), _backward(right, end)
    crossing = min(STATES, key=lambda m: (before[m][0] + ahead[m], before[m][1]))
    return edits(left, start, crossing) + edits(right, crossing, end)


_remembered = lru_cache(maxsize=100_000)(_halves)


def last_state(reached: Iterable[tuple[int, int]]) -> int:
    """The state after the last turn from which the whole conversation costs least."""
    return min((cost + INSERT * len(CLOSING[s]), rank, s) for s, (cost, rank) in enumerate(reached))[2]


def coded_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their fault, in order and dealt out by ranges of it.

    The first fault counts: ``blank``, ``duplicate`` (role and text stood in an
    earlier turn) or ``truncated`` (no closing mark at the end).
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copy = F.expr("row_number() over (partition by conv_id, role, digest order by turn nulls first)")
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("fine")
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    dealt = turns.withColumn("copy", copy).repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """One conversation after the other, as far as this task holds it."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        ids = batch["conv_id"].to_pylist()
        begin = 0
        for at in range(1, len(ids) + 1):
            if at == len(ids) or ids[at] != ids[begin]:
                if held and ids[begin] != current:
                    yield current, pa.Table.from_batches(held)
                    held = []
                current = ids[begin]
                held.append(batch.slice(begin, at - begin))
                begin = at
    if held:
        yield current, pa.Table.from_batches(held)


def _codes(roles: list[str], faults: list[str]) -> bytes:
    return bytes(CODES[r[:1] if r[:1] in INITIALS else "", f] for r, f in zip(roles, faults))


def _borders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What other tasks must know of this task's first and last conversation."""
    found = []
    for conv, turns in _parts(batches):
        # Conversations between the first and the last one lie in this task alone.
        found[1:] = [(conv, turns.drop_columns("text"))]
    for conv, turns in found:
        roles, known = turns["role"].to_pylist(), [t for t in turns["turn"].to_pylist() if t is not None]
        best = moves(_codes(roles, turns["fault"].to_pylist()))
        row = {"conv_id": conv, "part": TaskContext.get().partitionId(), "costs": sum(best.costs, ()), "ranks": sum(best.order, ())}
        row |= {"role": roles[-1], "least": min(known, default=None), "most": max(known, default=None)}
        yield pa.RecordBatch.from_pylist([row], schema=_BORDER)


_BORDER = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64())), ("role", pa.string()), ("least", pa.int64()), ("most", pa.int64())]
)


class Place(NamedTuple):
    """Where a part of a conversation stands: the states around it and what came before."""

    start: int = START
    end: int | None = None  # None where the conversation ends with this part
    role: str | None = None
    turn: int | None = None


def _places(borders: list) -> dict[tuple[int, int], Place]:
    """The place of each part of those conversations that lie in several tasks."""
    by_conv: dict[int, list] = {}
    for row in sorted(borders, key=lambda r: r.part):
        by_conv.setdefault(row.conv_id, []).append(row)
    square = lambda flat: tuple(tuple(flat[k : k + 4]) for k in range(0, 16, 4))
    places = {}
    for conv, rows in by_conv.items():
        if len(rows) > 1:
            reached = [NO_TURNS]
            for row in rows:
                reached.append(joined(reached[-1], Moves(square(row.costs), square(row.ranks))))
            # Backwards from the end: the best way to each crossing decides the one before it.
            state = last_state(zip(reached[-1].costs[START], reached[-1].order[START]))
            for k in range(len(rows) - 1, -1, -1):
                costs, before = square(rows[k].costs), reached[k]
                start = min(STATES, key=lambda m: (before.costs[START][m] + costs[m][state], before.order[START][m]))
                known = [r.most for r in rows[:k] if r.most is not None]
                places[conv, rows[k].part] = Place(start, None if k == len(rows) - 1 else state, rows[k - 1].role if k else None, max(known, default=None))
                state = start
    return places


def _repaired(roles: list[str], texts: list[str], audit: str, state: int) -> list[dict]:
    """The turns that edits leave and insert."""
    out, at = [], 0
    for letter in audit:
        if letter == "K":
            state = INITIALS[roles[at][:1]]
            out.append({"role": roles[at], "text": texts[at]})
        elif letter != "D":
            state = NEXT[state]
            out.append({"role": ROLES[state], "text": "" if letter == "I" else texts[at]})
        at += letter != "I"
    return out


def repaired_parts(conversations: DataFrame) -> DataFrame:
    """One row per conversation and task that holds some of it, with its repaired turns.

    Columns: conv_id, part, turns, gaps (turn numbers missing between its least
    and greatest), blank, duplicate, truncated, illegal (neighbours whose roles
    may not follow one another), cost, audit (the edits' letters), repaired.
    Parts in the order of ``part`` make up the conversation, and their numbers add up.

    Turns count in the order of their number, without one first; equal numbers by
    role and text. A missing role or text counts as empty. Columns beyond conv_id,
    turn, role and text are ignored; an empty table gives an empty result.
    """
    turns = checkpoint(coded_turns(conversations))
    schema = "conv_id long, part long, costs array<long>, ranks array<long>, role string, least long, most long"
    # At most two rows for each task, whatever the number of conversations.
    places = _places(turns.mapInArrow(_borders, schema).collect())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []
        for conv, own in _parts(batches):
            place = places.get((conv, part), Place())
            roles, texts, faults = (own[c].to_pylist() for c in ("role", "text", "fault"))
            codes = _codes(roles, faults)
            end = last_state(_forward(codes, place.start)) if place.end is None else place.end
            audit = edits(codes, place.start, end) + (CLOSING[end] if place.end is None else "")
            spoken = ([] if place.role is None else [place.role]) + roles
            numbers = sorted({t for t in own["turn"].to_pylist() if t is not None} | ({place.turn} - {None}))
            left = [f for f, letter in zip(faults, audit.replace("I", "")) if letter != "D"]
            rows.append(
                {
                    "conv_id": conv,
                    "part": part,
                    "turns": len(roles),
                    "gaps": numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0,
                    **{f: faults.count(f) for f in FAULTS[1:]},
                    "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(spoken, spoken[1:])),
                    "cost": audit.count("R") * REROLE + audit.count("D") * DELETE + audit.count("I") * INSERT + left.count("truncated") * LEFT_TRUNCATED,
                    "audit": audit,
                    "repaired": _repaired(roles, texts, audit, place.start),
                }
            )
            if len(rows) >= 500:
                yield pa.RecordBatch.from_pylist(rows, schema=_PART)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_PART)

    return turns.mapInArrow(repair, PART)


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_PART = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("part", "turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired", pa.list_(_TURN))])


def repaired_turns(parts: DataFrame) -> DataFrame:
    """The repaired conversations as rows: conv_id, part, place (within the part), role, text."""
    return parts.select("conv_id", "part", F.posexplode("repaired").alias("place", "turn")).select("conv_id", "part", "place", "turn.role", "turn.text")


def repair_report(parts: DataFrame) -> DataFrame:
    """One row per conversation: its faults, gaps, cost, audit and repaired_sha256.

    The digest is that of all repaired turns, written ``role:text`` and joined by
    newlines. It is computed part by part, so no conversation has to fit in memory.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.concat_ws("\n", F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])))
    ordered = parts.select("conv_id", "part", *counts, "audit", lines.alias("lines")).repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, row, digest = [], None, None
        for batch in batches:
            for part in batch.to_pylist():
                if row is None or part["conv_id"] != row["conv_id"]:
                    if row is not None:
                        done.append(row | {"audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()})
                    row, digest = {"conv_id": part["conv_id"], **dict.fromkeys(counts, 0), "audit": []}, hashlib.sha256()
                    begun = False
                if part["audit"].strip("D"):
                    digest.update((("\n" if begun else "") + part["lines"]).encode())
                    begun = True
                row |= {c: row[c] + part[c] for c in counts}
                row["audit"].append(part["audit"])
            yield pa.RecordBatch.from_pylist(done, schema=_REPORT)
            done = []
        if row is not None:
            yield pa.RecordBatch.from_pylist([row | {"audit": "".join(row["audit"]), "repaired_sha256": digest.hexdigest()}], schema=_REPORT)

    return ordered.mapInArrow(report, ", ".join(["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"]))


_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
