"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or a user and an assistant taking turns, the
assistant last, after a system turn or none.  Each turn is kept, given the other
role or deleted, and empty turns may be inserted.  Among the cheapest edits, the
ones whose initials sort first are taken (Delete, Insert, Keep, Rerole).

The search goes through a conversation once (Viterbi).  For each state that the
repaired part may be in, the cheapest edits survive, linked backwards as a tree
whose nodes count their references.  Once all survivors share an ancestor, the
edits up to it are certain: they are given out and forgotten.  Survivors too
expensive ever to win are dropped, so a conversation of any length needs memory
only for the turns that are still open.  Survivors of equal cost are compared by
all of their open edits; that order is carried along from turn to turn.

Turns are taken by number (nulls first), then role and text.  Null roles and
texts count as empty; rows without a ``conv_id`` form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# What the repaired part ends in: nothing yet, system, user, assistant.  Each
# state has the initials that may follow it, with the state that they lead to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
# From any state, what any other can still become costs this much more at most:
# deleting a system turn and inserting an assistant's, or inserting both roles.
MARGIN = DELETE + INSERT

FAULTS = ("blank", "duplicate", "truncated")
EDIT_SCHEMA = ("conv_id long, turn long, role string, text string, fault string, edit string, "
               "new_role string, cost int")
REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                 "cost long, audit string, repaired_sha256 string")
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


class Survivor(NamedTuple):
    """The best way to a state: its cost, the survivor it goes on from, and its newest edits."""

    state: int
    cost: int
    parent: int
    edits: str


def turn_after(state: int) -> str:
    """The initial of the role that an inserted or changed turn gets."""
    return "a" if state == USER else "u"


def _best(found: list[Survivor]) -> list[Survivor]:
    """The cheapest way to each state.  Parents are numbered in the order of
    their edits, so comparing two ways compares all their edits."""
    found.sort(key=lambda s: (s.cost, s.parent, s.edits))
    by_state: dict[int, Survivor] = {}
    for survivor in found:
        by_state.setdefault(survivor.state, survivor)
    return list(by_state.values())


@lru_cache(maxsize=100_000)
def next_survivors(survivors: tuple[tuple[int, int], ...], initial: str, fault: str | None) -> tuple[Survivor, ...]:
    """The survivors after one more turn, in the order of their edits.

    ``survivors`` are (state, cost) in that same order, the cheapest at 0, so
    only few different ones occur.
    """
    found, penalty = [], TRUNCATED if fault == "truncated" else 0
    for number, (state, cost) in enumerate(survivors):
        found.append(Survivor(state, cost + DELETE, number, "D"))
        if fault in ("blank", "duplicate"):
            continue
        inserted = FOLLOWS[state][turn_after(state)]
        for before, edits, paid in ((state, "", cost), (inserted, "I", cost + INSERT)):
            if initial in FOLLOWS[before]:
                found.append(Survivor(FOLLOWS[before][initial], paid + penalty, number, edits + "K"))
            found.append(Survivor(FOLLOWS[before][turn_after(before)], paid + penalty + REROLE, number, edits + "R"))
    best = _best(found)
    return tuple(sorted((s for s in best if s.cost <= best[0].cost + MARGIN), key=lambda s: (s.parent, s.edits)))


@lru_cache(maxsize=1000)
def last_survivor(survivors: tuple[tuple[int, int], ...]) -> Survivor:
    """The cheapest complete conversation after the last turn."""
    found = []
    for number, (state, cost) in enumerate(survivors):
        edits = ""
        while state not in COMPLETE:
            state, cost, edits = FOLLOWS[state][turn_after(state)], cost + INSERT, edits + "I"
        found.append(Survivor(START, cost, number, edits))
    return _best(found)[0]


class Node:
    """One turn's edits in the tree; ``references`` counts children and survivors."""

    __slots__ = ("parent", "row", "edits", "references")

    def __init__(self, parent: Node | None, row: tuple, edits: str):
        self.parent, self.row, self.edits, self.references = parent, row, edits, 0
        if parent:
            parent.references += 1


class Repair:
    """The repair of one conversation, turn by turn.

    ``add`` and ``finish`` return the edits that have become certain, as tuples
    (turn, role, text, fault, edit, new role, cost).
    """

    LOOK_AFTER = 64  # open turns, before looking for a common ancestor

    def __init__(self):
        self.root = Node(None, (), "")
        self.tips, self.states = [self.root], ((START, 0),)
        self.root.references = 1
        self.state = START  # at the root
        self.open, self.look_at = 0, self.LOOK_AFTER

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        chosen = next_survivors(self.states, role[:1], fault)
        least = min(s.cost for s in chosen)
        self._move([Node(self.tips[s.parent], (turn, role, text, fault), s.edits) for s in chosen])
        self.states = tuple([(s.state, s.cost - least) for s in chosen])
        self.open += 1
        if self.open < self.look_at:
            return []
        certain = self._certain()
        self.look_at = max(self.LOOK_AFTER, 2 * self.open)
        return certain

    def finish(self) -> list[tuple]:
        last = last_survivor(self.states)
        self._move([Node(self.tips[last.parent], (), last.edits)])
        return self._certain()

    def _move(self, tips: list[Node]) -> None:
        for tip in tips:
            tip.references += 1
        for node in self.tips:
            node.references -= 1
            while node is not self.root and not node.references:
                node = node.parent
                node.references -= 1
        self.tips = tips

    def _certain(self) -> list[tuple]:
        """Gives out the edits up to the survivors' last common ancestor, the new root."""
        path, node = [], self.tips[0]
        while node is not self.root:
            path.append(node)
            node = node.parent
        found = []
        while path and self.root.references == 1:
            self.root = path.pop()
            self.root.parent = None
            found += self._edited(self.root)
        self.open = len(path)
        return found

    def _edited(self, node: Node) -> Iterator[tuple]:
        for edit in node.edits:
            if edit == "D":
                yield *node.row, edit, None, DELETE
                continue
            own = node.row[1] if edit == "K" else None
            initial = own[:1] if own is not None else turn_after(self.state)
            self.state = FOLLOWS[self.state][initial]
            if edit == "I":
                yield None, None, "", None, edit, ROLES[initial], INSERT
            else:
                penalty = TRUNCATED if node.row[3] == "truncated" else 0
                yield *node.row, edit, own if own is not None else ROLES[initial], penalty + (REROLE if edit == "R" else 0)


def with_faults(turns: DataFrame) -> DataFrame:
    """Adds each turn's first fault: blank, duplicate (of an earlier turn's role
    and text) or truncated (no end of sentence), or null."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("again", F.row_number().over(same) > 1).withColumn(
        "fault", F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.rlike(r"[.!?]\z"), "truncated"))


def _in_batches(rows: Iterator[tuple], columns: str, most: int = 10_000, most_text: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Record batches of a bounded number of rows and characters."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, columns.split(", "))])

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, text = [], 0
    for row in rows:
        held.append(row)
        text += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= most or text >= most_text:
            yield batch()
            held, text = [], 0
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair ``turns`` (conv_id, turn, role, text), one row each.

    ``edit`` is its initial, ``new_role`` the turn's role afterwards (null where
    deleted).  Inserted turns have an empty text and no turn number or role of
    their own.  The rows of a conversation stay together and in order.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits():
            current, repairing = None, None
            for conv_id, *turn in _rows(batches):
                if repairing is None or conv_id != current:
                    if repairing:
                        yield from ((current, *edit) for edit in repairing.finish())
                    current, repairing = conv_id, Repair()
                for edit in repairing.add(*turn):
                    yield current, *edit
            if repairing:
                yield from ((current, *edit) for edit in repairing.finish())
        return _in_batches(edits(), EDIT_SCHEMA)

    ordered = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "again")
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repair, EDIT_SCHEMA)


class Report:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self):
        self.faults, self.illegal, self.cost, self.audit = dict.fromkeys(FAULTS, 0), 0, 0, []
        self.first = self.last = self.role = None
        self.turns, self.digest, self.empty = 0, sha256(), True

    def add(self, turn, role, text, fault, edit, new_role, cost) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = role
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if new_role is not None:
            self.digest.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_edits`: missing turn
    numbers, faults, neighbours whose roles may not follow each other, the
    repair's cost and edits, and a hash of the repaired ``role:text`` lines.

    Reads the edits in the order they come in, without another shuffle.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports():
            current, report = None, None
            for conv_id, *edit in _rows(batches):
                if report is None or conv_id != current:
                    if report:
                        yield current, *report.row()
                    current, report = conv_id, Report()
                report.add(*edit)
            if report:
                yield current, *report.row()
        return _in_batches(reports(), REPORT_SCHEMA)

    return edits.mapInArrow(summarize, REPORT_SCHEMA)
