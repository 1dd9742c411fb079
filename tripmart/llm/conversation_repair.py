"""Repair of conversations at the least cost, so that user and assistant take turns.

A conversation may open with a system turn; then come pairs of a user and an assistant turn. The cheapest
edits are found by dynamic programming over the last role kept. Each reading that may still win is a path in a tree
of edits; the part that all of them share is settled and leaves memory at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, CUT_SHORT = 3, 3, 4, 3
#: What was kept last: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or renamed turn takes, by what was kept last.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Inserts that complete a conversation.
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: What the rest can cost more after the second state than after the first; a reading dearer by more than that never wins.
AT_MOST_DEARER = ((NOTHING, ASSISTANT, 4), (NOTHING, USER, 7), (SYSTEM, ASSISTANT, 0), (SYSTEM, USER, 3), (SYSTEM, NOTHING, 0),
                  (USER, ASSISTANT, 3), (USER, NOTHING, 3), (ASSISTANT, USER, 3), (ASSISTANT, NOTHING, 0))
BLANKS = " \t\n\x0b\x0c\r"
EDITS = "edit string, role string, text string, cost long, fault string, turn long, given_role string"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
EDIT_FIELDS, REPORT_FIELDS = ([pa.field(name, {"string": pa.string(), "long": pa.int64()}[kind]) for name, kind in (c.split() for c in told.split(", "))]
                              for told in (EDITS, REPORT))
BATCH = 1000


@cache
def _moves(initial: str, fault: str | None) -> list[tuple[int, str, int, int]]:
    """From each state, the edits that take in one turn: state before, edits in order, cost, state after."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in (NOTHING, SYSTEM, USER, ASSISTANT):
        state, edits, cost = before, "", 0
        for _ in range(3):
            options = [("D", DELETE, state)]
            if fault not in ("blank", "duplicate"):
                more = CUT_SHORT if fault == "truncated" else 0
                options.append(("R", REROLE + more, NEXT[state]))
                role = INITIALS.get(initial)
                if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
                    options.append(("K", more, role))
            for edit, price, after in options:
                found = cost + price, edits + edit
                best[before, after] = min(found, best.get((before, after), found))
            state, edits, cost = NEXT[state], edits + "I", cost + INSERT
    return [(before, edits, cost, after) for (before, after), (cost, edits) in best.items()]


class _Edit:
    """A node of the tree: the edits that take in one turn. It lives as long as a reading goes through it."""
    __slots__ = ("after", "edits", "parent", "row")

    def __init__(self, parent: _Edit | None, edits: str, row: tuple | None):
        self.parent, self.edits, self.row, self.after = parent, edits, row, []


class _Repair:
    """The cheapest repair of one conversation, whose turns come one by one."""

    def __init__(self, emit):
        self.emit, self.settled, self.kept = emit, _Edit(None, "", None), NOTHING
        #: By state: cost, rank of the edits so far in ASCII order, and their last node. No edits so far are the
        #: beginning of another state's, since each ends with its latest turn; so the ranks settle all later ties.
        self.readings = {NOTHING: (0, 0, self.settled)}

    def add(self, row: tuple, initial: str, fault: str | None) -> None:
        best: dict[int, tuple] = {}
        for before, edits, price, after in _moves(initial, fault):
            if before in self.readings:
                cost, rank, _ = self.readings[before]
                found = cost + price, rank, edits, before
                if after not in best or found < best[after]:
                    best[after] = found
        for state, rival, most in AT_MOST_DEARER:
            if state in best and rival in best and best[state][0] > best[rival][0] + most:
                del best[state]
        old, self.readings = self.readings, {}
        for rank, state in enumerate(sorted(best, key=lambda s: best[s][1:3])):
            cost, _, edits, before = best[state]
            node = _Edit(old[before][2], edits, row)
            node.parent.after.append(node)
            self.readings[state] = cost, rank, node
        for _, _, node in old.values():
            while not node.after and node is not self.settled:
                node.parent.after.remove(node)
                node = node.parent
        while len(self.settled.after) == 1:
            self._settle(self.settled.after[0])

    def _settle(self, node: _Edit) -> None:
        self._write(node.edits, node.row)
        node.parent, node.row, self.settled = None, None, node

    def _write(self, edits: str, row: tuple | None) -> None:
        """Pass on each edit with the turn it makes."""
        for edit in edits:
            if edit == "I":
                self.kept = NEXT[self.kept]
                self.emit(("I", NAMES[self.kept], "", INSERT, None, None, None))
                continue
            turn, role, text, fault = row
            if edit == "D":
                self.emit(("D", None, None, DELETE, fault, turn, role))
                continue
            more = CUT_SHORT if fault == "truncated" else 0
            self.kept = INITIALS[role[0]] if edit == "K" else NEXT[self.kept]
            self.emit((edit, role if edit == "K" else NAMES[self.kept], text, more + (REROLE if edit == "R" else 0), fault, turn, role))

    def finish(self) -> None:
        _, _, closing, node = min(((cost + INSERT * len(CLOSING[s]), rank, CLOSING[s], node) for s, (cost, rank, node) in self.readings.items()),
                                  key=lambda found: found[:2])
        path = []
        while node is not self.settled:
            path.append(node)
            node = node.parent
        for node in reversed(path):
            self._write(node.edits, node.row)
        self._write(closing, None)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _repair_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose turns come in one piece and in order."""
    ready: list[tuple] = []
    current, repair, schema = None, None, None
    for rows in batches:
        schema = pa.schema([rows.schema.field("id"), *EDIT_FIELDS])
        for conversation, turn, role, text, fault in zip(*(rows.column(c).to_pylist() for c in ("id", "turn", "role", "text", "fault")), strict=True):
            if repair is None or conversation != current:
                if repair:
                    repair.finish()
                current, repair = conversation, _Repair(lambda edit, of=conversation: ready.append((of, *edit)))
            repair.add((turn, role, text, fault), role[:1], fault)
            if len(ready) >= BATCH:
                yield _batch(ready, schema)
                ready.clear()
    if repair:
        repair.finish()
        yield _batch(ready, schema)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The edits that make every conversation well-formed at the least cost, with the turns they give.

    Turns stand by number, nulls first, equal numbers by role and text. The first fault of a turn counts: blank,
    duplicate (role and text came before) or truncated (the last character that isn't white space ends no sentence).
    Roles count by their initial. K keeps a turn, R gives it the user's or the assistant's role (3), D deletes it (4;
    blank and duplicate turns must go), I inserts an empty turn (3). A truncated turn that stays costs 3 more. Of the
    cheapest repairs, the one whose edits come first in ASCII order is taken.

    Returns ``id`` and, edit by edit in order, ``edit``, ``role`` and ``text`` (null where deleted), ``cost``, and of the given
    turn ``fault``, ``turn`` and ``given_role`` (null for inserts). A conversation is one piece of one partition. Null texts
    and roles count as empty; an empty role is never kept. Rows without an id are one conversation.

    Turns reach Python in order and one by one, so a task holds only the turns that the readings still disagree on.
    """
    order = F.col("turn"), F.col("role"), F.col("text")
    rows = turns.select(turns[id_col].alias("id"), turns[turn_col].cast("long").alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"),
                        F.coalesce(turns[text_col], F.lit("")).alias("text")).repartition("id")
    body = F.trim("text", F.lit(BLANKS))
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    fault = F.when(body == "", "blank").when(copy, "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("id", *order)
    return ordered.mapInArrow(_repair_turns, f"id {rows.schema['id'].dataType.simpleString()}, {EDITS}")


class _Report:
    """What is told about one conversation, taken from its edits one by one."""

    def __init__(self, conversation: Any):
        self.id, self.faults, self.cost, self.audit = conversation, Counter(), 0, []
        self.text, self.joint, self.turns = sha256(), b"", []
        self.illegal, self.initial = 0, None

    def add(self, row: dict) -> None:
        self.cost += row["cost"]
        self.audit.append(row["edit"])
        if row["edit"] != "D":
            self.text.update(self.joint + f"{row['role']}:{row['text']}".encode())
            self.joint = b"\n"
        if row["edit"] == "I":
            return
        self.faults[row["fault"]] += 1
        initial = row["given_role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if row["turn"] is not None:
            first, last, distinct = self.turns or (row["turn"], None, 0)
            self.turns = first, row["turn"], distinct + (row["turn"] != last)

    def row(self) -> tuple:
        first, last, distinct = self.turns or (0, -1, 0)
        return (self.id, last - first + 1 - distinct, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost,
                "".join(self.audit), self.text.hexdigest())


def _report_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reports: list[tuple] = []
    report, schema = None, None
    for rows in batches:
        schema = pa.schema([rows.schema.field("id"), *REPORT_FIELDS])
        for row in rows.to_pylist():
            if report is None or row["id"] != report.id:
                if report:
                    reports.append(report.row())
                report = _Report(row["id"])
            report.add(row)
        yield _batch(reports, schema)
        reports.clear()
    if report:
        yield _batch([report.row()], schema)


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of what :func:`repair_conversations` returned, which must be passed on as it is.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbours whose
    roles can't follow each other; ``cost`` and ``audit`` tell the edits, ``repaired_sha256`` is of the repaired turns as ``role:text`` lines.
    """
    return edits.mapInArrow(_report_edits, f"id {edits.schema['id'].dataType.simpleString()}, {REPORT}")
