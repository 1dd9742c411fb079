"""Repairs against all possible edits of small conversations. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tripmart.llm.conversation_repair import repair_conversations, repair_reports

WELL_FORMED = re.compile(r"(s?(ua)+)?")
BLANKS = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """The least (cost, edits, repaired turns) of every way to edit the rows, with up to two inserts at a place."""
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(BLANKS)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    found = []

    def edit(i, roles, cost, edits, out):
        if (found and cost > found[0][0]) or not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if i == len(rows) and WELL_FORMED.fullmatch(roles):
            found.append((cost, edits, out))
            found.sort(key=lambda f: f[:2])
        if not edits.endswith("II"):
            for role in ("user", "assistant"):
                edit(i, roles + role[0], cost + 3, edits + "I", [*out, f"{role}:"])
        if i == len(rows):
            return
        _, role, text = rows[i]
        edit(i + 1, roles, cost + 4, edits + "D", out)
        if faults[i] not in ("blank", "duplicate"):
            cut = 3 if faults[i] else 0
            if role:
                edit(i + 1, roles + role[0], cost + cut, edits + "K", [*out, f"{role}:{text}"])
            for new in ("user", "assistant"):
                edit(i + 1, roles + new[0], cost + cut + 3, edits + "R", [*out, f"{new}:{text}"])

    edit(0, "", 0, "", [])
    cost, edits, out = found[0]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (*counts, illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def reports(spark, conversations):
    rows = [(i, turn, role, text, "x") for i, c in conversations.items() for turn, role, text in c]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(5)
    return {r["id"]: tuple(r)[1:] for r in repair_reports(repair_conversations(turns)).collect()}


def test_cheapest_edits_of_small_conversations(spark):
    draw = random.Random(5)
    role = lambda: draw.choice(["user"] * 5 + ["assistant"] * 5 + ["system", "tool", ""])
    text = lambda: draw.choice(["Yes.", "No!", "Why?", "Sure. ", "cut off", "a.b", "", " \n", "A.", "B.", "C.", "D.", "E."])
    made = {i: [(turn, role(), text()) for turn in range(draw.randint(1, 5))] for i in range(400)}
    got = reports(spark, made)
    assert {i: r[1:] for i, r in got.items()} == {i: cheapest(c) for i, c in made.items()}


def test_gaps_and_order(spark):
    found = reports(spark, {1: [(9, "assistant", "c."), (None, "user", "a."), (5, "assistant", "b."), (5, "user", "b.")],
                            2: [(None, "user", "a."), (None, "assistant", "b.")]})
    assert found[1][0] == 3 and found[1][6] == "KKKK"  # nulls first, then role order within turn 5
    assert found[2][0] == 0 and found[2][6] == "IKKI"


def test_long_conversations(spark):
    calm = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(20_000)]
    monologue = [(i, "user", f"{i}.") for i in range(20_001)]
    found = reports(spark, {1: calm, 2: monologue, 3: [(0, "user", "x" * 300_000 + ".")]})
    assert found[1][5:7] == (0, "K" * 20_000)
    assert found[2][5] == 3 * 10_001 and found[3][6] == "KI"


def test_nulls_repeats_and_empty_table(spark):
    turns = spark.createDataFrame([(None, 1, None, None), (None, 1, None, None), (None, None, "user", "a."), (None, 2, "assistant", "b.")],
                                  "conv_id long, turn long, role string, text string")
    assert [tuple(r)[:8] for r in repair_reports(repair_conversations(turns)).collect()] == [(None, 0, 2, 0, 0, 3, 8, "KDDK")]
    assert repair_reports(repair_conversations(turns.limit(0))).count() == 0
