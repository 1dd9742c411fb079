"""Manifests against trees built by hand from small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest

from tripmart.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest
from pyspark.sql import functions as F

FIELDS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_hand(leaves):
    """The top digest, and for each leaf its siblings from the lowest level up."""
    nodes, members, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf] += [nodes[i] for i in run if i != own]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def by_hand(rows):
    told = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest("".join(map(told, row)))
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_by_hand([leaf(r) for r in groups[s]]) for s in names}
    root, above = tree_by_hand([trees[s][0] for s in names])
    return sorted((str(row[0]), leaf(row), trees[s][0], root, digest("".join(proof + above[i])))
                  for i, s in enumerate(names) for row, proof in zip(groups[s], trees[s][1], strict=True))


def table(spark, rows):
    """Other columns have names that the operator uses itself."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, at int, tree string").repartition(7)


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 2, 33, 1, 1, 16]])
def test_matches_trees_by_hand(spark, sizes):
    draw, names = random.Random(3), [None, "", "é", "Z", "a", "g"]
    rows = [(draw.randrange(10**6), names[s], f"text {i} É") for s, n in enumerate(sizes) for i in range(n)]
    got = merkle_manifest(table(spark, rows), FIELDS, carried=["at"]).withColumn("same", folded_root(F.col("leaf"), F.col("proof")) == F.col("root"))
    found = got.select("id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "same", "at").collect()
    assert all(r["same"] and r["at"] == 1 for r in found)
    assert sorted((str(r[0]), *r[1:5]) for r in found) == by_hand(rows)


def test_many_groups_nulls_repeats_and_a_long_text(spark):
    rows = [(i, f"s{i}", "t") for i in range(40)] + [(None, "s1", None), (7, None, None), (7, None, None), (7, None, "x" * 300_000), (None, None, "")]
    got = merkle_manifest(table(spark, rows), FIELDS)
    found = got.select("id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == by_hand(rows)


def test_changed_rows_lead_to_another_root(spark):
    rows = table(spark, [(i, "s", f"Text {i}") for i in range(50)])
    proved = merkle_manifest(rows, FIELDS).select(folded_root(F.sha2(F.col("leaf"), 256), F.col("proof")).alias("found"), "root")
    assert proved.filter("found = root").count() == 0


def test_empty_table(spark):
    assert merkle_manifest(table(spark, [(1, "a", "b")]).limit(0), FIELDS).count() == 0
