"""A Merkle tree over a table: each row gets a short proof that it belongs to an unchanged dataset.

Rows of one group (a source, say) form a tree; the roots of these trees form another one, whose
root stands for the whole dataset. Every ``ARITY`` consecutive nodes of a level become one parent.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.workspace import scratch_root

ARITY = 16
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; a null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; another root than the dataset's tells of a changed row."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


class _Store:
    """Tables of one run, so that no level is worked out twice and lost executors cost little."""

    def __init__(self, spark):
        self.spark, self.folder, self.tables = spark, f"{scratch_root(spark)}/merkle-{uuid.uuid4().hex}", 0

    def keep(self, rows: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)


def _in_order(nodes: DataFrame, order: Sequence[str], store: _Store) -> DataFrame:
    """Each node with its place ``at`` in its ``tree``, counted from 0, and the tree's number of nodes ``n``.

    Nodes are sorted over many tasks; a task's first place in a tree follows from the row counts of the tasks
    before it, so a tree of any size is never in one task.
    """
    seated = store.keep(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("seat", F.monotonically_increasing_id()).withColumn("task", F.shiftright("seat", 33)))
    counts = seated.groupBy("tree", "task").agg(F.min("seat").alias("first"), F.count(F.lit(1)).alias("held"))
    of_tree = Window.partitionBy("tree")
    starts = counts.select("tree", "task", "first", F.sum("held").over(of_tree).alias("n"),
                           (F.sum("held").over(of_tree.orderBy("task")) - F.col("held")).alias("before"))
    return (seated.join(starts, ["tree", "task"]).withColumn("at", F.col("seat") - F.col("first") + F.col("before"))
            .drop("seat", "task", "first", "before"))


def _runs(nodes: DataFrame) -> DataFrame:
    """The digests of each run of siblings, in order.

    The first node of a run works out where its siblings are, and one join finds them all.
    """
    last = F.least(F.col("at") + ARITY - 1, F.col("n") - 1)
    wanted = nodes.filter(F.col("at") % ARITY == 0).select(
        "tree", "n", (F.col("at") / ARITY).cast("long").alias("run"), F.explode(F.sequence("at", last)).alias("at"))
    found = wanted.join(nodes.select("tree", "at", "digest"), ["tree", "at"])
    return (found.groupBy("tree", "run", "n").agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("members"))
            .select("tree", "run", "n", F.col("members.digest").alias("digests")))


def _climb(nodes: DataFrame, store: _Store) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, and the top of every tree with the ``level`` it stands on."""
    levels, tops = [], [nodes.filter("n = 1").select("tree", "digest", F.lit(0).alias("level"))]
    widest = nodes.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        levels.append(store.keep(_runs(nodes.filter("n > 1"))))
        nodes = levels[-1].select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / ARITY).alias("n"),
                                  F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        tops.append(nodes.filter("n = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        widest = -(-widest // ARITY)
    return levels, store.keep(reduce(DataFrame.unionAll, tops))


def _proof(digests: Column, slot: Column, above: Column) -> Column:
    """The siblings of the node in a slot of its run, before the proof of the node above."""
    siblings = F.struct(F.array_join(F.slice(digests, F.lit(1), slot), "").alias("left"),
                        F.array_join(F.slice(digests, slot + 2, F.lit(ARITY)), "").alias("right"))
    return F.concat(F.array(siblings), above)


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its ``proof`` and the ``top`` of its tree.

    ``tops`` has the proof ``above`` each top. Proofs are passed down level by level, at last from the run to its leaves.
    """
    def top_nodes(level: int) -> DataFrame:
        return tops.filter(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("run"), "above",
                                                           F.col("digest").alias("top"))

    proved = top_nodes(len(levels))
    for level in range(len(levels) - 1, 0, -1):
        nodes = (levels[level].join(proved, ["tree", "run"])
                 .select("tree", "run", "digests", "above", "top", F.posexplode("digests").alias("slot", "digest")))
        proved = top_nodes(level).unionByName(nodes.select(
            "tree", (F.col("run") * ARITY + F.col("slot")).alias("run"),
            _proof(F.col("digests"), F.col("slot"), F.col("above")).alias("above"), "top"))
    alone = top_nodes(0).withColumn("digests", F.lit(None).cast("array<string>"))
    runs = alone.unionByName(levels[0].join(proved, ["tree", "run"]).drop("n")) if levels else alone
    slot = (F.col("at") % ARITY).cast("int")
    proof = F.when(F.col("digests").isNull(), F.col("above")).otherwise(_proof(F.col("digests"), slot, F.col("above")))
    return (leaves.withColumn("run", F.floor(F.col("at") / ARITY)).join(runs, ["tree", "run"])
            .withColumn("proof", proof).drop("tree", "run", "at", "n", "digests", "above"))


def merkle_manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "source",
                    carried: Sequence[str] = ()) -> DataFrame:
    """The leaf, the roots above it and the proof of every row.

    A leaf is the digest of the ``fields``. Leaves of a group stand in the order of their ids, groups in the
    order of their names' bytes, nulls first in both; rows with equal ids stand in the order of their leaves.
    While a tree has several nodes on a level, each run of 16 becomes a parent: the SHA-256 of their digests as
    text, also of a last run with fewer or one. A group with one row has its leaf as root.

    Returns one row per input row: ``id``, ``leaf``, ``subroot`` (of the group), ``root``, ``proof`` (for each level,
    the digests left and right of the row's own node) and the columns ``carried``. :func:`folded_root` checks a
    row, changed or not, without any other row. An empty table gives no rows.
    """
    store = _Store(rows.sparkSession)
    # A group's name gets a letter in front, so that a null group sorts first and differs from an empty name.
    tree = F.coalesce(F.concat(F.lit("g"), rows[group_col].cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), rows[id_col].alias("id"), row_digest(*(rows[f] for f in fields)).alias("digest"),
                         *(rows[c].alias(f"carried_{i}") for i, c in enumerate(carried)))
    leaves = _in_order(leaves, ["id", "digest"], store)
    levels, tops = _climb(leaves, store)

    groups = _in_order(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.col("level").alias("of_level")),
                       ["group"], store)
    group_levels, summit = _climb(groups, store)
    above = _with_proofs(groups, group_levels, summit.withColumn("above", F.array().cast(PROOF)))
    tops = store.keep(above.select(F.col("group").alias("tree"), "digest", F.col("of_level").alias("level"), F.col("proof").alias("above")))
    root = summit.select("digest").first()
    return _with_proofs(leaves, levels, tops).select(
        "id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root and root["digest"]).alias("root"), "proof",
        *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carried)))
