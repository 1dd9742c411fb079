"""Connected groups of linked rows, by passing on the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id of its group) of every id in the links ``a``, ``b``.

    Each pass takes the smallest label among the neighbours, then that label's own label,
    so the number of passes grows with the logarithm of a group's longest path. Every pass is
    stored in the checkpoint folder.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("class_id")).checkpoint()
    while True:
        near = (edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("near_id"))
                .agg(F.min("class_id").alias("near")))
        least = (labels.join(near, F.col("id") == F.col("near_id"))
                 .select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("new")))
        above = labels.select(F.col("id").alias("new"), F.col("class_id").alias("above"))
        moved = least.join(above, "new").select("id", "old", F.least("new", "above").alias("class_id")).checkpoint()
        labels = moved.select("id", "class_id")
        if moved.filter("class_id < old").isEmpty():
            return labels
