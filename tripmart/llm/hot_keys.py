"""Joins of rows to what is known about their groups, where one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in so many rows is hot; so there are fewer hot groups than this.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """The rows with the columns of their group; rows without a group are left out.

    ``groups`` has one stored row per ``key``, with the number of its rows as ``size``. Hot groups are copied as often
    as their size asks for, and their rows are dealt to the copies by ``spread_by``, so no task gets a whole hot group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = (groups.filter(F.col(size) * HOT_SHARE > total)
           .select(key, F.ceil(F.col(size) * HOT_SHARE / F.lit(max(total, 1))).cast("int").alias("_copies")))
    copies = F.coalesce("_copies", F.lit(1))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn("_copy", F.pmod(F.xxhash64(spread_by), copies).cast("int"))
    copied = groups.join(F.broadcast(hot), key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return dealt.drop("_copies").join(copied.drop("_copies"), [key, "_copy"]).drop("_copy")
