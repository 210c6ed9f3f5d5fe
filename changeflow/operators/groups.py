"""Groups of rows that are linked directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for the nodes of ``links`` (a, b).

    In turn, every node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour that it knows, until each group is a star around its root. That takes about as many
    rounds as the group's size has binary digits. Each round is checkpointed.
    """
    def both(rows: DataFrame) -> DataFrame:
        return rows.unionAll(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def hand_over(rows: DataFrame) -> DataFrame:
        least = rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        moved = rows.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        own = least.select("a", F.col("to").alias("b"))
        return moved.unionAll(own).where("a <> b").distinct()

    def check(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    nodes = both(links).select(F.col("a").alias("node")).distinct()
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = now.distinct().checkpoint()
    before = None
    while before != (before := check(now)):
        larger = both(now).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        handed = (both(now).where("b > a").join(larger, "a")
                  .select(F.col("b").alias("a"), F.col("to").alias("b")).where("a <> b").distinct())
        now = hand_over(handed).checkpoint()
    return nodes.join(now, nodes["node"] == now["a"], "left").select(
        "node", F.coalesce("b", "node").alias("root"))
