"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.session import stable


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b) to a root node that its component shares.

    Randomised contraction: in each pass every node moves to the neighbour
    (or itself) that comes first in a fresh random order, and the links are
    rewritten between the nodes moved to.  Each pass is expected to remove a
    constant share of the nodes, so chains take a logarithmic number of
    passes.  The moves of all passes are then followed one after the other.
    """
    links = stable(links.where("a <> b").distinct())
    moves: list[DataFrame] = []
    while not links.isEmpty():
        draw = F.lit(len(moves))
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.struct(F.xxhash64("a", draw).alias("h"), F.col("a").alias("n")),
                        F.col("best"))
        step = stable(near.groupBy("a").agg(
            F.min(F.struct(F.xxhash64("b", draw).alias("h"), F.col("b").alias("n"))).alias("best"))
            .select(F.col("a").alias("node"), first["n"].alias("root")))
        moves.append(step)
        links = stable(
            links.join(step.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0]
    for step in moves[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(later, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return roots
