"""Sums over every subtree of a large tree, by parallel contraction.

Each round first rakes: nodes without children have their sum, hand it to their
parent and leave. Then it compresses: of the nodes with a single child, about a
quarter leave at once, none next to another, and their child moves up in their
place and carries what they held. If depths are known, every second node of a chain
leaves. The rounds grow with the logarithm of the number of nodes, however deep the
tree is. At last the nodes that were skipped come back,
the latest first: their sum is what they held plus their former child's sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.session import shared_dir


def subtree_sums(nodes: DataFrame, values: Sequence[str], depth: str | None = None) -> DataFrame:
    """``(node, *values)``: the values, which must not be null, summed over each
    node and all below it.

    ``nodes`` holds ``(node, parent, *values)``, each node once; the parent of a
    root is null. Several trees may stand side by side, and a table without rows
    gives none back. Nodes that form a loop are an error. ``depth`` names the field of
    the node structures that holds their depth, if any. Other columns are not carried.
    """
    shared_dir(nodes.sparkSession)

    def coin(node: str, turn: int) -> Column:
        if depth:
            return F.shiftright(F.col(f"{node}.{depth}"), turn % 32).bitwiseAND(F.lit(1)) == 1
        return F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 1

    def each(make) -> list[Column]:
        return [make(name).alias(name) for name in values]

    n_below = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    live = nodes.join(n_below, "node", "left").select(
        "node", "parent", F.coalesce("n", F.lit(0)).alias("n"), *values,
        *(F.lit(0).cast("long").alias(f"edge_{name}") for name in values)).checkpoint()
    raked, skipped, left = [], [], live.count()
    while left:
        turn = len(raked)
        leaves = live.where("n = 0")
        raked.append(leaves.select("node", *values))
        handed = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("gone"),
            *(F.sum(F.col(name) + F.col(f"edge_{name}")).alias(f"handed_{name}") for name in values))
        rest = live.where("n > 0").join(handed, "node", "left").select(
            "node", "parent", (F.col("n") - F.coalesce("gone", F.lit(0))).alias("n"),
            *each(lambda name: F.col(name) + F.coalesce(f"handed_{name}", F.lit(0))),
            *(f"edge_{name}" for name in values))
        out = (F.col("n") == 1) & F.col("parent").isNotNull() & coin("node", turn) & ~coin("parent", turn)
        skip = rest.where(out).select(
            F.col("node").alias("parent"), F.col("parent").alias("above"), F.lit(True).alias("moved"),
            *(F.col(name).alias(f"held_{name}") for name in values),
            *(F.col(f"edge_{name}").alias(f"over_{name}") for name in values))
        met = rest.where(~out | F.col("parent").isNull()).join(skip, "parent", "left").checkpoint()
        moved = met.where("moved")
        skipped.append(moved.select(F.col("parent").alias("node"), F.col("node").alias("below"),
                                    *each(lambda name: F.col(f"held_{name}") + F.col(f"edge_{name}"))))
        live = met.select(
            "node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), "n", *values,
            *((F.col(f"edge_{name}") + F.coalesce(F.col(f"held_{name}") + F.col(f"over_{name}"), F.lit(0)))
              .alias(f"edge_{name}") for name in values))
        before, left = left, live.count()
        if left == before:
            raise ValueError("the nodes form a loop")
    # What a skipped node waits for left in a later round.
    sums = live.select("node", *values)
    for own, part in zip(reversed(raked), reversed(skipped)):
        below = sums.withColumnsRenamed({"node": "below"} | {name: f"sum_{name}" for name in values})
        back = part.join(below, "below").select("node", *each(lambda name: F.col(name) + F.col(f"sum_{name}")))
        sums = sums.unionAll(own).unionAll(back).repartition("node").checkpoint()
    return sums
