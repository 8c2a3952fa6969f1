"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id
    that can be reached from it.

    Each turn first ties the larger neighbours of every node to the smallest
    node next to it, then the smaller ones; the number of turns grows with the
    logarithm of the longest path. No node's neighbours are gathered in one
    place. Links with a null end, and from an id to itself, don't count.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b"))).first()) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").where("b > least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least).distinct().checkpoint())
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionAll(links.select(F.col("b").alias("id"), "b").distinct())
