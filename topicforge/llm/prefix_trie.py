"""A trie of conversations that begin alike.

Conversations branched or resampled from one another share their first turns. Each
distinct beginning is a node, which shows how many conversations go through it and
how much text would be saved by holding, or computing on, shared turns once.

A beginning is known by two 64-bit sums of hashes of its turns, each with its
position, so neither building it nor telling its parent needs the turns in one
place. Turns are dealt by ranges of their order: even one conversation with most of
all turns spreads over many tasks. Totals over subtrees come from ``tree_sums``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.llm.tree_sums import subtree_sums
from topicforge.session import shared_dir

NODE = ["depth", "first", "second"]


def numbered(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, n_turns, role, text, part)``: every turn with its place
    in its conversation, from 1, and the number of turns there.

    Turns are ordered by ``turn``, null first, and repeated ones by a hash of what
    they say. Null roles and texts are empty; turns without a ``conv_id`` are left
    out. ``part`` numbers the ranges of turns that were worked on together.
    """
    shared_dir(turns.sparkSession)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    rows = rows.withColumn("tie", F.xxhash64("role", "text"))
    rows = rows.repartitionByRange("conv_id", "turn", "tie").withColumn("part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("n_turns"))
    own = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "tie"))
    return (rows.withColumn("own", own).join(parts, ["conv_id", "part"])
            .select("conv_id", (F.col("before") + F.col("own")).alias("position"), "n_turns", "role", "text", "part"))


def beginnings(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, first, second, parent_first, parent_second, n_bytes, last)``
    for every turn: the beginning that ends with it, and the one before."""
    rows = numbered(turns).select(
        "conv_id", F.col("position").alias("depth"), "part", F.octet_length("text").alias("n_bytes"),
        (F.col("position") == F.col("n_turns")).alias("last"),
        *(F.xxhash64(F.lit(seed), "position", "role", "text").cast("decimal(20,0)").alias(name)
          for seed, name in enumerate(("own_first", "own_second")))).checkpoint()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy("conv_id", "part").agg(*(F.sum(f"own_{name}").alias(name) for name in NODE[1:])).select(
        "conv_id", "part", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}")
                             for name in NODE[1:]))
    rows = rows.withColumns({f"sum_{name}": F.sum(f"own_{name}").over(so_far) for name in NODE[1:]})
    total = {name: F.col(f"before_{name}") + F.col(f"sum_{name}") for name in NODE[1:]}
    return rows.join(parts, ["conv_id", "part"]).select(
        "conv_id", "depth", *(total[name].cast("decimal(38,0)").alias(name) for name in NODE[1:]),
        *((total[name] - F.col(f"own_{name}")).cast("decimal(38,0)").alias(f"parent_{name}") for name in NODE[1:]),
        "n_bytes", "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    Nodes: ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_bytes)``. A node is named by the smallest conversation through it and its
    depth; the root, at depth 0, has no turns and no parent. ``n_leaves`` counts the
    nodes without children in its subtree, ``saved_bytes`` the text of repeated
    turns there. Ends: ``(conv_id, depth, member)``.

    ``turns`` holds ``(conv_id, turn, role, text)``, treated as in ``numbered``;
    other columns are ignored. ``conversations`` names, in ``conv_id``, those that
    may have no turns. Without any conversation there are no nodes.
    """
    rows = beginnings(turns).checkpoint()
    ids = rows.where("last").select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    ids = ids.checkpoint()
    zero, none = F.lit(0).cast("decimal(38,0)"), F.lit(None)
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), zero.alias("first"), zero.alias("second"), none.cast("decimal(38,0)"),
        none.cast("decimal(38,0)"), "conv_id", "n_convs", F.lit(0).alias("n_bytes"))
    keys = root.unionAll(rows.groupBy(*NODE, "parent_first", "parent_second").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("n_bytes"))
        .withColumn("depth", F.col("depth").cast("long"))
        .select(*NODE, F.col("parent_first"), F.col("parent_second"), "conv_id", "n_convs", "first(n_bytes)"))
    keys = keys.toDF(*NODE, "parent_first", "parent_second", "conv_id", "n_convs", "n_bytes").checkpoint()

    parents = keys.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_first"),
                          F.col("second").alias("parent_second"), F.col("conv_id").alias("parent_conv_id"))
    nodes = keys.join(parents, ["depth", "parent_first", "parent_second"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")).checkpoint()
    below = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(below, ["conv_id", "depth"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()
    sums = subtree_sums(nodes.select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"),
                                            (F.col("depth") - 1).alias("depth"))).alias("parent"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_bytes")),
        ["n_leaves", "saved_bytes"], depth="depth")
    nodes = nodes.drop("saved").join(sums.select("node.*", "n_leaves", "saved_bytes"), ["conv_id", "depth"])

    at = keys.select(*NODE, F.col("conv_id").alias("node"))
    ends = rows.where("last").select(*NODE, "conv_id").join(at, NODE).select(
        F.col("node").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("conv_id").alias("member"))
    turnless = ids.join(rows.select("conv_id"), "conv_id", "left_anti").select(F.col("conv_id").alias("member"))
    ends = ends.unionAll(turnless.join(F.broadcast(root.select("conv_id", "depth"))).select("conv_id", "depth", "member"))
    return nodes, ends


def _listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's members of a node as one text."""
    for frame in frames:
        groups = frame.groupby(["conv_id", "depth"], sort=False)["member"]
        yield groups.agg(start="first", members=lambda ids: ",".join(map(str, ids))).reset_index()


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node = digest = None
    for frame in frames:
        done = []
        for conv_id, depth, members in zip(frame["conv_id"], frame["depth"], frame["members"]):
            if node == (conv_id, depth):
                digest.update(b"," + members.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(members.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``(conv_id, depth, sha256)`` of nodes at which conversations end: the digest
    of their ids in ascending order, comma-joined. Ids are joined where they are
    sorted, in ranges, so even one node's ids are never gathered one by one."""
    order = ["conv_id", "depth", "member"]
    return (ends.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_listed, "conv_id long, depth long, start long, members string")
            .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "start")
            .mapInPandas(_hashed, "conv_id long, depth long, sha256 string"))
