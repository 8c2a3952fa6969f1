"""Ranking rows by a total order without funnelling them through one task.

A window ``row_number()`` with no ``partitionBy`` moves every row into a
single partition. ``rank_all`` instead range-partitions and sorts the rows
(a distributed sort), numbers the rows inside each partition, and adds the
row counts of all earlier partitions, which form a table with one row per
partition and so can be broadcast safely. The numbered rows are
checkpointed to the shared checkpoint folder, so the input is computed
once and a retried task cannot renumber rows. Per-group top-n uses an ordinary
partitioned window with a rank filter, which Spark plans as a
``WindowGroupLimit`` that trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
             base: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: consecutive positions ``base, base+1, ...`` in ``order``.

    ``order`` must be a total order (include a unique column last) so that
    the numbering is the same when a task is retried.
    """
    spark = df.sparkSession
    n = num_partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared_dir(spark)
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    # Materialise the numbered rows once: the offsets and the final join
    # then read the same ids instead of recomputing the input twice.
    tagged = tagged.checkpoint()
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + F.lit(base)).cast("int"))
            .drop("_mid", "_part", "_pos", "_offset"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, ranked 1..n. The distributed top-k
    keeps at most ``n`` rows per task before the final merge."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def ranked_list(df: DataFrame, group: str, rank_col: str, value_col: str,
                out_col: str) -> DataFrame:
    """One row per group with ``value_col`` collected in rank order."""
    return (df.groupBy(group)
            .agg(F.sort_array(F.collect_list(F.struct(rank_col, value_col))).alias("_l"))
            .select(group, F.col(f"_l.{value_col}").alias(out_col)))
