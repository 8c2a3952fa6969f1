"""One-pass, bounded-memory summaries: distinct counts and frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items a frequent-items sketch keeps for each group.
TRACKED = 10_000


def heavy_hitters(occurrences: DataFrame, item_col: str, group_col: str | None = None,
                  support: float = 0.01, guard: float = 0.005) -> DataFrame:
    """Frequent items of ``occurrences`` (one row per occurrence).

    Reports every item whose count is at least ``support`` of its group's
    occurrences and none below ``guard``, with an estimated count ``n_est``:
    ``(group, item, n_est)`` (no group column when ``group_col`` is None). Every
    task sends one sketch per group, whatever the number of occurrences.
    """
    groups = [group_col] if group_col else []
    sketch = F.expr(f"approx_top_k(`{item_col}`, {math.ceil(2 / guard)}, {TRACKED})")
    tops = (occurrences.where(F.col(item_col).isNotNull()).groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_top")))
    return (tops.select(*groups, "_n", F.explode("_top").alias("_t"))
            .where(F.col("_t.count") >= (support + guard) / 2 * F.col("_n"))
            .select(*groups, F.col("_t.item").alias(item_col), F.col("_t.count").alias("n_est")))


def approx_distinct_and_rows(df: DataFrame, array_col: str, rsd: float = 0.01,
                             distinct_name: str = "n_distinct_est",
                             rows_name: str = "n_rows") -> DataFrame:
    """One pass: the approximate number of distinct non-null elements of an
    array column (HyperLogLog++, relative standard deviation ``rsd``) and
    the exact number of rows, including rows with a null or empty array."""
    e = df.select(F.posexplode_outer(array_col).alias("_pos", "_v"))
    return e.agg(F.approx_count_distinct("_v", rsd).alias(distinct_name),
                 F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias(rows_name))
