"""Category profile of categorised pages ``(title, categories)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.operators.ranking import rank_all, top_n

def category_order():
    """Count descending, then category by code point."""
    return (F.desc("n"), F.asc("category"))


def category_occurrences(pages: DataFrame, col: str = "categories") -> DataFrame:
    """One row per category occurrence; null elements and null lists add nothing."""
    return (pages.select(F.explode(col).alias("category"))
            .where(F.col("category").isNotNull()))


def category_counts(pages: DataFrame, col: str = "categories") -> DataFrame:
    """``(category, n)``: occurrences of each exact category string. A
    category listed twice on a page counts twice. Partial aggregation keeps
    a category that is on a large share of pages cheap to count."""
    return (category_occurrences(pages, col)
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def category_summary(pages: DataFrame, col: str = "categories") -> DataFrame:
    """One row ``(n_categories, n_pages)`` computed in one pass.

    ``posexplode_outer`` keeps one row for a page with no categories, and a
    page is counted at its first element (or its empty/null list).
    """
    e = pages.select(F.posexplode_outer(col).alias("pos", "category"))
    return e.agg(F.count_distinct("category").alias("n_categories"),
                 F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_pages"))


def rank_categories(counts: DataFrame) -> DataFrame:
    """``(category, n, rank)``: 1-based rank by n descending, then category."""
    return rank_all(counts, category_order(), "rank").select("category", "n", "rank")


def top_categories(counts: DataFrame, n: int = 20) -> DataFrame:
    """``(rank, category, n)`` for the ``n`` most frequent categories."""
    return top_n(counts, category_order(), n).select("rank", "category", "n")
