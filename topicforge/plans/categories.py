"""Category profile of the categorised pages (``category_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicforge.operators import categories as cat
from topicforge.sources.jsonl import parse_categorized_pages
from topicforge.sources.tables import read_table


def load_categorized_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, title, categories)`` of every line that parses."""
    return parse_categorized_pages(read_table(spark, data_dir, "category_lines"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_counts(load_categorized_pages(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_summary(load_categorized_pages(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return cat.top_categories(cat.category_counts(load_categorized_pages(spark, data_dir)), n)


def profile(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranked category frequencies and the one-row summary of ``pages``."""
    return cat.rank_categories(cat.category_counts(pages)), cat.category_summary(pages)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, n, rank)`` for every category. The summary side output is
    returned by ``profile`` and written by the command-line entry point."""
    ranked, _ = profile(load_categorized_pages(spark, data_dir))
    return ranked
