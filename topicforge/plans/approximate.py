"""Approximate summaries computed in one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.categories import category_occurrences
from topicforge.operators.sketches import approx_distinct_and_rows, heavy_hitters
from topicforge.plans.articles import scored_articles
from topicforge.plans.categories import load_categorized_pages
from topicforge.plans.corpus import corpus_terms


def approx_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_categories_est, n_pages)``: estimated distinct categories, exact pages."""
    pages = load_categorized_pages(spark, data_dir)
    return approx_distinct_and_rows(pages, "categories", distinct_name="n_categories_est",
                                    rows_name="n_pages")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_terms_est, n_documents)``: estimated distinct terms, exact documents."""
    docs = corpus_terms(spark, data_dir)
    return approx_distinct_and_rows(docs, "terms", distinct_name="n_terms_est",
                                    rows_name="n_documents")


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, n_est)``: every category with at least 1% of all
    occurrences, none under 0.5%, counts within 0.5% of all occurrences."""
    occ = category_occurrences(load_categorized_pages(spark, data_dir))
    return heavy_hitters(occ, "category", support=0.01, guard=0.005)


def approx_top_cluster_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, term, n_est)``: per cluster, every term with at least 2% of
    the cluster's occurrences, none under 1%, counts within 1%."""
    arts = scored_articles(spark, data_dir)
    occ = arts.select("cluster", F.explode("terms").alias("term"))
    return heavy_hitters(occ, "term", "cluster", support=0.02, guard=0.01)
