"""Labels and examples for articles scored by an earlier model run
(``scored_articles``: doc_id, title, cluster, terms, topic_distribution)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators import labels as lab
from topicforge.operators.centres import assign_by_cosine, collect_centres
from topicforge.operators.ranking import top_n_per_group
from topicforge.sources.tables import read_table


def scored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_articles")


def cluster_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.cluster_term_counts(scored_articles(spark, data_dir))


def top_cluster_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return lab.top_terms(lab.cluster_term_counts(scored_articles(spark, data_dir)), n)


def cluster_members(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return lab.members(scored_articles(spark, data_dir), "cluster", "doc_id", n)


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.dominant_topic(scored_articles(spark, data_dir)).select("doc_id", "topic", "weight")


def topic_members(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    topics = lab.dominant_topic(scored_articles(spark, data_dir))
    return lab.members(topics, "topic", "doc_id", n)


def occurrence_labels(articles: DataFrame, n: int = 20) -> DataFrame:
    """``(cluster, topic_words)``: each cluster's ``n`` commonest terms."""
    return lab.label_lists(lab.top_terms(lab.cluster_term_counts(articles), n))


def occurrence_labels_for_articles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    articles = scored_articles(spark, data_dir)
    labelled = lab.attach_labels(articles, occurrence_labels(articles, n))
    return labelled.select("doc_id", "title", "cluster", "topic_words")


def centroid_label_table(vectors: DataFrame, centres, n: int = 5,
                         word_col: str = "word", vec_col: str = "vector") -> DataFrame:
    """``(cluster, rank, word, similarity)``: per centre, the ``n`` words most
    similar to it among the words assigned to it (each word goes to its
    most similar centre, ties to the highest id), so no word labels two
    clusters."""
    assigned = assign_by_cosine(vectors.select(F.col(word_col).alias("word"), F.col(vec_col).alias("vector")),
                                centres)
    ranked = top_n_per_group(assigned, ["cluster"], [F.desc("similarity"), F.asc("word")], n)
    return ranked.select("cluster", "rank", "word", "similarity")


def centroid_labels_for_articles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    centres = collect_centres(read_table(spark, data_dir, "kmeans_centres"))
    table = centroid_label_table(read_table(spark, data_dir, "word_vectors"), centres, n)
    labels = lab.label_lists(table, "word")
    return (lab.attach_labels(scored_articles(spark, data_dir), labels)
            .select("doc_id", "title", "cluster", "topic_words"))
