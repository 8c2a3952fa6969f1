"""Naming groups of documents and attaching the names to the documents.

Clusters and topics arrive as plain tables, so these operators work the
same for k-means clusters, LDA topics and clusters scored by an earlier
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.vectors import argmax_lowest
from topicforge.operators.ranking import ranked_list, top_n_per_group


# Label lists that are read to the driver and sent to every task.
MAX_GROUPS = 10_000


def cluster_term_counts(docs: DataFrame, cluster_col: str = "cluster",
                        terms_col: str = "terms") -> DataFrame:
    """``(cluster, term, n)``: occurrences (not documents) of each term in
    each cluster. Every row counts; empty term lists add nothing. The map
    side pre-aggregates, so a large cluster does not overload one task."""
    return (docs.select(F.col(cluster_col).alias("cluster"), F.explode(terms_col).alias("term"))
            .groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n")))


def top_terms(counts: DataFrame, n: int = 20) -> DataFrame:
    """``(cluster, rank, term, n)``: each cluster's ``n`` commonest terms,
    ties broken by term. One term may label several clusters."""
    return (top_n_per_group(counts, ["cluster"], [F.desc("n"), F.asc("term")], n)
            .select("cluster", "rank", "term", "n"))


def members(docs: DataFrame, group_col: str, id_col: str, n: int = 20,
            extra: tuple[str, ...] = ("title",)) -> DataFrame:
    """``(group, rank, id, *extra)``: the first ``n`` documents of each group
    by ascending id. Rows with a null group are left out."""
    d = docs.where(F.col(group_col).isNotNull())
    return (top_n_per_group(d, [group_col], [F.asc(id_col)], n)
            .select(group_col, "rank", id_col, *extra))


def label_lists(ranked: DataFrame, value_col: str = "term", group_col: str = "cluster",
                out_col: str = "topic_words") -> DataFrame:
    """``(group, topic_words)`` from a ranked label table."""
    return ranked_list(ranked, group_col, "rank", value_col, out_col)


def attach_labels(docs: DataFrame, labels: DataFrame, group_col: str = "cluster",
                  out_col: str = "topic_words") -> DataFrame:
    """Give every document the word list of its group; ``[]`` when the group
    has no label (or the document has no group). All documents are kept.

    The label table has one row per group. It is read first and broadcast, so
    documents are not shuffled and a dominant group overloads no task. Only a
    table of more than ``MAX_GROUPS`` rows is joined by a shuffle.
    """
    rows = labels.limit(MAX_GROUPS + 1).collect()
    if len(rows) <= MAX_GROUPS:
        labels = F.broadcast(docs.sparkSession.createDataFrame(rows, labels.schema))
    joined = docs.join(labels, group_col, "left")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>")))


def dominant_topic(docs: DataFrame, dist_col: str = "topic_distribution",
                   out_col: str = "topic") -> DataFrame:
    """Add the zero-based index of the largest topic weight (ties to the
    lowest index) and ``weight``; both null when the mixture is empty or
    all zero."""
    topic = argmax_lowest(dist_col)
    return (docs.withColumn(out_col, topic)
            .withColumn("weight", F.when(F.col(out_col).isNotNull(), F.array_max(dist_col))))
