"""Jobs for judging topics: short names, the categories that editors gave the
same articles, the number of clusters, and whether a saved model still fits."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import clean_text
from topicforge.operators import labels as lab
from topicforge.operators.centres import nearest_centre
from topicforge.operators.models import fit_kmeans_model, kmeans_centre_table
from topicforge.operators.ranking import top_n_per_group
from topicforge.plans import topics
from topicforge.plans.articles import scored_articles
from topicforge.plans.categories import load_categorized_pages
from topicforge.plans.saved_vectors import kmeans_points
from topicforge.session import shared_dir

log = logging.getLogger(__name__)


def distinctive_terms(counts: DataFrame, n: int = 3) -> DataFrame:
    """``(cluster, rank, term, weight)``: the terms of ``(cluster, term, n)`` that
    set each cluster apart. A term's weight is its count times the logarithm of
    how much more frequent it is in the cluster than in all; terms that are no
    more frequent name nothing."""
    clusters = counts.groupBy("cluster").agg(F.sum("n").alias("in_cluster"))
    terms = counts.groupBy("term").agg(F.sum("n").alias("of_term"))
    everything = clusters.agg(F.sum("in_cluster")).first()[0] or 0
    lift = (F.col("n") / F.col("in_cluster")) / (F.col("of_term") / F.lit(float(everything or 1)))
    weighted = (counts.join(terms, "term").join(clusters, "cluster")
                .withColumn("weight", F.col("n") * F.ln(lift)).where("weight > 0"))
    return (top_n_per_group(weighted, ["cluster"], [F.desc("weight"), F.asc("term")], n)
            .select("cluster", "rank", "term", "weight"))


def short_topic_names(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """``(cluster, words, weights, n_articles)``: each cluster's ``n`` most
    distinctive terms, best first."""
    articles = scored_articles(spark, data_dir)
    shared_dir(spark)
    counts = lab.cluster_term_counts(articles).where("term is not null").checkpoint()
    named = (distinctive_terms(counts, n).groupBy("cluster")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "term", "weight"))).alias("best")))
    sizes = articles.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_articles"))
    return sizes.join(named, "cluster", "left").select(
        "cluster", F.coalesce("best.term", F.array().cast("array<string>")).alias("words"),
        F.coalesce("best.weight", F.array().cast("array<double>")).alias("weights"), "n_articles")


def cluster_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, category, n, share, lift)``: how many of a cluster's articles
    carry each category of the pages with the same cleaned title, their share of
    the cluster's categorised articles, and how that compares with all clusters."""
    pages = load_categorized_pages(spark, data_dir).withColumn("title", clean_text("title"))
    carried = (pages.select("title", F.explode("categories").alias("category"))
               .where("title <> '' and category is not null").distinct())
    articles = scored_articles(spark, data_dir).select("cluster", clean_text("title").alias("title"))
    # Articles are counted by title first, so a frequent title is joined once.
    titles = articles.groupBy("cluster", "title").agg(F.count(F.lit(1)).alias("articles"))
    shared_dir(spark)
    found = (titles.join(carried, "title").groupBy("cluster", "category")
             .agg(F.sum("articles").alias("n")).checkpoint())
    totals = (titles.join(carried.select("title").distinct(), "title", "left_semi")
              .groupBy("cluster").agg(F.sum("articles").alias("in_cluster")).checkpoint())
    everything = float(totals.agg(F.sum("in_cluster")).first()[0] or 1)
    overall = found.groupBy("category").agg((F.sum("n") / F.lit(everything)).alias("overall"))
    return (found.join(overall, "category").join(totals, "cluster")
            .withColumn("share", F.col("n") / F.col("in_cluster"))
            .select("cluster", "category", "n", "share", (F.col("share") / F.col("overall")).alias("lift")))


def choose_cluster_count(spark: SparkSession, data_dir: str,
                         counts: tuple[int, ...] = (5, 10, 15, 20, 25, 30)) -> DataFrame:
    """``(k, centers, cost, silhouette)`` of k-means on the long documents'
    saved-vector embeddings for several ``k``; a ``k`` with fewer distinct points
    has no row. The best number has a high silhouette and no much higher cost than
    the next."""
    points, rows = kmeans_points(spark, data_dir), []
    distinct = points.select(F.xxhash64("embedding")).distinct().count()
    for k in counts:
        if k > distinct:
            continue
        centres = kmeans_centre_table(fit_kmeans_model(points, k=k))
        placed = (nearest_centre(points, centres)
                  .select(array_to_vector("embedding").alias("features"), "cluster", "distance").checkpoint())
        cost = placed.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
        score = ClusteringEvaluator(predictionCol="cluster").evaluate(placed)
        rows.append((k, [centre for _, centre in centres], float(cost), float(score)))
    return spark.createDataFrame(rows, "k int, centers array<array<double>>, cost double, silhouette double")


def label_stability(spark: SparkSession, data_dir: str, k: int = 15, n: int = 20) -> tuple[DataFrame, float]:
    """``(cluster, saved_words, refit_cluster, refit_words, overlap)``: each saved
    cluster's commonest terms, and the most similar label of a model fitted anew on
    the current documents; and the mean overlap. Little overlap says that it is time
    to retrain. The new model has a folder of its own: saved ones aren't touched."""
    counts = lab.cluster_term_counts(scored_articles(spark, data_dir)).where("term is not null")
    saved = lab.label_lists(lab.top_terms(counts, n), out_col="saved_words")
    refit = lab.label_lists(topics._run(
        topics.occurrence_topics, spark, data_dir, "label_stability", k=k, n=n).labels).collect()
    # One label for each cluster, so all of them fit into the expression.
    others = F.array(*(F.struct(F.lit(-row["cluster"]).alias("minus_id"),
                                F.array(*map(F.lit, row["topic_words"])).alias("words")) for row in refit))
    best = F.array_max(F.transform(others, lambda other: F.struct(
        (F.size(F.array_intersect("saved_words", other["words"]))
         / F.size(F.array_union("saved_words", other["words"]))).alias("overlap"),
        other["minus_id"].alias("minus_id"), other["words"].alias("words"))))
    shared_dir(spark)
    out = saved.withColumn("best", best).select(
        "cluster", "saved_words", (-F.col("best.minus_id")).alias("refit_cluster"),
        F.col("best.words").alias("refit_words"), F.col("best.overlap").alias("overlap")).checkpoint()
    return out, out.agg(F.avg("overlap")).first()[0]


def topic_label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of ``label_stability``; its mean overlap is logged."""
    out, mean = label_stability(spark, data_dir)
    log.warning("mean overlap of saved and refitted labels: %s", mean)
    return out
