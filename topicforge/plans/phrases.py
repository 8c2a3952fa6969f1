"""Topics whose terms may be phrases, such as the name of a city in two words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import tokenize
from topicforge.operators import labels as lab
from topicforge.operators import models as mdl
from topicforge.operators.terms import keep_long, term_totals
from topicforge.plans import topics
from topicforge.plans.corpus import load_documents, stopwords
from topicforge.session import input_path, shared_dir
from topicforge.sources.tables import table_path

#: Letters of the shortest word that is a term by itself.
SHORTEST = 4
#: Linked pairs that are sent to all executors instead of being joined by a shuffle.
BROADCAST_PAIRS = 500_000


def _neighbours() -> Column:
    """Every word but the last with the one after it."""
    later = F.slice("words", F.lit(2), F.size("words"))
    return F.transform(later, lambda word, i: F.struct(F.get("words", i).alias("first"), word.alias("second")))


def linked_pairs(docs: DataFrame, stop: list[str], least: int = 5, tie: float = 0.5) -> DataFrame:
    """``(first, second)``: neighbouring words of ``docs (words)`` that belong together.
    Neither is a stop word, they stand so at least ``least`` times, and their normalised
    pointwise mutual information is at least ``tie``."""
    total = docs.agg(F.sum(F.size("words"))).first()[0] or 0
    counts = term_totals(docs, "words")
    pairs = docs.select(F.explode(_neighbours()).alias("pair")).select("pair.*")
    if stop:
        pairs = pairs.where(~F.col("first").isin(stop) & ~F.col("second").isin(stop))
    pairs = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    pairs = (pairs.join(counts.toDF("first", "n_first"), "first").join(counts.toDF("second", "n_second"), "second"))
    share = F.col("n") / total
    close = F.log(share * total * total / F.col("n_first") / F.col("n_second")) / -F.log(share)
    return pairs.where(close >= tie).select("first", "second")


def merge_phrases(docs: DataFrame, pairs: DataFrame, stop: list[str]) -> DataFrame:
    """``docs`` with ``terms`` instead of ``words``: each longest run of words of which
    all neighbours are among ``pairs`` is one term, joined by spaces; other words are
    terms if they are long enough and no stop words. Order and repeats are kept."""
    shared_dir(docs.sparkSession)
    rows = docs.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    places = rows.select("row", F.posexplode(_neighbours()).alias("place", "pair")).select("row", "place", "pair.*")
    linked = places.join(pairs, ["first", "second"]).groupBy("row").agg(F.collect_list("place").alias("linked"))
    every = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    rows = rows.join(linked, "row", "left").withColumn(
        "ends", F.array_except(every, F.coalesce("linked", F.array().cast("array<int>"))))

    def term(end: Column, k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get("ends", k - 1) + 1)
        return F.array_join(F.slice("words", start + 1, end - start + 1), " ")

    def wanted(found: Column) -> Column:
        alone = F.length(found) >= SHORTEST
        return F.contains(found, F.lit(" ")) | (alone & ~found.isin(stop) if stop else alone)

    return rows.withColumn("terms", F.filter(F.transform("ends", term), wanted)).drop("row", "words", "linked", "ends")


def phrase_topics(docs: DataFrame, stop: list[str], model_dir: str, k: int = 20, n: int = 20, key: str = "line_id",
                  train: bool = True, seed: int = 1) -> DataFrame:
    """``(key, title, terms, cluster, topic_words)`` for the ``docs (key, title, text)``
    of more than twenty terms, clustered and named as by ``topics.occurrence_topics``.
    The pairs of words, word vectors and clusters are saved to ``model_dir``, or with
    ``train=False`` loaded from there."""
    spark = docs.sparkSession
    shared_dir(spark)
    words = docs.select(key, "title", tokenize("text", "[a-z0-9_]+").alias("words")).checkpoint()
    if train:
        linked_pairs(words, stop).write.mode("overwrite").parquet(f"{model_dir}/phrases")
    rows = merge_phrases(words, spark.read.parquet(f"{model_dir}/phrases"), stop).checkpoint()
    if train:
        mdl.save(mdl.feature_model([topics.fit_vectors(rows, seed=seed)]), f"{model_dir}/features")
    long = keep_long(mdl.load_feature_model(f"{model_dir}/features").transform(rows)).checkpoint()
    if train:
        mdl.fit_kmeans_model(long, k=k, seed=seed, path=f"{model_dir}/kmeans", key=key)
    centres = mdl.load_kmeans(f"{model_dir}/kmeans").setFeaturesCol("embedding").setPredictionCol("cluster")
    clustered = centres.transform(long).select(key, "title", "terms", "cluster").checkpoint()
    names = lab.label_lists(lab.top_terms(lab.cluster_term_counts(clustered), n))
    return lab.attach_labels(clustered, names).select(key, "title", "terms", "cluster", "topic_words")


def topics_with_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in twenty clusters, named by their commonest words and phrases."""
    path = input_path(spark, "models/phrases", table_path(data_dir, "abstract_lines"))
    return phrase_topics(load_documents(spark, data_dir), stopwords(spark, data_dir), path)
