"""Sorting documents into the topics or categories of articles that are sorted already."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import CATEGORY_LINK_PATTERN, category_links
from topicforge.functions.vectors import argmax_lowest
from topicforge.operators import models as mdl
from topicforge.operators.terms import add_terms, keep_long, vocabulary
from topicforge.plans.articles import scored_articles
from topicforge.plans.corpus import corpus_terms, stopwords
from topicforge.plans.dumps import page_records
from topicforge.plans.page_graph import broad_category_labels
from topicforge.session import input_path, shared_dir
from topicforge.sources.dumps import parse_linked_pages
from topicforge.sources.tables import table_path

log = logging.getLogger(__name__)

#: One labelled article in so many is held back to measure accuracy.
HELD_BACK = 5


@dataclass(frozen=True)
class Classifier:
    """A fitted model, the labels its classes stand for, and how well it does:
    ``(label, n, accuracy)`` of the articles held back, with a null label for all."""

    model: PipelineModel
    labels: list
    accuracy: DataFrame

    def classify(self, docs: DataFrame, out_col: str = "label") -> DataFrame:
        """``docs`` (with ``terms``) and the likeliest label, with its ``probability``.
        Equally likely labels go to the first."""
        scores = vector_to_array("probability")
        return (self.model.transform(docs).withColumn("place", argmax_lowest(scores))
                .withColumn("probability", F.get(scores, "place"))
                .withColumn(out_col, F.get(F.array(*map(F.lit, self.labels)), "place"))
                .drop("place", "features", "rawPrediction", "prediction"))


def train_classifier(articles: DataFrame, key: str, label: str, path: str | None = None) -> Classifier:
    """Multinomial naive Bayes over the counts of all terms of the labelled
    ``articles (key, label, terms)``. One in five, by a hash of its key, is held back
    from training. Articles without a label or terms are left out; terms that training
    doesn't know count for nothing. The model is saved to ``path``, overwriting.
    There must be few labels; they are held on the driver."""
    shared_dir(articles.sparkSession)
    held = F.pmod(F.xxhash64(F.lit("held back"), key), F.lit(HELD_BACK)) == 0
    rows = articles.select(key, F.col(label).alias("label"), F.filter("terms", lambda t: t.isNotNull()).alias("terms"))
    rows = rows.where("label is not null and size(terms) > 0").withColumn("held", held).checkpoint()
    known = rows.where("not held")
    if known.isEmpty():  # too few to hold any back
        known = rows
    labels = sorted(row["label"] for row in known.select("label").distinct().collect())
    if not labels:
        raise ValueError("no labelled article has terms")
    counts = mdl.count_model(vocabulary(known))
    place = (F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1).cast("double")
    bayes = NaiveBayes(labelCol="place", predictionCol="prediction").fit(
        counts.transform(known.withColumn("place", place)))
    model = mdl.feature_model([counts, bayes])
    fitted = Classifier(model, labels, rows)
    judged = fitted.classify(rows.where("held"), "guess")
    right = F.avg((F.col("guess") == F.col("label")).cast("double"))
    accuracy = judged.rollup("label").agg(F.count(F.lit(1)).alias("n"), right.alias("accuracy")).where("n > 0")
    fitted = Classifier(model, labels, accuracy.checkpoint())
    if path:
        mdl.save(model, f"{path}/model")
        kinds = dict(rows.dtypes)["label"]
        articles.sparkSession.createDataFrame([(labels,)], f"labels array<{kinds}>").write.mode("overwrite").parquet(
            f"{path}/labels")
        fitted.accuracy.write.mode("overwrite").parquet(f"{path}/accuracy")
    return fitted


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """The classifier that ``train_classifier`` saved to ``path``."""
    labels = spark.read.parquet(f"{path}/labels").first()["labels"]
    return Classifier(mdl.load_feature_model(f"{path}/model"), labels, spark.read.parquet(f"{path}/accuracy"))


def cluster_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """A classifier that tells the clusters of the scored articles, saved for this
    version of them."""
    path = input_path(spark, "models/clusters", table_path(data_dir, "scored_articles"))
    return train_classifier(scored_articles(spark, data_dir), "doc_id", "cluster", path)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, cluster, probability)``: the cluster of the scored articles that
    each long document most likely belongs to. The accuracy on held-back articles is
    logged."""
    fitted = cluster_classifier(spark, data_dir)
    for row in fitted.accuracy.where("label is null").collect():
        log.warning("accuracy on %d articles held back: %.3f", row["n"], row["accuracy"])
    docs = keep_long(corpus_terms(spark, data_dir)).select("line_id", "terms")
    return fitted.classify(docs, "cluster").select("line_id", "cluster", "probability")


def missing_categories(spark: SparkSession, data_dir: str, train: bool = True,
                       model_dir: str | None = None) -> tuple[DataFrame, Classifier]:
    """``(rec_offset, title, category, probability)`` for the long articles of the page
    dump that have no category, and the classifier, which learned the broad categories
    of the others from their terms. It is saved to ``model_dir``, by default a folder for
    this version of the dump, or with ``train=False`` loaded from there."""
    shared_dir(spark)
    path = model_dir or input_path(spark, "models/categories", table_path(data_dir, "page_records"))
    pages = parse_linked_pages(page_records(spark, data_dir)).where("ns = 0 and not is_redirect")
    pages = pages.select("rec_offset", "title", (F.size(category_links("text")) == 0).alias("unsorted"),
                         F.regexp_replace("text", CATEGORY_LINK_PATTERN, "").alias("text"))
    articles = add_terms(pages, stopwords(spark, data_dir)).drop("text").checkpoint()
    if train:
        labels = broad_category_labels(spark, data_dir).select("rec_offset", "title", "label")
        fitted = train_classifier(articles.join(labels, ["rec_offset", "title"]), "rec_offset", "label", path)
    else:
        fitted = load_classifier(spark, path)
    found = fitted.classify(keep_long(articles.where("unsorted")), "category")
    return found.select("rec_offset", "title", "category", "probability"), fitted


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """A broad category for every long article that editors have given none. The
    accuracy on articles held back is logged, over all and for each category."""
    found, fitted = missing_categories(spark, data_dir)
    for row in fitted.accuracy.orderBy("label").collect():
        log.warning("accuracy on %d articles held back, %s: %.3f", row["n"], row["label"] or "all", row["accuracy"])
    return found
