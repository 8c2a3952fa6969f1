"""The topic jobs: cluster or model the long documents and name each group.

* ``occurrence_topics`` - Word2Vec document vectors, k-means (k=20), each
  cluster named by its 20 commonest terms.
* ``centroid_topics``   - the same vectors, k-means (k=15), each cluster
  named by the 5 learned words nearest its centre among the words assigned
  to it.
* ``lda_topics``        - term counts, LDA (k=15, 100 online iterations),
  each document named by the 10 heaviest terms of its dominant topic.

Each job fits its models and saves them (overwriting), or with
``train=False`` loads the saved ones and only scores. Models are fitted on
all documents (short ones shape the vocabulary and word vectors) and only
documents with more than twenty terms are clustered. Intermediate tables
that several steps reuse are checkpointed to the shared checkpoint folder,
which cuts their lineage and survives the loss of an executor.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.vectors import argmax_lowest
from topicforge.operators import labels as lab
from topicforge.operators import models as mdl
from topicforge.operators.terms import keep_long, vocabulary
from topicforge.plans.articles import centroid_label_table
from topicforge.plans.corpus import document_lines, stopwords
from topicforge.plans.dumps import prepare_abstracts
from topicforge.session import input_path, shared_dir, work_path
from topicforge.sources.jsonl import parse_documents
from topicforge.sources.tables import read_table, table_path


@dataclass
class TopicRun:
    """Result of a topic job: one row per clustered document, the label
    table, example members per group, and job-specific extras."""
    documents: DataFrame
    labels: DataFrame
    members: DataFrame
    extras: dict = field(default_factory=dict)


#: Parts in which word vectors are trained side by side and then merged. The number is
#: fixed, so that it doesn't follow the size of the cluster; more parts train faster, a
#: little less well. Two runs still differ slightly, as the trainer merges parts in the
#: order in which they arrive.
WORD_VECTOR_PARTS = 8


def fit_vectors(docs: DataFrame, parts: int | None = None, seed: int = 1) -> Word2VecModel:
    """Word vectors over the ``terms`` of ``docs``, dealt out to the parts by what they
    hold, however the files are cut."""
    parts = parts or WORD_VECTOR_PARTS
    dealt = docs.select("terms", F.xxhash64(*docs.columns).alias("hash"))
    dealt = dealt.repartition(parts, "hash").sortWithinPartitions("hash", "terms").select("terms")
    return mdl.fit_word_vectors(dealt, num_partitions=parts, seed=seed)


def fit_features(docs: DataFrame, stop: list[str], counts: bool, vectors: bool,
                 w2v_partitions: int | None = None, seed: int = 1,
                 vocabulary_size: int | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature pipeline on all ``docs``: terms, then optionally term
    counts over the ranked vocabulary and Word2Vec document vectors.

    The vocabulary holds every term, unless a smaller size is asked for.
    Returns the model and ``docs``, without their text, featurised by it. The term lists are
    computed once and checkpointed: the vocabulary, every Word2Vec pass and
    the featurising all read them instead of tokenising the corpus again.
    """
    spark = docs.sparkSession
    terms_tf = mdl.terms_transformer(stop)
    stages = [terms_tf]
    shared_dir(spark)
    with_terms = terms_tf.transform(docs).drop("text").checkpoint()
    terms = with_terms.select("terms")
    if counts:
        stages.append(mdl.count_model(vocabulary(terms, size=vocabulary_size)))
    if vectors:
        stages.append(fit_vectors(with_terms, w2v_partitions, seed))
    featurised = mdl.feature_model(stages[1:]).transform(with_terms) if len(stages) > 1 else with_terms
    return mdl.feature_model(stages), featurised


def _features(docs, stop, path, train, counts, vectors, w2v_partitions, seed, fitted=None):
    """Fitted (and saved) or loaded feature model, and ``docs`` featurised. ``fitted``
    is what ``fit_features`` gave for the same documents, if that was done before."""
    if train:
        fm, featurised = fitted or fit_features(docs, stop, counts, vectors, w2v_partitions, seed)
        mdl.save(fm, path)
        return fm, featurised
    fm = mdl.load_feature_model(path)
    return fm, fm.transform(docs)


def _models_dir(spark: SparkSession, model_dir: str | None, name: str) -> str:
    return model_dir or work_path(spark, "models", name)


def _clustered(docs, stop, k, key, train, model_dir, seed, w2v_partitions, fitted):
    """Shared first half of the k-means jobs: features, long documents,
    fitted or loaded k-means, and each long document's cluster."""
    fm, featurised = _features(docs, stop, f"{model_dir}/features", train, False, True,
                               w2v_partitions, seed, fitted)
    long = keep_long(featurised).select(key, "title", "terms", "embedding")
    shared_dir(docs.sparkSession)
    long = long.checkpoint()
    if train:
        km = mdl.fit_kmeans_model(long, k=k, seed=seed, path=f"{model_dir}/kmeans", key=key)
    else:
        km = mdl.load_kmeans(f"{model_dir}/kmeans")
    km = km.setFeaturesCol("embedding").setPredictionCol("cluster")
    clustered = km.transform(long).select(key, "title", "terms", "cluster").checkpoint()
    return fm, km, clustered


def occurrence_topics(docs: DataFrame, stop: list[str], k: int = 20, n: int = 20,
                      key: str = "line_id", train: bool = True, model_dir: str | None = None,
                      seed: int = 1, members_n: int = 20,
                      w2v_partitions: int | None = None,
                      fitted: tuple[PipelineModel, DataFrame] | None = None) -> TopicRun:
    """Clusters named by their commonest terms (occurrences, ties by term)."""
    model_dir = _models_dir(docs.sparkSession, model_dir, "occurrence")
    fm, km, clustered = _clustered(docs, stop, k, key, train, model_dir, seed, w2v_partitions, fitted)
    table = lab.top_terms(lab.cluster_term_counts(clustered), n)
    out = lab.attach_labels(clustered, lab.label_lists(table)).select(key, "title", "cluster", "topic_words")
    return TopicRun(out, table, lab.members(clustered, "cluster", key, members_n),
                    {"feature_model": fm, "kmeans": km})


def centroid_topics(docs: DataFrame, stop: list[str], k: int = 15, n: int = 5,
                    key: str = "line_id", train: bool = True, model_dir: str | None = None,
                    seed: int = 1, members_n: int = 20,
                    w2v_partitions: int | None = None,
                    fitted: tuple[PipelineModel, DataFrame] | None = None) -> TopicRun:
    """Clusters named by the learned words nearest their centre."""
    model_dir = _models_dir(docs.sparkSession, model_dir, "centroid")
    fm, km, clustered = _clustered(docs, stop, k, key, train, model_dir, seed, w2v_partitions, fitted)
    w2v = mdl.stage(fm, Word2VecModel)
    table = centroid_label_table(mdl.word_vector_table(w2v), mdl.kmeans_centre_table(km), n)
    labels = lab.label_lists(table, "word")
    out = lab.attach_labels(clustered, labels).select(key, "title", "cluster", "topic_words")
    return TopicRun(out, table, lab.members(clustered, "cluster", key, members_n),
                    {"feature_model": fm, "kmeans": km})


def lda_topics(docs: DataFrame, stop: list[str], k: int = 15, n: int = 10,
               max_iter: int = 100, key: str = "line_id", train: bool = True,
               model_dir: str | None = None, seed: int = 1, members_n: int = 20,
               perplexity: bool = True) -> TopicRun:
    """Documents named by the heaviest terms of their dominant LDA topic."""
    spark = docs.sparkSession
    model_dir = _models_dir(spark, model_dir, "lda")
    fm, featurised = _features(docs, stop, f"{model_dir}/features", train, True, False, None, seed)
    shared_dir(spark)
    long = keep_long(featurised).select(key, "title", "features").checkpoint()
    if train:
        lda = mdl.fit_lda_model(long, k=k, max_iter=max_iter, seed=seed, path=f"{model_dir}/lda", key=key)
    else:
        lda = mdl.load_lda(f"{model_dir}/lda")
    vocab = mdl.stage(fm, CountVectorizerModel).vocabulary
    table = spark.createDataFrame(mdl.topic_terms(lda, vocab, n),
                                  "topic int, rank int, term string, weight double")
    # Worked out once for the documents, the members and the perplexity: a condition on
    # the cluster would otherwise infer every mixture several times over.
    scored = (lda.setTopicDistributionCol("_dist").transform(long)
              .select(key, "title", *(["features"] if perplexity else []),
                      vector_to_array("_dist").alias("topic_distribution"))
              .checkpoint().withColumn("cluster", argmax_lowest("topic_distribution")))
    labels = lab.label_lists(table.withColumnRenamed("topic", "cluster"))
    out = (lab.attach_labels(scored, labels)
           .select(key, "title", "topic_distribution", "cluster", "topic_words"))
    extras = {"feature_model": fm, "lda": lda}
    if perplexity:
        extras["log_perplexity"] = mdl.log_perplexity(lda, scored)
    return TopicRun(out, table, lab.members(scored, "cluster", key, members_n), extras)


def _corpus(spark: SparkSession, data_dir: str):
    """Documents and stop words."""
    return parse_documents(document_lines(spark, data_dir)), stopwords(spark, data_dir)


def _models_of(spark: SparkSession, data_dir: str, name: str, table: str = "abstract_lines") -> str:
    """Where the models fitted on this version of a table are kept."""
    return input_path(spark, f"models/{name}", table_path(data_dir, table))


def _run(job, spark: SparkSession, data_dir: str, name: str | None = None, **options) -> TopicRun:
    """``job`` on the corpus; its models are saved under ``name``, by default its own."""
    docs, stop = _corpus(spark, data_dir)
    return job(docs, stop, model_dir=_models_of(spark, data_dir, name or job.__name__), **options)


def topics_by_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, title, cluster, topic_words)`` with k=20 clusters named by
    their 20 commonest terms."""
    return _run(occurrence_topics, spark, data_dir).documents


def topics_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, title, cluster, topic_words)`` with k=15 clusters named by
    the 5 words nearest their centre."""
    return _run(centroid_topics, spark, data_dir).documents


def topics_by_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, title, topic_distribution, cluster, topic_words)`` from a
    15-topic LDA model."""
    return _run(lda_topics, spark, data_dir, perplexity=False).documents


def lda_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(topic, rank, term, weight)``: the 10 heaviest terms of all 15 topics."""
    return _run(lda_topics, spark, data_dir, perplexity=False).labels


def infer_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, topic_distribution)`` for every long document."""
    return _run(lda_topics, spark, data_dir, perplexity=False).documents.select("line_id", "topic_distribution")


def lda_log_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the log perplexity of the fitted model on its training documents."""
    value = _run(lda_topics, spark, data_dir).extras["log_perplexity"]
    return spark.createDataFrame([(float(value),)], "log_perplexity double")


def train_word_vectors(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """``(word, vector)`` for every term with at least 5 occurrences; the
    vectors are saved inside the feature model."""
    docs, stop = _corpus(spark, data_dir)
    path = model_dir or _models_of(spark, data_dir, "word_vectors")
    fm, _ = _features(docs, stop, f"{path}/features", True, False, True, None, 1)
    return mdl.word_vector_table(mdl.stage(fm, Word2VecModel))


def fit_preprocessing(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the whole feature model (terms, counts, 100-dimension vectors) on all
    documents, save it, and return the long documents featurised:
    ``(line_id, title, terms, term_ids, term_counts, embedding)``."""
    docs, stop = _corpus(spark, data_dir)
    path = model_dir or _models_of(spark, data_dir, "preprocessing")
    _, featurised = _features(docs, stop, f"{path}/features", True, True, True, None, 1)
    long = keep_long(featurised)
    sparse = F.unwrap_udt("features")
    return long.select("line_id", "title", "terms",
                       sparse["indices"].alias("term_ids"),
                       F.transform(sparse["values"], lambda x: x.cast("long")).alias("term_counts"),
                       vector_to_array("embedding").alias("embedding"))


def fit_all_models(docs: DataFrame, stop: list[str], model_dir: str, k_clusters: int = 20,
                   k_topics: int = 15, seed: int = 1) -> dict:
    """Fit the feature, k-means and LDA models on ``docs`` and save them
    under ``model_dir`` (overwriting). Returns the fitted models."""
    shared_dir(docs.sparkSession)
    fm, featurised = fit_features(docs, stop, counts=True, vectors=True, seed=seed)
    mdl.save(fm, f"{model_dir}/features")
    long = keep_long(featurised).select("line_id", "embedding", "features").checkpoint()
    km = mdl.fit_kmeans_model(long, k=k_clusters, seed=seed, path=f"{model_dir}/kmeans")
    lda = mdl.fit_lda_model(long, k=k_topics, seed=seed, path=f"{model_dir}/lda")
    return {"features": fm, "kmeans": km, "lda": lda}


def fit_and_save_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Training run: fit and save every model; returns ``(model, path, detail)``."""
    docs, stop = _corpus(spark, data_dir)
    path = model_dir or _models_of(spark, data_dir, "saved")
    models = fit_all_models(docs, stop, path)
    fm = models["features"]
    n_vocab = len(mdl.stage(fm, CountVectorizerModel).vocabulary)
    n_vectors = mdl.stage(fm, Word2VecModel).getVectors().count()
    rows = [("features", f"{path}/features", f"vocabulary={n_vocab} vectors={n_vectors}"),
            ("kmeans", f"{path}/kmeans", f"k={len(models['kmeans'].clusterCenters())}"),
            ("lda", f"{path}/lda", f"k={models['lda'].getK()} vocabulary={models['lda'].vocabSize()}")]
    return spark.createDataFrame(rows, "model string, path string, detail string")


def score_with_saved(docs: DataFrame, model_dir: str, key: str = "line_id",
                     n: int = 10) -> DataFrame:
    """Score ``docs`` with saved models only: ``(key, title, cluster,
    topic, topic_words)`` for the long documents; ``topic_words`` are the
    heaviest terms of the dominant LDA topic."""
    spark = docs.sparkSession
    fm = mdl.load_feature_model(f"{model_dir}/features")
    km = mdl.load_kmeans(f"{model_dir}/kmeans").setFeaturesCol("embedding").setPredictionCol("cluster")
    lda = mdl.load_lda(f"{model_dir}/lda").setTopicDistributionCol("_dist")
    vocab = mdl.stage(fm, CountVectorizerModel).vocabulary
    table = spark.createDataFrame(mdl.topic_terms(lda, vocab, n),
                                  "topic int, rank int, term string, weight double")
    # Kept before the short ones are left out: that condition would otherwise parse and
    # split every text again.
    terms, *features = fm.stages
    shared_dir(spark)
    long = keep_long(terms.transform(docs).select(key, "title", "terms").checkpoint())
    long = mdl.feature_model(features).transform(long)
    scored = lda.transform(km.transform(long)).withColumn(
        "topic", argmax_lowest(vector_to_array("_dist")))
    labels = lab.label_lists(table, group_col="topic")
    return (lab.attach_labels(scored, labels, group_col="topic")
            .select(key, "title", "cluster", "topic", "topic_words"))


def score_with_saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Restart without training: load the models in ``model_dir``, by default
    those fitted on this corpus, and label the documents. Models that don't exist
    yet are fitted first."""
    path = model_dir or _models_of(spark, data_dir, "saved")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/lda")
    if not jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path):
        fit_and_save_models(spark, data_dir, path)
    docs, _ = _corpus(spark, data_dir)
    return score_with_saved(docs, path)


def abstract_dump_topics(records: DataFrame, stop: list[str], k: int = 20, n: int = 20,
                         train: bool = True, model_dir: str | None = None, seed: int = 1,
                         corpus_path: str | None = None) -> TopicRun:
    """The whole path from raw abstract records to named clusters: parse and
    clean the well-formed records (malformed ones are counted and skipped),
    optionally write the cleaned documents as JSON Lines, then run
    ``occurrence_topics`` keyed by ``rec_offset``."""
    articles, n_bad, _ = prepare_abstracts(records, corpus_path)
    model_dir = _models_dir(records.sparkSession, model_dir, "abstract_dump")
    run = occurrence_topics(articles, stop, k=k, n=n, key="rec_offset", train=train,
                            model_dir=model_dir, seed=seed)
    run.extras["malformed_records"] = n_bad
    return run


def topics_from_abstract_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rec_offset, title, cluster, topic_words)`` from the raw abstract dump."""
    records = read_table(spark, data_dir, "abstract_records")
    stop = stopwords(spark, data_dir)
    return abstract_dump_topics(records, stop, model_dir=_models_of(
        spark, data_dir, "abstract_dump", "abstract_records")).documents


def occurrence_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, rank, term, n)``: the label table of ``topics_by_occurrence``
    for every cluster present."""
    return _run(occurrence_topics, spark, data_dir).labels


def occurrence_topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, rank, line_id, title)``: up to 20 example documents per
    cluster of ``topics_by_occurrence``, lowest ``line_id`` first."""
    return _run(occurrence_topics, spark, data_dir).members


def centroid_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, rank, word, similarity)``: the label table of
    ``topics_by_centroid``."""
    return _run(centroid_topics, spark, data_dir).labels


def lda_topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, rank, line_id, title)``: up to 20 example documents per
    dominant LDA topic, lowest ``line_id`` first."""
    return _run(lda_topics, spark, data_dir, perplexity=False).members


def abstract_dump_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cluster, rank, term, n)``: the label table of
    ``topics_from_abstract_dump``."""
    records = read_table(spark, data_dir, "abstract_records")
    return abstract_dump_topics(records, stopwords(spark, data_dir), model_dir=_models_of(
        spark, data_dir, "abstract_dump", "abstract_records")).labels
