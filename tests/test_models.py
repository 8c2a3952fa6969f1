"""Properties of the trained models on planted topics."""

import random

import pytest
from pyspark.sql import functions as F

from topicforge.operators import models as mdl
from topicforge.plans import topics


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up corpus: three topics, each with its own 30 words.
    rng = random.Random(7)
    prefixes = ["arts", "geog", "poli"]
    rows = []
    for doc_id in range(300):
        truth = doc_id % 3
        words = [f"{prefixes[truth]}{rng.randrange(30):02d}" for _ in range(40)]
        rows.append((doc_id, truth, f"Doc {doc_id}", " ".join(words)))
    return spark.createDataFrame(rows, "line_id long, truth int, title string, text string").repartition(4)


def purity(df, group):
    counts = df.groupBy(group, "truth").count()
    best = counts.groupBy(group).agg(F.max("count").alias("m"))
    return best.agg(F.sum("m")).first()[0] / df.count()


def test_occurrence_topics_recover_planted_groups(spark, planted, scratch):
    run = topics.occurrence_topics(planted, [], k=3, model_dir=f"{scratch}/occ")
    docs = run.documents.join(planted.select("line_id", "truth"), "line_id")
    assert docs.count() == 300
    assert purity(docs, "cluster") >= 0.95
    for r in run.labels.groupBy("cluster").agg(F.collect_set(F.substring("term", 1, 4)).alias("p")).collect():
        assert len(r["p"]) == 1
    # Reloading the saved models scores the same.
    again = topics.occurrence_topics(planted, [], k=3, train=False, model_dir=f"{scratch}/occ")
    a = {r["line_id"]: r["cluster"] for r in run.documents.collect()}
    b = {r["line_id"]: r["cluster"] for r in again.documents.collect()}
    assert a == b


def test_centroid_labels_are_disjoint(spark, planted, scratch):
    run = topics.centroid_topics(planted, [], k=3, model_dir=f"{scratch}/cen")
    words = [r["word"] for r in run.labels.collect()]
    assert len(words) == len(set(words))
    assert run.documents.count() == 300


def test_lda_topics(spark, planted, scratch):
    run = topics.lda_topics(planted, [], k=3, max_iter=30, model_dir=f"{scratch}/lda")
    docs = run.documents.join(planted.select("line_id", "truth"), "line_id").collect()
    assert len(docs) == 300
    for r in docs:
        assert sum(r["topic_distribution"]) == pytest.approx(1.0, abs=1e-6)
        assert min(r["topic_distribution"]) >= 0
    labels = run.labels.collect()
    assert len(labels) == 3 * 10
    for t in range(3):
        ws = [r["weight"] for r in sorted(labels, key=lambda r: r["rank"]) if r["topic"] == t]
        assert all(0 < w <= 1 for w in ws) and ws == sorted(ws, reverse=True)
    lp = run.extras["log_perplexity"]
    assert lp > 0 and lp == lp
    features = run.extras["feature_model"].transform(planted)
    assert lp == pytest.approx(run.extras["lda"].logPerplexity(features), rel=1e-4)


def test_log_perplexity_of_documents_without_terms(spark, planted, scratch):
    run = topics.lda_topics(planted, [], k=3, max_iter=2, model_dir=scratch)
    empty = (run.extras["feature_model"].transform(planted.withColumn("text", F.lit("")))
             .withColumn("topic_distribution", F.array_repeat(F.lit(0.0), 3)))
    value = mdl.log_perplexity(run.extras["lda"], empty)
    assert value != value


def test_kmeans_refuses_too_few_distinct_points(spark):
    pts = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(5)], "line_id long, embedding array<double>")
    with pytest.raises(ValueError, match="distinct points"):
        mdl.fit_kmeans_model(pts, k=3)


def test_fit_preprocessing_counts_match_terms(spark, sf, scratch):
    df = topics.fit_preprocessing(spark, sf, model_dir=f"{scratch}/pre")
    for r in df.limit(50).collect():
        assert sum(r["term_counts"]) == len(r["terms"])
        assert r["term_ids"] == sorted(r["term_ids"])
        assert len(r["embedding"]) == 100


def test_fit_or_load_round_trip(spark, scratch):
    from pyspark.ml.clustering import KMeans, KMeansModel
    from pyspark.ml.linalg import Vectors
    pts = spark.createDataFrame([(Vectors.dense([float(i % 4), float(i // 4)]),) for i in range(16)], ["features"])
    fitted = mdl.fit_or_load(KMeans(k=2, seed=1), pts, f"{scratch}/km", True, KMeansModel)
    loaded = mdl.fit_or_load(KMeans(k=2, seed=1), pts, f"{scratch}/km", False, KMeansModel)
    assert [list(c) for c in fitted.clusterCenters()] == [list(c) for c in loaded.clusterCenters()]


def test_word_vectors_refuse_an_oversized_vocabulary(spark):
    docs = spark.createDataFrame([([f"w{i}" for i in range(10)] * 5,)], "terms array<string>")
    with pytest.raises(ValueError, match="raise min_count"):
        mdl.fit_word_vectors(docs, max_words=5)


def test_words_sharing_contexts_get_similar_vectors(spark, planted):
    import itertools

    import numpy as np
    from topicforge.operators.terms import add_terms
    terms = add_terms(planted, [])
    model = mdl.fit_word_vectors(terms, num_partitions=4)
    vec = {r["word"]: np.array(r["vector"]) for r in mdl.word_vector_table(model).collect()}

    def cos(a, b):
        return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    within = [cos(vec[a], vec[b]) for a, b in itertools.combinations(vec, 2) if a[:4] == b[:4]]
    across = [cos(vec[a], vec[b]) for a, b in itertools.combinations(vec, 2) if a[:4] != b[:4]]
    assert np.mean(within) > 0.8 and np.mean(within) > np.mean(across) + 0.5
