"""The label and member tables of the topic jobs, by value."""

from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import Word2VecModel

from topicforge.operators import models
from topicforge.plans import topics


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def long_terms(spark, sf, model_dir):
    return {r.line_id: r for r in topics.fit_preprocessing(spark, sf, model_dir).collect()}


def _expected_labels(clusters, terms, n=20):
    counts = defaultdict(Counter)
    for doc, cluster in clusters.items():
        counts[cluster].update(terms[doc])
    return {(c, k + 1, term, found) for c, own in counts.items()
            for k, (term, found) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:n])}


def test_preprocessing_values(long_terms, model_dir):
    saved = models.stage(models.load_feature_model(f"{model_dir}/features"), Word2VecModel)
    vectors = {r.word: r.vector for r in models.word_vector_table(saved).collect()}
    assert len(vectors) > 100
    for row in list(long_terms.values())[::40]:
        assert sum(row.term_counts) == len(row.terms) and len(row.term_ids) == len(set(row.terms))
        # Words without a vector add nothing to the average.
        mean = [sum(vectors[t][k] for t in row.terms if t in vectors) / len(row.terms) for k in (0, 57, 99)]
        assert [row.embedding[k] for k in (0, 57, 99)] == pytest.approx(mean, abs=1e-5)


def test_occurrence_tables(spark, sf, long_terms):
    terms = {i: r.terms for i, r in long_terms.items()}
    run = topics._run(topics.occurrence_topics, spark, sf)
    clusters = {r.line_id: r.cluster for r in run.documents.collect()}
    assert set(clusters) == set(terms)
    want = _expected_labels(clusters, terms)
    assert {tuple(r) for r in run.labels.collect()} == want
    members = defaultdict(list)
    for doc in sorted(clusters):
        members[clusters[doc]].append(doc)
    got = {(r.cluster, r["rank"]): r.line_id for r in run.members.collect()}
    assert got == {(c, k + 1): doc for c, own in members.items() for k, doc in enumerate(own[:20])}


def test_mixtures_and_saved_models(spark, sf, scratch, long_terms):
    """Documents with equal term counts get equal mixtures, and saved models
    label the documents as the topics they hold say."""
    mixtures = {r.line_id: r.topic_distribution for r in topics.infer_topic_mixtures(spark, sf).collect()}
    same = defaultdict(list)
    for doc, row in long_terms.items():
        same[tuple(row.term_ids), tuple(row.term_counts)].append(mixtures[doc])
    assert all(m == pytest.approx(own[0], abs=1e-3) for own in same.values() for m in own)
    assert all(sum(m) == pytest.approx(1) for m in mixtures.values())
    saved = {r.model: r.path for r in topics.fit_and_save_models(spark, sf, scratch).collect()}
    assert set(saved) == {"features", "kmeans", "lda"}
    rows = topics.score_with_saved_models(spark, sf, scratch).collect()
    assert {r.line_id for r in rows} == set(long_terms)
    words = defaultdict(set)
    for r in rows:
        words[r.topic].add(tuple(r.topic_words))
    assert all(len(w) == 1 and len(next(iter(w))) == 10 for w in words.values())
