import numpy as np
import pytest

from topicforge.llm import jobs, quality, toxicity


@pytest.mark.parametrize("job, label, right, wrong", [(jobs.document_quality, "quality", 0.95, 0.05),
                                                      (jobs.document_toxicity, "toxic", 0.7, 0.03)])
def test_held_out_labels(spark, data_root, job, label, right, wrong):
    """Shares of held-out documents found: of those with label 1, and of the others."""
    sf = f"{data_root}/sf0.1"
    rows = job(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 500
    assert rows[rows[label] == 1].predicted.mean() >= right
    assert rows[rows[label] == 0].predicted.mean() <= wrong
    assert rows.score.between(0, 1).all()


def test_log_density_matches_the_formula():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(200, len(quality.NAMES))) * np.arange(1, len(quality.NAMES) + 1)
    covariance = np.cov(rows.T, bias=True)
    found = quality.Normal.of(0.5, rows.mean(axis=0), covariance)
    size = len(covariance)
    shrunk = 0.95 * covariance + 0.05 * np.eye(size) * np.trace(covariance) / size
    off = rows - rows.mean(axis=0)
    want = np.log(0.5) - 0.5 * np.linalg.slogdet(shrunk)[1] - 0.5 * (off @ np.linalg.inv(shrunk) * off).sum(axis=1)
    assert np.allclose(found.log_density(rows), want)


def test_features_of_made_up_insults():
    lexicon = frozenset(["idiot", "grum-"])
    plain = toxicity.features("you idiot", lexicon)
    assert plain[:3] == [0.5, 1.0, 0.5]
    assert toxicity.features("what an id1ot that is", lexicon)[toxicity.FEATURES.index("disguised")] > 0
    assert toxicity.features("so grumious today", lexicon)[1] == 1
    assert toxicity.features(None, lexicon) == toxicity.features("", lexicon) == [0.0] * len(toxicity.FEATURES)


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_odd_documents(spark, odd_docs, no_docs, score):
    name = "quality" if score is quality.score_quality else "toxic"
    labels = spark.createDataFrame([(1, 1), (3, 0), (5, 0), (6, 1), (6, None), (99, 1)], f"doc_id long, {name} int")
    for given in (labels, labels.where(f"{name} = 1"), labels.limit(0)):
        rows = score(odd_docs, given).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(no_docs, labels).count() == 0


def test_few_toxic_labels(spark):
    """Labels that would all go to the calibration, or all to the trees."""
    ids = spark.range(200).selectExpr("id", "pmod(xxhash64('calibration', id), 4) = 0 as apart").collect()
    for apart in (True, False):
        own = [r.id for r in ids if r.apart == apart][:4]
        docs = spark.createDataFrame([(i, "some text") for i in own], "doc_id long, text string")
        labels = spark.createDataFrame([(i, k % 2) for k, i in enumerate(own)], "doc_id long, toxic int")
        assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, labels).collect())
