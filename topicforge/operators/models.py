"""Fitting, saving and loading the topic models with ``pyspark.ml``.

* The *feature model* is a ``PipelineModel``: a ``SQLTransformer`` that
  turns ``text`` into ``terms`` (tokens minus stop words), then optionally a
  ``CountVectorizerModel`` over a vocabulary ranked by this package
  (``features``) and a ``Word2VecModel`` (``embedding``). Saved, it scores
  new documents without refitting.
* k-means and LDA are the stock estimators, always given a seed.

Inputs are sorted within partitions by their key before fitting so that a
retried or repeated run sees rows in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel, LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.text import TOKEN_PATTERN

# A count model holds its vocabulary on the driver and in every task, and LDA
# a weight for each term and topic; refuse vocabularies beyond this many terms.
MAX_TERMS = 20_000_000


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def terms_transformer(stopwords: list[str], text_col: str = "text", out_col: str = "terms",
                      pattern: str = TOKEN_PATTERN) -> SQLTransformer:
    """A saveable transformer adding the ordered term list of ``text_col``
    (same rule as ``functions.text.tokenize`` + ``remove_stopwords``)."""
    tokens = f"regexp_extract_all(lower(coalesce({text_col}, '')), {_sql_string(pattern)}, 0)"
    if stopwords:
        words = ", ".join(_sql_string(w) for w in sorted(set(stopwords)))
        expr = f"filter({tokens}, t -> NOT t IN ({words}))"
    else:
        expr = tokens
    return SQLTransformer(statement=f"SELECT *, {expr} AS {out_col} FROM __THIS__")


def count_model(vocab: DataFrame, terms_col: str = "terms", out_col: str = "features",
                max_terms: int = MAX_TERMS) -> CountVectorizerModel:
    """A count model over a ranked vocabulary ``(term_id, term)``, all of it.
    Fails, rather than leave terms out, when there are more than ``max_terms``."""
    if vocab.where(F.col("term_id") >= max_terms).limit(1).count():
        raise ValueError(f"the vocabulary has more than {max_terms} terms; choose a smaller one")
    rows = vocab.select("term_id", "term").collect()
    terms = [r["term"] for r in sorted(rows, key=lambda r: r["term_id"])]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol=out_col)


# Word2Vec keeps two vocabulary-by-dimension matrices on the driver and
# broadcasts them; refuse vocabularies beyond this many words.
MAX_W2V_WORDS = 5_000_000


def fit_word_vectors(docs: DataFrame, terms_col: str = "terms", out_col: str = "embedding",
                     dim: int = 100, window: int = 5, min_count: int = 5, max_iter: int = 1,
                     step: float = 0.025, max_sentence: int = 1000, seed: int = 1,
                     num_partitions: int = 1, max_words: int = MAX_W2V_WORDS) -> Word2VecModel:
    """Skip-gram word vectors over every document's ordered terms.

    ``num_partitions`` trades accuracy for speed: MLlib trains one model per
    partition and merges them after each pass. The word-by-dimension
    matrices live on the driver, so the number of words reaching
    ``min_count`` is checked against ``max_words`` before fitting; raise
    ``min_count`` for larger corpora.
    """
    n_words = (docs.select(F.explode(terms_col).alias("w")).groupBy("w").count()
               .where(F.col("count") >= min_count).limit(max_words + 1).count())
    if n_words > max_words:
        raise ValueError(f"more than {max_words} words occur {min_count}+ times; raise min_count")
    w2v = Word2Vec(vectorSize=dim, windowSize=window, minCount=min_count, maxIter=max_iter,
                   stepSize=step, maxSentenceLength=max_sentence, seed=seed,
                   numPartitions=num_partitions, inputCol=terms_col, outputCol=out_col)
    return w2v.fit(docs.select(terms_col))


def word_vector_table(model: Word2VecModel) -> DataFrame:
    """``(word, vector array<double>)`` of a fitted Word2Vec model."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def feature_model(stages: list[Transformer]) -> PipelineModel:
    return PipelineModel(stages)


def save(model, path: str) -> None:
    model.write().overwrite().save(path)


def fit_or_load(estimator, df: DataFrame, path: str, train: bool, model_class):
    """Fit ``estimator`` on ``df`` and save the model to ``path`` (overwriting),
    or, when not training, load the model saved there with ``model_class``."""
    if train:
        model = estimator.fit(df)
        save(model, path)
        return model
    return model_class.load(path)


def load_feature_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def stage(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    return None


def check_distinct_points(points: DataFrame, k: int, features: str) -> None:
    """Raise unless there are at least ``k`` distinct points, told apart by a
    64-bit hash, which is all that is shuffled."""
    col = points[features]
    typ = dict(points.dtypes)[features]
    arr = col if typ.startswith("array") else vector_to_array(col)
    n = points.select(F.xxhash64(arr).alias("h")).distinct().count()
    if n < k:
        raise ValueError(f"k-means needs at least k={k} distinct points, found {n}")


def fit_kmeans_model(points: DataFrame, k: int, seed: int = 1, path: str | None = None,
                     key: str = "line_id", features: str = "embedding", max_iter: int = 20,
                     tol: float = 1e-4) -> KMeansModel:
    """Euclidean k-means (k-means|| start) on an ``array<double>`` or vector
    column; saved to ``path`` when given, overwriting. Fails clearly when
    there are fewer than ``k`` distinct points. The parallel start can settle on
    fewer than ``k`` centres all the same; it is then repeated with other seeds."""
    typ = dict(points.dtypes)[features]
    vec = array_to_vector(features) if typ.startswith("array") else F.col(features)
    data = points.select(key, vec.alias("features")).sortWithinPartitions(key)
    check_distinct_points(data, k, "features")
    for attempt in range(5):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=tol, featuresCol="features").fit(data)
        if len(model.clusterCenters()) == k:
            break
    else:
        raise ValueError(f"k-means found fewer than {k} centres with five seeds")
    if path:
        save(model, path)
    return model


def kmeans_centre_table(model: KMeansModel) -> list[tuple[int, list[float]]]:
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def fit_lda_model(docs: DataFrame, k: int = 15, max_iter: int = 100, seed: int = 1,
                  path: str | None = None, key: str = "line_id",
                  features: str = "features") -> LocalLDAModel:
    """LDA with online variational updates on term-count vectors.

    The online optimizer samples the documents again in every iteration
    and does not cache them, so they are persisted for the duration of the
    (eager) fit and released afterwards.
    """
    data = docs.select(key, features).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online",
                    featuresCol=features).fit(data)
    finally:
        data.unpersist()
    if path:
        save(model, path)
    return model


def load_kmeans(path: str) -> KMeansModel:
    return KMeansModel.load(path)


def load_lda(path: str) -> LocalLDAModel:
    return LocalLDAModel.load(path)


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``_log_gamma``."""
    below = sum(1 / (x + i) for i in range(8))
    x = x + 8
    f = 1 / (x * x)
    return np.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f / 240))) - below


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function of positive numbers, by Stirling's series
    from 8 on."""
    below = sum(np.log(x + i) for i in range(8))
    x = x + 8
    f = 1 / (x * x)
    return ((x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi)
            + (1 / 12 - f * (1 / 360 - f * (1 / 1260 - f / 1680))) / x - below)


def log_perplexity(model: LocalLDAModel, scored: DataFrame, features: str = "features",
                   dist_col: str = "topic_distribution") -> float:
    """The negative variational bound on the log likelihood of documents, per term
    occurrence, from the topic mixtures (arrays) that ``model`` gave them.

    The same bound as the model's own ``logPerplexity``, which works through the whole
    vocabulary for every document; here a document costs what its own terms cost.
    """
    alpha = model.estimatedDocConcentration().toArray()
    weights = model.topicsMatrix().toArray()
    by_topic = np.exp(_digamma(weights) - _digamma(weights.sum(axis=0))).T.copy()
    shared = scored.sparkSession.sparkContext.broadcast(by_topic)

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            sizes = docs["ids"].map(len).to_numpy()
            ids, n = np.concatenate(docs["ids"].to_numpy()), np.concatenate(docs["n"].to_numpy())
            row = np.repeat(np.arange(len(docs)), sizes)
            total = np.bincount(row, n, len(docs))
            # What the mixtures were scaled from: each occurrence adds 1 to the prior.
            gamma = np.stack(docs["mixture"].to_numpy()) * (alpha.sum() + total)[:, None]
            theta = _digamma(gamma) - _digamma(gamma.sum(axis=1))[:, None]
            topics = np.exp(theta).T
            likelihood = sum(topic[row] * words[ids] for topic, words in zip(topics, shared.value))
            prior = ((alpha - gamma) * theta + _log_gamma(gamma) - _log_gamma(alpha)).sum()
            ends = (_log_gamma(alpha.sum()) - _log_gamma(gamma.sum(axis=1))).sum()
            yield pd.DataFrame({"bound": [(n * np.log(likelihood)).sum() + prior + ends], "n": [total.sum()]})

    sparse = F.unwrap_udt(features)
    docs = scored.select(sparse["indices"].alias("ids"), sparse["values"].alias("n"), F.col(dist_col).alias("mixture"))
    bound, n = (docs.where(F.size("ids") > 0).mapInPandas(bounds, "bound double, n double")
                .agg(F.sum("bound"), F.sum("n")).first())
    # Without documents, the model's own bound is the part of the topics.
    topics = model.logLikelihood(scored.select(features).limit(0))
    return -(topics + (bound or 0.0)) / n if n else float("nan")


def topic_terms(model, vocabulary: list[str], n: int = 10) -> list[tuple[int, int, str, float]]:
    """``(topic, rank, term, weight)`` for the ``n`` heaviest terms of every
    topic; the table has k * n rows."""
    out = []
    for r in model.describeTopics(n).collect():
        for rank, (idx, w) in enumerate(zip(r["termIndices"], r["termWeights"]), start=1):
            out.append((int(r["topic"]), rank, vocabulary[idx], float(w)))
    return out
