"""How well the labels of the three topic methods hold together."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.labels import label_lists
from topicforge.operators.terms import keep_long
from topicforge.plans import topics
from topicforge.plans.corpus import corpus_terms
from topicforge.session import shared_dir

log = logging.getLogger(__name__)

WORDS = 5


def coherences(terms: DataFrame, labels: Mapping[object, list[str]]) -> dict[object, float | None]:
    """The mean normalised pointwise mutual information of each label's pairs of
    words, from -1 (never in one document of ``terms``) to 1 (always together); None
    with fewer than two words.

    Documents are read once and only for words of labels. What comes to the driver has
    at most one count per word and pair of words that some label holds.
    """
    pairs = sorted({tuple(sorted((a, b))) for words in labels.values() for a in words for b in words if a < b})
    if not pairs:
        return dict.fromkeys(labels)
    words = F.array(*map(F.lit, sorted({word for pair in pairs for word in pair})))
    held = terms.select(F.array_intersect(words, "terms").alias("held"))
    wanted = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs))
    together = F.filter(wanted, lambda p: F.array_contains("held", p["a"]) & F.array_contains("held", p["b"]))
    single = F.transform("held", lambda word: F.struct(word.alias("a"), word.alias("b")))
    found = held.select(F.explode(F.concat(single, together)).alias("pair")).groupBy("pair.a", "pair.b").count()
    counts = {(row["a"], row["b"]): row["count"] for row in found.collect()}
    total = terms.count()

    def score(a: str, b: str) -> float:
        both = counts.get((a, b), 0)
        if both in (0, total):
            return 1.0 if both else -1.0
        return math.log(both * total / (counts[a, a] * counts[b, b])) / -math.log(both / total)

    def mean(own: list[str]) -> float | None:
        scores = [score(*sorted((a, b))) for i, a in enumerate(own) for b in own[i + 1:]]
        return sum(scores) / len(scores) if scores else None

    return {name: mean(own) for name, own in labels.items()}


def compare(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """``(method, cluster, label, n_documents, coherence)`` of all three methods, and
    for each method its seconds of training, shared steps included, and its mean
    coherence."""
    shared_dir(spark)
    labels, sizes, notes = {}, {}, {}
    # Both k-means methods cluster the same vectors, so these are trained once.
    began = time.monotonic()
    vectors = {"fitted": topics.fit_features(*topics._corpus(spark, data_dir), counts=False, vectors=True)}
    training = time.monotonic() - began
    for method, job, options in (("occurrence", topics.occurrence_topics, vectors),
                                 ("centroid", topics.centroid_topics, vectors),
                                 ("lda", topics.lda_topics, {"perplexity": False})):
        began = time.monotonic()
        run = topics._run(job, spark, data_dir, f"compare_{method}", **options)
        notes[method] = {"seconds": time.monotonic() - began + (training if options is vectors else 0)}
        named = {"topic": "cluster", "word": "term"}
        table = run.labels.withColumnsRenamed({k: v for k, v in named.items() if k in run.labels.columns})
        sizes |= {(method, r["cluster"]): r["count"] for r in run.documents.groupBy("cluster").count().collect()}
        labels |= {(method, r["cluster"]): r["topic_words"]
                   for r in label_lists(table.where(F.col("rank") <= WORDS)).collect()}
    labels = {key: labels.get(key, []) for key in sorted(labels.keys() | sizes.keys())}
    scores = coherences(keep_long(corpus_terms(spark, data_dir)).select("terms").checkpoint(), labels)
    for method, note in notes.items():
        own = [x for (its, _), x in scores.items() if its == method and x is not None]
        note["coherence"] = sum(own) / len(own) if own else math.nan
    rows = [(*key, words, sizes.get(key, 0), scores[key]) for key, words in labels.items()]
    return spark.createDataFrame(
        rows, "method string, cluster int, label array<string>, n_documents long, coherence double"), notes


def compare_topic_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of ``compare``; times and mean coherences are logged."""
    table, notes = compare(spark, data_dir)
    for method, note in notes.items():
        log.warning("%s: %.1f s, mean coherence %.3f", method, note["seconds"], note["coherence"])
    return table
