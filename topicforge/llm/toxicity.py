"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words, and of word beginnings for inflected forms, is learned from
labelled documents: terms that toxic documents use far more often than chance
allows. Each text is then described by the density of lexicon terms, how many
stand near a word that addresses the reader, capitals, punctuation, and words
disguised with digits or signs. Gradient-boosted trees score these features and
isotonic regression turns the scores into probabilities.

The model is fitted on at most ``SAMPLE`` labelled documents, chosen by a hash
of their ids; every document is scored, over its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.session import shared_dir

#: Labelled documents that the model is fitted on, and terms of the lexicon.
SAMPLE = 20_000
TERMS = 2_000
#: Letters of the word beginnings in the lexicon; a mark tells them from words.
STEMS = (4, 6, 7)
STEM_MARK = "-"
#: Words between a lexicon term and an address that count as near.
NEAR = 4
FEATURES = ("density", "count", "addressed", "capitals", "shouted", "marks", "disguised")

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes
vous votre vos tú ti tuyo usted ustedes vosotros""".split())
#: Signs that stand in for letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
                           "!": "i", "*": None, ".": None, "_": None, "-": None})
_DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+[\d@$!*._-]+[^\W\d_][^\s]*", re.UNICODE)
_WORD = re.compile(r"[^\W_]+")
_MARKS = re.compile(r"[!?]")
_CAPITALS = re.compile(r"\b[^\W\d_a-zß-ÿ]{2,}\b")


def _listed(word: str, lexicon: frozenset[str]) -> bool:
    return word in lexicon or any(word[:n] + STEM_MARK in lexicon for n in STEMS if len(word) > n)


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The features of a whole text, all 0 for null and empty texts."""
    text = text or ""
    lowered = text.lower()
    words = _WORD.findall(lowered)
    if not words:
        return [0.0] * len(FEATURES)
    bad = {word for word in set(words) if _listed(word, lexicon)}
    at = [i for i, word in enumerate(words) if word in bad] if bad else []
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in at)
    hidden = 0
    for found in _DISGUISED.findall(lowered):
        hidden += _listed(found.translate(DISGUISES), lexicon)
    n = len(words)
    return [(len(at) + hidden) / n, float(len(at) + hidden), addressed / n,
            sum(map(str.isupper, text)) / len(text), len(_CAPITALS.findall(text)) / n,
            len(_MARKS.findall(text)) / n, hidden / n]


def learn_lexicon(labelled: DataFrame, size: int = TERMS) -> frozenset[str]:
    """Terms of ``labelled (text, label)`` that are tied to label 1: over-used
    there, with more evidence than the most misleading of all terms is likely to
    have by chance."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0))

    def stems(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > n),
                           lambda w: F.concat(F.substring(w, 1, n), F.lit(STEM_MARK)))

    every = F.array_distinct(F.concat(words, *map(stems, STEMS)))
    terms = (labelled.select("label", F.explode(every).alias("term"))
             .groupBy("term").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("all"))
             .where("bad > 2"))
    total, share = labelled.agg(F.count("label"), F.avg("label")).first()
    if not total or share in (0.0, 1.0):
        return frozenset()
    rate = F.col("bad") / F.col("all")
    evidence = (F.col("bad") * F.log(rate / share)
                + F.when(rate < 1, (F.col("all") - F.col("bad")) * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    found = (terms.where(rate > (1 + share) / 2).withColumn("evidence", evidence)
             .where(F.col("evidence") > 10).orderBy(F.desc("evidence"), "term").limit(size))
    return frozenset(row["term"] for row in found.collect())


def describe(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``features``."""
    others = [name for name in docs.columns if name != "text"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[others].assign(features=[np.array(features(x, lexicon)) for x in frame["text"]])

    kinds = dict(docs.dtypes)
    rows = docs.mapInPandas(run, ", ".join([*(f"`{x}` {kinds[x]}" for x in others), "features array<double>"]))
    return rows.withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                   id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``, null and empty texts
    included: the probability of label 1. Without labels of both kinds the score
    is the share of label 1, or 0 without any. Columns other than those named
    play no part and aren't carried, so none can clash."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    # At most `sample` pairs of numbers.
    labelled = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").checkpoint()
    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return docs.select(id_col, F.lit(share).alias("score"))
    lexicon = learn_lexicon(labelled)
    rows = describe(labelled, lexicon).checkpoint()
    # The trees learn from three quarters, the calibration from the rest; where one
    # of them would get nothing, it gets all.
    apart = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) == 0
    known = rows.where(~apart)
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, seed=1).fit(rows if known.isEmpty() else known)

    def raw(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("raw", vector_to_array("probability")[1])

    held = raw(rows.where(apart))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        held if not held.isEmpty() else raw(rows))
    return curve.transform(raw(describe(texts, lexicon))).select(F.col("id").alias(id_col), "score")
