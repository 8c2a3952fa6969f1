import math
from collections import Counter

import numpy as np
import pytest

from tests import brute
from topicforge.plans import count_vectors


def _table(docs):
    """The associations of the commoner words, counted word by word."""
    totals = Counter(term for terms in docs for term in terms)
    words = sorted(word for word, n in totals.items() if n >= 5)
    place, pairs = {word: i for i, word in enumerate(words)}, Counter()
    for terms in docs:
        for i, a in enumerate(terms):
            pairs.update((a, b) for b in terms[max(0, i - 5):i] + terms[i + 1:i + 6] if a in place and b in place)
    own = Counter()
    for (a, _), n in pairs.items():
        own[a] += n
    table = np.zeros((len(words), len(words)))
    for (a, b), n in pairs.items():
        table[place[a], place[b]] = max(0.0, math.log(n * own.total() / own[a] / own[b]))
    return words, table


def _check(rows, docs, dim):
    words, table = _table(docs)
    got = {r.word: r.vector for r in rows}
    assert sorted(got) == words and len(rows) == len(words)
    vectors = np.array([got[word] for word in words])
    assert vectors.shape[1] == dim
    want = np.zeros(dim)
    sizes = np.linalg.svd(table, compute_uv=False)[:dim]
    want[:len(sizes)] = sizes ** 2
    products = vectors.T @ vectors
    assert np.diag(products) == pytest.approx(want, rel=1e-4, abs=1e-6)
    assert np.abs(products - np.diag(np.diag(products))).max() < 1e-5 * want[0]


def test_vectors_of_the_corpus(spark, sf, scratch):
    rows = count_vectors.word_vectors_from_counts(spark, sf, scratch).collect()
    _check(rows, list(brute.doc_terms(sf).values()), 100)


def test_small_corpora(spark):
    """Made-up terms: two words used alike, however the documents are dealt out."""
    docs = [["red", x, "wine", "glass"] for x in ("fine", "good") for _ in range(6)] + [["ship", "sea", "rare"]] * 4 + [
        ["ship", "sea"]] * 3 + [[], ["alone"]]
    frame = spark.createDataFrame([(terms,) for terms in docs], "terms array<string>")
    found = [{r.word: np.array(r.vector) for r in count_vectors.count_vectors(frame.repartition(n), dim=20).collect()}
             for n in (1, 13)]
    _check(count_vectors.count_vectors(frame, dim=20).collect(), docs, 20)
    assert found[0]["fine"] == pytest.approx(found[0]["good"], abs=1e-8)
    for word, vector in found[0].items():
        assert np.abs(found[1][word]) == pytest.approx(np.abs(vector), abs=1e-6)
    assert count_vectors.count_vectors(frame.limit(0)).count() == 0


def test_pairs_are_counted_without_a_list_of_them(spark):
    docs = spark.createDataFrame([(["a", "b", "a", "c"],), ([],)], "terms array<string>")
    pairs = count_vectors.neighbours(docs, 2)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "flatten" not in plan and "lambda" not in plan
    assert {tuple(row) for row in pairs.collect()} == {
        ("a", "b", 1), ("a", "a", 1), ("b", "a", 1), ("b", "c", 1), ("a", "c", 1)}
