"""A key holding a third of all rows: counts stay exact and the
bounded-memory summaries keep their guarantees."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicforge.operators.categories import category_counts, category_summary, rank_categories
from topicforge.operators.sketches import heavy_hitters


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up pages: one category on a third of all occurrences, a long tail otherwise.
    rng = random.Random(3)
    rows = []
    for i in range(20000):
        cats = ["Hot"] if i % 3 == 0 else []
        cats += [f"Cat {int(rng.paretovariate(1.1)) % 5000}" for _ in range(rng.randint(0, 2))]
        if i % 3 == 0:
            cats += [f"Cat {rng.randrange(40)}"]
        rows.append((i, cats))
    df = spark.createDataFrame(rows, "line_id long, categories array<string>").repartition(8)
    return df, Counter(c for _, cs in rows for c in cs), len(rows)


def test_exact_counts_and_ranks_under_skew(spark, skewed):
    df, counter, n_pages = skewed
    assert {r["category"]: r["n"] for r in category_counts(df).collect()} == dict(counter)
    ranked = sorted((r["rank"], r["category"]) for r in rank_categories(category_counts(df)).collect())
    want = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [c for _, c in ranked] == [c for c, _ in want]
    s = category_summary(df).first()
    assert (s["n_categories"], s["n_pages"]) == (len(counter), n_pages)


def test_heavy_hitters_under_skew(spark, skewed):
    df, counter, _ = skewed
    occ = df.select(F.explode("categories").alias("category"))
    total = sum(counter.values())
    got = {r["category"]: r["n_est"] for r in heavy_hitters(occ, "category").collect()}
    assert "Hot" in got
    for c, n in counter.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.005 * total:
            assert c not in got
    for c, est in got.items():
        assert counter[c] - 0.005 * total <= est <= counter[c]
