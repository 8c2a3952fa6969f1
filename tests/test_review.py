import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute
from topicforge.operators import models
from topicforge.plans import review, saved_vectors, topics


def _articles(spark, tables):
    return spark.read.parquet(f"{tables}/scored_articles.parquet").collect()


def test_short_topic_names(spark, tables):
    rows = _articles(spark, tables)
    counts, sizes = defaultdict(Counter), Counter()
    for row in rows:
        sizes[row.cluster] += 1
        counts[row.cluster].update(t for t in row.terms or [] if t is not None)
    total = sum(counts.values(), Counter())
    everything = sum(total.values())
    for got in review.short_topic_names(spark, tables).collect():
        own = counts[got.cluster]
        weights = {t: c * math.log((c / sum(own.values())) / (total[t] / everything)) for t, c in own.items()}
        best = sorted((round(-w, 6), t) for t, w in weights.items() if w > 1e-9)[:3]
        assert got.words == [t for _, t in best]
        assert got.weights == pytest.approx([-w for w, _ in best], abs=1e-5)
        assert got.n_articles == sizes.pop(got.cluster)
    assert not sizes


def test_cluster_category_profile(spark, tables):
    by_title = defaultdict(set)
    categories = brute.categorized(tables)
    for row in brute.rows(tables, "category_lines"):
        page = brute.parse_object(row["line"])
        if page is not None and brute.clean(brute.as_str(page.get("title")) or ""):
            title = brute.clean(brute.as_str(page["title"]))
            by_title[title].update(c for c in categories[row["line_id"]] or [] if c is not None)
    n, carrying = Counter(), Counter()
    for row in _articles(spark, tables):
        found = by_title.get(brute.clean(row.title or ""), ())
        carrying[row.cluster] += bool(found)
        n.update((row.cluster, c) for c in found)
    overall, everything = Counter(), sum(carrying.values())
    for (_, category), count in n.items():
        overall[category] += count
    got = {(r.cluster, r.category): r for r in review.cluster_category_profile(spark, tables).collect()}
    assert {key: r.n for key, r in got.items()} == dict(n)
    for (cluster, category), r in got.items():
        assert r.share == pytest.approx(r.n / carrying[cluster])
        assert r.lift == pytest.approx(r.share / (overall[category] / everything))


def test_choose_cluster_count(spark, sf):
    points = np.array([r.embedding for r in saved_vectors.kmeans_points(spark, sf).collect()])
    rows = review.choose_cluster_count(spark, sf, (3, 6)).collect()
    assert [r.k for r in rows] == [3, 6]
    for row in rows:
        apart = ((points[:, None] - np.array(row.centers)) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        assert row.cost == pytest.approx(apart.min(axis=1).sum())
        pairs = ((points[:, None] - points) ** 2).sum(axis=2)
        scores = []
        for i, cluster in enumerate(own):
            size = (own == cluster).sum()
            inside = pairs[i, own == cluster].sum() / max(1, size - 1)
            other = min(pairs[i, own == c].mean() for c in set(own) - {cluster})
            scores.append((other - inside) / max(inside, other) if size > 1 and other != inside else 0)
        assert row.silhouette == pytest.approx(np.mean(scores), abs=1e-6)


def test_topic_label_stability(spark, sf):
    topics.topics_by_occurrence(spark, sf)
    path = topics._models_of(spark, sf, "occurrence_topics")
    before = models.load_kmeans(f"{path}/kmeans").clusterCenters()
    table, mean = review.label_stability(spark, sf)
    assert np.array_equal(before, models.load_kmeans(f"{path}/kmeans").clusterCenters())
    rows = table.collect()
    assert mean == pytest.approx(np.mean([r.overlap for r in rows]))
    saved = defaultdict(Counter)
    for row in _articles(spark, sf):
        saved[row.cluster].update(row.terms)
    refits = {r.refit_cluster: r.refit_words for r in rows}
    assert {r.cluster for r in rows} == {c for c, own in saved.items() if own}
    for r in rows:
        assert r.saved_words == [t for t, _ in sorted(saved[r.cluster].items(), key=lambda x: (-x[1], x[0]))[:20]]
        alike = {c: len(set(w) & set(r.saved_words)) / len(set(w) | set(r.saved_words)) for c, w in refits.items()}
        assert r.overlap == pytest.approx(max(alike.values())) and alike[r.refit_cluster] == max(alike.values())
