from collections import Counter

import pytest

from tests import brute
from topicforge.plans import articles, saved_vectors

TOL = 1e-9


def _centres(d):
    return sorted((r["cluster"], r["center"]) for r in brute.rows(d, "kmeans_centres"))


def _assign(d):
    out = {}
    for w in brute.rows(d, "word_vectors"):
        best = None
        for c, v in _centres(d):
            s = brute.cosine(w["vector"], v)
            if s is not None and (best is None or s >= best[0]):
                best = (s, c)
        if best:
            out[w["word"]] = best
    return out


def test_similarity_and_distance_pairs(spark, sf):
    words = brute.rows(sf, "word_vectors")
    cs = _centres(sf)
    sim = {(r["word"], r["cluster"]): r["similarity"] for r in saved_vectors.word_centre_similarity(spark, sf).collect()}
    dist = {(r["word"], r["cluster"]): r["distance"] for r in saved_vectors.word_centre_distance(spark, sf).collect()}
    assert len(sim) == len(dist) == len(words) * len(cs)
    for w in words:
        for c, v in cs:
            s, d = brute.cosine(w["vector"], v), brute.distance(w["vector"], v)
            got_s, got_d = sim[(w["word"], c)], dist[(w["word"], c)]
            assert (got_s is None) == (s is None) and (got_d is None) == (d is None)
            if s is not None:
                assert got_s == pytest.approx(s, abs=TOL)
            if d is not None:
                assert got_d == pytest.approx(d, abs=TOL)


def test_assign_words_and_nearest_words(spark, sf):
    want = _assign(sf)
    got = {r["word"]: (r["similarity"], r["cluster"]) for r in saved_vectors.assign_words_to_centres(spark, sf).collect()}
    assert set(got) == set(want)
    for w, (s, c) in want.items():
        assert got[w][1] == c and got[w][0] == pytest.approx(s, abs=TOL)
    labels = {}
    for w, (s, c) in sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0])):
        labels.setdefault(c, [])
        if len(labels[c]) < 5:
            labels[c].append(w)
    near = {(r["cluster"], r["rank"]): r["word"] for r in saved_vectors.nearest_words_per_centre(spark, sf).collect()}
    assert near == {(c, i + 1): w for c, ws in labels.items() for i, w in enumerate(ws)}
    arts = {r["doc_id"]: r["topic_words"] for r in articles.centroid_labels_for_articles(spark, sf).collect()}
    for r in brute.rows(sf, "scored_articles"):
        assert arts[r["doc_id"]] == labels.get(r["cluster"], [])


def _embeddings(d, dim=32):
    vecs = {r["word"]: r["vector"] for r in brute.rows(d, "word_vectors") if len(r["vector"]) == dim}
    out = {}
    for k, ts in brute.doc_terms(d).items():
        if len(ts) <= 20:
            continue
        s = [0.0] * dim
        known = 0
        for t in ts:
            if t in vecs:
                known += 1
                s = [a + b for a, b in zip(s, vecs[t])]
        out[k] = ([x / len(ts) for x in s], known)
    return out


def test_embeddings_and_saved_centre_assignment(spark, tables):
    want = _embeddings(tables)
    got = {r["line_id"]: r for r in saved_vectors.embed_documents_with_saved_vectors(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (e, known) in want.items():
        assert got[k]["n_known"] == known
        assert got[k]["embedding"] == pytest.approx(e, abs=1e-9)
    cs = _centres(tables)
    assign = {r["line_id"]: r for r in saved_vectors.assign_documents_to_saved_centres(spark, tables).collect()}
    for k, (e, _) in want.items():
        dists = [(brute.distance(e, v), c) for c, v in cs]
        d, c = min(x for x in dists if x[0] is not None)
        assert assign[k]["distance"] == pytest.approx(d, abs=1e-9)
        assert assign[k]["cluster"] == c or abs(dict((cc, dd) for dd, cc in dists)[assign[k]["cluster"]] - d) < 1e-12
    top = {(r["cluster"], r["rank"]): (r["term"], r["n"])
           for r in saved_vectors.occurrence_topics_with_saved_centres(spark, tables).collect()}
    terms = brute.doc_terms(tables)
    per = {}
    for k, r in assign.items():
        per.setdefault(r["cluster"], Counter()).update(terms[k])
    want_top = {(c, i + 1): tn for c, cnt in per.items()
                for i, tn in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:20])}
    assert top == want_top
