import math
from collections import Counter, defaultdict

import pytest

from tests import brute
from topicforge.plans import classify


def test_documents_get_their_likeliest_cluster(spark, sf):
    """Against naive Bayes counted by hand over the same training articles."""
    fitted = classify.cluster_classifier(spark, sf)
    overall = fitted.accuracy.where("label is null").first()
    assert overall.accuracy > 0.8 and fitted.accuracy.count() > 2
    held = spark.read.parquet(f"{sf}/scored_articles.parquet").selectExpr(
        "doc_id", "pmod(xxhash64('held back', doc_id), 5) = 0 as held").collect()
    held = {r.doc_id for r in held if r.held}
    assert overall.n == sum(bool(r["terms"]) for r in brute.rows(sf, "scored_articles") if r["doc_id"] in held)

    words, sizes = defaultdict(Counter), Counter()
    for r in brute.rows(sf, "scored_articles"):
        if r["doc_id"] not in held and r["terms"]:
            words[r["cluster"]].update(r["terms"])
            sizes[r["cluster"]] += 1
    known = set().union(*words.values())
    totals = {c: sum(own.values()) for c, own in words.items()}
    docs = {i: terms for i, terms in brute.doc_terms(sf).items() if len(terms) > 20}
    got = {r.line_id: r for r in classify.classify_documents(spark, sf).collect()}
    assert got.keys() == docs.keys()
    for i, terms in list(docs.items())[:100]:
        counts = Counter(t for t in terms if t in known)
        scores = {c: math.log((sizes[c] + 1) / (sizes.total() + len(sizes))) + sum(
            n * math.log((own[t] + 1) / (totals[c] + len(known))) for t, n in counts.items()) for c, own in words.items()}
        top = max(scores.values())
        assert scores[got[i].cluster] == pytest.approx(top, abs=1e-6)
        assert got[i].probability == pytest.approx(1 / sum(math.exp(s - top) for s in scores.values()), abs=1e-6)


def test_odd_labels_and_terms(spark):
    """Made-up articles: text labels, nulls, empty lists, a word of one label only."""
    rows = [(i, "birds" if i % 2 else "ships", ["wing" if i % 2 else "keel", "word", None]) for i in range(40)]
    rows += [(90, None, ["wing"]), (91, "ships", []), (92, "ships", None)]
    fitted = classify.train_classifier(spark.createDataFrame(rows, "id long, label string, terms array<string>"), "id", "label")
    docs = spark.createDataFrame([(1, ["wing", "new"]), (2, ["keel"]), (3, ["new"])], "id long, terms array<string>")
    got = {r.id: r for r in fitted.classify(docs).collect()}
    assert got[1].label == "birds" and got[2].label == "ships" and got[3].probability >= 0.5
    with pytest.raises(ValueError, match="no labelled"):
        classify.train_classifier(spark.createDataFrame([], "id long, label string, terms array<string>"), "id", "label")


def test_articles_without_a_category_get_one(spark, tables):
    found, fitted = classify.missing_categories(spark, tables)
    got = {(r.rec_offset, r.title): (r.category, r.probability) for r in found.collect()}
    stop, want = brute.stopwords(tables), set()
    for r in brute.rows(tables, "page_records"):
        page = brute.xml_root(r["record"], "page")
        if page is None or page.findtext("ns") != "0" or page.find("redirect") is not None:
            continue
        text = page.findtext("revision/text") or ""
        if not brute.category_names(text) and len(brute.terms_of(text, stop)) > 20:
            want.add((r["rec_offset"], page.findtext("title")))
    assert got.keys() == want
    assert all(c in fitted.labels and 1 / len(fitted.labels) <= p <= 1 + 1e-9 for c, p in got.values())
    again, _ = classify.missing_categories(spark, tables, train=False)
    assert {(r.rec_offset, r.title): (r.category, r.probability) for r in again.collect()} == got
