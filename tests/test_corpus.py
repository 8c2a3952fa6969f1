from collections import Counter

from tests import brute
from topicforge.plans import approximate, corpus


def by(rows, key):
    return {r[key]: r for r in rows}


def test_load_documents_and_quarantine_partition_the_lines(spark, tables):
    got = by(corpus.load_documents(spark, tables).collect(), "line_id")
    bad = by(corpus.quarantine_corrupt_documents(spark, tables).collect(), "line_id")
    want = brute.documents(tables)
    assert set(got) == set(want)
    for k, d in want.items():
        assert (got[k]["title"], got[k]["text"]) == (d["title"], d["text"])
    assert {k: r["line"] for k, r in bad.items()} == brute.corrupt(tables)
    assert corpus.load_documents(spark, tables).count() == len(want)


def test_clean_document_text(spark, tables):
    got = by(corpus.clean_document_text(spark, tables).collect(), "line_id")
    want = brute.documents(tables)
    assert set(got) == set(want)
    for k, d in want.items():
        assert got[k]["title"] == brute.clean(d["title"])
        assert got[k]["text"] == brute.clean(d["text"])


def test_tokens_terms_and_long_documents(spark, tables):
    docs = brute.documents(tables)
    stop = brute.stopwords(tables)
    toks = by(corpus.tokenize_documents(spark, tables).collect(), "line_id")
    terms = by(corpus.document_terms(spark, tables).collect(), "line_id")
    assert set(toks) == set(docs) == set(terms)
    for k, d in docs.items():
        assert toks[k]["tokens"] == brute.long_tokens(d["text"])
        want = brute.terms_of(d["text"], stop)
        assert terms[k]["terms"] == want and terms[k]["n_terms"] == len(want)
    long = by(corpus.keep_long_documents(spark, tables).collect(), "line_id")
    want_long = {k for k, d in docs.items() if len(brute.terms_of(d["text"], stop)) > 20}
    assert set(long) == want_long
    for k in want_long:
        assert long[k]["text"] == docs[k]["text"] and long[k]["title"] == docs[k]["title"]


def test_vocabularies(spark, tables):
    counter = Counter(t for ts in brute.doc_terms(tables).values() for t in ts)
    want = brute.ranked(counter)
    got = sorted((r["term_id"], r["term"], r["term_count"])
                 for r in corpus.corpus_vocabulary(spark, tables).collect())
    assert got == want
    capped = sorted((r["term_id"], r["term"], r["term_count"])
                    for r in corpus.capped_vocabulary(spark, tables).collect())
    assert capped == want[:2000]


def test_document_term_counts(spark, tables):
    terms = brute.doc_terms(tables)
    ids = {t: i for i, t, _ in brute.ranked(Counter(t for ts in terms.values() for t in ts))}
    want = set()
    for k, ts in terms.items():
        if len(ts) > 20:
            for t, n in Counter(ts).items():
                want.add((k, ids[t], t, n))
    got = {(r["line_id"], r["term_id"], r["term"], r["n"])
           for r in corpus.document_term_counts_job(spark, tables).collect()}
    assert got == want


def test_load_stopwords(spark, tables):
    got = sorted(r["word"] for r in corpus.load_stopwords(spark, tables).collect())
    assert got == sorted(brute.stopwords(tables))
    assert "" in got


def test_approx_vocabulary_size(spark, tables):
    terms = brute.doc_terms(tables)
    exact = len({t for ts in terms.values() for t in ts})
    row = approximate.approx_vocabulary_size(spark, tables).first()
    assert row["n_documents"] == len(terms)
    assert abs(row["n_terms_est"] - exact) <= 0.05 * exact
