from collections import Counter

from tests import brute
from topicforge.plans import dumps


def test_read_abstract_dump_and_corpus(spark, tables, scratch):
    want = brute.articles(tables)
    got = {r["rec_offset"]: (r["title"], r["text"]) for r in dumps.read_abstract_dump(spark, tables).collect()}
    assert got == want
    out = f"{scratch}/abstracts"
    prepared = {r["rec_offset"]: (r["title"], r["text"])
                for r in dumps.prepare_abstract_corpus(spark, tables, out).collect()}
    assert prepared == {k: (brute.clean(t), brute.clean(x)) for k, (t, x) in want.items()}
    written = spark.read.schema("title string, text string").json(out)
    assert written.count() == len(want)
    # A second run leaves the existing output untouched.
    before = sorted(p for p in __import__("os").listdir(out))
    dumps.prepare_abstract_corpus(spark, tables, out)
    assert sorted(__import__("os").listdir(out)) == before


def test_page_dump_jobs(spark, tables, scratch):
    want = brute.pages(tables)
    got = {r["rec_offset"]: r.asDict() for r in dumps.read_page_dump(spark, tables).collect()}
    assert set(got) == set(want)
    for k, p in want.items():
        g = got[k]
        assert (g["title"], g["ns"], g["text"], g["is_redirect"]) == (p["title"], p["ns"], p["text"], p["is_redirect"])
    cats = {r["rec_offset"]: (r["title"], r["categories"]) for r in dumps.page_categories(spark, tables).collect()}
    want_cats = {k: (brute.clean(p["title"]), [brute.clean(c) for c in brute.category_names(p["text"])])
                 for k, p in want.items()}
    assert cats == want_cats
    unc = {r["rec_offset"]: (r["title"], r["is_redirect"]) for r in dumps.uncategorized_pages(spark, tables).collect()}
    assert unc == {k: (p["title"], p["is_redirect"]) for k, p in want.items() if not brute.category_names(p["text"])}
    counts = {r["category"]: r["n"] for r in dumps.page_category_counts_from_dump(spark, tables).collect()}
    assert counts == dict(Counter(c for _, cs in want_cats.values() for c in cs))
    prepared = {r["rec_offset"]: (r["title"], r["categories"])
                for r in dumps.prepare_category_corpus(spark, tables, f"{scratch}/pages").collect()}
    assert prepared == {k: v for k, v in want_cats.items() if v[1]}


def test_malformed_records(spark, tables):
    got = {(r["dump"], r["rec_offset"]): r["record"] for r in dumps.malformed_dump_records(spark, tables).collect()}
    want = {}
    for r in brute.rows(tables, "abstract_records"):
        if brute.xml_root(r["record"], "doc") is None:
            want[("abstract", r["rec_offset"])] = r["record"]
    for r in brute.rows(tables, "page_records"):
        if brute.xml_root(r["record"], "page") is None:
            want[("page", r["rec_offset"])] = r["record"]
    assert got == want


def test_abstract_vocabulary_from_dump(spark, tables):
    stop = brute.stopwords(tables)
    c = Counter()
    for _, text in brute.articles(tables).values():
        c.update(brute.terms_of(brute.clean(text), stop))
    got = sorted((r["term_id"], r["term"], r["term_count"])
                 for r in dumps.abstract_vocabulary_from_dump(spark, tables).collect())
    assert got == brute.ranked(c)


def test_category_counts_by_namespace(spark, tables):
    want = Counter()
    for p in brute.pages(tables).values():
        for c in brute.category_names(p["text"]):
            want[(p["ns"], brute.clean(c))] += 1
    got = {(r["ns"], r["category"]): r["n"] for r in dumps.category_counts_by_namespace(spark, tables).collect()}
    assert got == dict(want)
    total = {r["category"]: r["n"] for r in dumps.page_category_counts_from_dump(spark, tables).collect()}
    per = Counter()
    for (ns, c), n in got.items():
        per[c] += n
    assert dict(per) == total
