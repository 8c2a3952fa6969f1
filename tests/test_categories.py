from tests import brute
from topicforge.plans import approximate, categories


def test_load_categorized_pages(spark, tables):
    want = brute.categorized(tables)
    got = {r["line_id"]: r["categories"] for r in categories.load_categorized_pages(spark, tables).collect()}
    assert got == want


def test_counts_summary_top_and_profile(spark, tables):
    counter = brute.category_counter(tables)
    got = {r["category"]: r["n"] for r in categories.category_counts(spark, tables).collect()}
    assert got == dict(counter)
    s = categories.category_summary(spark, tables).first()
    assert (s["n_categories"], s["n_pages"]) == (len(counter), len(brute.categorized(tables)))
    order = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))
    top = [(r["rank"], r["category"], r["n"]) for r in categories.top_categories(spark, tables).orderBy("rank").collect()]
    assert top == [(i + 1, c, n) for i, (c, n) in enumerate(order[:20])]
    prof = sorted((r["rank"], r["category"], r["n"]) for r in categories.category_profile(spark, tables).collect())
    assert prof == [(i + 1, c, n) for i, (c, n) in enumerate(order)]


def test_approximate_categories(spark, tables):
    counter = brute.category_counter(tables)
    s = approximate.approx_category_summary(spark, tables).first()
    assert s["n_pages"] == len(brute.categorized(tables))
    assert abs(s["n_categories_est"] - len(counter)) <= 0.05 * len(counter)
    total = sum(counter.values())
    got = {r["category"]: r["n_est"] for r in approximate.approx_top_categories(spark, tables).collect()}
    for c, n in counter.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.005 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - counter[c]) <= 0.005 * total
