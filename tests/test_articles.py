from collections import Counter, defaultdict

from tests import brute
from topicforge.plans import approximate, articles


def _counts(rows):
    per = defaultdict(Counter)
    for r in rows:
        per[r["cluster"]].update(r["terms"])
    return per


def test_cluster_term_counts_and_top_terms(spark, tables):
    rows = brute.rows(tables, "scored_articles")
    per = _counts(rows)
    got = {(r["cluster"], r["term"]): r["n"] for r in articles.cluster_term_counts(spark, tables).collect()}
    assert got == {(c, t): n for c, cnt in per.items() for t, n in cnt.items()}
    top = {(r["cluster"], r["rank"]): (r["term"], r["n"]) for r in articles.top_cluster_terms(spark, tables).collect()}
    want = {}
    for c, cnt in per.items():
        for i, (t, n) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:20]):
            want[(c, i + 1)] = (t, n)
    assert top == want
    labels = {c: [t for t, _ in sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:20]] for c, cnt in per.items()}
    lab = {r["doc_id"]: r for r in articles.occurrence_labels_for_articles(spark, tables).collect()}
    assert len(lab) == len(rows)
    for r in rows:
        assert lab[r["doc_id"]]["topic_words"] == labels.get(r["cluster"], [])
        assert lab[r["doc_id"]]["title"] == r["title"]


def test_members_and_dominant_topic(spark, tables):
    rows = brute.rows(tables, "scored_articles")
    got = {(r["cluster"], r["rank"]): r["doc_id"] for r in articles.cluster_members(spark, tables).collect()}
    per = defaultdict(list)
    for r in rows:
        per[r["cluster"]].append(r["doc_id"])
    assert got == {(c, i + 1): d for c, ds in per.items() for i, d in enumerate(sorted(ds)[:20])}

    def topic(dist):
        if not dist or all(x == 0 for x in dist):
            return None
        return dist.index(max(dist))
    dom = {r["doc_id"]: r for r in articles.dominant_topic(spark, tables).collect()}
    tper = defaultdict(list)
    for r in rows:
        t = topic(r["topic_distribution"])
        assert dom[r["doc_id"]]["topic"] == t
        assert dom[r["doc_id"]]["weight"] == (None if t is None else max(r["topic_distribution"]))
        if t is not None:
            tper[t].append(r["doc_id"])
    mem = {(r["topic"], r["rank"]): r["doc_id"] for r in articles.topic_members(spark, tables).collect()}
    assert mem == {(t, i + 1): d for t, ds in tper.items() for i, d in enumerate(sorted(ds)[:20])}


def test_approx_top_cluster_terms(spark, tables):
    per = _counts(brute.rows(tables, "scored_articles"))
    got = {(r["cluster"], r["term"]): r["n_est"] for r in approximate.approx_top_cluster_terms(spark, tables).collect()}
    for c, cnt in per.items():
        total = sum(cnt.values())
        for t, n in cnt.items():
            if n >= 0.02 * total:
                assert (c, t) in got
            if n < 0.01 * total:
                assert (c, t) not in got
            if (c, t) in got:
                assert abs(got[(c, t)] - n) <= 0.01 * total
