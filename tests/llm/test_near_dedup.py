import random
from itertools import combinations

import pytest

from topicforge.llm import jobs, near_dedup
from topicforge.llm.components import components


def _set(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute(docs, percent):
    """Components over every pair of documents."""
    sets = [(i, _set(text)) for i, text in docs]
    owner = {i: i for i, _ in docs}
    for (i, a), (j, b) in combinations(sets, 2):
        if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)) or not a or not b:
            continue
        if 100 * len(a & b) >= percent * len(a | b) and owner[i] != owner[j]:
            low, high = sorted((owner[i], owner[j]))
            owner = {k: low if v == high else v for k, v in owner.items()}
    return owner


def _copies(n_groups, n_copies, rng):
    """Made-up texts: groups of copies with more and more words replaced."""
    docs = []
    for g in range(n_groups):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.randint(3, 150))]
        for c in range(n_copies):
            changed = list(words)
            for _ in range(rng.randint(0, c)):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(10_000)}"
            docs.append((len(docs) * 7 % 100_003, " ".join(changed)))
    return docs


@pytest.mark.parametrize("size, levels", [(1000, 6), (20, 3), (8, 1)])
def test_groups_match_all_pairs(spark, monkeypatch, size, levels):
    """Also when nodes are so small that they branch and are split in blocks."""
    monkeypatch.setattr(near_dedup, "NODE_SIZE", size)
    monkeypatch.setattr(near_dedup, "LEVELS", levels)
    docs = _copies(12, 40, random.Random(1))
    got = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    want = _brute(docs, 85)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_tables_match_all_pairs(spark, sf):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()]
    got = {r.doc_id: r for r in jobs.document_groups(spark, sf).collect()}
    assert {i: r.component_id for i, r in got.items()} == _brute(docs, 85)
    assert all(got[i].n_shingles == len(_set(text)) for i, text in docs)


def test_odd_documents(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].n_shingles == by_id[3].n_shingles == by_id[4].n_shingles == 0
    assert by_id[5].n_shingles == 1 and by_id[7].n_shingles == 1
    assert by_id[None].kept and by_id[None].component_id is None
    assert all(r.component_id == r.doc_id for r in rows)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (9, 9), (None, 4)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), 3: 3, 5: 3}
