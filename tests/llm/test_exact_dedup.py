import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from topicforge.llm import exact_dedup, jobs
from topicforge.llm.exact_dedup import CuckooIndex, LiveDocuments

BLANKS = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


def _brute(docs):
    groups = defaultdict(list)
    for id_, text in docs:
        groups[(text or "").translate(BLANKS)].append((-len(text or ""), id_))
    return {id_: (min(rows)[1], len(rows), hashlib.sha256(text.encode()).hexdigest())
            for text, rows in groups.items() for _, id_ in rows}


@pytest.mark.parametrize("table", ["sf", "odd"])
def test_documents_match_plain_grouping(spark, request, table):
    folder = request.getfixturevalue(table)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = _brute(docs)
    got = jobs.document_copies(spark, folder).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.keep_id, r.group_size, r.text_sha256) == want[r.doc_id]
        assert r.kept == (r.doc_id == r.keep_id)


def test_the_filter_behaves_like_a_set():
    """Also with equal tags, with equal buckets, and through many resizings."""
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2 ** 64, (6000, 4), np.uint64)
    pool[:2000, 0] &= np.uint64(0xF)  # few tags
    pool[1000:3000, 1] &= np.uint64(0xFF)  # few buckets
    index, live = CuckooIndex(buckets=4), {}
    for _ in range(60):
        some = pool[rng.choice(len(pool), 400, replace=False)]
        places = index.find(some)
        assert places.tolist() == [live.get(x.tobytes(), -1) for x in some]
        if rng.random() < 0.4:
            index.remove(places[places >= 0])
            for x in some:
                live.pop(x.tobytes(), None)
        else:
            new = some[places < 0]
            live |= zip((x.tobytes() for x in new), index.add(new).tolist())


def _state(index):
    return sorted((r.copies, r.n_chars, r.id, bytes(r.digest)) for r in index.digests.collect())


def test_adding_and_deleting_leaves_what_one_build_gives(spark, scratch):
    rng = random.Random(4)
    docs = [(i, " " * rng.randrange(3) + f"text {rng.randrange(60)}") for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i, _ in docs if rng.random() < 0.5], "id long")
    before = LiveDocuments.empty(spark).add(frame.where("doc_id < 150")).add(frame.where("doc_id >= 150"))
    assert _state(before) == _state(LiveDocuments.empty(spark).add(frame))
    before.save(f"{scratch}/index")
    after = LiveDocuments.load(spark, f"{scratch}/index").delete(ids)
    left = frame.join(ids, frame.doc_id == ids.id, "left_anti")
    assert _state(after) == _state(LiveDocuments.empty(spark).add(left))
    assert after.documents.count() == left.count()


def test_odd_documents(odd_docs, no_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].group_size == 2 and sum(r.kept for r in rows if r.doc_id == 1) == 2
    assert {by_id[k].keep_id for k in (2, 3, 4)} == {4}  # the longest of those without visible text
    assert by_id[None].kept and by_id[None].keep_id is None and by_id[None].group_size == 1
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
