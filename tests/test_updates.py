import json
from collections import defaultdict
from pathlib import Path

from tests import brute
from topicforge.plans import updates


def _compare(old, new):
    sides = defaultdict(lambda: ([], []))
    for k, docs in enumerate((old, new)):
        for title, text in docs:
            if (title or "").strip():
                sides[title.strip()][k].append((text or "").strip())
    return {title: ("added" if not a else "removed" if not b else "same" if set(a) == set(b) else "changed", len(a), len(b))
            for title, (a, b) in sides.items()}


def test_changes_of_the_dump(spark, tables, scratch):
    old = [(brute.clean(d["title"]), brute.clean(d["text"])) for d in brute.documents(tables).values()]
    new = [(brute.clean(title), brute.clean(text)) for title, text in brute.articles(tables).values()]
    rows = updates.corpus_changes(spark, tables, f"{scratch}/new").collect()
    want = _compare(old, new)
    assert len(rows) == len(want) and {r.title: tuple(r)[1:] for r in rows} == want
    written = [json.loads(line) for part in Path(scratch, "new").glob("*.json") for line in part.open()]
    fresh = {title for title, found in want.items() if found[0] in ("added", "changed")}
    assert sorted((d["title"], d["text"]) for d in written) == sorted(d for d in new if (d[0] or "").strip() in fresh)


def test_each_kind_of_change(spark):
    """Made-up documents: repeats, other orders, white space, nulls."""
    old = [("a", "x"), ("a", "y"), ("b", "x"), ("c ", None), ("d", "x"), (None, "x"), (" ", "x")]
    new = [("a", "y"), ("a", " x\n"), ("a", "x"), ("b", "z"), ("c", ""), ("e", "x"), ("B", "x")]
    frames = [spark.createDataFrame(docs, "title string, text string") for docs in (old, new)]
    got = {r.title: tuple(r)[1:] for r in updates.changes(*frames).collect()}
    assert got == _compare(old, new)
    assert {title: change for title, (change, *_) in got.items()} == {
        "a": "same", "b": "changed", "c": "same", "d": "removed", "e": "added", "B": "added"}
    assert updates.changes(frames[0].limit(0), frames[1].limit(0)).count() == 0
