import hashlib
import random
from collections import defaultdict

import pytest

from topicforge.llm import jobs
from topicforge.llm.tree_sums import subtree_sums

TURNS = "conv_id long, turn long, role string, text string, depth string"


def _brute(turns, ids):
    """Every beginning of every conversation, one by one."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, said in sorted(talks.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    rows = {}
    for key in sorted(members, key=len, reverse=True):
        below = [k for k in members if len(k) == len(key) + 1 and k[:-1] == key]
        ends = ",".join(str(c) for c in members[key] if len(talks[c]) == len(key))
        own = (len(members[key]) - 1) * len(key[-1][1].encode()) if key else 0
        rows[key] = (members[key][0], len(key), members[key[:-1]][0] if key else None, len(members[key]), len(below),
                     sum(rows[k][5] for k in below) or 1, own + sum(rows[k][6] for k in below),
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_match_plain_counting(spark, seed):
    """Made-up conversations with nulls, missing turns and unlike lengths."""
    rng = random.Random(seed)
    turns = [(c, t if rng.random() < 0.95 else None, rng.choice(["user", "bot", None]) if t == 3 else "user",
              rng.choice(["a", "é", None, ""]) if t < 5 else f"{t}", "x")
             for c in range(0, 90, 2) for t in range(rng.randrange(1, 8))]
    turns = [*{(r[0], r[1]): r for r in turns}.values()] + [(8, t, "user", "on and on", "x") for t in range(20, 90)]
    ids = [*range(0, 90, 2), 91, 93]
    got = jobs.trie_nodes(spark.createDataFrame(turns, TURNS),
                          spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == _brute(turns, ids)


def test_repeated_turns_and_empty_tables(spark):
    turns = [(1, 0, "user", "hi", None)] * 3 + [(2, 0, "user", "hi", None), (None, 0, "user", "hi", None)]
    none = spark.createDataFrame([], "conv_id long")
    got = {(r.conv_id, r.depth): r for r in jobs.trie_nodes(spark.createDataFrame(turns, TURNS), none).collect()}
    assert [got[k].n_convs for k in ((1, 0), (1, 1), (1, 2), (1, 3))] == [2, 2, 1, 1] and len(got) == 4
    assert got[1, 0].saved_tokens == 2
    assert jobs.trie_nodes(spark.createDataFrame([], TURNS), none).count() == 0


def test_sums_over_odd_trees(spark):
    """A long chain, a star, and single nodes; then a loop."""
    parents = {i: i - 1 for i in range(1, 200)} | {i: 1000 for i in range(1001, 1100)} | {0: None, 1000: 50, 5000: None}
    want = dict.fromkeys(parents, 0)
    for i in parents:
        at = i
        while at is not None:
            want[at] += i
            at = parents[at]
    rows = spark.createDataFrame([(i, p, i) for i, p in parents.items()], "node long, parent long, v long")
    assert {r.node: r.v for r in subtree_sums(rows, ["v"]).collect()} == want
    with pytest.raises(ValueError, match="loop"):
        subtree_sums(spark.createDataFrame([(1, 2, 0), (2, 3, 0), (3, 1, 0)], "node long, parent long, v long"), ["v"])
