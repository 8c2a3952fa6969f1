"""Groups of near-duplicate documents by a chosen-path similarity join.

A document's set is its distinct runs of five words. Two documents are linked
if their sets' Jaccard similarity reaches the threshold, and linked documents
form groups.

Documents with equal sets are folded into one first. The others go down random
trees: at each node one or two of 64 minwise tokens are chosen and the node's
documents branch by the value they have there, so that a pair at the threshold
is expected to stay together in one child. Nodes with few documents are
compared exhaustively, first by how many minwise tokens agree, then on the full
sets. A link whose nodes are all small is missed less than once in a million times;
one in nodes that branch a little more often. A node that still holds many documents after the last level is mostly one
large group: its documents are compared with the first of them, and those that
aren't linked with it are compared with all, block by block.

A group of similar documents yields links that span it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.llm.components import components
from topicforge.session import shared_dir

WORDS = 5
TOKENS = 64
#: Branches at the root, one tree each.
TREES = 12
#: Documents in a node that one task compares with each other. Comparing this many
#: by their minwise tokens takes about a tenth of a second, much less than sending
#: each of them down further levels of every tree.
NODE_SIZE = 2000
LEVELS = 6

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2 ** 64, TOKENS, np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2 ** 64, TOKENS, np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words. Words are what
    ASCII white space separates, with A to Z lower-cased. A shorter text is one
    run; a text without words has none."""
    words = (text or "").encode().lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    runs = np.zeros(n, np.uint64)
    for k in range(WORDS):
        runs = (runs ^ (runs >> np.uint64(31)) ^ hashes[k:n + k]) * _ODD[k]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def minwise(found: np.ndarray) -> np.ndarray:
    """For each of 64 hash functions, the smallest value over the set."""
    return np.array([(found * a + b).min() >> np.uint64(32) for a, b in zip(_FACTORS, _SHIFTS)],
                    np.uint32).view(np.int32)


def _sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for id_, text in zip(frame["id"], frame["text"]):
            found = shingles(text)
            rows.append((id_, len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                         minwise(found) if len(found) else None))
        yield pd.DataFrame(rows, columns=["id", "n", "key", "tokens"])


def _groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches in which they stand together."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(frame)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0][key].iloc[0] != keys[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(frame.iloc[start:end])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def _joined(n: int, near) -> np.ndarray:
    """Group numbers of ``n`` things, given ``near(i, others)``: which of the
    others are linked with ``i``. Things already in one group aren't compared."""
    group = np.arange(n)
    for i in range(n - 1):
        others = np.flatnonzero(group != group[i])
        others = others[others > i]
        if len(others) and len(linked := others[near(i, others)]):
            group[np.isin(group, group[linked])] = group[i]
    return group


def _candidates(least: int):
    """Splits nodes into clusters by agreeing minwise tokens."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _groups(frames, "node"):
            tokens, ids = np.stack(frame["tokens"].to_numpy()), frame["id"].to_numpy()
            group = _joined(len(ids), lambda i, others: (tokens[others] == tokens[i]).sum(axis=1) >= least)
            for g in np.flatnonzero(np.bincount(group) > 1):
                members = np.unique(ids[group == g])
                if len(members) > 1:
                    yield pd.DataFrame({"cluster": xxhash.xxh3_64_intdigest(members.tobytes()) >> 1, "id": members})
    return run


def _links(percent: int):
    """Links that span the groups within each cluster, from full sets."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _groups(frames, "cluster"):
            ids = frame["id"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in frame["found"]]
            sizes = np.array(list(map(len, sets)))
            which = np.unique(np.concatenate(sets), return_inverse=True)[1]
            starts = sizes.cumsum() - sizes
            pairs = []

            def near(i: int, others: np.ndarray) -> np.ndarray:
                has = np.zeros(len(which), np.int64)
                has[which[starts[i]:starts[i] + sizes[i]]] = 1
                common = np.add.reduceat(has[which], starts)[others]
                linked = 100 * common >= percent * (sizes[others] + sizes[i] - common)
                pairs.extend((ids[i], ids[j]) for j in others[linked])
                return linked

            _joined(len(ids), near)
            if pairs:
                yield pd.DataFrame(pairs, columns=["a", "b"])
    return run


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"id": frame["id"], "found": [shingles(x).tobytes() for x in frame["text"]]})


def _sets_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return texts.join(ids.distinct(), "id", "left_semi").mapInPandas(_sets, "id long, found binary")


def _inner(percent: int):
    """Marks the documents that are linked with their node's first one."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inner = []
            for one, other in zip(frame["found"], frame["first_found"]):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                inner.append(100 * common >= percent * (len(one) + len(other) - common))
            yield frame[["node", "id", "first"]].assign(inner=inner)
    return run


def _split(large: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Nodes of bounded size in which every two documents of a large node meet,
    unless both are linked with its first document; and those links."""
    sets = _sets_of(texts, large.select("id")).checkpoint()
    firsts = (large.groupBy("node").agg(F.min("id").alias("first"))
              .join(sets.select(F.col("id").alias("first"), F.col("found").alias("first_found")), "first"))
    rows = (large.select("node", "id").join(firsts, "node").join(sets, "id")
            .mapInPandas(_inner(percent), "node long, id long, first long, inner boolean").checkpoint())

    def blocks(kind: Column) -> Column:
        return F.ceil(F.count_if(kind) * 2 / NODE_SIZE).cast("int")

    sizes = rows.groupBy("node").agg(blocks(F.col("inner")).alias("inside"), blocks(~F.col("inner")).alias("outside"))
    # Blocks of linked documents have negative numbers; they don't meet each other.
    number = F.pmod(F.xxhash64("id"), F.when(F.col("inner"), F.col("inside")).otherwise(F.col("outside"))).cast("int")
    others = F.sequence(F.when(F.col("inner"), 0).otherwise(-F.col("inside")), F.col("outside") - 1)
    met = (rows.join(sizes.where("outside > 0"), "node")
           .select("node", "id", F.when(F.col("inner"), -1 - number).otherwise(number).alias("own"),
                   F.explode(others).alias("other")))
    nodes = met.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id")
    return nodes, rows.where("inner and id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))


def _nodes(rows: DataFrame) -> DataFrame:
    """Rows of nodes with at least two documents, with ``size``."""
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return rows.join(sizes, "node")


def _small_nodes(folded: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """``(node, id)`` of all nodes to compare exhaustively, and the links found on
    the way, if any."""
    tokens = F.col("tokens")
    roots = folded.select("id", F.posexplode(F.slice(tokens, 1, TREES)).alias("tree", "value"))
    rows = _nodes(roots.select("id", F.xxhash64("tree", "value").alias("node"))).checkpoint()
    done = rows.where(F.col("size") <= NODE_SIZE).select("node", "id")
    second = round(1000 * (100 / percent - 1))
    for level in range(LEVELS):
        large = rows.where(F.col("size") > NODE_SIZE)
        if large.isEmpty():
            return done, None
        # One token, and sometimes a second one: on average as many as it takes for a
        # pair at the threshold to agree in one.
        pick = [F.pmod(F.xxhash64("node", F.lit(level), F.lit(k)), F.lit(TOKENS)).cast("int") for k in (0, 1)]
        two = F.pmod(F.xxhash64("node", F.lit(-1 - level)), F.lit(1000)) < second
        chosen = F.when(two, F.array(*pick)).otherwise(F.array(pick[0]))
        children = (large.join(folded.select("id", "tokens"), "id")
                    .select("id", "node", "tokens", F.explode(F.array_distinct(chosen)).alias("token"))
                    .select("id", F.xxhash64("node", "token", tokens[F.col("token")]).alias("node")))
        rows = _nodes(children).checkpoint()
        done = done.unionAll(rows.where(F.col("size") <= NODE_SIZE).select("node", "id"))
    large = rows.where(F.col("size") > NODE_SIZE)
    if large.isEmpty():
        return done, None
    nodes, links = _split(large, texts, percent)
    return done.unionAll(nodes), links


def _in_order(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` per cent similarity, and ``kept`` is true for that
    document. Texts that are null or have no words have an empty set, are
    linked with nothing and are kept. Repeated rows come back as often as they
    occur. A row without an id is compared with nothing: it is kept and its
    component is null. Other columns are not carried, so none can clash.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInPandas(_sketches, "id long, n long, key binary, tokens array<int>").checkpoint()
    folded = (sketches.where("id is not null and key is not null").groupBy("key")
              .agg(F.min(F.struct("id", "tokens")).alias("first")).select("key", "first.*").checkpoint())

    # A pair at the threshold agrees in fewer tokens about once in a million.
    share = percent / 100
    least = int(TOKENS * share - 5 * (TOKENS * share * (1 - share)) ** 0.5)
    nodes, early = _small_nodes(folded, texts, percent)
    nodes = nodes.join(folded.select("id", "tokens"), "id")
    clusters = (_in_order(nodes, "node").mapInPandas(_candidates(least), "cluster long, id long")
                .distinct().checkpoint())
    links = (_in_order(clusters.join(_sets_of(texts, clusters.select("id")), "id"), "cluster")
             .mapInPandas(_links(percent), "a long, b long"))
    groups = components(links if early is None else links.unionAll(early))

    owners = (folded.select("key", "id").join(groups, "id", "left")
              .select("key", F.coalesce("component", "id").alias("owner")))
    found = sketches.select("id", "n", "key").join(owners, "key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("owner", "id"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
