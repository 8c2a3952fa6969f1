"""Exact search for the vectors with the largest inner products.

Queries and candidates meet in blocks of bounded size. Within a block each
component is a list of the candidates sorted by what the component adds to the
score. The lists are read from the top, all to the same depth and for many
queries at once, and no candidate is looked up out of turn. What has been read gives every candidate a lower and
an upper bound. Reading stops once candidates that no list has shown yet cannot
get into the best ``k``; the scores of those still in the running are then
resolved, and the blocks' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of each side that meet in one task.
QUERIES = 512
CANDIDATES = 4096
#: Shares of the lists after which the bounds are looked at.
DEPTHS = (0.2, 0.35, 0.5, 0.7, 1.0)


class Lists:
    """The sorted lists of one block of candidates, read from the largest values
    for positive components of a query and from the smallest for negative ones."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, order, axis=0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(n)[:, None], axis=0)

    def _read(self, depth: int, top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
        """Both readings side by side, with ``top`` and ``bottom`` in place of
        what isn't read at this depth."""
        n = len(self.vectors)
        return np.hstack([np.where(self.place >= n - depth, self.vectors, top),
                          np.where(self.place < depth, self.vectors, bottom)])

    def running(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query the rows that may be among its ``k`` best, with none
        missing. ``own`` marks pairs that don't count."""
        n, left = len(self.vectors), np.arange(len(queries))
        if n <= k:
            yield from ((i, np.arange(n)) for i in left)
            return
        signs = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        for share in DEPTHS:
            depth = max(1, int(n * share))
            reached = self.sorted[n - depth], self.sorted[depth - 1]
            low = signs[left] @ self._read(depth, self.sorted[0], self.sorted[-1]).T
            low[own[left]] = -np.inf
            least = np.partition(low, n - k, axis=1)[:, n - k]
            outside = signs[left] @ np.concatenate(reached)
            done = (outside < least) | (depth == n)
            if done.any():
                high = signs[left[done]] @ self._read(depth, *reached).T
                for i, row, enough in zip(left[done], high, least[done]):
                    yield i, np.flatnonzero(row >= enough)
            left = left[~done]
            if not len(left):
                return


def _search(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(candidates):
            ids, own_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
            lists = Lists(np.stack(candidates["vector"].to_numpy()).astype(float))
            wanted = np.stack(queries["vector"].to_numpy()).astype(float)
            own = own_ids[:, None] == ids
            for i, rows in lists.running(wanted, own, k):
                rows = rows[~own[i, rows]]
                scores = lists.vectors[rows] @ wanted[i]
                first = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own_ids[i], "vec_id": ids[rows][first],
                                           "score": scores[first].astype("int64")}))
        return pd.concat(found)
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` candidates
    with the largest inner product, ties to the smaller id.

    Vectors hold whole numbers; scores are exact up to 2**53. A query is not its
    own candidate. Repeated rows count once. Rows without an id or a vector, or
    with a component that is null, take no part, and vectors are compared with
    those of their own length. Other columns are not carried, so none can clash.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return (rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"))
                .where(F.col("id").isNotNull() & (F.col("size") > 0) & F.forall(vector, lambda x: x.isNotNull()))
                .distinct())

    queries, candidates = usable(queries), usable(candidates)
    query_blocks = 1 + queries.count() // QUERIES
    candidate_blocks = 1 + candidates.count() // CANDIDATES

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("q", block(query_blocks)).withColumn("c", every(candidate_blocks))
    right = candidates.withColumn("c", block(candidate_blocks)).withColumn("q", every(query_blocks))
    found = (left.groupBy("size", "q", "c").cogroup(right.groupBy("size", "q", "c"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
