import numpy as np

from topicforge.llm import jobs, topk


def _brute(queries, rows, k):
    out = {}
    for i, q in queries:
        scores = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i and len(v) == len(q))[:k]
        out[i] = [(r + 1, j, -s) for r, (s, j) in enumerate(scores)]
    return {i: rows for i, rows in out.items() if rows}


def _found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_many_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERIES", 7)
    monkeypatch.setattr(topk, "CANDIDATES", 60)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(400)]
    odd = [(500, None), (501, []), (502, [1, None, 2, 3, 4]), (None, [1, 1, 1, 1, 1]), (503, [2, 2]), (504, [1, 3]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>")
    queries = table.where("vec_id % 20 = 0 or vec_id > 499")
    whole = rows + odd[4:6]
    assert _found(topk.top_k(queries, table, 6)) == _brute(rows[::20] + odd[4:6], whole, 6)
    assert topk.top_k(table.limit(0), table).count() == 0


def test_every_hundredth_embedding(spark, sf):
    rows = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float)).astype(int))
            for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    assert _found(jobs.nearest_embeddings(spark, sf)) == _brute([r for r in rows if r[0] % 100 == 0], rows, 10)
