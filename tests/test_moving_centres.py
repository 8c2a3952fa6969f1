import os
import shutil

import numpy as np
import pytest

from tests import brute
from tests.test_streaming import split_table, stream_of
from topicforge.plans import saved_vectors
from topicforge.sources.tables import read_table
from topicforge.streaming import jobs


def _plain(sf, batches):
    """(batch, cluster) -> (n, weight, center), document by document."""
    words = {r["word"]: np.array(r["vector"]) for r in brute.rows(sf, "word_vectors") if len(r["vector"]) == 32}
    centres = {r["cluster"]: np.array(r["center"]) for r in brute.rows(sf, "kmeans_centres")}
    weights = dict.fromkeys(centres, 0.0)
    for r in brute.rows(sf, "scored_articles"):
        weights[r["cluster"]] += 1
    terms, out = brute.doc_terms(sf), {}
    for batch, ids in enumerate(batches):
        joined = {c: [] for c in centres}
        for own in (terms[i] for i in ids if len(terms.get(i, ())) > 20):
            vector = sum((words[t] for t in own if t in words), np.zeros(32)) / len(own)
            joined[min(centres, key=lambda c: (((vector - centres[c]) ** 2).sum(), c))].append(vector)
        for c, new in joined.items():
            weight = 0.9 * weights[c] + len(new)
            if new:
                centres[c] = (0.9 * weights[c] * centres[c] + sum(new)) / weight
            weights[c] = weight
            out[batch, c] = len(new), weight, centres[c]
    return out


def _equal(rows, want):
    got = {(r["batch_id"], r["cluster"]): r for r in rows}
    assert len(got) == len(rows) and got.keys() == want.keys()
    for key, (n, weight, center) in want.items():
        assert (got[key]["n"], got[key]["weight"]) == (n, pytest.approx(weight))
        assert got[key]["center"] == pytest.approx(list(center))


def test_centres_follow_documents_across_restarts(spark, sf, scratch):
    parts = split_table(sf, "abstract_lines", f"{scratch}/staging", 3)
    source, out, progress = f"{scratch}/source", f"{scratch}/out", f"{scratch}/progress"
    os.makedirs(source)
    centres = jobs.weighted_centres(read_table(spark, sf, "kmeans_centres"), read_table(spark, sf, "scored_articles"))

    def run(checkpoint):
        jobs._run(jobs.update_centres_stream(
            stream_of(spark, source, "line_id long, line string"), list(brute.stopwords(sf)),
            read_table(spark, sf, "word_vectors"), centres, out, checkpoint))
        return jobs.read_batches(spark, f"{out}/history", schema=jobs.CENTRE_STATE).collect()

    for part in parts:
        os.link(part, f"{source}/{os.path.basename(part)}")
        rows = run(progress)
    want = _plain(sf, [spark.read.parquet(part).toPandas()["line_id"] for part in parts])
    _equal(rows, want)
    # A stop after the last micro-batch was written, but before it was marked as done.
    shutil.copytree(progress, f"{scratch}/stopped", ignore=lambda folder, names: [
        name for name in names if folder.endswith("commits") and name.strip(".").startswith("2")])
    _equal(run(f"{scratch}/stopped"), want)

    saved = dict(saved_vectors.centres(spark, f"{out}/saved/batch_id=2"))
    assert all(saved[c] == pytest.approx(list(want[2, c][2])) for c in saved) and len(saved) == 15


def test_table_job(spark, tables):
    rows = jobs.stream_update_centres(spark, tables).collect()
    scored = jobs.stream_assign_saved_centres(spark, tables)
    assert sum(r["n"] for r in rows) == scored.count()
    assert {r["batch"] for r in rows} == {0}
