import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from topicforge.llm import jobs, packing


def _check(rows, limits, id_col="doc_id"):
    """Sequences are gapless and within their limits."""
    sequences = defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length > 0
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        pieces.sort(key=lambda row: row.offset)
        assert [row.offset for row in pieces] == np.cumsum([0, *(row.length for row in pieces)])[:-1].tolist()
        assert sum(row.length for row in pieces) <= limits.tokens
        assert len(pieces) <= limits.segments
        assert sum(row.loss_tokens for row in pieces) <= limits.loss_tokens
    return sequences


def test_round_trip(spark, sf, tokenizers):
    """Every document's ids come back whole, with little padding."""
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = packing.pack(docs, path).collect()
    sequences = _check(rows, packing.Limits())
    total = sum(row.length for row in rows)
    assert total > 0.97 * 2048 * (len(sequences) - 8)
    pieces = defaultdict(dict)
    for row in rows:
        assert row.start not in pieces[row.doc_id]
        pieces[row.doc_id][row.start] = row.ids
    whole = Tokenizer.from_file(path)
    for doc in docs.collect()[::10]:
        ids = np.frombuffer(b"".join(bytes(x) for _, x in sorted(pieces[doc.doc_id].items())), "<u4")
        assert ids.tolist() == [*whole.encode(doc.text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("limits", [packing.Limits(64, 3, 20), packing.Limits(7, 1, 7), packing.Limits(50, 9, 1)])
def test_limits_hold_together(spark, tokenizers, limits):
    """Made-up instructions: prompts bear no loss, answers do."""
    rows = [(i, "ask me " * (i % 23), "the answer " * (i % 11)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(2)
    got = packing.pack(docs, os.path.join(tokenizers, "word_bpe_49k.json"), limits, prompt_col="prompt", pool_size=40).collect()
    _check(got, limits)
    for i in range(300):
        own = [row for row in got if row.doc_id == i]
        assert sum(row.length for row in own) == own[0].doc_tokens == 2 * (i % 23) + 2 * (i % 11) + 1
        assert sum(row.loss_tokens for row in own) == 2 * (i % 11) + 1


def test_odd_documents(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = packing.pack(odd_docs.coalesce(1), path).collect()
    _check(rows, packing.Limits())
    assert sum(row.start == 0 for row in rows) == odd_docs.count()
    assert packing.pack(no_docs, path).count() == 0


def test_checksums(spark, sf, tokenizers):
    import zlib
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in jobs.packed_documents(spark, sf).collect()}
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    for row in packing.pack(docs, os.path.join(tokenizers, "word_bpe_49k.json")).collect()[::25]:
        assert digests[row.doc_id, row.start] == zlib.crc32(row.ids)
