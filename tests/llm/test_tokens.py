import os
import random

import pytest
from tokenizers import Tokenizer

from topicforge.llm import jobs, tokens

BITS = [" ", "  ", "\n", "\t", "a", "b'll", "É", "é", "<|endoftext|>", "<|startoftext|>", "　", "​",
        "\x85", "\x1c", "12", "!?", "日本", "İ", "́", "Σ", " ᠎", "﻿", "ab,", "é.", "x*"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(tokenizers, file, monkeypatch):
    """Cutting, remembering and forgetting never changes a token."""
    monkeypatch.setattr(tokens, "SLICE", 300)
    monkeypatch.setattr(tokens, "MEMORY_CHARS", 2_000)
    path, rng = os.path.join(tokenizers, file), random.Random(3)
    texts = ["".join(rng.choices(BITS, k=rng.randint(0, 60))) for _ in range(2_000)]
    texts.append("".join(rng.choices(BITS, k=3_000)))
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert list(tokens.PieceEncoder(path, tokens.Ids)(texts)) == [tokens.Ids.keep(x.ids) for x in whole]
    assert list(tokens.PieceEncoder(path, tokens.Counts)(texts)) == [len(x.ids) for x in whole]


def test_odd_documents(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    got = tokens.count_tokens(odd_docs, path)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens"]
    want = [(row.doc_id, len((row.text or "").encode()), len(whole.encode(row.text or "").ids)) for row in odd_docs.collect()]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert tokens.count_tokens(no_docs, path).count() == 0


def test_every_document_is_counted(spark, sf, tokenizers):
    rows = {r.doc_id: r for r in jobs.document_token_counts(spark, sf).collect()}
    whole = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf}/documents.parquet").collect()
    assert len(rows) == len(docs)
    for doc in docs[::20]:
        n = len(whole.encode(doc.text or "").ids)
        assert (rows[doc.doc_id].n_tokens, rows[doc.doc_id].over_limit) == (n, n > 512)
