"""Which tokens of two tokenizers cover the same text.

For distilling one model into another, or carrying token labels over, the tokens of
a byte-level tokenizer (A) and of a piece tokenizer (B) are laid over the same bytes.
Two tokens are linked where their bytes overlap, and the text falls into groups at
every byte where tokens of both sides end. How often a pair of ids is linked in the
whole corpus tells the usual counterparts from chance ones.

Links come from two as-of joins per batch, keyed by piece of text: each token's start
finds the token of the other side that covers it, in both directions. Texts are cut
in front of words, where both tokenizers begin a new token anyway, and a worker
aligns each distinct piece once.

Texts are read in blocks. A block keeps the distinct pairs of its links, so only
these, not every link, travel to be counted over the corpus and back.
"""

from __future__ import annotations

import functools
import itertools
import operator
import pickle
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.byte_pairs import byte_letters, library_tokenizer, piece_encoder
from topicforge.llm.tokens import _BLANK, _SIGNS
from topicforge.session import work_path

#: A space that begins a new token for both sides: one thing before it is not a
#: space, and what follows is visible.
_CUT = re.compile(f"(?<=[^ ])[ ](?=[^{_BLANK}])")
#: A text with a space, or a start, at which that must be looked up.
_UNSURE = f"^[{_BLANK}]|[ ](?:$|[{_BLANK}])"
#: Characters of text in a block; a longer text is a block of its own.
BLOCK = 1 << 21
#: Blocks, on average, that a task of the second pass gets. They reach its worker
#: together, and a block takes about as many bytes as it has characters.
BLOCKS_A_TASK = 8
#: Pieces a worker remembers before it starts over.
MEMORY = 80_000
#: New pieces aligned at once.
BATCH = 1 << 14

_HALF = 1 << 32


class Side:
    """The bytes of one tokenizer's tokens."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.fromiter(map(len, self.tokens), np.int64)

    def writes(self, text: str, ids: Iterable[int]) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text.encode()

    def laid(self, ids: list[list[int]]) -> pd.DataFrame:
        """One row per token: its piece, its place, and where its bytes lie in all
        pieces together."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.int64, sizes.sum())
        ends = self.sizes[flat].cumsum()
        return pd.DataFrame({"piece": np.repeat(np.arange(len(ids)), sizes), "id": flat,
                             "start": ends - self.sizes[flat], "end": ends})


class Aligner:
    """Aligns pieces of text, each with a space in front, and remembers the common ones."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = piece_encoder(path_a, special=False)
        self.b = SentencePieceProcessor(model_file=path_b)
        letters, vocab = byte_letters(), library_tokenizer(path_a).get_vocab(with_added_tokens=False)
        self.side_a = Side({i: bytes(map(letters.get, token)) for token, i in
                            vocab.items() if letters.keys() >= set(token)})
        self.side_b = Side({i: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))})
        self.known: dict[str, tuple | None] = {}
        self.tails: dict[str, tuple | None] = {}
        # Whether B, like A, always begins a new token at a sign after a letter.
        mixed = re.compile(f"[^\\W\\d_][{re.escape(_SIGNS)}]")
        self.cuts_signs = not any(mixed.search(self.b.id_to_piece(i)) for i in range(len(self.b)))

    def __call__(self, pieces: list[str], times: np.ndarray) -> list[tuple | None]:
        """``(groups, n_a, n_b, n_groups, links)`` of each piece, or None where the
        tokens' bytes aren't those of the piece. Of pieces that occur only once by
        ``times``, most don't return, so they aren't remembered."""
        known = dict(self.known)
        whole, ended = set(), []
        for piece in pieces:
            if piece in known:
                continue
            word = piece.rstrip(_SIGNS) if self.cuts_signs else piece
            if word != piece and word[-1:].isalpha() and word[-1] <= "\xff":
                ended.append((piece, word, piece[len(word):]))
                whole.add(word)
            else:
                whole.add(piece)
        new = list(whole.difference(known))
        for start in range(0, len(new), BATCH):
            some = new[start:start + BATCH]
            self._align(known, some, list(map(" ".__add__, some)), self.b.encode(some, num_threads=1))
        signs = list({x[2] for x in ended}.difference(self.tails))
        # B puts a space in front, so signs follow a letter here, which is cut off.
        self._align(self.tails, signs, signs, [ids[1:] for ids in self.b.encode(list(map("a".__add__, signs)))])
        for piece, word, tail in ended:
            one, other = known[word], self.tails[tail]
            known[piece] = one and other and (
                f"{one[0]};{other[0]}", one[1] + other[1], one[2] + other[2], one[3] + other[3], one[4] + other[4])
        if len(self.known) > MEMORY:
            self.known = {}
        self.known |= {piece: known[piece] for piece in itertools.compress(pieces, times > 1)}
        return list(map(known.__getitem__, pieces))

    def _align(self, known: dict, pieces: list[str], texts: list[str], b: list[list[int]]) -> None:
        """Add to ``known`` what becomes of ``texts``, under the names ``pieces``."""
        a = self.encode_a(texts)
        if not all(side.writes("".join(texts), itertools.chain.from_iterable(ids))
                   for side, ids in ((self.side_a, a), (self.side_b, b))):
            same = [self.side_a.writes(text, i) and self.side_b.writes(text, j) for text, i, j in zip(texts, a, b)]
            known |= dict.fromkeys(itertools.compress(pieces, map(operator.not_, same)))
            pieces, a, b = (list(itertools.compress(x, same)) for x in (pieces, a, b))
        if pieces:
            rows_a, rows_b = self.side_a.laid(a), self.side_b.laid(b)
            pairs, n_links = _links(rows_a, rows_b, len(pieces))
            texts, n_groups = _groups(rows_a, rows_b, len(pieces))
            ends = (8 * n_links.cumsum()).tolist()
            links = [pairs[i:j] for i, j in zip([0, *ends], ends)]
            known.update(zip(pieces, zip(texts, map(len, a), map(len, b), n_groups.tolist(), links)))


def _links(a: pd.DataFrame, b: pd.DataFrame, n: int) -> tuple[bytes, np.ndarray]:
    """Every pair of tokens that overlap, by piece, and how many each piece has. The
    later start of the two lies in the other token, so looking up all starts on the
    other side finds each pair."""
    columns = ["piece", "start", "id"]
    a_in_b = pd.merge_asof(a[columns], b[columns], on="start", by="piece", suffixes=("_a", "_b"))
    # Where both start together, the pair is found already.
    later = b[columns][~np.isin(b["start"], a["start"])]
    b_in_a = pd.merge_asof(later, a[columns], on="start", by="piece", suffixes=("_b", "_a"))
    both = pd.concat([a_in_b, b_in_a[a_in_b.columns]])
    order = both["piece"].to_numpy().argsort(kind="stable")
    pairs = (both["id_a"] * _HALF + both["id_b"]).to_numpy(np.int64)[order]
    return pairs.tobytes(), np.bincount(both["piece"], minlength=n)


def _groups(a: pd.DataFrame, b: pd.DataFrame, n: int) -> tuple[list[str], np.ndarray]:
    """The groups of each piece as ``a1,a2|b1;a3|b2``, and how many there are."""
    common = np.intersect1d(a["end"], b["end"], assume_unique=True)
    ids, groups, signs = [], [], []
    for side, sign in ((a, "|"), (b, ";")):
        ids.append(side["id"].to_numpy())
        groups.append(common.searchsorted(side["end"]))
        signs.append(np.where(np.isin(side["end"], common), sign, ","))
    # Group by group, first the ids of A, then those of B.
    order = np.concatenate(groups).argsort(kind="stable")
    texts = pc.binary_join_element_wise(pa.array(np.concatenate(ids)[order]).cast(pa.large_string()),
                                        pa.array(np.concatenate(signs)[order]).cast(pa.large_string()),
                                        pa.scalar("", pa.large_string()))
    n_tokens = np.bincount(a["piece"], minlength=n) + np.bincount(b["piece"], minlength=n)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1][n_tokens.cumsum()].tolist()
    whole = texts.buffers()[2].to_pybytes().decode()
    n_groups = np.bincount(a["piece"].to_numpy()[np.isin(a["end"], common)], minlength=n)
    return [whole[i:j - 1] for i, j in zip([0, *ends], ends)], n_groups


@functools.lru_cache(maxsize=2)
def _aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(path_a, path_b)


def _split(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pieces of some texts, the piece at each place, and where each
    text's places end."""
    column = pa.array(texts, pa.large_string())
    unsure = pc.match_substring_regex(column, _UNSURE).to_numpy(zero_copy_only=False)
    sure = pc.split_pattern(column.filter(pa.array(~unsure)), " ")
    rest = pa.array([_CUT.split(texts[i]) for i in np.flatnonzero(unsure)], sure.type)
    order = np.concatenate([np.flatnonzero(~unsure), np.flatnonzero(unsure)])
    split = pa.concat_arrays([sure, rest]).take(pa.array(order.argsort()))
    sizes = np.diff(np.asarray(split.offsets))
    words = split.flatten().dictionary_encode()
    return words.dictionary.to_pylist(), np.array(words.indices), sizes.cumsum()


def _ends(sizes) -> np.ndarray:
    return np.concatenate([[0], np.asarray(sizes, np.int64).cumsum()])


def _block(align: Aligner, number: int, ids: list, texts: list[str]) -> dict:
    full = [i for i, text in enumerate(texts) if text]
    places, ends = np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    found = []
    if full:
        pieces, places, cuts = _split([texts[i] for i in full])
        found = align(pieces, np.bincount(places, minlength=len(pieces)))
        # Documents with a piece that either side changes have no tokens at all.
        broken = np.array([x is None for x in found])[places]
        sizes = np.diff(cuts, prepend=0)
        owner = np.repeat(np.arange(len(full)), sizes)
        bad = np.bincount(owner[broken], minlength=len(full)) > 0
        places = places[~bad[owner]]
        all_sizes = np.zeros(len(texts), np.int64)
        all_sizes[full] = np.where(bad, 0, sizes)
        ends = _ends(all_sizes)
    found = [x or ("", 0, 0, 0, b"") for x in found]
    links = np.frombuffer(b"".join(x[4] for x in found), np.int64)
    n_links = np.array([len(x[4]) // 8 for x in found], np.int64)
    pairs, which = np.unique(links, return_inverse=True)
    times = np.repeat(np.bincount(places, minlength=len(found)), n_links)
    counts = np.bincount(which, times, minlength=len(pairs)).astype(np.int64)
    sizes = np.array([x[1:4] for x in found], np.int32).reshape(-1, 3)
    parts = [ends, places.astype(np.int32), sizes, which.astype(np.int32), n_links, "\n".join(x[0] for x in found)]
    return {"block": number, "ids": ids, "data": _packed(parts), "pairs": pairs, "counts": counts}


def _packed(parts: list[np.ndarray | str]) -> bytes:
    return zstandard.ZstdCompressor().compress(
        pickle.dumps([x.encode() if isinstance(x, str) else x for x in parts], protocol=5))


def _resolved(data: bytes, scores: np.ndarray) -> dict:
    """The columns of a block's documents, once ``scores`` tells for each of its
    pairs twice its count in the corpus, and 1 more if that is B's highest."""
    ends, places, sizes, links, n_links, groups = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    cuts, groups = _ends(n_links), groups.decode().split("\n")

    def by_piece(values: np.ndarray) -> np.ndarray:
        return np.diff(_ends(values[links])[cuts])

    def by_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(_ends(values[places])[ends])

    columns = [*sizes.T, np.diff(cuts), by_piece(scores % 2), by_piece(scores // 2)]
    spots, bounds = places.tolist(), ends.tolist()
    return dict(zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"), map(by_doc, columns))) | {
        "groups": [";".join(map(groups.__getitem__, spots[i:j])) for i, j in zip(bounds, bounds[1:])]}


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every
    row, repeated ones and those without an id included.

    ``path_a`` is a byte-level tokenizer file, ``path_b`` a piece model that puts a
    space in front of a text; A gets that space too. ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``. A pair of ids has the number of links in the corpus that
    hold it as its count: ``count_sum`` adds these up over a document's links, and
    ``n_best`` counts the links whose pair has the highest count of its B id. Texts
    that are null, empty, or changed by either tokenizer have no tokens: zeros and ''.
    Other columns are not carried, so none can clash.
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)[id_col]
    schema = f"block long, ids array<{kind}>, data binary, pairs array<long>, counts array<long>"

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = _aligner(path_a, path_b), TaskContext.get().partitionId() << 33
        ids, texts, size, types = [], [], 0, None

        def block() -> pa.RecordBatch:
            row = _block(align, number, ids, texts)
            return pa.RecordBatch.from_arrays([pa.array([row[name]], types.get(name)) for name in row], names=list(row))

        for batch in batches:
            if types is None:
                types = {"ids": pa.list_(batch.schema.field(0).type), "pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
            for id_, text in zip(*batch.columns):
                ids.append(id_.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= BLOCK:
                    yield block()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    def documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that aligned texts before still holds the tokenizers and its pieces.
        _aligner.cache_clear()
        for batch in batches:
            for block_ids, data, scores in zip(*(batch.column(name) for name in ("ids", "data", "scores"))):
                ids, scores = block_ids.values, np.array(scores.as_py() or [0], np.int64)
                columns = _resolved(data.as_py(), scores)
                for start in range(0, len(ids), 1000):
                    some = [pa.array(values[start:start + 1000]) for values in columns.values()]
                    yield pa.RecordBatch.from_arrays([ids[start:start + 1000], *some], names=[id_col, *columns])

    path = work_path(spark, "alignment", uuid.uuid4().hex)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows.mapInArrow(blocks_of, schema).write.parquet(path)
    blocks = spark.read.schema(schema).parquet(path)

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "pair")).select(
        "block", "place", "pair.pairs", "pair.counts")
    totals = pairs.groupBy("pairs").agg(F.sum("counts").alias("total")).withColumn(
        "id_b", F.col("pairs").bitwiseAND(F.lit(_HALF - 1))).checkpoint()
    highest = totals.groupBy("id_b").agg(F.max("total").alias("highest"))
    scores = totals.join(highest, "id_b").select(
        "pairs", (F.col("total") * 2 + (F.col("total") == F.col("highest")).cast("long")).alias("score"))
    n_tasks = blocks.count() // BLOCKS_A_TASK + 1
    back = (pairs.select("block", "place", "pairs").join(scores, "pairs").select("block", "place", "score")
            .repartition(n_tasks, "block").groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("found"))
            .select("block", F.col("found.score").alias("scores")))
    return (blocks.drop("pairs", "counts").repartition(n_tasks, "block").join(back, "block", "left")
            .mapInArrow(documents_of, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                      "n_best long, count_sum long, groups string"))
