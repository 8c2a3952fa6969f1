"""Token counts and token ids of whole texts by a tokenizer file.

A text is cut where every supported tokenizer starts a new token anyway: in
front of a space that is followed by something visible. The pieces between
such cuts (mostly words) repeat endlessly in a corpus, so each worker encodes
a piece once, remembers the result, and looks it up afterwards. Texts are
worked on in slices of about equal size, new pieces go to the tokenizer in
batches of about equal size, and a long text is cut into several parts.

Nothing is shuffled: every file split is counted where it is read.
"""

from __future__ import annotations

import array
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm import byte_pairs

#: Characters that are white space, or may be to some library.
_BLANK = "".join(map(chr, [*range(1, 33), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2070), 0x3000, 0xFEFF]))
#: A space that can be cut off: a visible character follows.
_CUT = re.compile(f"[ ](?=[^{_BLANK}])")
#: A text with a space that can't.
_UNSURE = f"[ ](?:$|[{_BLANK}])"
#: Signs that begin a new token when they follow a letter (of Latin-1, where no
#: normalisation splits letters).
_SIGNS = ".,;:!?%&$#*"
#: Characters of text worked on at once; longer texts are cut.
SLICE = 1 << 22
#: Bytes of new pieces per call of the tokenizer.
BATCH_BYTES = 1 << 20
#: Characters of pieces a worker remembers before it begins to forget those
#: not seen lately.
MEMORY_CHARS = 5_000_000


def parts(text: str, size: int = SLICE) -> Iterator[str]:
    """``text`` in consecutive parts of about ``size`` characters, each
    beginning where a new token begins."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Counts:
    """Keeps the number of a piece's tokens."""

    keep = staticmethod(len)
    merge = staticmethod(sum)

    @staticmethod
    def by_row(values: list[int], which: np.ndarray, ends: np.ndarray) -> list[int]:
        total = np.concatenate([[0], np.array(values, np.int64)[which].cumsum()])[ends]
        return np.diff(total, prepend=0).tolist()


class Ids:
    """Keeps a piece's token ids as little-endian 32-bit numbers."""

    merge = staticmethod(b"".join)

    @staticmethod
    def keep(ids: list[int]) -> bytes:
        return array.array("I", ids).tobytes()

    @staticmethod
    def by_row(values: list[bytes], which: np.ndarray, ends: np.ndarray) -> list[bytes]:
        laid = pa.array(values, pa.large_binary()).take(pa.array(which))
        _, offsets, data = laid.buffers()
        if not len(laid):
            return [b""] * len(ends)
        at = np.frombuffer(offsets, np.int64)[:len(laid) + 1][ends].tolist()
        data = memoryview(data) if data else b""
        return [bytes(data[a:b]) for a, b in zip([0, *at], at)]


class PieceEncoder:
    """What ``kind`` makes of whole texts, remembered piece by piece."""

    def __init__(self, path: str, kind: type[Counts] | type[Ids]):
        self.encode, self.kind = byte_pairs.piece_encoder(path), kind
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}
        self.chars = 0

    def __call__(self, texts: list[str]) -> Iterator:
        rows, owners, size = [], [], 0
        for text in texts:
            pieces = list(parts(text)) if len(text) > SLICE else [text]
            rows += pieces
            owners.append(len(pieces))
            size += len(text)
            if size >= SLICE:
                yield from self._merged(rows, owners)
                rows, owners, size = [], [], 0
        yield from self._merged(rows, owners)

    def _merged(self, rows: list[str], owners: list[int]) -> Iterator:
        got, column = [None] * len(rows), pa.array(rows, pa.large_string())
        unsure = pc.match_substring_regex(column, _UNSURE).to_numpy(zero_copy_only=False)
        if not unsure.all():
            sure = pc.split_pattern(column.filter(pa.array(~unsure)), " ")
            self._rows(got, np.flatnonzero(~unsure), sure)
        if unsure.any():
            split = pa.array([_CUT.split(rows[i]) for i in np.flatnonzero(unsure)], pa.list_(pa.large_string()))
            self._rows(got, np.flatnonzero(unsure), split)
        start = 0
        for n in owners:
            yield got[start] if n == 1 else self.kind.merge(got[start:start + n])
            start += n

    def _rows(self, got: list, places: np.ndarray, split: pa.ListArray) -> None:
        """Fill ``got`` at ``places``. Every piece but a row's first had a
        space in front."""
        offsets = np.asarray(split.offsets)
        flat = split.flatten()
        words = flat.dictionary_encode()
        which = np.array(words.indices)
        first = flat.take(pa.array(offsets[:-1])).to_pylist()
        which[offsets[:-1]] = len(words.dictionary) + np.arange(len(first))
        values = self._values([*map(" ".__add__, words.dictionary.to_pylist()), *first])
        for place, value in zip(places.tolist(), self.kind.by_row(values, which, offsets[1:])):
            got[place] = value

    def _values(self, pieces: list[str]) -> list:
        ended, new = [], set()
        for piece in set(pieces).difference(self.known):
            if piece in self.older:
                self._remember(piece, self.older[piece])
            elif (word := piece.rstrip(_SIGNS)) != piece and word[-1:].isalpha() and word[-1] <= "\xff":
                ended.append((piece, word, piece[len(word):]))
                new.update(ended[-1][1:])
            else:
                new.add(piece)
        self._encode(new)
        for piece, word, signs in ended:
            self._remember(piece, self.kind.merge([self.known[word], self.known[signs]]))
        values = list(map(self.known.__getitem__, pieces))
        if self.chars > MEMORY_CHARS:
            self.known, self.older, self.chars = {}, self.known, 0
        return values

    def _encode(self, pieces: set[str]) -> None:
        batch, size = [], 0
        for piece in pieces.difference(self.known):
            if piece in self.older:
                self._remember(piece, self.older[piece])
                continue
            batch.append(piece)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                self._encode_batch(batch)
                batch, size = [], 0
        self._encode_batch(batch)

    def _encode_batch(self, batch: list[str]) -> None:
        for piece, ids in zip(batch, self.encode(batch)):
            self._remember(piece, self.kind.keep(ids))

    def _remember(self, piece: str, value: object) -> None:
        self.known[piece] = value
        self.chars += len(piece)


@functools.lru_cache(maxsize=4)
def piece_encoder(path: str, kind: type[Counts] | type[Ids]) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(path, kind)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_tokens)``: UTF-8 bytes and tokens of each text.

    Counts are those of the whole text without added special tokens. One row
    comes back per input row, repeated rows and null ids included; a null
    text counts as empty. Other columns are not carried, so none can clash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path, Counts)
        for batch in batches:
            counts = list(encoder(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    kind = dict(docs.dtypes)[id_col]
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
