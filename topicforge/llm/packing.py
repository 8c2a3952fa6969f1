"""Packing examples into fixed-length training sequences.

Every example has three sizes: its tokens, one segment, and the tokens that
bear loss (those of a prompt don't). A sequence has a limit on each. Within a
task the examples wait in a pool; the open sequence takes the example whose
sizes have the largest dot product with the room left in it, so that what is
plentiful is used first. If nothing fits and more than ``slack`` tokens
would be padding, the best example is cut and its rest goes back to the pool.

Tasks pack what they read, without a shuffle, and hold one pool at a time. A
sequence's id is built from the task's partition and a counter, so the rows of
a partition must come in a repeatable order, as they do from files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.tokens import Ids, piece_encoder

PIECES = ("start long, length long, ids binary, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Pool:
    """Waiting examples of one task, and the sequences made of them."""

    def __init__(self, limits: Limits, slack: int, size: int):
        self.limits, self.slack, self.size = limits, slack, size
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sizes = np.zeros((3, 2 * size))
        self.items: list[tuple] = []
        self.sequence = TaskContext.get().partitionId() << 33 if TaskContext.get() else 0

    def add(self, key: object, ids: memoryview, prompt: int) -> Iterator[tuple]:
        """Take an example of ``len(ids)`` tokens, of which the first
        ``prompt`` bear no loss; give the pieces that are placed by now.
        What fills whole sequences by itself doesn't wait in the pool."""
        item = key, ids, prompt, 0
        while self._end(item, self.caps) - item[3] == self.limits.tokens:
            yield self._piece(item, item[3] + self.limits.tokens, 0)
            self.sequence += 1
            item = key, ids, prompt, item[3] + self.limits.tokens
        if item[3] < len(ids):
            self._put(item)
        while len(self.items) >= self.size:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.items:
            yield from self._fill()

    def _put(self, item: tuple) -> None:
        _, ids, prompt, start = item
        self.sizes[:, len(self.items)] = len(ids) - start, 1, len(ids) - max(start, prompt)
        self.items.append(item)

    def _take(self, i: int) -> None:
        last = self.items.pop()
        if i < len(self.items):
            self.items[i] = last
            self.sizes[:, i] = self.sizes[:, len(self.items)]

    @staticmethod
    def _end(item: tuple, left: np.ndarray) -> int:
        """How far the example fits into what is left of tokens and loss."""
        _, ids, prompt, start = item
        return int(min(len(ids), start + left[0], max(start, prompt) + left[2]))

    def _piece(self, item: tuple, end: int, offset: int) -> tuple:
        key, ids, prompt, start = item
        return (key, start, end - start, ids[start:end].tobytes(), len(ids),
                max(0, end - max(start, prompt)), self.sequence, offset)

    def _fill(self) -> Iterator[tuple]:
        """Fill one sequence from the pool."""
        left, offset = self.caps.copy(), 0
        while self.items and left[1] >= 1:
            sizes = self.sizes[:, :len(self.items)]
            gain = (left / self.caps ** 2) @ sizes
            whole = (sizes[0] <= left[0]) & (sizes[2] <= left[2])
            if whole.any():
                i = int(np.where(whole, gain, -1.0).argmax())
            elif left[0] > self.slack:
                i = int(gain.argmax())
            else:
                break
            item = self.items[i]
            end = self._end(item, left)
            if end == item[3]:  # only loss-bearing tokens, and no room for them
                break
            self._take(i)
            piece = self._piece(item, end, offset)
            yield piece
            offset += piece[2]
            left -= piece[2], 1, piece[5]
            if end < len(item[1]):
                self._put((*item[:3], end))
        self.sequence += 1


def pack(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
         slack: int = 16, pool_size: int = 1024) -> DataFrame:
    """One row per placed piece: the example's id, ``start`` (its ids before
    the piece), ``length``, ``ids`` (the piece's token ids as little-endian
    32-bit numbers), ``doc_tokens`` (the example's tokens in all),
    ``loss_tokens``, ``sequence_id`` and ``offset`` (position there).

    An example is the ids of its prompt (if ``prompt_col`` is named), those of
    its text, and ``end_id``. Null prompts and texts are empty, so each input
    row, repeated ones too, gives at least the piece with its end id. Other
    columns are not carried, so none can clash.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("each limit must be at least 1")
    kind = dict(docs.dtypes)[id_col]
    end = Ids.keep([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path, Ids)
        pool = Pool(limits, slack, pool_size)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 8
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], key_type)]
                + [pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns[1:])],
                names=[id_col, "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"])

        key_type, rows = None, []
        for batch in batches:
            key_type = batch.schema.field(0).type
            keys, prompts, texts = (column.to_pylist() for column in batch.columns)
            for key, prompt, text in zip(keys, encoder(prompts), encoder(texts)):
                ids = memoryview(prompt + text + end).cast("I")
                rows += pool.add(key, ids, len(prompt) // 4)
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
        rows += pool.finish()
        if rows:
            yield batch_of(rows)

    blank = F.lit("")
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(prompt_col), blank).alias("prompt") if prompt_col else blank.alias("prompt"),
                       F.coalesce(F.col(text_col), blank).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {PIECES}")
