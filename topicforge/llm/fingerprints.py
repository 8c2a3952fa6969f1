"""Fingerprints of texts that stay alike when a text is edited.

Context-triggered piecewise hashing: a hash that rolls over seven bytes cuts a
text wherever it hits a pattern, so an edit moves only the cuts next to it. Where
a text repeats itself without the pattern, the hash's largest value cuts instead.
Each chunk gives one character. The fingerprint is ``size:fine:coarse``: the
block size, the characters of chunks cut at that size, and those cut at twice
the size. Fingerprints of equal or neighbouring block sizes are compared by the
edit distance of the strings that were cut alike.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_WINDOW = 7
#: Characters a string has at most; the last stands for all the rest.
LONGEST = 64
_SMALLEST_BLOCK = 1
#: Block sizes that a chunk spans at most.
_LONGEST_CHUNK = 4


def _signature(data: bytes, cuts: np.ndarray) -> str:
    ends = [*cuts[:LONGEST - 1].tolist(), len(data)]
    return "".join(_LETTERS[zlib.crc32(data[a:b]) & 63] for a, b in zip([0, *ends], ends) if a < b)


def _bounded(rolled: np.ndarray, cuts: np.ndarray, longest: int) -> np.ndarray:
    """``cuts`` and as many more as keep every chunk within ``longest`` bytes. They
    follow the last of the largest values in reach, so they too move with the text."""
    ends = np.append(cuts, len(rolled))
    starts, more = np.append(0, cuts), []
    for k in np.flatnonzero(ends - starts > longest):
        start = int(starts[k])
        while ends[k] - start > longest:
            start += longest - int(rolled[start + longest // 2:start + longest][::-1].argmax())
            more.append(start)
    return np.sort(np.append(cuts, more)).astype(np.int64) if more else cuts


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    data = (text or "").encode()
    size = _SMALLEST_BLOCK
    while len(data) > 40 * size:
        size *= 2
    values, rolled = np.frombuffer(data, np.uint8).astype(np.uint32), np.zeros(len(data), np.uint32)
    for k in range(min(_WINDOW, len(data))):
        rolled[k:] += values[:len(data) - k] * np.uint32(pow(0x01000193, k + 1, 1 << 32))
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(4)
    cuts = np.flatnonzero(rolled % np.uint32(size) == size - 1) + 1
    coarse = cuts[rolled[cuts - 1] % np.uint32(2 * size) == 2 * size - 1]
    cuts = _bounded(rolled, cuts, _LONGEST_CHUNK * size)
    coarse = _bounded(rolled, coarse, _LONGEST_CHUNK * 2 * size)
    return f"{size}:{_signature(data, cuts)}:{_signature(data, coarse)}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings; a column of
    the usual table is held in the bits of two numbers."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    every, last, up, down, distance = (1 << len(a)) - 1, 1 << len(a) - 1, (1 << len(a)) - 1, 0, len(a)
    for char in b:
        same = places.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(level | up) & every, up & level
        distance += bool(more & last) - bool(less & last)
        more = more << 1 | 1
        up, down = (less << 1 | ~(level | more)) & every, more & level & every
    return distance


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, down to 0. Texts whose block sizes are more
    than a factor of two apart have nothing to compare and get 0."""
    if one == other:
        return 1.0
    (size, *parts), (other_size, *others) = one.split(":"), other.split(":")
    pairs = [(a, b) for i, a in enumerate(parts) for j, b in enumerate(others)
             if int(size) << i == int(other_size) << j]
    return max((1 - edit_distance(a, b) / max(len(a), len(b)) for a, b in pairs if a and b), default=0.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def _range_ends(ids: DataFrame, parts: int) -> list[int]:
    """The largest id of each of about ``parts`` ranges that hold about as many
    rows, in order. Quantiles are rounded to doubles, so they only tell the ranges."""
    ids = ids.where("id is not null")
    found = np.unique(ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts))

    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(found, values.to_numpy().astype(np.float64)))

    ends = ids.groupBy(pandas_udf(range_of, "long")("id").alias("range")).agg(F.max("id").alias("end"))
    return sorted(row["end"] for row in ends.collect())


def _packed(cuts: np.ndarray, largest: int | None):
    """Sends each document, compressed, to the part its id lies in. One that a
    part begins with, in descending order, also goes to the part before it, as
    what follows there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            rows = []
            for id_, text in zip(*(column.to_pylist() for column in batch.columns)):
                part = 0 if id_ is None else int(np.searchsorted(cuts, id_))
                data = pack(text.encode())
                rows.append((part, False, id_, data))
                if part < len(cuts) and id_ == cuts[part]:
                    rows.append((part + 1, True, id_, data))
                if id_ == largest:
                    rows.append((0, True, id_, data))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [()] * 4, (pa.int32(), pa.bool_(), pa.int64(), pa.binary()))],
                names=["part", "extra", "id", "data"])
    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack, held = zstandard.ZstdDecompressor().decompress, None
    for batch in batches:
        rows = []
        for _, extra, id_, data in zip(*(column.to_pylist() for column in batch.columns)):
            text = unpack(data).decode()
            now = extra, id_, text, fingerprint(text)
            if held and not held[0]:
                rows.append(_row(*held[1:], *now[2:]))
            held = now
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _row(id_: int | None, text: str, own: str, following: str, its: str) -> dict:
    changed = edited(text, following)
    after = fingerprint(changed)
    return {"doc_id": id_, "n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
            "fingerprint": own, "edited_fingerprint": after,
            "near_edited": likeness(own, after), "near_next": likeness(own, its)}


def edit_trial(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints hold on to an edited text and keep other texts
    apart. Each document is compared with itself after its last third was
    replaced by the start of the next document (by descending id; the last is
    followed by the first), and with that next document.

    One row per input row: ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``. Null texts are empty, rows
    without an id come last, and a single document follows itself. Other columns
    are not carried, so none can clash.

    Texts travel once, compressed, to parts that are ranges of ids.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    *cuts, largest = _range_ends(rows.select("id"), parts) or [None]
    cuts = np.array(cuts, np.int64)
    return (rows.mapInArrow(_packed(cuts, largest), "part int, extra boolean, id long, data binary")
            .repartitionById(len(cuts) + 1, F.col("part"))
            .sortWithinPartitions("extra", F.desc_nulls_last("id"), "data")
            .mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double"))
