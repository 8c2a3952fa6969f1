"""Exact duplicates by a live index of text digests.

Texts are equal if they are identical without their white space. Every document
has the SHA-256 digest of that text, and the index holds the digests of the
documents that are live now: documents can be added and deleted at any time.

The digests are dealt over shards. A shard keeps its digests in a cuckoo filter:
each has two possible buckets of four slots and leaves a tag of 16 bits in one of
them. A digest without its tag in either bucket is new. A tag that is there may be
another digest's, so the digest stored with that slot is compared in full. A shard
whose filter overflows is laid out anew, twice as large, from its stored digests.

Only digests travel, never texts, and equal ones are folded before they do, so a
text that a third of all documents share arrives once from each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.session import shared_dir

SLOTS = 4
#: Share of slots in use from which a filter is laid out anew.
FULL = 0.85
#: Turns of moving tags to their other buckets before a filter counts as full.
MOVES = 200
#: Digests that one shard should hold, about 100 bytes each.
SHARD = 1_000_000
#: What arrives at a shard, in this order.
STORED, DELETED, ADDED = 0, 1, 2


class CuckooIndex:
    """Distinct digests of 32 bytes, as rows of four 64-bit numbers."""

    def __init__(self, buckets: int = 256):
        self.digests = np.zeros((0, 4), np.uint64)
        self.live = np.zeros(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.places = np.zeros((buckets, SLOTS), np.int64)

    @staticmethod
    def _tag(digests: np.ndarray) -> np.ndarray:
        return np.maximum(digests[:, 0] & np.uint64(0xFFFF), 1).astype(np.uint16)

    def _first(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 1] & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """The second bucket of tags that lie in ``buckets``, and the other way round."""
        return buckets ^ (tags.astype(np.int64) * 0x5BD1E995 & len(self.tags) - 1)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The place of each digest among ``self.digests``, or -1."""
        found, tags = np.full(len(digests), -1), self._tag(digests)
        first = self._first(digests)
        for buckets in (first, self._other(first, tags)):
            for slot in range(SLOTS):
                hits = np.flatnonzero((self.tags[buckets, slot] == tags) & (found < 0))
                places = self.places[buckets[hits], slot]
                same = (self.digests[places] == digests[hits]).all(axis=1)
                found[hits[same]] = places[same]
        return found

    def add(self, digests: np.ndarray) -> np.ndarray:
        """Insert distinct digests that aren't there; their places."""
        places = np.arange(len(self.digests), len(self.digests) + len(digests))
        self.digests = np.concatenate([self.digests, digests])
        self.live = np.concatenate([self.live, np.ones(len(digests), bool)])
        if self.live.sum() > FULL * self.tags.size or not self._lay(places):
            self._grow()
        return places

    def remove(self, places: np.ndarray) -> None:
        """Delete the digests at distinct ``places``."""
        self.live[places] = False
        first, tags = self._first(self.digests[places]), self._tag(self.digests[places])
        for buckets in (first, self._other(first, tags)):
            for slot in range(SLOTS):
                own = (self.tags[buckets, slot] == tags) & (self.places[buckets, slot] == places)
                self.tags[buckets[own], slot] = 0

    def _grow(self) -> None:
        buckets = len(self.tags)
        while True:
            buckets *= 2
            self._clear(buckets)
            if self.live.sum() <= FULL * self.tags.size and self._lay(np.flatnonzero(self.live)):
                return

    def _lay(self, places: np.ndarray) -> bool:
        """Put tags in their buckets, one per bucket and turn. Where no slot is free,
        a tag gives way and goes to its other bucket. False if some are left over."""
        tags, at = self._tag(self.digests[places]), self._first(self.digests[places])
        for turn in range(MOVES):
            if not len(places):
                return True
            buckets, one = np.unique(at, return_index=True)
            free = self.tags[buckets] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (buckets + turn) % SLOTS)
            old_tags, old_places = self.tags[buckets, slot], self.places[buckets, slot]
            self.tags[buckets, slot], self.places[buckets, slot] = tags[one], places[one]
            out, later = old_tags > 0, np.ones(len(at), bool)
            later[one] = False
            places = np.concatenate([places[later], old_places[out]])
            at = np.concatenate([at[later], self._other(buckets[out], old_tags[out])])
            tags = np.concatenate([tags[later], old_tags[out]])
        return not len(places)


_LIVE = "digest binary, copies long, n_chars long, id long"
_SCHEMA = pa.schema([("digest", pa.binary()), ("copies", pa.int64()), ("n_chars", pa.int64()), ("id", pa.int64())])


def _folded(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The distinct digests of a batch, how often each occurs, and the length and id
    of its longest document, of equally long ones that with the smallest id."""
    digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(-1, 4)
    copies, n_chars, ids = (batch.column(name).to_numpy() for name in ("copies", "n_chars", "id"))
    order = np.lexsort((ids, -n_chars, *digests.T))
    digests = digests[order]
    starts = np.flatnonzero(np.concatenate([[True], (digests[1:] != digests[:-1]).any(axis=1)]))
    return digests[starts], np.add.reduceat(copies[order], starts), n_chars[order[starts]], ids[order[starts]]


def _record(digests: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    whole = np.ascontiguousarray(digests).tobytes()
    column = pa.array([whole[i:i + 32] for i in range(0, len(whole), 32)], pa.binary())
    return pa.RecordBatch.from_arrays([column, *map(pa.array, values)], schema=_SCHEMA)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield _record(*_folded(batch))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The live digests of a shard after its stored ones, those to delete and those
    to add have arrived, in this order."""
    index, values = CuckooIndex(), np.zeros((3, 0), np.int64)
    for batch in batches:
        for step in (STORED, DELETED, ADDED):
            rows = batch.filter(pa.array(batch.column("step").to_numpy() == step))
            if len(rows) and step == DELETED:
                places = index.find(_folded(rows)[0])
                index.remove(places[places >= 0])
            elif len(rows):
                values = _added(index, values, rows)
    for start in range(0, len(index.digests), 10_000):
        some = start + np.flatnonzero(index.live[start:start + 10_000])
        if len(some):
            yield _record(index.digests[some], *values[:, some])


def _added(index: CuckooIndex, values: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Put a batch in the index; the copies, length and id that go with each place."""
    digests, *arrived = _folded(batch)
    arrived, places = np.array(arrived), index.find(digests)
    new = places < 0
    copies, n_chars, ids = values[:, places[~new]]
    more, its_chars, its_ids = arrived[:, ~new]
    better = (its_chars > n_chars) | (its_chars == n_chars) & (its_ids < ids)
    values[:, places[~new]] = copies + more, np.where(better, its_chars, n_chars), np.where(better, its_ids, ids)
    index.add(digests[new])
    return np.concatenate([values, arrived[:, new]], axis=1)


@dataclass(frozen=True)
class LiveDocuments:
    """The live documents ``(id, n_chars, digest)`` and their distinct digests
    ``(digest, copies, n_chars, id)`` with the document that stands for each: the
    longest, of equally long ones that with the smallest id. Adding and deleting
    give a new index and leave this one as it is."""

    documents: DataFrame
    digests: DataFrame

    @staticmethod
    def empty(spark: SparkSession) -> LiveDocuments:
        return LiveDocuments(spark.createDataFrame([], "id long, n_chars long, digest binary"),
                             spark.createDataFrame([], _LIVE))

    @staticmethod
    def load(spark: SparkSession, path: str) -> LiveDocuments:
        return LiveDocuments(spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/digests"))

    def save(self, path: str) -> None:
        """Write the index to a new folder, from which ``load`` reads it."""
        self.documents.write.parquet(f"{path}/documents")
        self.digests.write.parquet(f"{path}/digests")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LiveDocuments:
        """With the documents of ``docs`` added. Rows without an id are left out."""
        shared_dir(docs.sparkSession)
        new = digests(docs, id_col, text_col).where("id is not null").checkpoint()
        return LiveDocuments(self.documents.unionAll(new), self._updated(new))

    def delete(self, ids: DataFrame) -> LiveDocuments:
        """Without the documents whose ``id`` is among ``ids``. Their digests are
        deleted; if other documents have them, they are added again for those."""
        shared_dir(ids.sparkSession)
        gone = ids.select(F.col("id").cast("long")).distinct()
        touched = self.documents.join(gone, "id", "left_semi").select("digest").distinct().checkpoint()
        left = self.documents.join(gone, "id", "left_anti").checkpoint()
        return LiveDocuments(left, self._updated(left.join(touched, "digest", "left_semi"), touched))

    def _updated(self, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        one, names = F.lit(1).cast("long"), ["digest", "copies", "n_chars", "id"]
        arriving = added.select("digest", one.alias("copies"), "n_chars", "id").mapInArrow(_fold, _LIVE)
        changes = self.digests.select(*names, F.lit(STORED).alias("step")).unionAll(
            arriving.withColumn("step", F.lit(ADDED)))
        if removed is not None:
            zero = F.lit(0).cast("long")
            changes = changes.unionAll(removed.select("digest", zero, zero, zero, F.lit(DELETED)))
        spark = added.sparkSession
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), self.documents.count() // SHARD,
                     added.count() // SHARD)
        return (changes.repartition(shards, "digest").sortWithinPartitions("step")
                .mapInArrow(_apply, _LIVE).checkpoint())


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_chars, digest)`` of every row: the characters of the whole text, and
    the SHA-256 digest of the text without white space. Null texts are empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, r"[ \t-\r]+", "")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.length(text).cast("long").alias("n_chars"),
                       F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, keep_id, group_size, kept, digest)`` for every row: the document
    that stays of those with an equal text, how many there are, and whether it is
    this one.

    Repeated rows come back as often as they occur, and are kept alike. A row
    without an id is compared with nothing: it is kept, alone, and its ``keep_id``
    is null. Other columns are not carried, so none can clash.
    """
    index = LiveDocuments.empty(docs.sparkSession).add(docs, id_col, text_col)
    repeated = index.digests.where("copies > 1").select("digest", "copies", F.col("id").alias("keep"))
    alone = digests(docs.where(F.col(id_col).isNull()), id_col, text_col)
    rows = index.documents.join(repeated, "digest", "left").unionByName(alone, allowMissingColumns=True)
    keep = F.coalesce("keep", "id")
    return rows.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                       F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                       F.col("id").eqNullSafe(keep).alias("kept"), "digest")
