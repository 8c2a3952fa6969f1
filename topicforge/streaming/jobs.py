"""Streaming versions of the ingest, category, vocabulary and scoring jobs.

Every query keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into one sub-folder per micro-batch id, overwriting that
sub-folder. A micro-batch that is replayed after a failure or restart
covers the same input (the offsets are logged before it runs) and
rewrites the same folder, so no row is lost or written twice.

Running counts are kept as streaming state (``groupBy().count()`` in
``update`` mode): each micro-batch writes the new totals of the keys it
touched, and the current table is the latest total per key. The
per-micro-batch work in the stateless jobs is the same batch code the
non-streaming jobs use.

The ``(spark, data_dir)`` functions read a table as a file stream, run the
query until all available input is processed, and return the sink's
current content. Their checkpoint and output live under the shared work
folder in a sub-folder for the version of the table's files, so running one
again on the same data resumes from its checkpoint, and on changed data it
starts over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicforge.functions.text import clean_text
from topicforge.operators.categories import category_occurrences, top_categories
from topicforge.operators.centres import collect_centres, embed_documents, nearest_centre
from topicforge.operators.terms import add_terms, keep_long
from topicforge.plans.dumps import with_categories
from topicforge.session import input_path
from topicforge.sources.dumps import malformed_records, parse_abstract_records, parse_page_records
from topicforge.sources.jsonl import (CATEGORY_FIELDS, DOCUMENT_FIELDS, corrupt_lines,
                                      parse_lines)
from topicforge.sources.stopwords import collect_stopwords
from topicforge.sources.tables import read_table, table_glob, table_path

BatchWriter = Callable[[DataFrame, int], None]

# Version of the checkpoint and sink layout; a change starts new folders
# instead of resuming ones written in another layout.
LAYOUT = "v1"

CENTRE_STATE = "cluster int, n long, weight double, center array<double>"


def _write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").format(fmt).option("ignoreNullFields", "false")
     .save(f"{folder}/batch_id={batch_id}"))


def read_batches(spark: SparkSession, folder: str, fmt: str = "parquet",
                 schema: str | None = None) -> DataFrame:
    """All micro-batch outputs of a sink folder (with their ``batch_id``)."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    return reader.load(folder)


def latest_totals(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The last written total per key of an update-mode count sink."""
    return (updates.groupBy(*keys)
            .agg(F.max_by(value, "batch_id").alias(value)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    if not _exists(spark, f"{out_dir}/snapshots"):
        return None
    return spark.read.parquet(f"{out_dir}/snapshots").agg(F.max("upto")).first()[0]


def current_totals(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> DataFrame:
    """Current totals of a running-count sink: the newest compacted snapshot
    (if any) combined with the micro-batches written after it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    upto = _latest_snapshot(spark, out_dir)
    if upto is None:
        return latest_totals(updates, keys, value)
    snap = (spark.read.parquet(f"{out_dir}/snapshots").where(F.col("upto") == upto)
            .withColumnRenamed("upto", "batch_id"))
    newer = updates.where(F.col("batch_id") > upto)
    return latest_totals(snap.unionByName(newer), keys, value)


def compact_totals(spark: SparkSession, out_dir: str, keys: list[str], value: str) -> int | None:
    """Fold every micro-batch written so far into a snapshot
    ``out_dir/snapshots/upto=<last batch id>`` so that later reads scan only
    the snapshot and the micro-batches after it. It writes a new snapshot
    folder and never changes or removes existing output. Run it while the
    stream is stopped or between micro-batches: a micro-batch rewritten by a
    replay at the same moment could be read partly. Returns the last folded
    micro-batch id (None when there is nothing to fold)."""
    if not _exists(spark, f"{out_dir}/updates"):
        return None
    updates = spark.read.parquet(f"{out_dir}/updates")
    upto = updates.agg(F.max("batch_id")).first()[0]
    prev = _latest_snapshot(spark, out_dir)
    if upto is None or upto == prev:
        return upto
    bounded = updates.where(F.col("batch_id") <= upto)
    if prev is not None:
        snap = (spark.read.parquet(f"{out_dir}/snapshots").where(F.col("upto") == prev)
                .withColumnRenamed("upto", "batch_id"))
        bounded = snap.unionByName(bounded.where(F.col("batch_id") > prev))
    totals = latest_totals(bounded, keys, value)
    totals.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={upto}")
    return upto


def start(stream: DataFrame, writer: BatchWriter, checkpoint: str, name: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    w = (stream.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(writer))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


# ---------------------------------------------------------------- ingest


def load_documents_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Parse arriving ``(line_id, line)`` rows into ``out_dir/documents``
    and set corrupt lines aside, unchanged, in ``out_dir/corrupt``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(parse_lines(batch, DOCUMENT_FIELDS), f"{out_dir}/documents", batch_id)
        _write_batch(corrupt_lines(batch, DOCUMENT_FIELDS).select("line_id", "line"),
                     f"{out_dir}/corrupt", batch_id)
        batch.unpersist()
    return start(lines, write, checkpoint, "load_documents", **trigger)


def prepare_abstract_corpus_stream(records: DataFrame, out_dir: str, checkpoint: str,
                                   **trigger) -> StreamingQuery:
    """Arriving abstract records to cleaned JSON Lines documents in
    ``out_dir/corpus``; malformed records go to ``out_dir/malformed``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        docs = parse_abstract_records(batch).select(
            "rec_offset", clean_text("title").alias("title"), clean_text("text").alias("text"))
        _write_batch(docs, f"{out_dir}/corpus", batch_id, "json")
        _write_batch(malformed_records(batch, "doc"), f"{out_dir}/malformed", batch_id)
        batch.unpersist()
    return start(records, write, checkpoint, "prepare_abstract_corpus", **trigger)


def page_categories_stream(records: DataFrame, out_dir: str, checkpoint: str,
                           **trigger) -> StreamingQuery:
    """Arriving page records to JSON Lines ``(rec_offset, title, categories)``
    of categorised pages in ``out_dir/pages``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        pages = with_categories(parse_page_records(batch)).where(F.size("categories") > 0)
        _write_batch(pages, f"{out_dir}/pages", batch_id, "json")
    return start(records, write, checkpoint, "page_categories", **trigger)


# ---------------------------------------------------------------- running counts


def running_counts(occurrences: DataFrame, keys: list[str], out_dir: str, checkpoint: str,
                   name: str, value: str = "n", **trigger) -> StreamingQuery:
    """Keep ``count(*)`` per key as streaming state; every micro-batch writes
    the new totals of the keys it changed to ``out_dir/updates``."""
    counts = occurrences.groupBy(*keys).agg(F.count(F.lit(1)).alias(value))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/updates", batch_id)
    return start(counts, write, checkpoint, name, output_mode="update", **trigger)


def category_counts_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                           **trigger) -> StreamingQuery:
    pages = parse_lines(lines, CATEGORY_FIELDS)
    return running_counts(category_occurrences(pages), ["category"], out_dir, checkpoint,
                          "category_counts", **trigger)


def _previous_snapshot(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The snapshot written by micro-batch ``batch_id - 1`` (empty before the
    first). Micro-batch ids are consecutive and a micro-batch commits only
    after its snapshot is written, so that snapshot always exists; a
    replayed micro-batch reads the same one. The cost does not grow with
    the number of micro-batches."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}")


def top_categories_stream(lines: DataFrame, out_dir: str, checkpoint: str, n: int = 20,
                          **trigger) -> StreamingQuery:
    """Keep category totals as state and maintain the current top ``n``.

    Totals only grow, so a category outside the previous top ``n`` that a
    micro-batch did not touch cannot enter it: the new top ``n`` is the top
    of the previous ``n`` rows and the totals the micro-batch changed. Each
    micro-batch writes its changed totals to ``out_dir/updates`` and the
    current ranking to ``out_dir/top``; the work per micro-batch does not
    grow with the number of categories.
    """
    pages = parse_lines(lines, CATEGORY_FIELDS)
    counts = category_occurrences(pages).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    snapshot_schema = "rank int, category string, n long"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        _write_batch(batch, f"{out_dir}/updates", batch_id)
        prev = _previous_snapshot(spark, f"{out_dir}/top", batch_id, snapshot_schema)
        merged = (prev.select("category", "n").unionByName(batch.select("category", "n"))
                  .groupBy("category").agg(F.max("n").alias("n")))
        _write_batch(top_categories(merged, n), f"{out_dir}/top", batch_id)
        batch.unpersist()
    return start(counts, write, checkpoint, "top_categories", output_mode="update", **trigger)


def vocabulary_stream(lines: DataFrame, stopwords: list[str], out_dir: str, checkpoint: str,
                      **trigger) -> StreamingQuery:
    docs = add_terms(parse_lines(lines, DOCUMENT_FIELDS), stopwords)
    occ = docs.select(F.explode("terms").alias("term"))
    return running_counts(occ, ["term"], out_dir, checkpoint, "vocabulary", "term_count", **trigger)


def cluster_term_counts_stream(articles: DataFrame, out_dir: str, checkpoint: str,
                               **trigger) -> StreamingQuery:
    occ = articles.select("cluster", F.explode("terms").alias("term"))
    return running_counts(occ, ["cluster", "term"], out_dir, checkpoint, "cluster_term_counts",
                          **trigger)


# ---------------------------------------------------------------- scoring


def assign_saved_centres_stream(lines: DataFrame, stopwords: list[str], vectors: DataFrame,
                                centres, out_dir: str, checkpoint: str,
                                **trigger) -> StreamingQuery:
    """Score each arriving long document against static word vectors and
    centres; each line is scored in the micro-batch that brings it."""
    dim = len(centres[0][1])
    docs = keep_long(add_terms(parse_lines(lines, DOCUMENT_FIELDS), stopwords))

    def write(batch: DataFrame, batch_id: int) -> None:
        emb = embed_documents(batch, vectors, dim)
        scored = nearest_centre(emb, centres).select("line_id", "cluster", "distance")
        _write_batch(scored, f"{out_dir}/scored", batch_id)
    return start(docs.select("line_id", "terms"), write, checkpoint, "assign_saved_centres", **trigger)


def update_centres_stream(lines: DataFrame, stopwords: list[str], vectors: DataFrame, centres: DataFrame,
                          out_dir: str, checkpoint: str, keep: float = 0.9, **trigger) -> StreamingQuery:
    """Let cluster centres follow the long documents that arrive.

    ``centres`` holds ``(cluster, center, weight)``, each cluster once, the weight
    being the number of documents behind a centre. A document joins the centre that
    was nearest before its micro-batch, which keeps the part ``keep`` of its weight
    and becomes the weighted average of itself and the documents that joined.

    Each micro-batch starts from what the one before it wrote to
    ``out_dir/history`` (``cluster, n, weight, center``), so a replayed one gives the
    same centres again. They are also saved as a table ``kmeans_centres`` in
    ``out_dir/saved/batch_id=<id>``, a folder that the scoring jobs can read.
    """
    docs = keep_long(add_terms(parse_lines(lines, DOCUMENT_FIELDS), stopwords))
    before = centres.select("cluster", F.lit(0).cast("long").alias("n"), F.col("weight").cast("double").alias("weight"),
                            F.col("center").cast("array<double>").alias("center"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, history = batch.sparkSession, f"{out_dir}/history"
        old = before if batch_id == 0 else _previous_snapshot(spark, history, batch_id, CENTRE_STATE)
        known = collect_centres(old)
        joined = nearest_centre(embed_documents(batch, vectors, len(known[0][1])), known)
        sums = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("joined"), vector_to_array(
            Summarizer.sum(array_to_vector("embedding"))).alias("total"))
        # Inside a lambda, "weight" would mean the new column of that name.
        kept = F.lit(keep) * F.col("old_weight")
        weight = kept + F.coalesce("joined", F.lit(0))
        moved = F.zip_with("center", "total", lambda c, t: (kept * c + F.coalesce(t, F.lit(0.0))) / weight)
        new = old.withColumnRenamed("weight", "old_weight").join(sums, "cluster", "left").select(
            "cluster", F.coalesce("joined", F.lit(0)).cast("long").alias("n"), weight.alias("weight"),
            F.when(F.col("joined") > 0, moved).otherwise(F.col("center")).alias("center"))
        _write_batch(new.coalesce(1), history, batch_id)
        (spark.read.schema(CENTRE_STATE).parquet(f"{history}/batch_id={batch_id}").select("cluster", "center")
         .write.mode("overwrite").parquet(table_path(f"{out_dir}/saved/batch_id={batch_id}", "kmeans_centres")))
    return start(docs.select("line_id", "terms"), write, checkpoint, "update_centres", **trigger)


def weighted_centres(centres: DataFrame, articles: DataFrame) -> DataFrame:
    """``(cluster, center, weight)``: saved centres and how many of the scored
    ``articles`` each one has."""
    sizes = articles.groupBy("cluster").agg(F.count(F.lit(1)).alias("weight"))
    return (centres.where("center is not null").dropDuplicates(["cluster"]).join(sizes, "cluster", "left")
            .select("cluster", "center", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")))


# ---------------------------------------------------------------- jobs on a table folder


def _run_dir(spark: SparkSession, name: str, data_dir: str, *tables: str) -> str:
    """Where a job keeps progress and output for this version of its tables."""
    return input_path(spark, f"streams/{LAYOUT}/{name}", *(table_path(data_dir, t) for t in tables))


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table as a stream; all files that are there make one micro-batch."""
    schema = read_table(spark, data_dir, table).schema
    return spark.readStream.schema(schema).parquet(table_glob(data_dir, table))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "load_documents", data_dir, "abstract_lines")
    _run(load_documents_stream(_source(spark, data_dir, "abstract_lines"), d, f"{d}/checkpoint"))
    return read_batches(spark, f"{d}/documents", schema="line_id long, title string, text string").drop("batch_id")


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "category_counts", data_dir, "category_lines")
    _run(category_counts_stream(_source(spark, data_dir, "category_lines"), d, f"{d}/checkpoint"))
    return current_totals(spark, d, ["category"], "n")


def stream_top_categories(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    d = _run_dir(spark, f"top_{n}_categories", data_dir, "category_lines")
    _run(top_categories_stream(_source(spark, data_dir, "category_lines"), d, f"{d}/checkpoint", n))
    snaps = read_batches(spark, f"{d}/top", schema="rank int, category string, n long")
    last = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == last).select("rank", "category", "n")


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "vocabulary", data_dir, "abstract_lines", "stopword_lines")
    stop = collect_stopwords(read_table(spark, data_dir, "stopword_lines"))
    _run(vocabulary_stream(_source(spark, data_dir, "abstract_lines"), stop, d, f"{d}/checkpoint"))
    return current_totals(spark, d, ["term"], "term_count")


def stream_cluster_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "cluster_term_counts", data_dir, "scored_articles")
    _run(cluster_term_counts_stream(_source(spark, data_dir, "scored_articles"), d, f"{d}/checkpoint"))
    return current_totals(spark, d, ["cluster", "term"], "n")


def stream_prepare_abstract_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "prepare_abstract_corpus", data_dir, "abstract_records")
    _run(prepare_abstract_corpus_stream(_source(spark, data_dir, "abstract_records"), d, f"{d}/checkpoint"))
    return read_batches(spark, f"{d}/corpus", "json",
                        "rec_offset long, title string, text string").drop("batch_id")


def stream_page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "page_categories", data_dir, "page_records")
    _run(page_categories_stream(_source(spark, data_dir, "page_records"), d, f"{d}/checkpoint"))
    return read_batches(spark, f"{d}/pages", "json",
                        "rec_offset long, title string, categories array<string>").drop("batch_id")


def stream_assign_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _run_dir(spark, "assign_saved_centres", data_dir, "abstract_lines", "stopword_lines",
                 "kmeans_centres", "word_vectors")
    stop = collect_stopwords(read_table(spark, data_dir, "stopword_lines"))
    centres = collect_centres(read_table(spark, data_dir, "kmeans_centres"))
    vectors = read_table(spark, data_dir, "word_vectors")
    _run(assign_saved_centres_stream(_source(spark, data_dir, "abstract_lines"), stop, vectors,
                                     centres, d, f"{d}/checkpoint"))
    return read_batches(spark, f"{d}/scored", schema="line_id long, cluster int, distance double").drop("batch_id")


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved centres moved with each micro-batch of documents:
    ``(batch, cluster, n, weight, center)``."""
    d = _run_dir(spark, "update_centres", data_dir, "abstract_lines", "stopword_lines",
                 "kmeans_centres", "word_vectors", "scored_articles")
    stop = collect_stopwords(read_table(spark, data_dir, "stopword_lines"))
    centres = weighted_centres(read_table(spark, data_dir, "kmeans_centres"),
                               read_table(spark, data_dir, "scored_articles"))
    _run(update_centres_stream(_source(spark, data_dir, "abstract_lines"), stop,
                               read_table(spark, data_dir, "word_vectors"), centres, d, f"{d}/checkpoint"))
    return (read_batches(spark, f"{d}/history", schema=CENTRE_STATE)
            .select(F.col("batch_id").alias("batch"), "cluster", "n", "weight", "center"))
