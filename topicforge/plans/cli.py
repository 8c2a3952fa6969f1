"""Command-line entry point: run one mode of the topic job.

    spark-submit --py-files topicforge.zip topicforge/__main__.py <mode> \
        --data-dir DIR --out OUT [--no-train] [--model-dir DIR] [--k K]
    python -m topicforge <mode> ...

Modes:

* ``occurrence`` - k-means on Word2Vec vectors, clusters named by their
  commonest terms; writes ``documents``, ``labels``, ``members``.
* ``centroid``   - clusters named by the words nearest their centre; same
  outputs.
* ``lda``        - LDA topics; writes ``documents``, ``labels`` (topic
  terms), ``members`` and ``perplexity``.
* ``categories`` - category profile; writes ``profile`` and ``summary``.
* ``prepare``    - raw dumps to the two JSON Lines corpora under ``OUT``.
* ``catalogue``  - both raw dumps to articles with topic words and categories;
  writes both corpora, ``articles`` and ``category-counts``.
* ``stream``     - one streaming job (``--job``) over a folder of arriving
  Parquet files (``--source``), keeping its progress in ``--checkpoint``:
  ``documents``, ``categories``, ``top-categories``, ``vocabulary``,
  ``abstract-corpus``, ``page-categories``, ``saved-centres`` or
  ``cluster-terms``. ``--once`` processes what has arrived and stops;
  otherwise it runs with the ``--every`` trigger interval. Static inputs
  (stop words, saved vectors and centres) come from ``--data-dir``.

``--data-dir`` holds the input tables as ``<name>.parquet``. Files can be given
instead: ``prepare`` and ``catalogue`` read raw dumps (``--abstracts``, ``--pages``), the topic
modes read JSON Lines (``--documents``) such as ``OUT/abstracts``, and
``categories`` reads them from ``--pages``. Stop words come from the text file
``--stopwords``, else from the tables, else from Spark's English list. With
``--no-train`` saved models under ``--model-dir`` are loaded instead of
fitted. The session (master, memory, ``spark.checkpoint.dir``) comes from
``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from topicforge.operators.centres import collect_centres
from topicforge.plans import categories, dumps, topics
from topicforge.plans.catalogue import catalogue
from topicforge.plans.corpus import load_documents, stopwords
from topicforge.sources.dumps import read_dump_records
from topicforge.sources.jsonl import read_categorized_pages, read_documents
from topicforge.sources.stopwords import collect_stopwords, english_stopwords, read_stopwords
from topicforge.sources.tables import read_table
from topicforge.streaming import jobs as streams

STREAM_SOURCES = {
    "documents": "abstract_lines",
    "categories": "category_lines",
    "top-categories": "category_lines",
    "vocabulary": "abstract_lines",
    "abstract-corpus": "abstract_records",
    "page-categories": "page_records",
    "saved-centres": "abstract_lines",
    "update-centres": "abstract_lines",
    "cluster-terms": "scored_articles",
}


def start_stream(spark: SparkSession, job: str, source: str, out: str, checkpoint: str,
                 data_dir: str, once: bool = True, every: str = "1 minute",
                 files_per_trigger: int = 100):
    """Start streaming job ``job`` reading Parquet files as they arrive in
    ``source``; the schema is taken from the matching table in ``data_dir``."""
    schema = read_table(spark, data_dir, STREAM_SOURCES[job]).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source))
    trigger = {"available_now": once, "processing_time": every}
    if job == "documents":
        return streams.load_documents_stream(stream, out, checkpoint, **trigger)
    if job == "categories":
        return streams.category_counts_stream(stream, out, checkpoint, **trigger)
    if job == "top-categories":
        return streams.top_categories_stream(stream, out, checkpoint, **trigger)
    if job == "vocabulary":
        return streams.vocabulary_stream(stream, stopwords(spark, data_dir), out, checkpoint, **trigger)
    if job == "abstract-corpus":
        return streams.prepare_abstract_corpus_stream(stream, out, checkpoint, **trigger)
    if job == "page-categories":
        return streams.page_categories_stream(stream, out, checkpoint, **trigger)
    if job == "saved-centres":
        centres = collect_centres(read_table(spark, data_dir, "kmeans_centres"))
        return streams.assign_saved_centres_stream(stream, stopwords(spark, data_dir),
                                                   read_table(spark, data_dir, "word_vectors"),
                                                   centres, out, checkpoint, **trigger)
    if job == "update-centres":
        centres = streams.weighted_centres(read_table(spark, data_dir, "kmeans_centres"),
                                           read_table(spark, data_dir, "scored_articles"))
        return streams.update_centres_stream(stream, stopwords(spark, data_dir),
                                             read_table(spark, data_dir, "word_vectors"),
                                             centres, out, checkpoint, **trigger)
    if job == "cluster-terms":
        return streams.cluster_term_counts_stream(stream, out, checkpoint, **trigger)
    raise ValueError(f"unknown streaming job {job!r}")


def _write(df, path):
    df.write.mode("overwrite").parquet(path)


def run(spark: SparkSession, mode: str, data_dir: str | None, out: str, train: bool = True,
        model_dir: str | None = None, k: int | None = None, documents: str | None = None,
        stop_file: str | None = None, abstracts: str | None = None, pages: str | None = None) -> None:
    if mode == "categories":
        ranked, summary = categories.profile(
            read_categorized_pages(spark, pages) if pages else categories.load_categorized_pages(spark, data_dir))
        _write(ranked, f"{out}/profile")
        _write(summary, f"{out}/summary")
        return
    if mode == "prepare":
        for path, table, tag, prepare, name in (
                (abstracts, "abstract_records", "doc", dumps.prepare_abstracts, "abstracts"),
                (pages, "page_records", "page", dumps.prepare_pages, "categories")):
            if path or data_dir:
                records = read_dump_records(spark, path, tag) if path else read_table(spark, data_dir, table)
                prepare(records, f"{out}/{name}")
        return
    if stop_file:
        stop = collect_stopwords(read_stopwords(spark, stop_file))
    else:
        stop = stopwords(spark, data_dir) if data_dir else english_stopwords()
    if mode == "catalogue":
        found = catalogue(*(read_dump_records(spark, path, tag) if path else read_table(spark, data_dir, table)
                            for path, tag, table in ((abstracts, "doc", "abstract_records"),
                                                     (pages, "page", "page_records"))), stop, out)
        _write(found.articles, f"{out}/articles")
        _write(found.categories, f"{out}/category-counts")
        return
    docs = read_documents(spark, documents) if documents else load_documents(spark, data_dir)
    kw = {"train": train, "model_dir": model_dir}
    if k:
        kw["k"] = k
    if mode == "occurrence":
        result = topics.occurrence_topics(docs, stop, **kw)
    elif mode == "centroid":
        result = topics.centroid_topics(docs, stop, **kw)
    elif mode == "lda":
        result = topics.lda_topics(docs, stop, **kw)
        value = float(result.extras["log_perplexity"])
        _write(spark.createDataFrame([(value,)], "log_perplexity double"), f"{out}/perplexity")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    _write(result.documents, f"{out}/documents")
    _write(result.labels, f"{out}/labels")
    _write(result.members, f"{out}/members")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="topicforge", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("mode", choices=["occurrence", "centroid", "lda", "categories", "prepare", "catalogue", "stream"])
    p.add_argument("--data-dir")
    p.add_argument("--abstracts")
    p.add_argument("--pages")
    p.add_argument("--documents")
    p.add_argument("--stopwords")
    p.add_argument("--out", required=True)
    p.add_argument("--model-dir")
    p.add_argument("--no-train", action="store_true")
    p.add_argument("--k", type=int)
    p.add_argument("--job", choices=sorted(STREAM_SOURCES))
    p.add_argument("--source")
    p.add_argument("--checkpoint")
    p.add_argument("--once", action="store_true")
    p.add_argument("--every", default="1 minute")
    a = p.parse_args(argv)
    given = {"prepare": a.abstracts or a.pages, "categories": a.pages, "stream": None,
             "catalogue": a.abstracts and a.pages}.get(a.mode, a.documents)
    if not (a.data_dir or given):
        p.error(f"{a.mode} needs --data-dir or files to read")
    spark = SparkSession.builder.appName(f"topicforge-{a.mode}").getOrCreate()
    if a.mode == "stream":
        if not (a.job and a.source and a.checkpoint):
            p.error("stream needs --job, --source and --checkpoint")
        query = start_stream(spark, a.job, a.source, a.out, a.checkpoint, a.data_dir,
                             once=a.once, every=a.every)
        query.awaitTermination()
        return
    run(spark, a.mode, a.data_dir, a.out, train=not a.no_train, model_dir=a.model_dir, k=a.k,
        documents=a.documents, stop_file=a.stopwords, abstracts=a.abstracts, pages=a.pages)


if __name__ == "__main__":
    main()
