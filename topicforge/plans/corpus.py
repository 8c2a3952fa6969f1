"""The document corpus: parsed JSON Lines documents, their terms and the
vocabulary, read from the ``abstract_lines`` and ``stopword_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import clean_text
from topicforge.operators.ranking import rank_all
from topicforge.operators.terms import (MIN_TERMS, add_terms, add_tokens, keep_long, vocab_order,
                                        vocabulary)
from topicforge.session import shared_dir
from topicforge.sources.jsonl import corrupt_lines, parse_documents
from topicforge.sources.stopwords import collect_stopwords, stopword_table
from topicforge.sources.tables import read_table


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstract_lines")


def stopwords(spark: SparkSession, data_dir: str) -> list[str]:
    return collect_stopwords(read_table(spark, data_dir, "stopword_lines"))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, title, text)`` of every line that is one complete JSON
    object; corrupt lines are dropped. Values are not cleaned."""
    return parse_documents(document_lines(spark, data_dir))


def quarantine_corrupt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, line)`` of the lines that cannot be parsed, unchanged."""
    return corrupt_lines(document_lines(spark, data_dir)).select("line_id", "line")


def clean_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed documents with title and text cleaned."""
    d = load_documents(spark, data_dir)
    return d.select("line_id", clean_text("title").alias("title"), clean_text("text").alias("text"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, tokens)``: lower-cased word tokens of four or more characters."""
    return add_tokens(load_documents(spark, data_dir)).select("line_id", "tokens")


def corpus_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed documents with their ordered ``terms`` (stop words removed)."""
    docs = load_documents(spark, data_dir)
    return add_terms(docs, stopwords(spark, data_dir))


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, terms, n_terms)`` for every parsed document."""
    return corpus_terms(spark, data_dir).select(
        "line_id", "terms", F.size("terms").alias("n_terms"))


def long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_long(corpus_terms(spark, data_dir))


def keep_long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, title, text, terms)`` for documents with more than twenty terms."""
    return long_documents(spark, data_dir).select("line_id", "title", "text", "terms")


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term of every document ranked by total occurrences."""
    return vocabulary(corpus_terms(spark, data_dir))


def capped_vocabulary(spark: SparkSession, data_dir: str, size: int = 2000) -> DataFrame:
    """The ``size`` most frequent terms with their ranks."""
    return vocabulary(corpus_terms(spark, data_dir), size=size)


def document_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, term_id, term, n)`` for documents with more than twenty
    terms, over the vocabulary of all documents.

    Per-document term counts are computed once and checkpointed; the
    vocabulary is summed from them and joined back, so the corpus is
    tokenised a single time.
    """
    terms = corpus_terms(spark, data_dir)
    shared_dir(spark)
    counts = (terms.select("line_id", F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))
              .groupBy("line_id", "n_terms", "term").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint())
    totals = counts.groupBy("term").agg(F.sum("n").alias("term_count"))
    vocab = rank_all(totals, vocab_order(), "term_id", base=0)
    return (counts.where(F.col("n_terms") > MIN_TERMS)
            .join(vocab.select("term_id", "term"), "term")
            .select("line_id", "term_id", "term", "n"))


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective stop-word set: distinct lower-cased lines, untrimmed."""
    return stopword_table(read_table(spark, data_dir, "stopword_lines"))
