"""Documents to terms, vocabularies and bag-of-words counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.text import TOKEN_PATTERN, remove_stopwords, tokenize
from topicforge.operators.ranking import rank_all, top_n

# Documents with at most this many terms are too short to cluster.
MIN_TERMS = 20


def add_tokens(docs: DataFrame, text_col: str = "text", out_col: str = "tokens",
               pattern: str = TOKEN_PATTERN) -> DataFrame:
    return docs.withColumn(out_col, tokenize(text_col, pattern))


def add_terms(docs: DataFrame, stopwords: Iterable[str], text_col: str = "text",
              out_col: str = "terms", pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Add the ordered term list: tokens minus stop words, repeats kept."""
    return docs.withColumn(out_col, remove_stopwords(tokenize(text_col, pattern), stopwords))


def keep_long(docs: DataFrame, terms_col: str = "terms", more_than: int = MIN_TERMS) -> DataFrame:
    """Documents with strictly more than ``more_than`` terms, repeats counting."""
    return docs.where(F.size(terms_col) > more_than)


def term_totals(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """``(term, term_count)``: occurrences of every term over all documents.
    Partial aggregation before the shuffle keeps hot terms cheap."""
    return (docs.select(F.explode(terms_col).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("term_count")))


def vocab_order():
    """Total occurrences descending, then term by code point."""
    return (F.desc("term_count"), F.asc("term"))


def vocabulary(docs: DataFrame, terms_col: str = "terms", size: int | None = None) -> DataFrame:
    """``(term_id, term, term_count)``: terms ranked by total occurrences
    descending, then term ascending; ``term_id`` is the 0-based rank.

    With ``size`` only the first ``size`` terms are kept (a distributed
    top-k); without it every term is ranked by a distributed sort.
    """
    totals = term_totals(docs, terms_col)
    if size is not None:
        ranked = top_n(totals, vocab_order(), size, "term_id")
        ranked = ranked.withColumn("term_id", (F.col("term_id") - 1).cast("int"))
    else:
        ranked = rank_all(totals, vocab_order(), "term_id", base=0)
    return ranked.select("term_id", "term", "term_count")
