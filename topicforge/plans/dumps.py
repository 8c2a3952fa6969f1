"""Jobs over the raw XML dumps, held as record tables: ``abstract_records``
(one ``<doc>`` per row) and ``page_records`` (one ``<page>`` per row), both
keyed by ``rec_offset``."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.markup import lead_text
from topicforge.functions.text import category_links, clean_categories, clean_text
from topicforge.operators.categories import category_counts
from topicforge.operators.terms import add_terms, vocabulary
from topicforge.session import input_path
from topicforge.sources.dumps import (abstracts_from_flagged, clean_abstracts, flag_records,
                                      malformed_records, pages_from_flagged, parse_abstract_records,
                                      parse_page_records, read_dump_records)
from topicforge.sources.jsonl import write_jsonl
from topicforge.sources.stopwords import collect_stopwords
from topicforge.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def abstract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstract_records")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_records")


def read_abstract_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rec_offset, title, text)``: decoded, uncleaned articles."""
    return parse_abstract_records(abstract_records(spark, data_dir))


def read_page_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rec_offset, title, ns, text, is_redirect)``: decoded pages."""
    return parse_page_records(page_records(spark, data_dir))


def with_categories(pages: DataFrame) -> DataFrame:
    """Cleaned title and cleaned category names of parsed pages."""
    return pages.select("rec_offset", clean_text("title").alias("title"),
                        clean_categories("text").alias("categories"))


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rec_offset, title, categories)`` for every parsed page, ``[]`` when
    it has no category link."""
    return with_categories(read_page_dump(spark, data_dir))


def uncategorized_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(rec_offset, title, is_redirect)`` of parsed pages without a
    category link; the title is not cleaned."""
    pages = read_page_dump(spark, data_dir)
    return (pages.where(F.size(category_links("text")) == 0)
            .select("rec_offset", "title", "is_redirect"))


def malformed_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(dump, rec_offset, record)``: records of either dump that are not one
    well-formed element of the expected kind."""
    a = malformed_records(abstract_records(spark, data_dir), "doc").select(
        F.lit("abstract").alias("dump"), "rec_offset", "record")
    p = malformed_records(page_records(spark, data_dir), "page").select(
        F.lit("page").alias("dump"), "rec_offset", "record")
    return a.unionByName(p)


def page_category_counts_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(category, n)`` counted straight from the page dump."""
    return category_counts(page_categories(spark, data_dir))


def _prepare(records: DataFrame, tag: str, articles: Callable[[DataFrame], DataFrame],
             fields: list[str], out_path: str | None) -> tuple[DataFrame, int, bool]:
    """The rows made of the well-formed records, the number of malformed ones,
    and whether ``fields`` were written as JSON Lines (an existing folder at
    ``out_path`` is left untouched). The malformed are counted while writing."""
    flagged = flag_records(records, tag)
    bad, seen = F.count(F.when(~F.col("_ok"), 1)), Observation()
    written = bool(out_path) and write_jsonl(
        articles(flagged.observe(seen, bad.alias("bad"))).select(fields), out_path)
    n_bad = seen.get["bad"] if written else flagged.agg(bad).first()[0]
    if n_bad:
        log.warning("skipped %d malformed <%s> records", n_bad, tag)
    return articles(flagged), n_bad, written


def prepare_abstracts(records: DataFrame, out_path: str | None = None,
                      fields: tuple[str, ...] = ("title", "text")) -> tuple[DataFrame, int, bool]:
    """Raw abstract records to cleaned ``(rec_offset, title, text)``, optionally
    written as JSON Lines; with the number of malformed records skipped and
    whether the output was written."""
    return _prepare(records, "doc", lambda x: clean_abstracts(abstracts_from_flagged(x)),
                    list(fields), out_path)


def prepare_abstract_corpus(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """The cleaned documents file the topic jobs read, written as JSON Lines
    to ``out_path`` (default: a folder for this version of the dump)."""
    out = out_path or input_path(spark, "corpus/abstracts", table_path(data_dir, "abstract_records"))
    articles, _, _ = prepare_abstracts(abstract_records(spark, data_dir), out)
    return articles


def prepare_pages(records: DataFrame, out_path: str | None = None,
                  fields: tuple[str, ...] = ("title", "categories")) -> tuple[DataFrame, int, bool]:
    """Raw page records to ``(rec_offset, title, categories)`` of categorised
    pages, with the same extras as ``prepare_abstracts``."""
    return _prepare(records, "page", lambda x: with_categories(pages_from_flagged(x)).where(F.size("categories") > 0),
                    list(fields), out_path)


def lead_abstracts(flagged: DataFrame) -> DataFrame:
    """``(rec_offset, title, text)`` of the articles among flagged page records, with
    their cleaned lead section as text; redirects and other namespaces are left out."""
    articles = pages_from_flagged(flagged).where("ns = 0 and not is_redirect")
    text = F.trim(F.regexp_replace(clean_text(lead_text("text")), r"(?U)\s+", " "))
    return articles.select("rec_offset", clean_text("title").alias("title"), text.alias("text"))


def abstracts_from_page_dump(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The documents file made from the page dump alone, for wikis without an
    abstract dump; written as JSON Lines like that of ``prepare_abstract_corpus``."""
    out = out_path or input_path(spark, "corpus/leads", table_path(data_dir, "page_records"))
    articles, _, _ = _prepare(page_records(spark, data_dir), "page", lead_abstracts, ["title", "text"], out)
    return articles


def prepare_category_corpus(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    out = out_path or input_path(spark, "corpus/categories", table_path(data_dir, "page_records"))
    pages, _, _ = prepare_pages(page_records(spark, data_dir), out)
    return pages


def abstract_vocabulary_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term_id, term, term_count)`` straight from the abstract dump:
    parse, clean, tokenise, drop stop words and rank, in one job."""
    articles = clean_abstracts(read_abstract_dump(spark, data_dir))
    stop = collect_stopwords(read_table(spark, data_dir, "stopword_lines"))
    return vocabulary(add_terms(articles, stop))


def prepare_corpus(spark: SparkSession, abstracts_path: str, pages_path: str, out: str) -> dict:
    """Both raw dumps to both cleaned JSON Lines corpora: ``out/abstracts``
    (title, text) and ``out/categories`` (title, categories of categorised
    pages). Existing output folders are left untouched. Returns the number
    of malformed records skipped in each dump and whether each was written."""
    _, bad_a, wrote_a = prepare_abstracts(read_dump_records(spark, abstracts_path, "doc"), f"{out}/abstracts")
    _, bad_p, wrote_p = prepare_pages(read_dump_records(spark, pages_path, "page"), f"{out}/categories")
    return {"malformed_abstracts": bad_a, "malformed_pages": bad_p,
            "wrote_abstracts": wrote_a, "wrote_categories": wrote_p}


def category_counts_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ns, category, n)``: category memberships of the page dump counted
    per page namespace (0 articles, 1 talk, 4 project, 10 templates, 14
    categories, ...), showing how much of a count comes from pages other
    than articles. Names are cleaned as in ``page_categories``."""
    pages = read_page_dump(spark, data_dir)
    occ = pages.select("ns", F.explode(clean_categories("text")).alias("category"))
    return occ.groupBy("ns", "category").agg(F.count(F.lit(1)).alias("n"))
