"""Wiki XML dumps: the abstract dump (``<doc>`` records) and the page dump
(``<page>`` records).

A dump is handled as a table of records, one XML element per row, with the
record's byte offset as its key. Each record is parsed on its own with
Spark's ``from_xml`` and a declared schema, so the work splits over any
number of tasks; entities are decoded by the XML parser. A record that is
not a single well-formed element of the expected kind (cut off, broken
markup, wrong root element, text after the closing tag) is quarantined
instead of parsed.

``read_dump_records`` turns a raw dump file into such a record table by
splitting the text on the opening tag, which lets Spark split one huge
(plain or bzip2) file into many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import clean_text, strip_prefix

# The abstract dump writes every title as "Wikipedia: <title>".
TITLE_PREFIX = "Wikipedia: "

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

ABSTRACT_FIELDS = "title: string, abstract: string"
PAGE_FIELDS = ("id: string, title: string, ns: int, redirect: struct<_title: string, _VALUE: string>, "
               "revision: struct<text: string>")


def _whole_element(record: Column, tag: str) -> Column:
    """True when the record is one ``<tag>`` element and nothing else."""
    return record.rlike(rf"(?s)^\s*(<{tag}(\s[^>]*)?>.*</{tag}>|<{tag}(\s[^>]*)?/>)\s*$")


def flag_records(records: DataFrame, tag: str, record_col: str = "record") -> DataFrame:
    """The records with their parse (``_x``) and a well-formed flag (``_ok``),
    so that one parse can feed both the articles and the quarantine."""
    rec = F.col(record_col)
    fields = ABSTRACT_FIELDS if tag == "doc" else PAGE_FIELDS
    # Inside a parent, so that two records on one row show up as two.
    parent = F.from_xml(F.concat(F.lit("<r>"), rec, F.lit("</r>")),
                        f"{tag} array<struct<{fields}>>, _corrupt_record string", _XML_OPTIONS)
    ok = (_whole_element(rec, tag) & parent["_corrupt_record"].isNull()
          & (F.size(parent[tag]) == 1))
    return (records.withColumn("_x", F.element_at(parent[tag], 1))
            .withColumn("_ok", F.coalesce(ok, F.lit(False))))


def abstracts_from_flagged(flagged: DataFrame, keep: tuple[str, ...] = ("rec_offset",)) -> DataFrame:
    return flagged.where("_ok").select(
        *keep, strip_prefix(F.col("_x.title"), TITLE_PREFIX).alias("title"),
        F.coalesce(F.col("_x.abstract"), F.lit("")).alias("text"))


def pages_from_flagged(flagged: DataFrame, keep: tuple[str, ...] = ("rec_offset",)) -> DataFrame:
    return flagged.where("_ok").select(
        *keep, F.col("_x.title").alias("title"), F.col("_x.ns").alias("ns"),
        F.coalesce(F.col("_x.revision.text"), F.lit("")).alias("text"),
        F.col("_x.redirect").isNotNull().alias("is_redirect"))


def parse_abstract_records(records: DataFrame, record_col: str = "record",
                           keep: tuple[str, ...] = ("rec_offset",)) -> DataFrame:
    """One row per well-formed ``<doc>``: ``keep`` columns, ``title``, ``text``.

    ``title`` is the decoded ``<title>`` without the leading
    ``Wikipedia: ``; ``text`` is the decoded ``<abstract>``, or ``''`` when
    the element is empty or absent. Nothing is cleaned or trimmed.
    """
    return abstracts_from_flagged(flag_records(records, "doc", record_col), keep)


def parse_page_records(records: DataFrame, record_col: str = "record",
                       keep: tuple[str, ...] = ("rec_offset",)) -> DataFrame:
    """One row per well-formed ``<page>``: ``keep`` columns, ``title``,
    ``ns``, ``text`` (revision wiki text, ``''`` when empty) and
    ``is_redirect``. No namespace or redirect filter."""
    return pages_from_flagged(flag_records(records, "page", record_col), keep)


def parse_linked_pages(records: DataFrame) -> DataFrame:
    """``(rec_offset, page_id, title, ns, text, is_redirect, redirect_to)`` of every
    well-formed ``<page>``. ``redirect_to`` is the title that a redirect names, ``''``
    if it names none, and null for other pages."""
    redirect = F.col("_x.redirect")
    return flag_records(records, "page").where("_ok").select(
        "rec_offset", F.col("_x.id").alias("page_id"), F.col("_x.title").alias("title"), F.col("_x.ns").alias("ns"),
        F.coalesce("_x.revision.text", F.lit("")).alias("text"), redirect.isNotNull().alias("is_redirect"),
        F.when(redirect.isNotNull(), F.coalesce(redirect["_title"], F.lit(""))).alias("redirect_to"))


def malformed_records(records: DataFrame, tag: str, record_col: str = "record",
                      keep: tuple[str, ...] = ("rec_offset",)) -> DataFrame:
    """Records that are not one well-formed ``<tag>`` element, unchanged."""
    return flag_records(records, tag, record_col).where(~F.col("_ok")).select(*keep, record_col)


def clean_abstracts(articles: DataFrame) -> DataFrame:
    """Clean the title and text of parsed abstract records."""
    return (articles.withColumn("title", clean_text("title"))
            .withColumn("text", clean_text("text")))


def read_dump_records(spark: SparkSession, path: str, tag: str,
                      roots: tuple[str, ...] = ("feed", "mediawiki")) -> DataFrame:
    """Split raw dump files into ``(rec_offset, record)`` rows, one per ``<tag>``.

    The text is split on the opening tag, so a plain or bzip2 file is read by
    many tasks in parallel (gzip cannot be split and gives one task per file).
    What comes before the first record (an XML declaration or the dump's root
    element, one of ``roots``) and the root's closing tag are dropped. A record
    that was cut off, also at the end of a file, stays as it is, without a
    closing tag, and so is malformed. ``rec_offset`` is a unique, increasing id
    per record (not a byte offset). Assumes the record tag has no attributes
    and never appears nested or in CDATA.
    """
    names, opening = "|".join(roots), f"<{tag}>"
    body = F.regexp_replace("value", rf"</({names})>\s*$", "")
    return (spark.read.option("lineSep", opening).text(path)
            .where(~F.col("value").rlike(rf"^\s*($|<\?xml|<!|<({names})[\s>])"))
            .select(F.monotonically_increasing_id().alias("rec_offset"),
                    F.concat(F.lit(opening), body).alias("record")))


def read_abstract_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw abstract dump files (plain, gzip or bzip2) to decoded, uncleaned
    ``(rec_offset, title, text)`` articles; malformed records skipped."""
    return parse_abstract_records(read_dump_records(spark, path, "doc"))


def read_page_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw page dump files to ``(rec_offset, title, ns, text, is_redirect)``."""
    return parse_page_records(read_dump_records(spark, path, "page"))
