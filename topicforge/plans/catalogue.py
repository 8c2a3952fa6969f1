"""One run from both raw dumps to a catalogue of articles with topics and categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.categories import category_counts
from topicforge.plans.corpus import stopwords
from topicforge.plans.dumps import abstract_records, page_records, prepare_abstracts, prepare_pages
from topicforge.plans.topics import occurrence_topics
from topicforge.session import input_path
from topicforge.sources.tables import table_path


@dataclass(frozen=True)
class Catalogue:
    """``articles (rec_offset, title, cluster, topic_words, categories)``, how often
    each category occurs, and the malformed records of each dump."""

    articles: DataFrame
    categories: DataFrame
    malformed: dict[str, int]


def catalogue(abstracts: DataFrame, pages: DataFrame, stop: list[str], out: str) -> Catalogue:
    """Clean both dumps into JSON Lines under ``out`` (``abstracts``, ``categories``;
    existing folders are left as they are), each object with its record's offset. The
    topics are then learned from the written documents, and an article gets the
    categories of all pages with its cleaned title."""
    spark = abstracts.sparkSession
    offset = "rec_offset"
    _, bad_abstracts, _ = prepare_abstracts(abstracts, f"{out}/abstracts", (offset, "title", "text"))
    _, bad_pages, _ = prepare_pages(pages, f"{out}/categories", (offset, "title", "categories"))
    docs = spark.read.schema(f"{offset} long, title string, text string").json(f"{out}/abstracts")
    filed = spark.read.schema(f"{offset} long, title string, categories array<string>").json(f"{out}/categories")
    run = occurrence_topics(docs, stop, key=offset, model_dir=f"{out}/models")
    names = (filed.select("title", F.explode("categories").alias("name")).distinct()
             .groupBy("title").agg(F.sort_array(F.collect_list("name")).alias("categories")))
    articles = run.documents.join(names, "title", "left").select(
        offset, "title", "cluster", "topic_words",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
    return Catalogue(articles, category_counts(filed), {"abstracts": bad_abstracts, "pages": bad_pages})


def topic_catalogue_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue of the articles in both dumps."""
    out = input_path(spark, "catalogue", *(table_path(data_dir, name) for name in ("abstract_records", "page_records")))
    return catalogue(abstract_records(spark, data_dir), page_records(spark, data_dir), stopwords(spark, data_dir),
                     out).articles
