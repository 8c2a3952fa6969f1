"""What a new dump changes in the documents file of an older one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.plans.corpus import clean_document_text
from topicforge.plans.dumps import read_abstract_dump
from topicforge.session import input_path, shared_dir
from topicforge.sources.dumps import clean_abstracts
from topicforge.sources.jsonl import write_jsonl
from topicforge.sources.tables import table_path

#: Unicode's white space.
SPACES = "\t\n\x0b\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def _trimmed(name: str) -> Column:
    return F.btrim(F.coalesce(name, F.lit("")), F.lit(SPACES))


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(title, change, n_old, n_new)`` for every title of the documents ``old`` and
    ``new (title, text)``. ``change`` is ``added``, ``removed``, ``same`` if both sides
    have the same distinct texts under the title, or else ``changed``.

    White space around titles and texts is ignored, null texts are empty, and documents
    without a title are left out. Texts are compared by their digests, which are counted
    before they meet by title: a title that very many documents share does no harm.
    """
    def side(docs: DataFrame, n_old: int, n_new: int) -> DataFrame:
        return docs.select(_trimmed("title").alias("title"), F.sha2(_trimmed("text"), 256).alias("digest"),
                           F.lit(n_old).alias("n_old"), F.lit(n_new).alias("n_new"))

    texts = (side(old, 1, 0).unionAll(side(new, 0, 1)).where("title <> ''").groupBy("title", "digest")
             .agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new")))
    titles = texts.groupBy("title").agg(F.every((F.col("n_old") > 0) == (F.col("n_new") > 0)).alias("same"),
                                        F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))
    change = (F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
              .when(F.col("same"), "same").otherwise("changed"))
    return titles.select("title", change.alias("change"), "n_old", "n_new")


def corpus_changes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The changes from the documents file to the abstract dump. The dump's documents
    under added and changed titles are written to ``out_path`` as JSON Lines, by default
    to a folder for this version of both tables, so that only they need scoring again."""
    shared_dir(spark)
    new = clean_abstracts(read_abstract_dump(spark, data_dir)).select("title", "text")
    found = changes(clean_document_text(spark, data_dir), new).checkpoint()
    fresh = found.where("change in ('added', 'changed')").select(F.col("title").alias("name"))
    out = out_path or input_path(spark, "corpus/changes", *(table_path(data_dir, name) for name in
                                                            ("abstract_records", "abstract_lines")))
    write_jsonl(new.join(fresh, _trimmed("title") == F.col("name"), "left_semi"), out)
    return found
