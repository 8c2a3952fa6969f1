"""From raw documents to training sequences.

Documents of poor quality go, one of each group of near-duplicates stays,
credentials are masked, sources, languages and topics are brought into balance,
and the rest is packed into sequences of 2048 tokens.

    spark-submit --py-files topicforge.zip corpus_pipeline.py /data/tables /data/packed

Every stage is a function ``(spark, docs, data_dir) -> DataFrame``. Its result is
written to the folder of ``spark.checkpoint.dir`` and read again by the next, so
a lost executor costs no more than the stage it worked on. All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.llm import jobs, mixing, near_dedup, packing, quality, secret_scan
from topicforge.session import work_path
from topicforge.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a 64-bit hash of the whole row, and the name of that column, which
    no other has. Ids may be missing or repeat; this key is only shared by rows that are
    equal, and a retried task finds it again."""
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    # Nulls leave a hash as it is, so where they stand is hashed too.
    return docs.withColumn(key, F.xxhash64(*docs.columns, *(F.col(name).isNull() for name in docs.columns))), key


def _only(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among those of ``wanted``, without the key."""
    return rows.join(wanted.select(key).distinct(), key, "left_semi").drop(key)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier passes, each row judged by its own text."""
    rows, key = _keyed(docs)
    labels = read_table(spark, data_dir, "labels").where(~jobs.held_out()).select("doc_id", "quality")
    labels = labels.join(rows.select("doc_id", key).distinct(), "doc_id")
    return _only(rows, quality.score_quality(rows, labels, id_col=key).where(F.col("score") >= jobs.GOOD), key)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of each repeated row."""
    rows, key = _keyed(docs)
    return _only(rows.dropDuplicates([key]), near_dedup.near_duplicates(rows, percent=80, id_col=key).where("kept"), key)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def balance(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more. A column
    ``topic`` names the topics; without one, they follow from the text."""
    topic = F.col("topic") if "topic" in docs.columns else mixing.topic_of("text")
    rows = docs.select(F.struct("*").alias("row"), "source", "lang", topic.alias("topic"))
    return mixing.sampling(rows, jobs.MIX, id_col="row.doc_id", text_col="row.text").where("mix_chosen").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence, with their
    token ids."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", mask_credentials),
    ("mixing", balance),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the table ``documents``; the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
