"""Word vectors from counts of neighbouring words. Unlike trained ones, they don't
depend on chance or on how the corpus is cut: words used alike get like vectors."""

from __future__ import annotations

from pyspark.mllib.linalg.distributed import CoordinateMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.models import MAX_W2V_WORDS
from topicforge.operators.terms import vocabulary
from topicforge.plans.corpus import corpus_terms
from topicforge.session import input_path, shared_dir
from topicforge.sources.tables import table_path


def neighbours(docs: DataFrame, window: int = 5) -> DataFrame:
    """``(first, second, n)``: how often ``second`` stands at most ``window`` places after
    ``first`` in the ``terms`` of ``docs``. Two plain explodes, so that pairs are counted as
    they arise and no list of them is built."""
    places = docs.select("terms", F.posexplode("terms").alias("place", "first"))
    return (places.select("first", F.explode(F.slice("terms", F.col("place") + 2, F.lit(window))).alias("second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))


def associations(docs: DataFrame, words: DataFrame, window: int = 5) -> DataFrame:
    """``(a, b, value)``: the positive pointwise mutual information of words that stand
    at most ``window`` places apart in the ``terms`` of ``docs``, by their ``term_id`` in
    ``words``. Other words keep their places but aren't counted."""
    pairs = neighbours(docs, window)
    ids = words.select("term_id", "term")
    pairs = (pairs.join(ids.toDF("a", "first"), "first").join(ids.toDF("b", "second"), "second")
             .select("a", "b", "n"))
    counts = (pairs.unionAll(pairs.select("b", "a", "n")).groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint())
    sums = counts.groupBy("a").agg(F.sum("n").alias("n_a")).checkpoint()
    total = sums.agg(F.sum("n_a")).first()[0] or 0
    value = F.log(F.col("n") / F.col("n_a") * total / F.col("n_b"))
    return (counts.join(sums, "a").join(sums.toDF("b", "n_b"), "b").select("a", "b", value.alias("value"))
            .where("value > 0"))


def count_vectors(docs: DataFrame, dim: int = 100, window: int = 5, min_count: int = 5,
                  max_words: int = MAX_W2V_WORDS) -> DataFrame:
    """``(word, vector)`` for every word that occurs ``min_count`` times or more in the
    ``terms`` of ``docs``: its row of the table of associations, cut to the ``dim``
    directions that hold most of it. Positions that the table doesn't fill are 0.

    The table is spread over the cluster; the driver holds ``dim`` numbers for each
    word, so more than ``max_words`` words are refused.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    words = vocabulary(docs).where(F.col("term_count") >= min_count).checkpoint()
    n_words = words.count()
    if n_words > max_words:
        raise ValueError(f"more than {max_words} words occur {min_count}+ times; raise min_count")
    table = associations(docs, words, window).checkpoint()
    rows = spark.createDataFrame([], "term_id long, vector array<double>")
    if not table.isEmpty():
        entries = table.select(F.col("a").cast("long").alias("i"), F.col("b").cast("long").alias("j"), "value")
        matrix = CoordinateMatrix(entries.rdd.map(tuple), n_words, n_words).toIndexedRowMatrix()
        # Every step of the factorisation reads the rows again.
        kept = matrix._java_matrix_wrapper._java_model.rows().cache()
        found = matrix.computeSVD(min(dim, n_words), computeU=True)
        sizes = found.s.toArray()
        rows = spark.createDataFrame(found.U.rows.map(lambda row: (row.index, (row.vector.toArray() * sizes).tolist())),
                                     rows.schema).checkpoint()
        kept.unpersist(False)
    full = F.concat(F.coalesce("vector", F.array().cast("array<double>")), F.array_repeat(F.lit(0.0), dim))
    return words.join(rows, "term_id", "left").select(F.col("term").alias("word"), F.slice(full, 1, dim).alias("vector"))


def word_vectors_from_counts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Vectors of the corpus's words, saved to ``out_path`` in the form in which the
    scoring jobs read word vectors; by default to a folder for this version of it."""
    shared_dir(spark)
    out = out_path or input_path(spark, "models/count_vectors", table_path(data_dir, "abstract_lines"))
    docs = corpus_terms(spark, data_dir).select("terms").checkpoint()
    count_vectors(docs).write.mode("overwrite").parquet(f"{out}/word_vectors.parquet")
    return spark.read.parquet(f"{out}/word_vectors.parquet")
