"""Jobs that reuse word vectors and cluster centres saved by an earlier run
(``word_vectors``: word, vector; ``kmeans_centres``: cluster, center)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators import labels as lab
from topicforge.operators.centres import (assign_by_cosine, centre_distances, centre_similarities,
                                          collect_centres, embed_documents, nearest_centre)
from topicforge.operators.models import fit_kmeans_model, kmeans_centre_table
from topicforge.plans.articles import centroid_label_table
from topicforge.plans.corpus import long_documents
from topicforge.session import shared_dir, work_path
from topicforge.sources.tables import read_table


# Values of a saved word vector; vectors of another length are not used.
VECTOR_SIZE = 32


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def centres(spark: SparkSession, data_dir: str):
    return collect_centres(read_table(spark, data_dir, "kmeans_centres"))


def word_centre_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cluster, similarity)`` for every word and centre."""
    return centre_similarities(word_vectors(spark, data_dir), centres(spark, data_dir))


def word_centre_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cluster, distance)`` for every word and centre."""
    return centre_distances(word_vectors(spark, data_dir), centres(spark, data_dir))


def assign_words_to_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, cluster, similarity)``: each word's most similar centre."""
    return assign_by_cosine(word_vectors(spark, data_dir), centres(spark, data_dir))


def nearest_words_per_centre(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return centroid_label_table(word_vectors(spark, data_dir), centres(spark, data_dir), n)


def embedded_long_documents(spark: SparkSession, data_dir: str, dim: int,
                            carry: tuple[str, ...] = ()) -> DataFrame:
    docs = long_documents(spark, data_dir)
    return embed_documents(docs, word_vectors(spark, data_dir), dim, carry=carry)


def embed_documents_with_saved_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, embedding, n_known)`` for every long document."""
    return embedded_long_documents(spark, data_dir, VECTOR_SIZE)


def _centre_dim(cs) -> int:
    return len(cs[0][1]) if cs else 0


def assign_documents_to_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, cluster, distance)``: nearest saved centre of each long document."""
    cs = centres(spark, data_dir)
    emb = embedded_long_documents(spark, data_dir, _centre_dim(cs))
    return nearest_centre(emb, cs).select("line_id", "cluster", "distance")


def label_new_documents_by_centroid(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``(line_id, title, cluster, topic_words)``: documents scored against the
    saved centres, named by the words nearest their centre."""
    cs = centres(spark, data_dir)
    emb = embedded_long_documents(spark, data_dir, _centre_dim(cs), carry=("title",))
    scored = nearest_centre(emb, cs, distance_col=None)
    labels = lab.label_lists(centroid_label_table(word_vectors(spark, data_dir), cs, n), "word")
    return lab.attach_labels(scored, labels).select("line_id", "title", "cluster", "topic_words")


def occurrence_topics_with_saved_centres(spark: SparkSession, data_dir: str,
                                         n: int = 20) -> DataFrame:
    """``(cluster, rank, term, n)``: documents assigned to the saved centres,
    each cluster named by its ``n`` commonest terms. The clusters are joined back
    to the term lists, which so are never copied."""
    scored = assign_documents_to_saved_centres(spark, data_dir).select("line_id", "cluster")
    docs = long_documents(spark, data_dir).select("line_id", "terms").join(scored, "line_id")
    return lab.top_terms(lab.cluster_term_counts(docs), n)


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long documents' saved-vector embeddings, checkpointed: the fit, the
    distinct-point check and the assignment all read them."""
    shared_dir(spark)
    return embedded_long_documents(spark, data_dir, VECTOR_SIZE).checkpoint()


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1,
               model_path: str | None = None) -> DataFrame:
    """``(cluster, center, size)`` of k-means fitted to the long documents'
    saved-vector embeddings; the model is saved (overwriting)."""
    points = kmeans_points(spark, data_dir)
    path = model_path or work_path(spark, "models", "saved_vector_kmeans")
    model = fit_kmeans_model(points, k=k, seed=seed, path=path, key="line_id")
    cs = kmeans_centre_table(model)
    assigned = nearest_centre(points, cs, distance_col=None)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    table = spark.createDataFrame([(c, v) for c, v in cs], "cluster int, center array<double>")
    return (table.join(sizes, "cluster", "left")
            .select("cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size")))


def cluster_documents(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1,
                      model_path: str | None = None) -> DataFrame:
    """``(line_id, cluster, distance)``: k-means on the saved-vector embeddings,
    every long document with its nearest fitted centre."""
    points = kmeans_points(spark, data_dir)
    path = model_path or work_path(spark, "models", "saved_vector_kmeans")
    model = fit_kmeans_model(points, k=k, seed=seed, path=path, key="line_id")
    return nearest_centre(points, kmeans_centre_table(model)).select("line_id", "cluster", "distance")
