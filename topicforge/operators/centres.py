"""Word vectors, document vectors and cluster centres.

Centres are model-sized (k rows), so they are read once, checked against
a size bound and written into the plan as a literal array; every vector is
then compared with every centre by a per-row expression. This is the same
broadcast a fitted k-means model uses, and it needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.functions.vectors import cosine_similarity, norm, squared_distance

# Centres are inlined into the query plan; refuse tables beyond this size.
MAX_CENTRES = 10_000

# Word vectors of up to this many numbers in all (128 MB) are sent to every executor, as a
# fitted word model sends its own. More are joined by a shuffle.
MAX_SENT_NUMBERS = 16_000_000

Centre = tuple[int, list[float]]


def collect_centres(centres: DataFrame, id_col: str = "cluster", center_col: str = "center",
                    max_centres: int = MAX_CENTRES) -> list[Centre]:
    """Centres sorted by id, after checking there are at most ``max_centres``."""
    rows = centres.select(id_col, center_col).limit(max_centres + 1).collect()
    if len(rows) > max_centres:
        raise ValueError(f"more than {max_centres} centres")
    return sorted((int(r[0]), [float(x) for x in r[1]]) for r in rows if r[1] is not None)


def _centre_literal(centres: Sequence[Centre]) -> Column:
    items = []
    for cid, vec in centres:
        items.append(F.struct(
            F.lit(cid).alias("cluster"),
            F.array(*[F.lit(float(x)) for x in vec]).cast("array<double>").alias("center"),
            F.lit(math.sqrt(sum(x * x for x in vec))).alias("norm")))
    return F.array(*items)


def _with_norms(vectors: DataFrame, vec_col: str, keep: tuple[str, ...]) -> DataFrame:
    """The vectors as ``_v`` and their norms as ``_norm``, computed once each:
    the two are put in an array that is unpacked again, which keeps the norm from
    being moved into the comparison with every centre."""
    both = F.struct(F.col(vec_col).alias("_v"), norm(vec_col).alias("_norm"))
    return vectors.select(*keep, F.explode(F.array(both)).alias("_b")).select(*keep, "_b._v", "_b._norm")


def centre_similarities(vectors: DataFrame, centres: Sequence[Centre], vec_col: str = "vector",
                        keep: tuple[str, ...] = ("word",)) -> DataFrame:
    """One row per (vector, centre): ``keep`` columns, ``cluster`` and
    ``similarity`` (cosine, null when undefined)."""
    scored = F.transform(_centre_literal(centres), lambda c: F.struct(
        c["cluster"].alias("cluster"),
        cosine_similarity("_v", c["center"], F.col("_norm"), c["norm"]).alias("similarity")))
    return (_with_norms(vectors, vec_col, keep).select(*keep, F.explode(scored).alias("_s"))
            .select(*keep, "_s.cluster", "_s.similarity"))


def centre_distances(vectors: DataFrame, centres: Sequence[Centre], vec_col: str = "vector",
                     keep: tuple[str, ...] = ("word",)) -> DataFrame:
    """One row per (vector, centre): ``keep`` columns, ``cluster`` and
    ``distance`` (Euclidean, null when lengths differ)."""
    scored = F.transform(_centre_literal(centres), lambda c: F.struct(
        c["cluster"].alias("cluster"),
        F.sqrt(squared_distance(vec_col, c["center"])).alias("distance")))
    return (vectors.select(*keep, F.explode(scored).alias("_s"))
            .select(*keep, "_s.cluster", "_s.distance"))


def assign_by_cosine(vectors: DataFrame, centres: Sequence[Centre], vec_col: str = "vector",
                     keep: tuple[str, ...] = ("word",)) -> DataFrame:
    """Each vector's most similar centre by cosine (ties to the highest id):
    ``keep``, ``cluster``, ``similarity``. Vectors with no defined
    similarity (zero norm, other length) give no row."""
    sims = F.transform(_centre_literal(centres), lambda c: F.struct(
        cosine_similarity("_v", c["center"], F.col("_norm"), c["norm"]).alias("similarity"),
        c["cluster"].alias("cluster")))
    best = F.array_max(F.filter(sims, lambda s: s["similarity"].isNotNull()))
    return (_with_norms(vectors, vec_col, keep).select(*keep, best.alias("_b")).where(F.col("_b").isNotNull())
            .select(*keep, F.col("_b.cluster").alias("cluster"),
                    F.col("_b.similarity").alias("similarity")))


def nearest_centre(vectors: DataFrame, centres: Sequence[Centre], vec_col: str = "embedding",
                   cluster_col: str = "cluster", distance_col: str | None = "distance") -> DataFrame:
    """Add the id of the nearest centre by Euclidean distance (ties to the
    lowest id) and, optionally, that distance."""
    v = F.col(vec_col)
    d2 = F.transform(_centre_literal(centres), lambda c: F.struct(
        squared_distance(v, c["center"]).alias("d2"), c["cluster"].alias("cluster")))
    best = F.array_min(F.filter(d2, lambda s: s["d2"].isNotNull()))
    out = vectors.withColumn("_b", best).withColumn(cluster_col, F.col("_b.cluster"))
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(F.col("_b.d2")))
    return out.drop("_b")


def embed_documents(docs: DataFrame, vectors: DataFrame, dim: int, key: str = "line_id",
                    terms_col: str = "terms", word_col: str = "word", vec_col: str = "vector",
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Average word vectors per document: ``key``, ``carry``, ``embedding``
    (``dim`` values), ``n_known``.

    ``embedding`` is the sum of the vectors of the known term occurrences
    (repeats counting) divided by the number of all terms; a document with no
    known term gets zeros. Only vectors with exactly ``dim`` values are
    known. Term occurrences are joined to the vectors, which are sent to them up to
    ``MAX_SENT_NUMBERS``: otherwise every occurrence travels twice, the second time
    with its whole vector. Each position of the vectors is summed as a
    plain number, so a task adds up its documents in place, without sorting the
    occurrences, and sends one row for each document.
    """
    known = (vectors.where(F.size(vec_col) == dim)
             .select(F.col(word_col).alias("_term"), F.col(vec_col).alias("_vec")))
    if known.count() * dim <= MAX_SENT_NUMBERS:
        known = F.broadcast(known)
    # Counted before they are exploded, so that no row keeps the whole list.
    sized = docs.select(key, *carry, F.size(terms_col).alias("_n_terms"), F.col(terms_col).alias("_terms"))
    occ = sized.select(key, *carry, "_n_terms", F.explode_outer("_terms").alias("_term"))
    joined = occ.join(known, "_term", "left")
    # Carried columns are grouped by: a text among the sums would bring the sort back.
    sums = (joined.groupBy(key, *carry)
            .agg(F.first("_n_terms").alias("_n_terms"), F.count("_vec").cast("int").alias("n_known"),
                 *[F.sum(F.col("_vec")[i]).alias(f"_sum{i}") for i in range(dim)]))
    n = F.col("_n_terms").cast("double")
    mean = F.array(*[F.when(n > 0, F.col(f"_sum{i}") / n) for i in range(dim)]).cast("array<double>")
    emb = F.transform(mean, lambda x: F.coalesce(x, F.lit(0.0)))
    return sums.select(key, *carry, emb.alias("embedding"), "n_known")
