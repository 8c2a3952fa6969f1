"""Vector arithmetic on ``array<double>`` columns.

These are higher-order SQL functions, so they run in the JVM without any
Python. Arrays of different length give null rather than being zipped to
the shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def same_length(a: str | Column, b: str | Column) -> Column:
    return F.size(_col(a)) == F.size(_col(b))


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product; null when the lengths differ."""
    a, b = _col(a), _col(b)
    return F.when(same_length(a, b), _sum(F.zip_with(a, b, lambda x, y: x * y)))


def norm(a: str | Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(_sum(F.transform(_col(a), lambda x: x * x)))


def squared_distance(a: str | Column, b: str | Column) -> Column:
    a, b = _col(a), _col(b)
    return F.when(same_length(a, b), _sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def euclidean_distance(a: str | Column, b: str | Column) -> Column:
    """Square root of the summed squared differences; null when lengths differ."""
    return F.sqrt(squared_distance(a, b))


def cosine_similarity(a: str | Column, b: str | Column, norm_a: Column | None = None,
                      norm_b: Column | None = None) -> Column:
    """Dot product over the product of the norms.

    Null (never NaN) when a norm is zero or the lengths differ; clamped to
    [-1, 1] against rounding. Pass precomputed norms to avoid recomputing
    them for every pair.
    """
    a, b = _col(a), _col(b)
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    raw = F.try_divide(dot(a, b), na * nb)
    defined = (na > 0) & (nb > 0) & same_length(a, b)
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def argmax_lowest(values: str | Column) -> Column:
    """Zero-based index of the largest value, ties to the lowest index.

    Null when the array is null, empty or all zero (a mixture with no known
    term), instead of silently choosing index 0.
    """
    v = _col(values)
    top = F.array_max(v)
    informative = (F.size(v) > 0) & F.exists(v, lambda x: x != 0)
    return F.when(informative, (F.array_position(v, top) - 1).cast("int"))


def scale(a: str | Column, factor: Column) -> Column:
    return F.transform(_col(a), lambda x: x * factor)
