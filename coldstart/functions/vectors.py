"""Dense-vector expressions, unrolled over the small fixed rank so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstart.params import Params


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def dot(a: Column, b: Column, rank: int) -> Column:
    """``a . b`` for two arrays of length ``rank``."""
    return _sum([a[i] * b[i] for i in range(rank)])


def norm(a: Column, rank: int) -> Column:
    """Euclidean norm of an array of length ``rank``."""
    return F.sqrt(_sum([a[i] * a[i] for i in range(rank)]))


def squared_products(a: Column, b: Column, rank: int) -> Column:
    """``sum_d (a_d b_d)^2``."""
    return _sum([(a[i] * b[i]) * (a[i] * b[i]) for i in range(rank)])


def dense_distance(x: Column, x_norm: Column, c: Column, c_norm: Column, metric: str, rank: int) -> Column:
    """Distance of item vector ``x`` to centroid ``c`` given their precomputed norms; null when a norm is 0.

    ``cosine`` is ``1 - c.x / (|c| |x|)``. ``squared_product`` is ``sum_d (c_d x_d)^2 / (|c| |x|)``; it is
    minimised like a distance although it is not one, since orthogonal vectors score 0.
    """
    denom = x_norm * c_norm
    if metric == "cosine":
        value = F.lit(1.0) - dot(c, x, rank) / denom
    elif metric == "squared_product":
        value = squared_products(c, x, rank) / denom
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return F.when((x_norm > 0) & (c_norm > 0), value)


def nearest(entries: Column, params: Params) -> Column:
    """The entry of lowest ``cluster_id`` among those within the tolerance of the least ``distance``.

    ``entries`` is an array of structs with both fields, one for each of at most k clusters.
    """
    least = F.array_min(F.transform(entries, lambda e: e.distance))
    tied = F.filter(entries, lambda e: e.distance <= least + F.lit(params.tolerance))
    return F.array_min(F.transform(tied, lambda e: F.struct(e.cluster_id.alias("cluster_id"), e.distance.alias("distance"))))


def vector_from_dims(prefix: str, rank: int) -> Column:
    """Array of the columns ``{prefix}1`` .. ``{prefix}{rank}``."""
    return F.array(*[F.col(f"{prefix}{d}") for d in range(1, rank + 1)])
