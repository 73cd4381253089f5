"""Item-to-centroid distances, nearest-centroid assignment and near-minimum filtering.

Content distance (item feature set F, centroid weights w, a missing weight counting as 0):
``sum over f in F of (1 - w[f])^2``. It is one-sided: centroid features the item lacks cost nothing, and there
is no square root. Because every feature the item shares with no centroid costs exactly 1, the distance is
``|F| - shared + sum over shared f of (1 - w[f])^2``, and only shared features need a join. That join is an
equi-join on feature id against the centroid table, which is broadcast after a size check; the common
features that most items carry therefore never form a hot shuffle key.

Taste distance is computed against at most k centroid rows that are broadcast; norms are projected once
on each side before the pairing. The tables of all distances serve reports and near-minimum matches; where only
the nearest centroid is wanted, ``coldstart.operators.nearest`` finds it without a row per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldstart.functions.vectors import dense_distance, norm
from coldstart.operators import nearest
from coldstart.operators.joins import fanout_join
from coldstart.params import Params


def sparse_shared(items: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    """``item_id, n_features, cluster_id, shared, shortfall`` for pairs sharing at least one feature."""
    entries = centroids.select(
        "feature_id", "cluster_id", ((F.lit(1.0) - F.col("weight")) * (F.lit(1.0) - F.col("weight"))).alias("_sq")
    )
    exploded = items.select("item_id", F.size("features").alias("n_features"), F.explode("features").alias("feature_id"))
    return (
        fanout_join(exploded, entries, ["feature_id"], "item_id", params)
        .groupBy("item_id", "n_features", "cluster_id")
        .agg(F.count(F.lit(1)).alias("shared"), F.sum("_sq").alias("shortfall"))
    )


def sparse_distances(items: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    """``item_id, cluster_id, distance`` for every item and every centroid, pairs sharing nothing included."""
    ids = centroids.select("cluster_id").distinct()
    everything = items.select("item_id", F.size("features").alias("n_features")).crossJoin(F.broadcast(ids))
    shared = sparse_shared(items, centroids, params).select("item_id", "cluster_id", "shared", "shortfall")
    return everything.join(shared, ["item_id", "cluster_id"], "left").select(
        "item_id",
        "cluster_id",
        F.coalesce(
            F.col("n_features").cast("double") - F.col("shared") + F.col("shortfall"),
            F.col("n_features").cast("double"),
        ).alias("distance"),
    )


def assign_sparse(items: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    """Nearest content centroid per item: ``item_id, features, cluster_id, distance``.

    Ties within the tolerance go to the lowest cluster id.
    """
    known = nearest.content_matrix(centroids, params)
    if known is None:
        return items.select("item_id", "features").join(nearest_of(sparse_distances(items, centroids, params), params), "item_id")
    return nearest.assign(items, "features", known, params).where("cluster_id is not null").drop("was")


def nearest_of(scores: DataFrame, params: Params) -> DataFrame:
    """``item_id, cluster_id, distance``: the lowest cluster id within the tolerance of each item's least distance."""
    tied = near_minimum(scores.where("distance is not null"), "item_id", 1.0, params)
    best = tied.groupBy("item_id").agg(F.min(F.struct("cluster_id", "distance")).alias("_b"))
    return best.select("item_id", F.col("_b.cluster_id").cast("int").alias("cluster_id"), F.col("_b.distance").alias("distance"))


def _dense_pairs(vectors: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    c = centroids.select(
        "cluster_id", F.col("vector").alias("_c"), norm(F.col("vector"), params.rank).alias("_cn")
    )
    x = vectors.select("item_id", "vector", norm(F.col("vector"), params.rank).alias("_xn"))
    # At most k centroid rows by construction (ids come from modulo-k buckets or range(k)).
    return x.crossJoin(F.broadcast(c)).withColumn(
        "distance", dense_distance(F.col("vector"), F.col("_xn"), F.col("_c"), F.col("_cn"), params.metric, params.rank)
    )


def dense_distances(vectors: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    """``item_id, cluster_id, distance`` for every pair; null where either vector is zero."""
    return _dense_pairs(vectors, centroids, params).select("item_id", "cluster_id", "distance")


def assign_dense(vectors: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    """Nearest taste centroid per item: ``item_id, vector, cluster_id, distance``.

    Zero items stay unassigned, and zero centroids attract nothing.
    """
    known = nearest.taste_matrix(centroids, params)
    return nearest.assign(vectors, "vector", known, params).where("cluster_id is not null").drop("was")


def near_minimum(scores: DataFrame, key: str, ratio: float, params: Params) -> DataFrame:
    """Rows whose ``distance`` is at most ``ratio`` times the smallest distance of their ``key`` (plus tolerance).

    Each key has at most k rows here (one per cluster), so the per-key window is bounded.
    """
    smallest = F.min("distance").over(Window.partitionBy(key))
    return (
        scores.withColumn("_m", smallest)
        .where(F.col("distance") <= F.lit(ratio) * F.col("_m") + F.lit(params.tolerance))
        .drop("_m")
    )
