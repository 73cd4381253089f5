"""Agreement between the two clusterings: Jaccard distances of member sets and the links they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.operators.distances import near_minimum
from coldstart.params import Params


def cluster_sizes(members: DataFrame, name: str) -> DataFrame:
    """``name, size`` for every cluster with members (at most k rows)."""
    return members.groupBy(F.col("cluster_id").alias(name)).agg(F.count(F.lit(1)).alias("size"))


def jaccard_distances(content: DataFrame, taste: DataFrame) -> DataFrame:
    """``content_cluster, taste_cluster, shared, distance`` for every pair of non-empty clusters.

    ``shared`` counts items assigned to both; the union counts an item present on one side only, so
    ``distance = 1 - shared / (|A| + |B| - shared)`` and disjoint pairs are at 1. Shared counts come from an
    item-keyed join of the two assignment tables followed by a partial aggregate; the pair grid is the
    product of two cluster lists of at most k rows each.
    """
    a = cluster_sizes(content, "content_cluster").withColumnRenamed("size", "_na")
    b = cluster_sizes(taste, "taste_cluster").withColumnRenamed("size", "_nb")
    shared = (
        content.select("item_id", F.col("cluster_id").alias("content_cluster"))
        .join(taste.select("item_id", F.col("cluster_id").alias("taste_cluster")), "item_id")
        .groupBy("content_cluster", "taste_cluster")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    grid = a.crossJoin(F.broadcast(b))
    return (
        grid.join(F.broadcast(shared), ["content_cluster", "taste_cluster"], "left")
        .withColumn("shared", F.coalesce(F.col("shared"), F.lit(0)).cast("long"))
        .select(
            "content_cluster",
            "taste_cluster",
            "shared",
            (F.lit(1.0) - F.col("shared") / (F.col("_na") + F.col("_nb") - F.col("shared"))).alias("distance"),
        )
    )


def link_clusters(jaccard: DataFrame, params: Params, link_ratio: float | None = None) -> DataFrame:
    """Taste clusters within ``link_ratio`` of each content cluster's best Jaccard distance."""
    ratio = params.link_ratio if link_ratio is None else link_ratio
    return near_minimum(jaccard, "content_cluster", ratio, params).select("content_cluster", "taste_cluster", "distance")
