"""Centroid construction and reseeding for both clusterings.

Content (sparse) centroids are long tables ``cluster_id, feature_id, weight, members``: the weight of a feature
is the share of the cluster's members that carry it. Taste (dense) centroids are ``cluster_id, vector,
members``: the unnormalised element-wise mean of the members' factor vectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstart.functions.draws import draw
from coldstart.params import Params

RESEED_DRAWS = 10


def sparse_centroids(members: DataFrame, cluster_col: str = "cluster_id") -> DataFrame:
    """Feature shares of each cluster from ``members`` rows ``(cluster_col, features)``.

    Counting ``(cluster, feature)`` pairs is a partial aggregate, so a feature carried by most items or a
    cluster holding most items is combined map-side before the shuffle. Cluster sizes are at most k rows.
    """
    sizes = members.groupBy(F.col(cluster_col).alias("cluster_id")).agg(F.count(F.lit(1)).alias("members"))
    counts = (
        members.select(F.col(cluster_col).alias("cluster_id"), F.explode("features").alias("feature_id"))
        .groupBy("cluster_id", "feature_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.join(F.broadcast(sizes), "cluster_id").select(
        F.col("cluster_id").cast("int"),
        F.col("feature_id").cast("int"),
        (F.col("_n") / F.col("members")).alias("weight"),
        "members",
    )


def dense_centroids(members: DataFrame, rank: int, cluster_col: str = "cluster_id") -> DataFrame:
    """Element-wise mean vector and member count per cluster from ``(cluster_col, vector)`` rows."""
    means = [F.avg(F.col("vector")[i]).alias(f"m{i}") for i in range(rank)]
    return (
        members.groupBy(F.col(cluster_col).alias("cluster_id"))
        .agg(F.count(F.lit(1)).alias("members"), *means)
        .select(
            F.col("cluster_id").cast("int"),
            F.array(*[F.col(f"m{i}") for i in range(rank)]).alias("vector"),
            "members",
        )
    )


def _moved() -> Column:
    return ~F.col("was").eqNullSafe(F.col("cluster_id"))


def sparse_changes(placed: DataFrame) -> DataFrame:
    """What items add to the counts of content clusters: ``cluster_id, feature_id, n, distance``.

    Every item counts once as a member (a row without a feature). Its features count only if it changed cluster:
    once more where it is now, once less where it ``was``.
    """
    row = lambda cluster, feature, n, distance: F.struct(
        F.col(cluster).alias("cluster_id"), feature.alias("feature_id"), F.lit(n).alias("n"), distance.alias("distance"))
    member = F.array(row("cluster_id", F.lit(None).cast("int"), 1, F.col("distance")))
    carried = lambda cluster, n: F.transform("features", lambda f: row(cluster, f, n, F.lit(0.0)))
    rows = F.when(_moved(), F.concat(member, carried("cluster_id", 1), carried("was", -1))).otherwise(member)
    return placed.select(F.explode(rows).alias("r")).select("r.*").where("cluster_id is not null")


def update_sparse(placed: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Content centroids ``cluster_id, feature_id, weight, members, cost`` of the items' present clusters.

    ``placed`` has ``features, cluster_id, distance, was``; ``previous`` are the centroids of the clusters they were in.
    The counts behind these are whole numbers, so those of the moved items correct them exactly. ``cost`` is the
    cluster's summed distance.
    """
    changes = sparse_changes(placed)
    if previous is not None:
        changes = changes.unionByName(previous.select(
            "cluster_id", "feature_id", F.round(F.col("weight") * F.col("members")).cast("int").alias("n"), F.lit(0.0).alias("distance")))
    counts = changes.groupBy("cluster_id", "feature_id").agg(F.sum("n").alias("n"), F.sum("distance").alias("cost"))
    # A cluster has one row per feature here, however many members.
    whole = Window.partitionBy("cluster_id")
    own = lambda c: F.max(F.when(F.col("feature_id").isNull(), F.col(c))).over(whole)
    return counts.withColumns({"members": own("n"), "cost": own("cost")}).where("feature_id is not null and n > 0").select(
        "cluster_id", "feature_id", (F.col("n") / F.col("members")).alias("weight"), "members", "cost")


def update_dense(placed: DataFrame, previous: DataFrame | None, rank: int) -> DataFrame:
    """Taste centroids ``cluster_id, vector, members, cost, sums`` of the items' present clusters.

    As ``update_sparse``, with ``vector`` in ``placed``. ``sums`` are the members' summed vectors, which the next update
    starts from.
    """
    row = lambda cluster, n, distance, sign: F.struct(
        F.col(cluster).alias("cluster_id"), F.lit(n).alias("n"), distance.alias("distance"), sign.cast("double").alias("sign"))
    here = row("cluster_id", 1, F.col("distance"), _moved().cast("int"))
    rows = F.when(_moved(), F.array(here, row("was", 0, F.lit(0.0), F.lit(-1)))).otherwise(F.array(here))
    changes = placed.select(F.explode(rows).alias("r"), "vector").select("r.*", "vector").where("cluster_id is not null")
    if previous is not None:
        changes = changes.unionByName(previous.select(
            "cluster_id", F.lit(0).alias("n"), F.lit(0.0).alias("distance"), F.lit(1.0).alias("sign"), F.col("sums").alias("vector")))
    sums = [F.sum(F.col("sign") * F.col("vector")[i]).alias(f"s{i}") for i in range(rank)]
    found = changes.groupBy("cluster_id").agg(F.sum("n").alias("members"), F.sum("distance").alias("cost"), *sums)
    return found.where("members > 0").select(
        "cluster_id", F.array(*(F.col(f"s{i}") / F.col("members") for i in range(rank))).alias("vector"), "members", "cost",
        F.array(*(F.col(f"s{i}") for i in range(rank))).alias("sums"))


def missing_ids(spark: SparkSession, centroids: DataFrame, k: int, present: list[int] | None = None) -> DataFrame:
    """Cluster ids in ``[0, k)`` that have no centroid row (at most k rows); ``present`` are those that do, if known."""
    if present is not None:
        return spark.range(k).where(~F.col("id").isin(present)).select(F.col("id").cast("int").alias("cluster_id"))
    present = centroids.select(F.col("cluster_id").cast("long").alias("id")).distinct()
    return spark.range(k).join(present, "id", "left_anti").select(F.col("id").cast("int").alias("cluster_id"))


def reseed_sparse(centroids: DataFrame, params: Params, round_no: int, count_col: str = "members",
                  present: list[int] | None = None) -> DataFrame:
    """Adds a random centroid for every missing id: ten features drawn with replacement from
    ``1..n_features`` (repeats merged), each of weight 1. Existing centroids are untouched."""
    spark = centroids.sparkSession
    drawn = (
        missing_ids(spark, centroids, params.k_content, present)
        .select("cluster_id", F.explode(F.sequence(F.lit(1), F.lit(RESEED_DRAWS))).alias("j"))
        .select(
            "cluster_id",
            (F.lit(1) + F.floor(draw(params.seed, "content", "reseed", round_no, F.col("cluster_id"), F.col("j"))
                                * F.lit(params.n_features))).cast("int").alias("feature_id"),
        )
        .distinct()
        .select("cluster_id", "feature_id", F.lit(1.0).alias("weight"), F.lit(0).cast("long").alias(count_col))
    )
    return centroids.select("cluster_id", "feature_id", "weight", count_col).unionByName(drawn)


def reseed_dense(centroids: DataFrame, params: Params, round_no: int, count_col: str = "members",
                 present: list[int] | None = None) -> DataFrame:
    """Adds a vector uniform on ``[-1, 1)`` for every missing id. Existing centroids are untouched."""
    spark = centroids.sparkSession
    values = [
        F.lit(2.0) * draw(params.seed, "taste", "reseed", round_no, F.col("cluster_id"), j) - F.lit(1.0)
        for j in range(1, params.rank + 1)
    ]
    fresh = missing_ids(spark, centroids, params.k_taste, present).select(
        "cluster_id", F.array(*values).alias("vector"), F.lit(0).cast("long").alias(count_col)
    )
    return centroids.select("cluster_id", "vector", count_col).unionByName(fresh)
