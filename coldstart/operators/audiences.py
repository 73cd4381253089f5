"""From clusters to users: taste audiences, new-item matches, and the recommendations they imply.

User ``u`` is offered new item ``m`` when some content cluster ``a`` and taste cluster ``b`` satisfy:
``m`` matches ``a`` (near its smallest content distance), ``a`` links to ``b`` (near its best Jaccard
distance), and the raw dot product of ``b``'s centroid with ``u``'s factor vector exceeds ``min_score``.

The user side is the large one. Users are scored against at most k broadcast centroids, in place, so the
audience table keeps the user vectors' partitioning (by ``user_id``). The small ``(new item, taste cluster)``
table is reduced to its distinct sets of taste clusters, which are found through an index by cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.functions.vectors import dot
from coldstart.operators.distances import near_minimum, sparse_distances
from coldstart.operators.joins import fanout_join
from coldstart.params import Params


def dealt_by_user(rows: DataFrame) -> DataFrame:
    """``rows`` in a fixed number of tasks by ``user_id``; tables dealt out so can be joined by user in place."""
    # Twice the usual number: rows that already lie in the usual one would not be dealt out again.
    return rows.repartition(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")


def taste_audiences(centroids: DataFrame, users: DataFrame, params: Params, min_score: float | None = None) -> DataFrame:
    """``taste_cluster, user_id, score`` where ``score = centroid . user`` is strictly above ``min_score``."""
    threshold = params.min_score if min_score is None else min_score
    c = centroids.select(F.col("cluster_id").alias("taste_cluster"), F.col("vector").alias("_c"))
    # At most k centroid rows by construction.
    scored = users.crossJoin(F.broadcast(c)).select(
        "taste_cluster", "user_id", dot(F.col("_c"), F.col("vector"), params.rank).alias("score")
    )
    return scored.where(F.col("score") > F.lit(threshold) + F.lit(params.tolerance))


def match_new_items(new_items: DataFrame, centroids: DataFrame, params: Params,
                    match_ratio: float | None = None) -> DataFrame:
    """``item_id, content_cluster, distance`` for centroids within ``match_ratio`` of the item's nearest."""
    ratio = params.match_ratio if match_ratio is None else match_ratio
    scores = sparse_distances(new_items, centroids, params)
    return near_minimum(scores, "item_id", ratio, params).select(
        "item_id", F.col("cluster_id").alias("content_cluster"), "distance"
    )


def content_audiences(audiences: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ``content_cluster, user_id``: the union of the audiences of each content cluster's links."""
    # Links are at most k_content x k_taste rows.
    pairs = links.select("content_cluster", "taste_cluster")
    return audiences.join(F.broadcast(pairs), "taste_cluster").select("content_cluster", "user_id").distinct()


def item_taste_clusters(matches: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ``item_id, taste_cluster`` reachable from each new item through its matched content clusters."""
    return (
        matches.select("item_id", "content_cluster")
        .join(F.broadcast(links.select("content_cluster", "taste_cluster")), "content_cluster")
        .select("item_id", "taste_cluster")
        .distinct()
    )


def reach_sets(reach: DataFrame, key: list[str]) -> DataFrame:
    """``set_id, clusters, members``: the distinct sets of taste clusters that items reach, and who has each.

    ``reach`` has ``taste_cluster`` and the ``key`` columns of an item. New items are few and their sets fewer.
    """
    per_item = reach.groupBy(*key).agg(F.array_sort(F.collect_set("taste_cluster")).alias("clusters"))
    return per_item.groupBy("clusters").agg(F.collect_list(F.struct(*key)).alias("members")).withColumn(
        "set_id", F.xxhash64("clusters"))


def best_per_reach_set(audiences: DataFrame, sets: DataFrame, params: Params) -> DataFrame:
    """``user_id, set_id, best``: each user's highest score within each set that has one of theirs.

    ``sets`` become an index from taste cluster to the sets that hold it. An audience row finds its sets by key, so
    users never meet a set that has nothing for them. The maximum is taken where the users already are.
    """
    index = sets.select("set_id", F.explode("clusters").alias("taste_cluster"))
    met = fanout_join(audiences.select("taste_cluster", "user_id", "score"), index, ["taste_cluster"], "user_id", params)
    return met.groupBy("user_id", "set_id").agg(F.max("score").alias("best"))


def recommend_pairs(matches: DataFrame, links: DataFrame, audiences: DataFrame, params: Params) -> DataFrame:
    """Distinct ``item_id, user_id`` recommendations (unranked, no score).

    Items that reach the same taste clusters have the same users, who are found once per distinct set.
    """
    scored = audiences if "score" in audiences.columns else audiences.withColumn("score", F.lit(0.0))
    sets = reach_sets(item_taste_clusters(matches, links), ["item_id"]).checkpoint()  # few rows, which both joins start from
    return of_items(best_per_reach_set(scored, sets, params), sets, params).select("item_id", "user_id")


def offered(pairs: DataFrame, reach: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    """Those of the few ``pairs(item_id, user_id, vector)`` that are recommended, found without making all recommendations.

    ``reach`` has the distinct ``item_id, taste_cluster`` of the new items.
    """
    c = centroids.select(F.col("cluster_id").alias("taste_cluster"), F.col("vector").alias("_c"))
    met = fanout_join(pairs, reach, ["item_id"], "user_id", params).join(F.broadcast(c), "taste_cluster")
    return met.where(dot(F.col("_c"), F.col("vector"), params.rank) > F.lit(params.min_score) + F.lit(params.tolerance)).select(
        "item_id", "user_id").distinct()


def of_items(rows: DataFrame, sets: DataFrame, params: Params) -> DataFrame:
    """``rows(set_id, user_id, ...)`` once for every item that has the set."""
    members = sets.select("set_id", F.explode("members.item_id").alias("item_id"))
    return fanout_join(rows, members, ["set_id"], "user_id", params)


def audience_lists(recommendations: DataFrame, matches: DataFrame, links: DataFrame) -> DataFrame:
    """``item_id, users, n_users`` for every new item matched to a linked content cluster.

    The list is empty when no linked audience has anyone; items matching only unlinked clusters get no row.
    """
    linked = links.select("content_cluster").distinct()
    reached = matches.join(F.broadcast(linked), "content_cluster").select("item_id").distinct()
    lists = recommendations.groupBy("item_id").agg(F.array_sort(F.collect_list("user_id")).alias("users"))
    return (
        reached.join(lists, "item_id", "left")
        .select("item_id", F.coalesce(F.col("users"), F.array().cast("array<bigint>")).alias("users"))
        .withColumn("n_users", F.size("users").cast("long"))
    )


def invert_matches(matches: DataFrame) -> DataFrame:
    """``content_cluster, items, n_items``: the distinct new items each matched content cluster receives."""
    return (
        matches.groupBy("content_cluster")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .withColumn("n_items", F.size("items").cast("long"))
    )
