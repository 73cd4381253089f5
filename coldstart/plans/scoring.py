"""The scoring job: which users should be offered each new item, and the tables along the way.

Every public function taking ``(spark, base_dir)`` is a complete job over the input tables in ``base_dir``
and returns its result as a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators import audiences as aud
from coldstart.operators.bitmaps import audience_bitmaps, numbered_users, union_sizes
from coldstart.operators.indexing import global_rank, rank_within
from coldstart.operators.joins import fanout_join, fits_broadcast
from coldstart.operators.linking import jaccard_distances, link_clusters as link
from coldstart.operators.nearest import most_liked, taste_matrix
from coldstart.operators.similarity import most_similar
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import CV, TEST, TRAIN, Inputs, materialize
from coldstart.plans.model import (Model, content_bucket_centroids, content_side, single_pass_model, taste_bucket_centroids,
                                   taste_side)
from coldstart.session import job_dir
from coldstart.sources import sinks
from coldstart.streaming.merged_tables import MergedTable


@dataclass
class Scoring:
    """Intermediate tables of one scoring run."""

    jaccard: DataFrame
    links: DataFrame
    matches: DataFrame
    audiences: DataFrame
    recommendations: DataFrame


def score(model: Model, new_items: DataFrame, users: DataFrame, params: Params,
          match_ratio: float | None = None, link_ratio: float | None = None,
          min_score: float | None = None) -> Scoring:
    """Evaluates the three-part rule for the new items against a model. Links and matches are small
    (bounded by k and by the new items) and reused, so they are checkpointed; audiences stay lazy.

    A user's row becomes hundreds of recommendations, so users are dealt into a fixed number of tasks. Left to their own
    size, which is small, they would be merged into a few tasks that then make all pairs."""
    users = aud.dealt_by_user(users)
    jac = jaccard_distances(model.content_members, model.taste_members)
    links = materialize(link(jac, params, link_ratio))
    matches = materialize(aud.match_new_items(new_items, model.content_centroids, params, match_ratio))
    audiences = aud.taste_audiences(model.taste_centroids, users, params, min_score)
    recs = aud.recommend_pairs(matches, links, audiences, params)
    return Scoring(jac, links, matches, audiences, recs)


def _scoring(spark: SparkSession, base_dir: str, params: Params, batch: str = TEST) -> Scoring:
    inputs = Inputs(spark, base_dir, params)
    model = single_pass_model(inputs, params)
    return score(model, inputs.feature_sets(batch), inputs.user_vectors(), params)


def jaccard_cluster_distances(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Agreement of every content cluster with every taste cluster (single-pass models)."""
    inputs = Inputs(spark, base_dir, params)
    return jaccard_distances(content_side(inputs, params)[1], taste_side(inputs, params)[1])


def link_clusters(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Taste clusters nearly as close to each content cluster as its best match."""
    return link(jaccard_cluster_distances(spark, base_dir, params), params)


def taste_audiences(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Users whose predicted rating of each taste centroid is above the liking threshold."""
    inputs = Inputs(spark, base_dir, params)
    centroids = materialize(taste_bucket_centroids(inputs.item_vectors(), params))
    return aud.taste_audiences(centroids, inputs.user_vectors(), params)


def match_new_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Content centroids nearly as close to each new item as its nearest one."""
    inputs = Inputs(spark, base_dir, params)
    centroids = materialize(content_bucket_centroids(inputs.feature_sets(TRAIN), params))
    return aud.match_new_items(inputs.feature_sets(TEST), centroids, params)


def content_audiences(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Union of the audiences of each content cluster's linked taste clusters."""
    s = _scoring(spark, base_dir, params)
    return aud.content_audiences(s.audiences, s.links)


def recommend_new_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                        output: str | None = None) -> DataFrame:
    """The scoring job: distinct ``item_id, user_id`` for the new items of batch test.

    The recommendations are written as the current version of the table under ``output``, by default the
    job's folder in the shared output root, and the written table is returned.
    """
    recs = _scoring(spark, base_dir, params).recommendations
    return sinks.replace_table(recs, output or job_dir(spark, "recommend_new_items", base_dir, params) + "/recommendations")


def ranked_audiences(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Every new item's whole audience in order of predicted liking: ``item_id, user_id, score, rank``.

    ``score`` is the user's highest over the taste clusters that the item reaches. Items that reach the same clusters
    share their ranking, which is made once.
    """
    s = _scoring(spark, base_dir, params)
    sets = materialize(aud.reach_sets(aud.item_taste_clusters(s.matches, s.links), ["item_id"]))
    best = aud.best_per_reach_set(s.audiences, sets, params).withColumnRenamed("best", "score")
    ranked = rank_within(best, "set_id", [F.col("score").desc(), F.col("user_id")], "rank", params)
    return aud.of_items(ranked, sets, params).select("item_id", "user_id", "score", "rank")


SIMILAR_ITEMS = 10


def similar_known_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """For each new item (batches test and cv), the ten known items with the most alike features, best first."""
    items = materialize(Inputs(spark, base_dir, params).clean_features())
    known = items.where(F.col("batch") == TRAIN).select("item_id", "features")
    return most_similar(items.where(F.col("batch").isin(TEST, CV)), known, ["batch", "item_id"], SIMILAR_ITEMS, params)


def recommend_new_items_squared_product(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The scoring job with taste members assigned by the coded squared-product measure."""
    return _scoring(spark, base_dir, params.replace(metric="squared_product")).recommendations


def score_cv_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The scoring job for the second set of new items (batch cv), with the same model."""
    return _scoring(spark, base_dir, params, CV).recommendations


def audience_lists(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """One sorted user list per new item reaching a linked content cluster, empty lists kept."""
    s = _scoring(spark, base_dir, params)
    return aud.audience_lists(s.recommendations, s.matches, s.links)


def new_items_per_cluster(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The new items each content cluster receives."""
    return aud.invert_matches(match_new_items(spark, base_dir, params))


def write_recommendation_text(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                              output: str | None = None) -> DataFrame:
    """Exports ``item<TAB>u1, u2, ...`` lines as the current version in a text folder; returns ``item_id, line``."""
    s = _scoring(spark, base_dir, params)
    lists = aud.audience_lists(s.recommendations, s.matches, s.links)
    path = output or job_dir(spark, "write_recommendation_text", base_dir, params) + "/text"
    return sinks.write_recommendation_text(lists, path)


def model_roundtrip(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                    path: str | None = None) -> DataFrame:
    """Saves the single-pass model, reloads it, and scores the new items from the reloaded tables only."""
    inputs = Inputs(spark, base_dir, params)
    target = path or job_dir(spark, "model_roundtrip", base_dir, params) + "/model"
    single_pass_model(inputs, params).save(target)
    reloaded = Model.load(spark, target)
    return score(reloaded, inputs.feature_sets(TEST), inputs.user_vectors(), params).recommendations


class RecommendationTable:
    """A stored recommendation table that new batches are merged into by item.

    A merge rewrites only the buckets of the incoming items, and a reader never sees a half-merged table. Applying a
    batch that is already committed does nothing, so a retried merge is idempotent.
    """

    SCHEMA = "item_id bigint, user_id bigint"

    def __init__(self, root: str):
        self._table = MergedTable(root, self.SCHEMA, ["item_id"], merge_by_item)

    def upsert(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Every item present in ``incoming`` gets exactly its incoming rows; other items keep theirs."""
        self._table.apply(incoming.select("item_id", "user_id"), batch_id)
        return self.read(incoming.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)


def merge_by_item(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the rows of every item present in ``incoming`` by its incoming rows.

    The touched item ids are few (one scored batch of new items), so they are broadcast for the anti join
    after a size check; the stored table is scanned in place. Its rows are distinct already, so only incoming ones
    are compared with each other, and with those of no item, which a join never finds.
    """
    touched = incoming.select("item_id").distinct()
    side = F.broadcast(touched) if fits_broadcast(touched, DEFAULT.broadcast_rows) else touched
    kept = stored.where("item_id is not null").join(side, "item_id", "left_anti")
    fresh = incoming.select("item_id", "user_id").unionByName(stored.where("item_id is null")).distinct()
    return kept.unionByName(fresh)


def taste_audience_sizes(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Members and audience of each taste cluster, with the audience's share of all users."""
    inputs = Inputs(spark, base_dir, params)
    centroids, assigned = taste_side(inputs, params)
    users = inputs.user_vectors()
    total = users.agg(F.count(F.lit(1)).alias("_users"))
    audience = aud.taste_audiences(centroids, users, params).groupBy("taste_cluster").agg(
        F.count(F.lit(1)).alias("audience")
    )
    members = assigned.groupBy(F.col("cluster_id").alias("taste_cluster")).agg(
        F.count(F.lit(1)).alias("members")
    )
    return (
        centroids.select(F.col("cluster_id").alias("taste_cluster"))
        .join(members, "taste_cluster", "left")
        .join(audience, "taste_cluster", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "taste_cluster",
            F.coalesce("members", F.lit(0)).cast("long").alias("members"),
            F.coalesce("audience", F.lit(0)).cast("long").alias("audience"),
            (F.coalesce("audience", F.lit(0)) / F.col("_users")).alias("share"),
        )
    )


def user_best_taste_cluster(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """For every user, the taste centroid of highest predicted rating (ties to the lowest id)."""
    inputs = Inputs(spark, base_dir, params)
    best = most_liked(inputs.user_vectors(), taste_matrix(taste_bucket_centroids(inputs.item_vectors(), params), params), params)
    return best.withColumn("above", F.col("score") > F.lit(params.min_score))


def _bitmaps(model: Model, users: DataFrame, params: Params) -> DataFrame:
    """The taste audiences of numbered users, as stored bitmaps."""
    numbers = users.select(F.col("number").alias("user_id"), "vector")
    return materialize(audience_bitmaps(aud.taste_audiences(model.taste_centroids, numbers, params).select(
        "taste_cluster", F.col("user_id").alias("number"))))


def cluster_link_report(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per content cluster with members: size, links, best Jaccard distance, audience and new items."""
    inputs = Inputs(spark, base_dir, params)
    model = single_pass_model(inputs, params)
    users = numbered_users(inputs.user_vectors())
    s = score(model, inputs.feature_sets(TEST), users, params)
    members = model.content_members.groupBy(F.col("cluster_id").alias("content_cluster")).agg(
        F.count(F.lit(1)).alias("members")
    )
    links = s.links.groupBy("content_cluster").agg(F.count(F.lit(1)).alias("links"))
    best = s.jaccard.groupBy("content_cluster").agg(F.min("distance").alias("best_distance"))
    audience = union_sizes(_bitmaps(model, users, params), s.links, "content_cluster", params).withColumnRenamed("users", "audience")
    new_items = s.matches.groupBy("content_cluster").agg(F.countDistinct("item_id").alias("new_items"))
    return (
        members.join(links, "content_cluster", "left")
        .join(best, "content_cluster", "left")
        .join(audience, "content_cluster", "left")
        .join(new_items, "content_cluster", "left")
        .select(
            F.col("content_cluster").cast("int"),
            "members",
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
            "best_distance",
            F.coalesce("audience", F.lit(0)).cast("long").alias("audience"),
            F.coalesce("new_items", F.lit(0)).cast("long").alias("new_items"),
        )
    )


def recommendation_counts_per_user(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """How many new items each user is offered, ranked (most first, ties by user id).

    Counts are a partial aggregate per user; the gapless rank over all users comes from a range-partitioned
    numbering with per-range offsets, so no single task ranks every user.
    """
    recs = _scoring(spark, base_dir, params).recommendations
    counts = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"))
    return global_rank(counts, [F.col("items").desc(), F.col("user_id")], "rank").select("user_id", "items", "rank")


THRESHOLDS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)


def threshold_sensitivity(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Recommendation pairs, reached users and items for each liking threshold.

    Each user-cluster score is computed once; a pair ``(item, user)`` survives threshold ``t`` exactly when
    its best score over the taste clusters reaching the item exceeds ``t``. Items that reach the same clusters
    share that score, so it is found once per user and distinct set of clusters, and counted for all of them.
    """
    inputs = Inputs(spark, base_dir, params)
    model = single_pass_model(inputs, params)
    s = score(model, inputs.feature_sets(TEST), inputs.user_vectors(), params, min_score=min(THRESHOLDS))
    sets = materialize(aud.reach_sets(aud.item_taste_clusters(s.matches, s.links), ["item_id"]))
    # Stored, since both counts below read it.
    best = materialize(fanout_join(aud.best_per_reach_set(s.audiences, sets, params), sets.select(
        "set_id", F.size("members").alias("items")), ["set_id"], "user_id", params))
    above = lambda t: F.col("best") > F.lit(t + params.tolerance)
    each = range(len(THRESHOLDS))
    per_set = best.groupBy("set_id", "items").agg(*(F.count_if(above(t)).alias(f"u{i}") for i, t in enumerate(THRESHOLDS))).agg(
        *(F.sum(F.col("items") * F.col(f"u{i}")).alias(f"pairs{i}") for i in each),
        *(F.sum(F.when(F.col(f"u{i}") > 0, F.col("items"))).alias(f"items{i}") for i in each))
    per_user = best.groupBy("user_id").agg(F.max("best").alias("best")).agg(
        *(F.count_if(above(t)).alias(f"users{i}") for i, t in enumerate(THRESHOLDS)))
    counts = lambda i: [F.coalesce(f"{c}{i}", F.lit(0)).cast("long").alias(c) for c in ("pairs", "users", "items")]
    return per_set.crossJoin(per_user).select(F.explode(F.array(*(
        F.struct(F.lit(t).alias("min_score"), *counts(i)) for i, t in enumerate(THRESHOLDS)))).alias("r")).select("r.*")


def new_item_reach(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """How widely each new item (batch test) is offered: matched content clusters, reachable taste clusters,
    users reached and their share of all users.

    An item with no known feature matches every content cluster, and a weakly linked content cluster links to
    every taste cluster, so such items can reach nearly everyone; this report finds them before the lists are
    sent. Users are counted in bitmaps, without making their pairs with the items.
    """
    inputs = Inputs(spark, base_dir, params)
    model = single_pass_model(inputs, params)
    users = numbered_users(inputs.user_vectors())
    s = score(model, inputs.feature_sets(TEST), users, params)
    clusters = s.matches.groupBy("item_id").agg(F.countDistinct("content_cluster").alias("content_clusters"))
    reach = materialize(aud.item_taste_clusters(s.matches, s.links))
    taste = reach.groupBy("item_id").agg(F.count(F.lit(1)).alias("taste_clusters"))
    reached = union_sizes(_bitmaps(model, users, params), reach, "item_id", params)
    total = users.agg(F.count(F.lit(1)).alias("_all"))
    return (
        clusters.join(taste, "item_id", "left")
        .join(reached, "item_id", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "item_id",
            "content_clusters",
            F.coalesce("taste_clusters", F.lit(0)).cast("long").alias("taste_clusters"),
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
            (F.coalesce("users", F.lit(0)) / F.col("_all")).alias("share"),
        )
    )
