"""The clustering model and the single-pass model built from starting buckets.

A model is four tables: content centroids ``cluster_id, feature_id, weight`` (long form), taste centroids
``cluster_id, vector``, and the two member tables ``item_id, cluster_id``. The single-pass model takes each
starting bucket (item id modulo k) with all its members as a cluster, averages it, and assigns every known
item once; it is the trained model with every item seeded and no update round, so it needs no randomness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators.buckets import seed_buckets
from coldstart.operators.centroids import dense_centroids, sparse_centroids
from coldstart.operators.distances import assign_dense, assign_sparse
from coldstart.params import Params
from coldstart.plans.inputs import TRAIN, Inputs, materialize
from coldstart.sources import sinks

PARTS = ("content_centroids", "taste_centroids", "content_members", "taste_members")


@dataclass
class Model:
    content_centroids: DataFrame
    taste_centroids: DataFrame
    content_members: DataFrame
    taste_members: DataFrame

    def save(self, path: str) -> "Model":
        """Writes the four tables under ``path``, in place of an earlier model, and returns the written one.

        All files are written before the first table is switched to them. ``load`` takes the latest model whose four
        tables were all switched, so a crash leaves the earlier one.
        """
        spark = self.content_centroids.sparkSession
        folders = {name: f"{path.rstrip('/')}/{name}" for name in PARTS}
        made = {name: sinks.add_files(spark, folder, getattr(self, name).write.parquet) for name, folder in folders.items()}
        used = set().union(*(sinks.listings(spark, folder) for folder in folders.values()))
        number = sinks.following(used)
        for name, folder in folders.items():
            sinks.make_current(spark, folder, made[name], number)
        return Model._read(spark, path, number)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Model | None":
        """The current model under ``path``; None if there is none."""
        whole = set.intersection(*(sinks.listings(spark, f"{path.rstrip('/')}/{name}") for name in PARTS))
        return Model._read(spark, path, max(whole)) if whole else None

    @staticmethod
    def _read(spark: SparkSession, path: str, number: int) -> "Model":
        files = {name: sinks.listed_files(spark, f"{path.rstrip('/')}/{name}", number) for name in PARTS}
        return Model(**{name: spark.read.parquet(*paths) for name, paths in files.items()})


def content_bucket_centroids(items: DataFrame, params: Params) -> DataFrame:
    """Feature shares of every non-empty starting bucket of known content items."""
    return sparse_centroids(seed_buckets(items, params.k_content), cluster_col="bucket")


def taste_bucket_centroids(vectors: DataFrame, params: Params) -> DataFrame:
    """Mean factor vector of every non-empty starting bucket of known items."""
    return dense_centroids(seed_buckets(vectors, params.k_taste), params.rank, cluster_col="bucket")


def assign_content(items: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    return assign_sparse(items, centroids, params).select("item_id", "cluster_id", "distance")


def assign_taste(vectors: DataFrame, centroids: DataFrame, params: Params) -> DataFrame:
    return assign_dense(vectors, centroids, params).select("item_id", "cluster_id", "distance")


def content_side(inputs: Inputs, params: Params) -> tuple[DataFrame, DataFrame]:
    """Bucket centroids of the known items' features, and each item's nearest one."""
    items = inputs.feature_sets(TRAIN)
    centroids = materialize(content_bucket_centroids(items, params))
    return centroids, assign_content(items, centroids, params)


def taste_side(inputs: Inputs, params: Params) -> tuple[DataFrame, DataFrame]:
    """Bucket centroids of the known items' factor vectors, and each item's nearest one."""
    vectors = inputs.item_vectors()
    centroids = materialize(taste_bucket_centroids(vectors, params))
    return centroids, assign_taste(vectors, centroids, params)


def single_pass_model(inputs: Inputs, params: Params) -> Model:
    """Bucket centroids on both sides and one assignment against them.

    The centroid tables are small (at most k clusters) and reused by assignment and scoring, so they are
    checkpointed once; the member tables stay lazy. Jobs that need one side only build that side.
    """
    (content, content_members), (taste, taste_members) = content_side(inputs, params), taste_side(inputs, params)
    return Model(content, taste, content_members, taste_members)


def member_lists(members: DataFrame, side: str) -> DataFrame:
    """``side, cluster_id, items, size`` for every non-empty cluster."""
    return (
        members.groupBy("cluster_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .select(F.lit(side).alias("side"), F.col("cluster_id").cast("int"), "items",
                F.size("items").cast("long").alias("size"))
    )
