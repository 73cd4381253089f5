"""Jobs over the single-pass model: buckets, centroids, distances, assignments and cluster descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstart.operators.buckets import seed_buckets as bucket
from coldstart.operators.distances import dense_distances, sparse_distances as content_distances
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import TRAIN, Inputs, materialize
from coldstart.plans import model as m
from coldstart.sources.dictionary import normalize_feature_dictionary as normalize


def seed_buckets(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Starting bucket (item id modulo k) of every clusterable known item, on both sides."""
    inputs = Inputs(spark, base_dir, params)
    content = bucket(inputs.feature_sets(TRAIN).select("item_id"), params.k_content)
    taste = bucket(inputs.item_vectors().select("item_id"), params.k_taste)
    return content.select(F.lit("content").alias("side"), "item_id", "bucket").unionByName(
        taste.select(F.lit("taste").alias("side"), "item_id", "bucket")
    )


def content_bucket_centroids(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Weighted feature sets of the starting content buckets."""
    return m.content_bucket_centroids(Inputs(spark, base_dir, params).feature_sets(TRAIN), params)


def taste_bucket_centroids(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Mean factor vectors of the starting taste buckets."""
    return m.taste_bucket_centroids(Inputs(spark, base_dir, params).item_vectors(), params)


def sparse_distances(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Content distance of every known item to every content bucket centroid."""
    inputs = Inputs(spark, base_dir, params)
    items = inputs.feature_sets(TRAIN)
    centroids = materialize(m.content_bucket_centroids(items, params))
    return content_distances(items, centroids, params)


def _dense(spark: SparkSession, base_dir: str, params: Params) -> DataFrame:
    inputs = Inputs(spark, base_dir, params)
    vectors = inputs.item_vectors()
    centroids = materialize(m.taste_bucket_centroids(vectors, params))
    return dense_distances(vectors, centroids, params)


def dense_distances_cosine(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Cosine distance of every known item vector to every taste bucket centroid."""
    return _dense(spark, base_dir, params.replace(metric="cosine"))


def dense_distances_squared_product(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The coded squared-product measure of every known item vector against every taste bucket centroid."""
    return _dense(spark, base_dir, params.replace(metric="squared_product"))


def assign_content_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Nearest content bucket centroid of every known item with features."""
    return m.content_side(Inputs(spark, base_dir, params), params)[1]


def assign_taste_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Nearest taste bucket centroid of every known item vector, by cosine distance."""
    p = params.replace(metric="cosine")
    return m.taste_side(Inputs(spark, base_dir, p), p)[1]


def assign_taste_items_squared_product(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Taste bucket centroid minimising the coded squared-product measure, per known item vector."""
    p = params.replace(metric="squared_product")
    inputs = Inputs(spark, base_dir, p)
    vectors = inputs.item_vectors()
    return m.assign_taste(vectors, materialize(m.taste_bucket_centroids(vectors, p)), p)


def cluster_member_lists(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Sorted member lists of every non-empty cluster on both sides of the single-pass model."""
    model = m.single_pass_model(Inputs(spark, base_dir, params), params)
    return m.member_lists(model.content_members, "content").unionByName(
        m.member_lists(model.taste_members, "taste")
    )


TOP_FEATURES = 5


def describe_content_clusters(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The five heaviest features of each content bucket centroid, with their cleaned names.

    The ranking window is partitioned by cluster; each cluster has at most one row per distinct feature.
    """
    inputs = Inputs(spark, base_dir, params)
    centroids = m.content_bucket_centroids(inputs.feature_sets(TRAIN), params)
    w = Window.partitionBy("cluster_id").orderBy(F.col("weight").desc(), F.col("feature_id"))
    top = centroids.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_FEATURES)
    names = normalize(inputs.feature_dictionary()).select("feature_id", F.col("clean_name").alias("name"))
    return top.join(names, "feature_id", "left").select(
        "cluster_id", F.col("rank").cast("int"), "feature_id", "name", "weight"
    )
