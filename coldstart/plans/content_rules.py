"""Scoring new items by their content without clusters, and the reasons behind recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators.audiences import dealt_by_user
from coldstart.operators.reasons import most_alike_liked
from coldstart.operators.regression import fit_feature_weights, predict_vectors
from coldstart.operators.similarity import Similarities, all_similarities
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import CV, TEST, TRAIN, Inputs, materialize
from coldstart.plans.model import single_pass_model
from coldstart.plans.ratings import latest_ratings
from coldstart.plans.scoring import score


def predicted_vectors(inputs: Inputs, batches: list[str]) -> DataFrame:
    """``batch, item_id, vector, known_features`` of the new items, from a regression over the known ones."""
    known = materialize(inputs.feature_sets(TRAIN).join(inputs.item_vectors(), "item_id"))
    model = fit_feature_weights(known, inputs.params.rank)
    items = inputs.clean_features().where(F.col("batch").isin(batches))
    if model is None:
        return items.select("batch", "item_id", F.array().cast("array<double>").alias("vector"), F.lit(0).alias("known_features")).limit(0)
    return predict_vectors(items, model, ["batch", "item_id"])


def factors_from_features(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """A factor vector for each new item (batches test and cv), predicted from its features.

    With it an item can be scored for every user directly. ``known_features`` counts the features that known items have
    too; an item without any gets the vector that all items start from. There are no rows without known items.
    """
    return predicted_vectors(Inputs(spark, base_dir, params), [TEST, CV])


def explain_by_likes(recommendations: DataFrame, liked: DataFrame, similarities: Similarities, params: Params) -> DataFrame:
    """``recommendations(item_id, user_id)`` with the liked item most like the new one, as ``liked_item, similarity, rating``.

    ``liked`` has ``user_id, known_item, rating``. Ties go to the higher rating, then the smallest id. The three are null for
    users who liked nothing similar. Recommendations of the scoring job stay where they are made, by user, and the far
    fewer likes are sent there.
    """
    like = F.struct((-F.col("rating")).alias("_order"), "known_item", "rating", "features")
    likes = dealt_by_user(liked).join(similarities.known, "known_item").groupBy("user_id").agg(F.sort_array(F.collect_list(like)).alias("_likes"))
    offers = recommendations.groupBy("user_id").agg(F.collect_list("item_id").alias("offers"))
    users = offers.join(likes, "user_id", "left").select(
        "user_id", "offers", F.col("_likes.known_item").alias("known_items"), F.col("_likes.rating").alias("ratings"), "_likes.features")
    return most_alike_liked(users, similarities.given)


def because_you_liked(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Every recommendation of the scoring job with its reason: the known item the user liked that most resembles it."""
    inputs = Inputs(spark, base_dir, params)
    items = materialize(inputs.feature_sets(TEST))
    recommended = score(single_pass_model(inputs, params), items, inputs.user_vectors(), params).recommendations
    liked = latest_ratings(inputs.ratings()).where((F.col("split") == TRAIN) & (F.col("rating") > 0) & (F.col("rating") < float("inf")))
    similar = all_similarities(items, materialize(inputs.feature_sets(TRAIN)), params)
    return explain_by_likes(recommended, liked.select("user_id", F.col("item_id").alias("known_item"), "rating"), similar, params)
