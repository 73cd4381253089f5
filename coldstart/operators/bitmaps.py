"""Audiences as bitmaps, to count who is reached without listing anyone.

Users are numbered, and an audience is a bit per user. Clusters overlap in most of their users, so the union over the
clusters that an item reaches is an OR of a few kilobytes per 32,768 users, where lists would take a row per item,
cluster and user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.operators.joins import fanout_join
from coldstart.params import Params


def numbered_users(users: DataFrame) -> DataFrame:
    """``users`` with ``number``, which is dense within a partition, stored so that it stays the same."""
    return users.withColumn("number", F.monotonically_increasing_id()).checkpoint()


def audience_bitmaps(audiences: DataFrame) -> DataFrame:
    """``taste_cluster, part, users`` from ``(taste_cluster, number)`` rows: a bitmap for each part of the numbers."""
    return audiences.groupBy("taste_cluster", F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))


def union_sizes(bitmaps: DataFrame, groups: DataFrame, key: str, params: Params) -> DataFrame:
    """``key, users``: how many users are in any of a group's taste clusters, given distinct ``(key, taste_cluster)``."""
    each = fanout_join(bitmaps, groups.select(key, "taste_cluster"), ["taste_cluster"], "part", params)
    return each.groupBy(key, "part").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users")).groupBy(key).agg(
        F.sum("users").alias("users"))
