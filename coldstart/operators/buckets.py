"""Starting buckets and seed sampling for k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.functions.draws import draw
from coldstart.params import Params


def seed_buckets(items: DataFrame, k: int) -> DataFrame:
    """Adds ``bucket`` = non-negative remainder of ``item_id`` modulo ``k``."""
    return items.withColumn("bucket", F.pmod(F.col("item_id"), F.lit(k)).cast("int"))


def sample_seeds(bucketed: DataFrame, side: str, params: Params) -> DataFrame:
    """Keeps each item with probability ``seed_fraction``; a bucket where no item is kept keeps its largest id.

    The draw depends only on the seed, the side and the item id, so reruns and repartitioning keep the same
    rows. Per-bucket facts (was anything kept, the largest id) come from a grouped aggregate of at most k rows
    that combines map-side, so a bucket holding most items never lands in one task; it is then broadcast back.
    """
    drawn = bucketed.withColumn("_kept", draw(params.seed, side, "init", F.col("item_id")) < F.lit(params.seed_fraction))
    per_bucket = drawn.groupBy("bucket").agg(
        F.max(F.col("_kept").cast("int")).alias("_any"), F.max("item_id").alias("_largest")
    )
    return (
        drawn.join(F.broadcast(per_bucket), "bucket")
        .where(F.col("_kept") | ((F.col("_any") == 0) & (F.col("item_id") == F.col("_largest"))))
        .drop("_kept", "_any", "_largest")
    )
