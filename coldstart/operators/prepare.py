"""Preparation of parsed input: feature sets per item and dense factor vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_features(parsed: DataFrame) -> DataFrame:
    """One sorted, distinct feature set per ``(batch, item_id)``, the union over all of the item's valid lines.

    Items whose lines name no feature drop out. The lines are exploded to ``(batch, item, feature)`` and
    de-duplicated with a map-side partial aggregate before the shuffle, so an item repeated on very many
    lines sends each of its features at most once per partition.
    """
    return (
        parsed.select("batch", "item_id", F.explode("features").alias("feature_id"))
        .groupBy("batch", "item_id")
        .agg(F.array_sort(F.collect_set("feature_id")).alias("features"))
    )


def feature_sets(parsed: DataFrame, batch: str) -> DataFrame:
    """``item_id, features`` for one batch, hash-partitioned by ``item_id``.

    Later per-item steps (distances, assignment) inherit this partitioning and need no further shuffle.
    """
    return (
        parsed.where(F.col("batch") == batch)
        .select("item_id", F.explode("features").alias("feature_id"))
        .groupBy("item_id")
        .agg(F.array_sort(F.collect_set("feature_id")).alias("features"))
    )


def assemble_vectors(cells: DataFrame, rank: int, id_name: str = "id") -> DataFrame:
    """Pivot valid cells ``id, dim, value`` into one dense vector per id; a repeated cell keeps its largest value.

    Missing dimensions are 0. The pivot is a grouped aggregate with one ``max`` per dimension, so it combines
    map-side and a very long id never gathers its raw cells in one task.
    """
    dims = [F.max(F.when(F.col("dim") == d, F.col("value"))).alias(f"d{d}") for d in range(1, rank + 1)]
    return (
        cells.groupBy(F.col("id").alias(id_name))
        .agg(*dims)
        .select(id_name, F.array(*[F.coalesce(F.col(f"d{d}"), F.lit(0.0)) for d in range(1, rank + 1)]).alias("vector"))
    )
