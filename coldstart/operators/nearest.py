"""Nearest centroids, found where the items are.

A centroid table has at most k clusters, so it becomes one matrix that every task holds, once its size is checked. An
item then meets all centroids in one vectorised step: nothing is shuffled, and no row per pair of item and centroid
is made. A table too large for that is joined instead (see ``coldstart.operators.distances``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.operators.joins import fits_broadcast
from coldstart.params import Params

_CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class ContentMatrix:
    """``shortfall[feature, cluster]`` is what an item's feature adds to its distance; the last row is for features
    that no centroid has."""

    ids: np.ndarray
    features: np.ndarray
    shortfall: np.ndarray

    def distances(self, sets: pa.Array) -> np.ndarray:
        sizes = pc.fill_null(pc.list_value_length(sets), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = sets.flatten().to_numpy(zero_copy_only=False)
        at = np.searchsorted(self.features, flat)
        at[at == len(self.features)] = 0
        known = self.features[at] == flat if len(self.features) else np.zeros(len(flat), dtype=bool)
        row = np.where(known, at, len(self.features))
        out = np.zeros((len(sizes), len(self.ids)))
        filled = np.flatnonzero(sizes)
        upto = np.cumsum(sizes[filled])
        most = max(1, _CELLS_AT_ONCE // max(1, len(self.ids)))
        first = 0
        while first < len(filled):
            before = int(upto[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(upto, before + most, side="right")))
            starts = np.concatenate([[before], upto[first:last - 1]]) - before
            out[filled[first:last]] = np.add.reduceat(self.shortfall[row[before:upto[last - 1]]], starts, axis=0)
            first = last
        return out


@dataclass(frozen=True)
class TasteMatrix:
    """Centroid vectors; a zero vector on either side is infinitely far away."""

    ids: np.ndarray
    vectors: np.ndarray
    metric: str

    def distances(self, vectors: pa.Array) -> np.ndarray:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        norms = np.sqrt((x * x).sum(axis=1))[:, None] * np.sqrt((self.vectors * self.vectors).sum(axis=1))
        if self.metric == "cosine":
            top = norms - x @ self.vectors.T
        elif self.metric == "squared_product":
            top = (x * x) @ (self.vectors * self.vectors).T
        else:
            raise ValueError(f"unknown metric {self.metric!r}")
        return np.divide(top, norms, out=np.full(norms.shape, np.inf), where=norms > 0)


Centroids = ContentMatrix | TasteMatrix


def content_matrix(centroids: DataFrame, params: Params, rows_bound: int | None = None) -> ContentMatrix | None:
    """The matrix of a content centroid table; None if it has more than ``broadcast_rows`` rows or cells.

    ``rows_bound`` is a known upper bound on the table's rows; without one, or with a larger one, they are counted.
    """
    limit = params.broadcast_rows
    if (rows_bound is None or rows_bound > limit) and not fits_broadcast(centroids, limit):
        return None
    table = centroids.select("cluster_id", "feature_id", F.col("weight").cast("double")).toArrow()
    cluster, feature, weight = (table.column(i).to_numpy() for i in range(3))
    (ids, column), (features, row) = np.unique(cluster, return_inverse=True), np.unique(feature, return_inverse=True)
    if (len(features) + 1) * len(ids) > limit:
        return None
    shortfall = np.ones((len(features) + 1, len(ids)))
    shortfall[row, column] = (1 - weight) ** 2
    return ContentMatrix(ids, features, shortfall)


def taste_matrix(centroids: DataFrame, params: Params) -> TasteMatrix:
    """The matrix of a taste centroid table, which has at most k rows."""
    rows = sorted(tuple(r) for r in centroids.select("cluster_id", "vector").collect())
    return TasteMatrix(np.array([c for c, _ in rows], dtype=np.int64),
                       np.array([v for _, v in rows], dtype=np.float64).reshape(len(rows), params.rank), params.metric)


def _nearest(known: Centroids, values: pa.Array, tolerance: float) -> tuple[pa.Array, pa.Array]:
    """Cluster and distance for each value, null where nothing is within reach; ties go to the lowest id."""
    if not len(known.ids):
        return pa.nulls(len(values), pa.int32()), pa.nulls(len(values), pa.float64())
    distances = known.distances(values)
    least = distances.min(axis=1)
    at = (distances <= (least + tolerance)[:, None]).argmax(axis=1)
    nowhere = np.isinf(least)
    return (pa.array(known.ids[at].astype(np.int32), mask=nowhere),
            pa.array(distances[np.arange(len(at)), at], mask=nowhere))


def assign(items: DataFrame, value: str, current: Centroids, params: Params, before: Centroids | None = None) -> DataFrame:
    """``item_id, <value>, cluster_id, distance, was`` for every item; null clusters where it has none.

    ``was`` is the item's cluster among the centroids ``before``, found again in the same step, so that no earlier
    assignment need be kept; null without them.
    """
    shared = items.sparkSession.sparkContext.broadcast((current, before))
    tolerance = params.tolerance

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, earlier = shared.value
        for batch in batches:
            values = batch.column(value)
            was = _nearest(earlier, values, tolerance)[0] if earlier else pa.nulls(len(values), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), values, *_nearest(now, values, tolerance), was],
                                             names=["item_id", value, "cluster_id", "distance", "was"])

    kind = items.schema[value].dataType.simpleString()
    return items.select("item_id", value).mapInArrow(
        place, f"item_id long, {value} {kind}, cluster_id int, distance double, was int")


def _likings(vectors: pa.Array, known: TasteMatrix) -> np.ndarray:
    """Dot products of users and centroids, summed dimension by dimension as ``dot`` does."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    scores = x[:, :1] * known.vectors[:, 0]
    for d in range(1, x.shape[1]):
        scores += x[:, d:d + 1] * known.vectors[:, d]
    return scores


def most_liked(users: DataFrame, known: TasteMatrix, params: Params) -> DataFrame:
    """``user_id, taste_cluster, score``: each user's centroid of highest dot product; ties go to the lowest id.

    Users are scored where they are, a batch at a time; without centroids there are no rows.
    """
    shared, tolerance = users.sparkSession.sparkContext.broadcast(known), params.tolerance

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value.ids
        for batch in batches if len(ids) else ():
            scores = _likings(batch.column("vector"), shared.value)
            at = (scores >= np.fmax.reduce(scores, axis=1)[:, None] - tolerance).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(ids[at].astype(np.int32)), pa.array(scores[np.arange(len(at)), at])],
                                             names=["user_id", "taste_cluster", "score"])

    return users.select("user_id", "vector").mapInArrow(score, "user_id long, taste_cluster int, score double")


def users_reached(users: DataFrame, known: TasteMatrix, sets: DataFrame, params: Params) -> DataFrame:
    """``set_id, users``: how many users like a centroid of each set of ``sets(set_id, clusters)`` above ``min_score``.

    Nobody is listed. Users are scored where they are, and a batch becomes a bit per centroid and user, so that a set's
    users are an OR of a few bytes. Only a count per task and set is shuffled. Sets are as few as new items.
    """
    table = sets.select("set_id", "clusters").toArrow()
    places = {c: at for at, c in enumerate(known.ids.tolist())}
    members = [np.array([places[c] for c in clusters if c in places], dtype=np.int64) for clusters in table.column("clusters").to_pylist()]
    shared = users.sparkSession.sparkContext.broadcast((known, table.column("set_id").to_numpy(), members))
    threshold = params.min_score + params.tolerance

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, ids, clusters = shared.value
        found = np.zeros(len(ids), dtype=np.int64)
        for batch in batches if len(centroids.ids) else ():
            above = np.packbits((_likings(batch.column("vector"), centroids) > threshold).T, axis=1)
            found += [np.bitwise_count(np.bitwise_or.reduce(above[own], axis=0)).sum(dtype=np.int64) for own in clusters]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], names=["set_id", "users"])

    return users.select("vector").mapInArrow(count, "set_id long, users long").groupBy("set_id").agg(F.sum("users").alias("users"))
