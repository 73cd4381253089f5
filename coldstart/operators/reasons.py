"""The liked item most like an offered one, found where the users are.

A user's offers and likes come together in one row. New items are few, so every task holds an index of their features
and counts from it how alike they are to a liked item. No pair of items, and none of item and user, is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coldstart.operators.similarity import SetIndex, ranges

_CELLS_AT_ONCE = 1 << 20


def _lengths(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each list begins in the flattened values, and how long it is; null lists are empty."""
    n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.cumsum(n) - n, n


def _explained(batch: pa.RecordBatch, given: SetIndex) -> Iterator[pa.RecordBatch]:
    """The offers of a batch of users with their reasons, some users at a time.

    Those with most likes come first. The first likes of all of them are compared, then the second of all who have
    two, and so on, so that a busy user needs more steps but not more memory.
    """
    offers, likes, features = batch.column("offers"), batch.column("known_items"), batch.column("features").flatten()
    (offer_start, n_offers), (like_start, n_likes), (feature_start, n_features) = _lengths(offers), _lengths(likes), _lengths(features)
    offered, known, ratings = offers.flatten(), likes.flatten(), batch.column("ratings").flatten()
    known_ids, rows = known.to_numpy(zero_copy_only=False), given.rows(features.flatten())
    busiest_first = np.argsort(-n_likes, kind="stable")
    step = max(1, _CELLS_AT_ONCE // len(given.sizes))
    for first in range(0, len(busiest_first), step):
        users = busiest_first[first:first + step]
        items = offered.take(pa.array(ranges(offer_start[users], n_offers[users])))
        item_ids, places = items.to_numpy(zero_copy_only=False), given.places(items)
        owner, upto = np.repeat(np.arange(len(users)), n_offers[users]), np.cumsum(n_offers[users])
        best, reason = np.zeros(len(items)), np.zeros(len(items), dtype=np.int64)
        for nth in range(n_likes[users[0]]):
            among = np.count_nonzero(n_likes[users] > nth)
            like, n = like_start[users[:among]] + nth, upto[among - 1]
            alike = given.similarities(rows[ranges(feature_start[like], n_features[like])], n_features[like])
            own = like[owner[:n]]
            found = np.where(known_ids[own] != item_ids[:n], alike[owner[:n], places[:n]], 0.0)
            better = np.flatnonzero(found > best[:n])
            best[better], reason[better] = found[better], own[better]
        liked = pa.array(reason, mask=best == 0)
        yield pa.RecordBatch.from_arrays(
            [items, batch.column("user_id").take(pa.array(users[owner])), known.take(liked),
             pa.array(best, mask=best == 0), ratings.take(liked)], names=["item_id", "user_id", "liked_item", "similarity", "rating"])


def most_alike_liked(users: DataFrame, given: SetIndex) -> DataFrame:
    """``item_id, user_id, liked_item, similarity, rating`` for every offer of ``users``.

    ``users`` has ``user_id, offers`` and, as lists in the same order, ``known_items, ratings, features`` of what the user
    liked. Of equally similar items the first listed counts; an item is no reason for itself.
    """
    shared = users.sparkSession.sparkContext.broadcast(given)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _explained(batch, shared.value)

    return users.select("user_id", "offers", "known_items", "ratings", "features").mapInArrow(
        explain, "item_id long, user_id long, liked_item long, similarity double, rating double")
