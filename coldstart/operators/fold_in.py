"""Factor vectors for items that a factorisation did not see, and for users who have rated since.

With the users held fixed, an item's vector solves a small linear system whose terms are sums over its ratings. The
sums combine before the shuffle, so an item that most users rated costs no task more than another. The same holds for users, with the items fixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.functions.vectors import dot
from coldstart.operators.joins import fanout_join
from coldstart.params import Params


def fold_in_items(ratings: DataFrame, users: DataFrame, rank: int, penalty: float = 1.0) -> DataFrame:
    """``item_id, n, vector`` for every item of ``ratings(user_id, item_id, rating)`` with a user of ``users``.

    ``vector`` minimises the squared error of the item's ``n`` ratings plus ``penalty`` times its own squared length.
    """
    return fit_vectors(ratings.join(users, "user_id"), "item_id", rank, penalty)


def refresh_users(ratings: DataFrame, items: DataFrame, before: DataFrame, rank: int, params: Params) -> DataFrame:
    """``user_id, vector`` for every user of ``before(user_id, vector)`` or with a rating of one of ``items``.

    The new vector minimises the squared error of the user's ratings plus its squared distance from the one before, which
    is all zeros for users who had none. So only what the old vector leaves unexplained is fitted.
    """
    none = F.array(*[F.lit(0.0)] * rank)
    old = before.select("user_id", F.col("vector").alias("_old"))
    rated = fanout_join(ratings, items, ["item_id"], "user_id", params).join(old, "user_id", "left")
    rest = F.col("rating") - dot(F.coalesce("_old", none), F.col("vector"), rank)
    change = fit_vectors(rated.select("user_id", "vector", rest.alias("rating")), "user_id", rank, 1.0)
    return old.join(change, "user_id", "full").select(
        "user_id", F.zip_with(F.coalesce("_old", none), F.coalesce("vector", none), lambda a, b: a + b).alias("vector"))


def fit_vectors(rated: DataFrame, key: str, rank: int, penalty: float) -> DataFrame:
    """``<key>, n, vector`` from ``rated(<key>, vector, rating)``: least squares with ``penalty`` on the squared length."""
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    u = lambda i: F.col("vector")[i]
    sums = rated.groupBy(key).agg(
        F.count("*").alias("n"), *(F.sum(u(i) * u(j)).alias(f"a{i}_{j}") for i, j in upper),
        *(F.sum(u(i) * F.col("rating")).alias(f"b{i}") for i in range(rank)))
    terms = sums.select(key, "n", F.array(*(f"a{i}_{j}" for i, j in upper)).alias("a"), F.array(*(f"b{i}" for i in range(rank))).alias("b"))
    rows, columns = np.array(upper).T

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("a", "b"))
            system = np.zeros((len(a), rank, rank))
            system[:, rows, columns] = system[:, columns, rows] = a
            vectors = np.linalg.solve(system + penalty * np.eye(rank), b[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("n"), pa.array(vectors.tolist(), pa.list_(pa.float64()))],
                                             names=[key, "n", "vector"])

    return terms.mapInArrow(solve, f"{key} long, n long, vector array<double>")


def factor_lines_of(vectors: DataFrame) -> DataFrame:
    """``V,dim,item,value`` lines of item vectors, ``line`` by ``line``, as the factor text has them."""
    cells = vectors.select("item_id", F.posexplode("vector").alias("at", "value"))
    return cells.select(F.concat_ws(",", F.lit("V"), F.col("at") + 1, "item_id", F.col("value").cast("string")).alias("line"))
