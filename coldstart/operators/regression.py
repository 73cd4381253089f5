"""Factor vectors predicted from content features, by one ridge regression over all known items.

The equations need only how often two features occur together and the sums of vectors per feature. Both are grouped
aggregates that combine before the shuffle. What reaches the driver is as large as the feature vocabulary squared,
whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The system for so many features takes 3 GB; the dictionary of features is fixed and much smaller.
MOST_FEATURES = 20_000


@dataclass(frozen=True)
class FeatureWeights:
    """A vector for each feature, in order of ``features``, and the one that every item starts from."""

    features: np.ndarray
    weights: np.ndarray
    start: np.ndarray


def fit_feature_weights(known: DataFrame, rank: int, penalty: float = 1.0) -> FeatureWeights | None:
    """Least squares for the vectors of ``known(item_id, features, vector)`` as a start plus a vector per feature.

    The squared length of each feature's vector costs ``penalty``; the start is free. None without known items. Raises
    ValueError beyond ``MOST_FEATURES`` distinct features.
    """
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(rank)]
    total = known.agg(F.count("*").alias("n"), *sums).first()
    if not total.n:
        return None
    each = known.select("vector", F.explode("features").alias("feature_id")).groupBy("feature_id").agg(F.count("*").alias("n"), *sums)
    found = each.orderBy("feature_id").limit(MOST_FEATURES + 1).toPandas()
    if len(found) > MOST_FEATURES:
        raise ValueError(f"more than {MOST_FEATURES} distinct features")
    # Features are sorted within an item, so each pair is met in one order.
    first = known.select("features", F.posexplode("features").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("features", F.col("at") + 2, F.size("features"))).alias("b")).groupBy("a", "b").agg(
        F.count("*").alias("n")).toPandas()

    ids, times = found["feature_id"].to_numpy(), found["n"].to_numpy(dtype=float)
    together = np.diag(times + penalty)
    a, b = (np.searchsorted(ids, pairs[c].to_numpy()) for c in ("a", "b"))
    together[a, b] = together[b, a] = pairs["n"].to_numpy()
    mean = np.array([total[f"s{i}"] for i in range(rank)]) / total.n
    # The start is eliminated: it is what is left of the mean vector.
    weights = np.linalg.solve(together - np.outer(times, times) / total.n,
                              found[[f"s{i}" for i in range(rank)]].to_numpy() - np.outer(times, mean))
    return FeatureWeights(ids, weights, mean - times @ weights / total.n)


def predict_vectors(items: DataFrame, model: FeatureWeights, keys: list[str]) -> DataFrame:
    """``<keys>, vector, known_features`` for ``items(<keys>, features)``. Features that the model lacks add nothing."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(model.features, f)) for f in batch.column("features").to_pylist()]
            vectors = [(model.start + model.weights[at].sum(axis=0)).tolist() for at in own]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array(vectors, pa.list_(pa.float64())), pa.array(map(len, own), pa.int32())],
                names=[*keys, "vector", "known_features"])

    rows = items.select(*keys, "features")
    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(predict, f"{schema}, vector array<double>, known_features int")
