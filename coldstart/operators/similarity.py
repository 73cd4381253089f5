"""The sets most alike to a few given ones, exactly, without comparing everything.

Similarity is the share of common features among all features of two sets. The rarest features of a given set find its
first neighbours, and the last of the best ``n`` found so far is a bound that any better one must reach. From it
follow how large a set may be and how many of the rarest features suffice to meet every such set. So the features
that half of all sets carry are looked up only for a set that has no close neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldstart.operators.indexing import top_per_group
from coldstart.operators.joins import fanout_join, fits_broadcast
from coldstart.params import Params

_SLACK = 1e-9


def _pairs(known: DataFrame, probes: DataFrame, params: Params) -> DataFrame:
    """``key, known_item, shared, similarity`` of the known sets that hold one of the ``probes``' features.

    ``probes`` has ``key, ordered`` (all features of the given set, rarest first), ``feature_id`` and ``bound``. A pair that
    meets through several features is kept where it meets first, so no shuffle is needed to tell repeats.
    """
    rows = known.select(F.col("item_id").alias("known_item"), F.col("features").alias("_own"), F.explode("features").alias("feature_id"))
    size, other = F.size("_own"), F.size("ordered")
    fits = (size >= F.col("bound") * other - _SLACK) & (size * F.col("bound") <= other + _SLACK)
    common = F.array_intersect("ordered", "_own")
    met = fanout_join(rows, probes, ["feature_id"], "known_item", params).where(fits & (F.col("known_item") != F.col("key.item_id")))
    return met.withColumn("_common", common).where(F.get("_common", F.lit(0)) == F.col("feature_id")).select(
        "key", "known_item", F.size("_common").alias("shared"),
        (F.size("_common") / (size + other - F.size("_common"))).alias("similarity"))


def _best(pairs: DataFrame, n: int) -> DataFrame:
    return top_per_group(pairs, "key", [F.col("similarity").desc(), F.col("known_item")], n, spread="known_item")


def most_similar(given: DataFrame, known: DataFrame, keys: list[str], n: int, params: Params) -> DataFrame:
    """The ``n`` sets of ``known(item_id, features)`` most alike to each of ``given(<keys>, features)``.

    ``keys`` name a given set and include ``item_id``; a known set with that id is not compared. Returns the keys,
    ``rank`` (from 1; ties to the smallest id), ``known_item``, ``shared`` and ``similarity``. Sets without a common
    feature never match. The given sets are the few; beyond the size for a broadcast they are joined in a shuffle.
    """
    rarity = known.select(F.explode("features").alias("feature_id")).groupBy("feature_id").agg(F.count("*").alias("times"))
    own = given.select(F.struct(*keys).alias("key"), F.explode("features").alias("feature_id")).join(rarity, "feature_id", "left")
    rare_first = F.array_sort(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "feature_id")))
    listed = own.groupBy("key").agg(rare_first.alias("_f")).select("key", F.col("_f.feature_id").alias("ordered"), "_f").checkpoint()
    each = listed.select("key", "ordered", F.posexplode("_f").alias("at", "f")).select("key", "ordered", "at", "f.times", "f.feature_id")

    # Enough of the rarest features to meet some n sets.
    before = F.coalesce(F.sum("times").over(Window.partitionBy("key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = each.withColumn("_before", before).where(F.col("_before") < 4 * n).select(
        "key", "ordered", "feature_id", F.lit(0.0).alias("bound")).checkpoint()
    found = _best(_pairs(known, first, params), n).groupBy("key").agg(F.min(F.when(F.col("rank") == n, F.col("similarity"))).alias("bound"))
    bound = F.coalesce("bound", F.lit(0.0))
    # A set at least that similar shares so many features that one of the first ones is among them.
    enough = F.size("ordered") - F.ceil(bound * F.size("ordered") - _SLACK) + 1
    probes = each.join(found, "key", "left").where(F.col("at") < enough).select(
        "key", "ordered", "feature_id", bound.alias("bound")).checkpoint()
    return _best(_pairs(known, probes, params), n).select(
        *(F.col(f"key.{k}").alias(k) for k in keys), F.col("rank").cast("int").alias("rank"), "known_item", "shared", "similarity")


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


@dataclass(frozen=True)
class SetIndex:
    """Which of a few sets have a feature: those of row ``r`` are ``members[starts[r]:starts[r + 1]]``.

    The last row is for features that none has, the last set is empty and stands for items without features.
    """

    ids: pa.Array
    features: pa.Array
    sizes: np.ndarray
    starts: np.ndarray
    members: np.ndarray

    @staticmethod
    def of(sets: DataFrame) -> SetIndex:
        table = sets.select("item_id", "features").toArrow()
        ids, features = (table.column(c).combine_chunks() for c in ("item_id", "features"))
        sizes = pc.list_value_length(features).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = features.flatten()
        distinct = flat.unique()
        row = pc.index_in(flat, distinct).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(distinct) + 1))])
        return SetIndex(ids, distinct, np.append(sizes, 0), starts, np.repeat(np.arange(len(ids)), sizes)[np.argsort(row, kind="stable")])

    def places(self, ids: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(ids, self.ids), len(self.ids)).to_numpy(zero_copy_only=False)

    def rows(self, features: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(features, self.features), len(self.features)).to_numpy(zero_copy_only=False)

    def similarities(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """A line for each of some other sets, whose features have ``rows``, with its similarity to every set here."""
        n = self.starts[rows + 1] - self.starts[rows]
        line = np.repeat(np.repeat(np.arange(len(sizes)), sizes), n)
        cell = line * len(self.sizes) + self.members[ranges(self.starts[rows], n)]
        common = np.bincount(cell, minlength=len(sizes) * len(self.sizes)).reshape(len(sizes), -1)
        return common / np.maximum(sizes[:, None] + self.sizes - common, 1)


@dataclass(frozen=True)
class Similarities:
    """How alike every given set is to every known one, counted where a known set is used.

    As a table this would have a row for nearly each pair, since half of all sets share the commonest features.
    ``known`` has ``known_item, features``.
    """

    given: SetIndex
    known: DataFrame


def all_similarities(given: DataFrame, known: DataFrame, params: Params) -> Similarities:
    """The similarities of all given and known sets; both tables have ``item_id, features``, the given sets are the few.

    Known sets are broadcast to where they are used if they are few enough; else they are joined in a shuffle.
    """
    rows = known.select(F.col("item_id").alias("known_item"), "features")
    return Similarities(SetIndex.of(given), F.broadcast(rows) if fits_broadcast(rows, params.broadcast_rows) else rows)
