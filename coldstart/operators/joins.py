"""Joins whose small side is broadcast only after its size is checked.

Cluster-keyed joins here have very few distinct keys (at most k), and one key may hold a third of all rows.
A shuffle join on such a key sends the whole hot key to one task, so the small side is broadcast whenever
its row count is within the limit. Beyond the limit the join is salted instead: the large side gets a salt
from a hash of a spreading column, the small side is replicated once per salt, and the join runs on
``(key, salt)``, which splits each hot key across ``salt_buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.params import Params


def fits_broadcast(df: DataFrame, limit: int) -> bool:
    """Counts at most ``limit + 1`` rows of ``df`` to decide whether it may be broadcast."""
    return df.limit(limit + 1).count() <= limit


def fanout_join(big: DataFrame, small: DataFrame, on: list[str], spread: str, params: Params,
                rows_bound: int | None = None) -> DataFrame:
    """Inner equi-join of ``big`` with ``small`` on ``on``, broadcasting ``small`` when its size allows.

    ``spread`` is a high-cardinality column of ``big`` used to salt hot keys in the fallback. ``rows_bound``
    is a proven upper bound on the rows of ``small``; when given, it replaces counting them.
    """
    small_enough = rows_bound <= params.broadcast_rows if rows_bound is not None else fits_broadcast(
        small, params.broadcast_rows)
    if small_enough:
        return big.join(F.broadcast(small), on)
    n = params.salt_buckets
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(n)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted_big.join(salted_small, on + ["_salt"]).drop("_salt")
