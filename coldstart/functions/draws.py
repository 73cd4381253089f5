"""Reproducible random draws.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another cluster would sample differently.
A draw here is a pure function of a text key: the first 8 hex digits of ``md5(key)`` read as an unsigned
32-bit integer and divided by 2**32, which gives a value in [0, 1). The key names the seed, the purpose and
the entity, e.g. ``42:content:init:7`` or ``42:taste:reseed:3:17:5``, so draws are independent across uses
and identical across reruns, partitionings and engines (the same value is easy to compute in SQL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def draw(*parts) -> Column:
    """Uniform draw in [0, 1) keyed by the ``:``-joined parts (columns or Python values)."""
    key = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
