"""Cutting lineage and joining side tables, so that long jobs survive lost executors."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A side table with at most this many rows of a few numbers each may be sent to every executor.
BROADCAST_ROWS = 200_000
# The same for rows that hold lists, counted by the numbers in them (16 MB).
BROADCAST_NUMBERS = 2_000_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder; later steps read it from there.

    The folder is ``spark.checkpoint.dir``. Only a local session that names none gets a folder of its own.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or _own_folder(spark))
    return df.checkpoint()


def _own_folder(spark: SparkSession) -> str:
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return tempfile.mkdtemp(prefix="run-")


def few(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows, else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def few_numbers(df: DataFrame, numbers: Column) -> DataFrame:
    """``df`` with a broadcast hint if its lists, of ``numbers`` numbers a row, are small together; else as it is."""
    return F.broadcast(df) if (df.agg(F.sum(numbers + 8)).first()[0] or 0) <= BROADCAST_NUMBERS else df


def join_spread(rows: DataFrame, side: DataFrame, key: str, value: str, spread: str) -> DataFrame:
    """``rows`` with the ``value`` that ``side(key, value)`` has for their ``key``; null where it has none.

    Keys that hold more than a thousandth of the rows, of which there are under a thousand, are looked up where the rows
    are. In the shuffle of all others these rows are dealt by ``spread``, so no task gathers a large group.
    """
    counts = settled(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = settled(counts.where(F.col("n") > max(total / 1000, 1)).join(side, key).select(key, F.col(value).alias("_known")))
    away = F.col("_known").isNotNull() | F.col(key).isNull()
    return (
        rows.join(F.broadcast(hot), key, "left")
        .withColumns({"_away": away, "_at": F.when(away, F.xxhash64(spread)).otherwise(F.col(key))})
        .join(side.select(F.col(key).alias("_at"), F.lit(False).alias("_away"), value), ["_at", "_away"], "left")
        .withColumn(value, F.coalesce("_known", value)).drop("_known", "_away", "_at")
    )


def row_key(*columns: str) -> Column:
    """A hash of a row's content, which names the row on every reading; repeated rows share it."""
    return F.xxhash64(*columns)
