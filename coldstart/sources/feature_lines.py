"""Parsing of content-feature lines ``item,f1,f2,...``.

A line is split on commas and trailing empty fields are dropped (so ``17,`` is item 17 without features).
It is valid when every remaining field, trimmed of surrounding spaces, is a decimal integer: the item id must
fit 64 bits and each feature 32 bits. Anything else (an empty field inside the line, ``x``, ``12a``, ``3.0``,
``-``) makes the whole line malformed; malformed lines are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.functions.text import INTEGER_PATTERN, fields_without_trailing_empties


def classify_feature_lines(lines: DataFrame) -> DataFrame:
    """Adds ``item_id``, ``features`` (line order, repeats kept) and ``reason`` (null for a valid line)."""
    fields = F.transform(fields_without_trailing_empties(F.col("line")), lambda x: F.trim(x))
    rest = F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0)))
    reason = (
        F.when((F.size("_f") == 1) & (F.col("_f")[0] == ""), F.lit("no fields"))
        .when(F.exists("_f", lambda x: x == ""), F.lit("empty field"))
        .when(~F.forall("_f", lambda x: x.rlike(INTEGER_PATTERN)), F.lit("not an integer"))
        .when(F.col("_f")[0].try_cast("bigint").isNull(), F.lit("item id out of range"))
        .when(F.exists(rest, lambda x: x.try_cast("int").isNull()), F.lit("feature id out of range"))
    )
    return (
        lines.withColumn("_f", fields)
        .withColumn("reason", reason)
        .withColumn("item_id", F.when(F.col("reason").isNull(), F.col("_f")[0].try_cast("bigint")))
        .withColumn(
            "features",
            F.when(F.col("reason").isNull(), F.transform(rest, lambda x: x.try_cast("int"))),
        )
        .drop("_f")
    )


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, batch, item_id, features``; repeated lines and items each keep their row."""
    return (
        classify_feature_lines(lines)
        .where(F.col("reason").isNull())
        .select("line_id", "batch", "item_id", "features")
    )


def quarantine_feature_lines(lines: DataFrame, with_reason: bool = False) -> DataFrame:
    """Malformed lines, copied unchanged, optionally with the reason they were rejected."""
    cols = ["line_id", "batch", "file", "line"] + (["reason"] if with_reason else [])
    return classify_feature_lines(lines).where(F.col("reason").isNotNull()).select(*cols)


def feature_line_counts(lines: DataFrame) -> DataFrame:
    """Valid and rejected line counts per batch."""
    return (
        classify_feature_lines(lines)
        .groupBy("batch")
        .agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
    )
