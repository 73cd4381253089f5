"""Parsing of rating lines ``user,item,rating``.

A line is valid with exactly three fields, surrounding spaces ignored: two 64-bit integers and a finite decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.functions.text import INTEGER_PATTERN, NUMBER_PATTERN


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Adds ``user_id, item_id, rating`` and ``reason``, which is null for a valid line."""
    field = lambda i, pattern, kind: F.when(F.trim(F.get("_f", i)).rlike(pattern), F.trim(F.get("_f", i)).try_cast(kind))
    parsed = lines.withColumn("_f", F.split("line", ",", -1)).withColumns({
        "user_id": field(0, INTEGER_PATTERN, "bigint"), "item_id": field(1, INTEGER_PATTERN, "bigint"),
        "rating": field(2, NUMBER_PATTERN, "double")})
    reason = (
        F.when(F.size("_f") != 3, F.lit("field count"))
        .when(F.col("user_id").isNull(), F.lit("bad user"))
        .when(F.col("item_id").isNull(), F.lit("bad item"))
        .when(F.col("rating").isNull() | ~(F.abs("rating") < float("inf")), F.lit("bad rating"))
    )
    return parsed.withColumn("reason", reason).drop("_f")


def largest_ratings(lines: DataFrame) -> DataFrame:
    """``user_id, item_id, rating`` of the valid lines; of repeated pairs the largest rating counts."""
    valid = classify_rating_lines(lines).where(F.col("reason").isNull())
    return valid.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
