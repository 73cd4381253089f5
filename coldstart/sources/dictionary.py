"""Feature-name dictionary: display names and collision detection."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc_lower(names: pd.Series) -> pd.Series:
    """NFC normalisation followed by Unicode lower case; Spark has no built-in NFC normaliser."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def clean_name(name) -> F.Column:
    """Trim surrounding white space and collapse inner runs of it to one space; case and accents stay."""
    return F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")


def normalize_feature_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per feature: ``feature_id, kind, clean_name, match_key, same_as``.

    ``match_key`` is the NFC-normalised, lower-case clean name, so case and surrounding spaces never make two
    names differ. ``same_as`` is the smallest *other* feature id of the same kind and match key, or null.
    It is found with a grouped aggregate of the two smallest ids per ``(kind, match_key)``, which combines
    map-side, so a name shared by very many ids costs no more than any other.
    """
    named = dictionary.select("feature_id", "kind", clean_name(F.col("name")).alias("clean_name")).withColumn(
        "match_key", nfc_lower("clean_name")
    )
    keys = ["kind", "match_key"]
    first = named.groupBy(*keys).agg(F.min("feature_id").alias("_first"))
    second = (
        named.join(first, keys)
        .groupBy(*keys, "_first")
        .agg(F.min(F.when(F.col("feature_id") != F.col("_first"), F.col("feature_id"))).alias("_second"))
    )
    return named.join(second, keys).select(
        "feature_id",
        "kind",
        "clean_name",
        "match_key",
        F.when(F.col("feature_id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first")).alias("same_as"),
    )
