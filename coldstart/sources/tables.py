"""Access to the raw input tables, by name, under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEATURE_LINES = "feature_lines"
ITEM_FACTOR_LINES = "item_factor_lines"
USER_FACTOR_LINES = "user_factor_lines"
RATINGS = "ratings"
FEATURE_DICTIONARY = "feature_dictionary"

NAMES = (FEATURE_LINES, ITEM_FACTOR_LINES, USER_FACTOR_LINES, RATINGS, FEATURE_DICTIONARY)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy readers of the input tables stored as ``<base_dir>/<name>.parquet``.

    Every reader returns a fresh DataFrame over the Parquet files, so Catalyst can push each query's filters
    and column selection into the scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name))

    def feature_lines(self) -> DataFrame:
        return self.read(FEATURE_LINES)

    def item_factor_lines(self) -> DataFrame:
        return self.read(ITEM_FACTOR_LINES)

    def user_factor_lines(self) -> DataFrame:
        return self.read(USER_FACTOR_LINES)

    def ratings(self) -> DataFrame:
        return self.read(RATINGS)

    def feature_dictionary(self) -> DataFrame:
        return self.read(FEATURE_DICTIONARY)
