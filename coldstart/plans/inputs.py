"""Parsed and prepared inputs of one data folder, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators.prepare import assemble_vectors, clean_features, feature_sets
from coldstart.params import DEFAULT, Params
from coldstart.sources import factor_lines, feature_lines
from coldstart.sources.tables import Tables
from coldstart.sources.text_folders import TextFolders

TRAIN, TEST, CV = "train", "test", "cv"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Cuts lineage, so a lost executor re-reads the checkpoint instead of recomputing the plan behind it.
    """
    return df.checkpoint(eager=True)


class Inputs:
    """The five input tables of ``base_dir``, parsed the same way for every job.

    ``tables`` reads the lines from elsewhere, such as text folders.
    """

    def __init__(self, spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                 tables: Tables | TextFolders | None = None):
        self.spark = spark
        self.params = params
        self.tables = tables or Tables(spark, base_dir)

    # Content features
    def feature_lines(self) -> DataFrame:
        return self.tables.feature_lines()

    def parsed_features(self) -> DataFrame:
        return feature_lines.parse_feature_lines(self.feature_lines())

    def clean_features(self) -> DataFrame:
        return clean_features(self.parsed_features())

    def feature_sets(self, batch: str) -> DataFrame:
        """``item_id, features`` of one batch, partitioned by item id."""
        return feature_sets(self.parsed_features(), batch)

    # Factors
    def item_cells(self) -> DataFrame:
        return factor_lines.factor_cells(self.tables.item_factor_lines(), factor_lines.ITEM, self.params.rank)

    def user_cells(self) -> DataFrame:
        return factor_lines.factor_cells(self.tables.user_factor_lines(), factor_lines.USER, self.params.rank)

    def item_vectors(self) -> DataFrame:
        """``item_id, vector``: V, one dense vector per known item, partitioned by item id."""
        return assemble_vectors(self.item_cells(), self.params.rank, "item_id")

    def user_vectors(self) -> DataFrame:
        """``user_id, vector``: U, one dense vector per user, partitioned by user id."""
        return assemble_vectors(self.user_cells(), self.params.rank, "user_id")

    # Other tables
    def ratings(self) -> DataFrame:
        return self.tables.ratings()

    def feature_dictionary(self) -> DataFrame:
        return self.tables.feature_dictionary()

    def known_item_ids(self) -> DataFrame:
        """Item ids of any valid feature line (any batch) or of V."""
        return (
            self.parsed_features().select("item_id")
            .unionByName(self.item_cells().select(F.col("id").alias("item_id")))
            .distinct()
        )
