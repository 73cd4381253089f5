"""Raw text folders as line tables.

A training folder holds ``features``, ``V`` and ``U``; a folder of new items holds ``features`` and may hold
``ratings``. Each of these is a
folder of UTF-8 text files without headers, however many.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TextFolders:
    """Reads text folders with the columns that the line tables have.

    ``batches`` gives the folder of each batch of items: ``train`` for the known ones, any other name for new ones.
    ``line_id`` is a hash of a line and its file, so equal lines of a file share it.
    """

    def __init__(self, spark: SparkSession, batches: dict[str, str]):
        self.spark = spark
        self.batches = {batch: folder.rstrip("/") for batch, folder in batches.items()}

    def _lines(self, folder: str) -> DataFrame:
        lines = self.spark.read.text(folder).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
        return lines.select(F.xxhash64("file", "line").alias("line_id"), "file", "line")

    def feature_lines(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (
            self._lines(f"{folder}/features").withColumn("batch", F.lit(batch)) for batch, folder in self.batches.items()))

    def item_factor_lines(self) -> DataFrame:
        return self._lines(f"{self.batches['train']}/V")

    def user_factor_lines(self) -> DataFrame:
        return self._lines(f"{self.batches['train']}/U")

    def rating_lines(self, batch: str) -> DataFrame:
        return self._lines(f"{self.batches[batch]}/ratings")
