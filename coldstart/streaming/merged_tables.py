"""Stored tables that batches of rows are merged into, a part at a time.

A table is dealt into buckets by a hash of its key. A batch rewrites only the buckets that its keys fall into, so its
cost follows the batch and not the table. Each merge is a new version: a folder with the rewritten buckets and a small
file that says in which version's folder every bucket now lies. A version is visible only once committed (its
``_SUCCESS`` marker exists), so readers never see a half-merged table.

A version also carries the batch it applied and the stream the batch came from. A batch replayed after a restart finds
itself applied and does nothing, which makes the merge exactly-once on top of the at-least-once ``foreachBatch``
delivery; a new stream, whose batches are numbered from 0 again, is merged like any other. Versions of this run that
no bucket lies in any more are removed; older ones are left for the owner of the folder to expire.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.sources import sinks

NAME = re.compile(r"version=(\d+)\.batch=(-?\d+)\.stream=(.*)")
BUCKETS = 64


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a stream on its first start and keeps in its checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


class MergedTable:
    """A table of ``schema`` under ``path``, dealt into ``buckets`` by ``keys``.

    ``merge(stored, batch)`` returns the new rows of the buckets that a batch touches, given their stored ones; it must
    treat each key on its own. ``buckets`` holds for a new table; an existing one keeps its own number.
    """

    def __init__(self, path: str, schema: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame],
                 buckets: int = BUCKETS):
        self.path, self.schema, self.keys, self.merge, self.buckets = path, schema, keys, merge, buckets
        self._written: list[str] = []

    def _versions(self, spark: SparkSession) -> list[tuple[int, int, str, str]]:
        """``(version, batch, stream, folder name)`` of every committed version, the latest last."""
        found = []
        for name in sinks.list_children(spark, self.path):
            match = NAME.fullmatch(name)
            if match and sinks.is_complete(spark, f"{self.path}/{name}"):
                found.append((int(match[1]), int(match[2]), match[3], name))
        return sorted(found)

    def places(self, spark: SparkSession) -> dict[int, str]:
        """The version folder that each non-empty bucket lies in."""
        return self._catalogue(spark)[1]

    def _catalogue(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        versions = self._versions(spark)
        if not versions:
            return self.buckets, {}
        kept = json.loads(spark.read.text(f"{self.path}/{versions[-1][3]}/places.json").first()[0])
        return kept["buckets"], {int(b): name for b, name in kept["places"].items()}

    def _stored(self, spark: SparkSession, places: dict[int, str]) -> DataFrame:
        folders = [f"{self.path}/{name}/bucket={b}" for b, name in sorted(places.items())]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def apply(self, batch: DataFrame, batch_id: int, stream: str = "", touched: DataFrame | None = None) -> None:
        """Merges a batch unless the same batch of the same stream is already in the table.

        ``touched`` holds the keys that the merge may change, if those are more than the batch's own.
        """
        spark = batch.sparkSession
        if any((number, name) == (batch_id, stream) for _, number, name, _ in self._versions(spark)):
            return
        buckets, places = self._catalogue(spark)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        hit = {r[0] for keys in (batch, touched) if keys is not None for r in keys.select(bucket).distinct().collect()}
        used = [int(m[1]) for m in map(NAME.fullmatch, sinks.list_children(spark, self.path)) if m]
        following = max(used, default=-1) + 1  # a version left half-written is passed over
        name = f"version={following:012d}.batch={batch_id}.stream={stream}"
        merged = self.merge(self._stored(spark, {b: v for b, v in places.items() if b in hit}), batch)
        # Rebalancing gives a bucket as many tasks, and files, as its size asks for.
        merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.path}/{name}")
        filled = {int(n.removeprefix("bucket=")) for n in sinks.list_children(spark, f"{self.path}/{name}") if n.startswith("bucket=")}
        places = {b: v for b, v in places.items() if b not in hit} | dict.fromkeys(filled, name)
        sinks.write_file(spark, f"{self.path}/{name}/places.json", json.dumps({"buckets": buckets, "places": places}))
        sinks.commit(spark, f"{self.path}/{name}")
        self._release(spark, name, set(places.values()))

    def _release(self, spark: SparkSession, current: str, needed: set[str]) -> None:
        # Only versions this run wrote are removed, and only once the current one no longer reads them.
        for old in self._written:
            if old not in needed:
                sinks.remove_own(spark, f"{self.path}/{old}")
        self._written = [v for v in self._written if v in needed] + [current]

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest committed version, or an empty table."""
        return self._stored(spark, self.places(spark))

    def read_around(self, keys: DataFrame) -> DataFrame:
        """The rows of the buckets that ``keys`` fall into, which are all rows of these keys and some others."""
        spark = keys.sparkSession
        buckets, places = self._catalogue(spark)
        hit = {r[0] for r in keys.select(F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")).distinct().collect()}
        return self._stored(spark, {b: v for b, v in places.items() if b in hit})
