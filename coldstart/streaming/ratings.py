"""Streaming jobs over the ratings log: the current-ratings table and daily per-item counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.functions.times import utc_day
from coldstart.params import DEFAULT, Params
from coldstart.plans.ratings import KEY, latest_ratings
from coldstart.session import job_dir
from coldstart.sources import sinks
from coldstart.sources.tables import RATINGS, table_path
from coldstart.streaming.merged_tables import MergedTable, stream_id

CURRENT_SCHEMA = (
    "user_id bigint, item_id bigint, split string, rating double, rated_at timestamp, loaded_at timestamp"
)


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table at ``path``, one file or a folder of files, read as a stream in arrival order of the files."""
    folder, pattern = (path, "*.parquet") if sinks.is_folder(spark, path) else path.rsplit("/", 1)
    reader = spark.readStream.option("pathGlobFilter", pattern)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(schema).parquet(folder)


def merge_current(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Next version of the current-ratings table: the same ``max`` rule as the batch job, applied to the
    previous version together with the new rows, so any batching of the log gives the same table."""
    rows = batch.select(*KEY, "rating", "split", "rated_at", "loaded_at")
    return latest_ratings(previous.select(*rows.columns).unionByName(rows)).select(
        "user_id", "item_id", "split", "rating", "rated_at", "loaded_at"
    )


def upsert_ratings(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream until the available input is processed and returns the current-ratings table.

    Progress is checkpointed under ``checkpoint``: a restarted run continues after the last committed batch,
    and a batch replayed after a crash is not applied twice (see ``merged_tables``).
    """
    return run_into_table(spark, source, MergedTable(table, CURRENT_SCHEMA, KEY, merge_current), checkpoint, max_files_per_trigger)


def run_into_table(spark: SparkSession, source: str, target: MergedTable, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Merges all input that is there into ``target``, one micro-batch at a time, and returns the table."""
    query = (
        parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, n: target.apply(batch, n, stream_id(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target.read(spark)


def stream_ratings_upsert(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Current ratings kept up to date from the ratings log read as a stream."""
    run = job_dir(spark, "stream_ratings_upsert", base_dir)
    return upsert_ratings(spark, table_path(base_dir, RATINGS), f"{run}/current", f"{run}/checkpoint")


DAILY_SCHEMA = "item_id bigint, day date, user_id bigint, rows bigint, rating_sum double"


def merge_daily(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Adds the batch's rows to the stored row count and rating sum of each ``(item, day, user)``."""
    fresh = batch.where(F.col("rated_at").isNotNull()).select(
        "item_id", utc_day("rated_at").alias("day"), "user_id", F.lit(1).cast("long").alias("rows"),
        F.col("rating").alias("rating_sum"))
    return previous.unionByName(fresh).groupBy("item_id", "day", "user_id").agg(
        F.sum("rows").alias("rows"), F.sum("rating_sum").alias("rating_sum"))


def daily_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams per-day counts: rows, distinct raters and rating sum per ``(item_id, day)``.

    Each micro-batch is added to a table of running totals per ``(item, day, user)``. The table is the state, so
    a row counts on its own UTC day however late it comes; no watermark ever closes a day.
    """
    totals = run_into_table(spark, source, MergedTable(table, DAILY_SCHEMA, ["item_id", "user_id"], merge_daily), checkpoint, max_files_per_trigger)
    return totals.groupBy("item_id", "day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("raters"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def daily_item_rating_counts(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Ratings per item per day of rating time, counted by a streaming aggregate that accepts late rows."""
    run = job_dir(spark, "daily_item_rating_counts", base_dir)
    return daily_counts(spark, table_path(base_dir, RATINGS), f"{run}/per_user", f"{run}/checkpoint")
