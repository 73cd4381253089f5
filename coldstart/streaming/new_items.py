"""Streaming scoring of new items as their feature lines arrive, against a saved model.

Per micro-batch: malformed lines are quarantined; the valid lines of new items (batches test and cv) are
added to the table of features seen so far; every item touched by the batch is re-scored from the union of
all its valid lines so far, and its recommendation rows replace its earlier ones. The model's links and the
user audiences do not change during the stream, so they are computed once and written as tables before the
stream starts; a batch only matches its touched items and joins them to those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators import audiences as aud
from coldstart.operators.linking import jaccard_distances, link_clusters
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import CV, TEST, Inputs
from coldstart.plans.model import Model, single_pass_model
from coldstart.session import job_dir
from coldstart.sources import feature_lines as fl
from coldstart.sources import sinks
from coldstart.sources.tables import FEATURE_LINES, table_path
from coldstart.streaming.merged_tables import MergedTable, stream_id
from coldstart.streaming.ratings import parquet_stream

SEEN_SCHEMA = "batch string, item_id bigint, feature_id int"
RECS_SCHEMA = "batch string, item_id bigint, user_id bigint"
ITEM = ["batch", "item_id"]
QUARANTINE_SCHEMA = "line_id bigint, batch string, file string, line string, reason string"


class NewItemScorer:
    """The state and the per-batch step of the streaming scorer."""

    def __init__(self, spark: SparkSession, model: Model, users: DataFrame, params: Params, root: str):
        self.params = params
        self.centroids = model.content_centroids
        jac = jaccard_distances(model.content_members, model.taste_members)
        self.links = sinks.replace_table(link_clusters(jac, params), f"{root}/links")
        self.audiences = sinks.replace_table(
            aud.taste_audiences(model.taste_centroids, users, params).select("taste_cluster", "user_id"),
            f"{root}/audiences",
        )
        self.seen = MergedTable(f"{root}/seen", SEEN_SCHEMA, ITEM, self._merge_seen)
        self.recs = MergedTable(f"{root}/recommendations", RECS_SCHEMA, ITEM, self._merge_recs)
        self.quarantine = MergedTable(f"{root}/quarantine", QUARANTINE_SCHEMA, ["line_id"],
                                      lambda stored, batch: stored.unionByName(batch))
        self._touched: DataFrame | None = None

    @staticmethod
    def _merge_seen(previous: DataFrame, batch: DataFrame) -> DataFrame:
        return previous.unionByName(batch).distinct()

    def _merge_recs(self, previous: DataFrame, batch: DataFrame) -> DataFrame:
        return previous.join(self._touched, ITEM, "left_anti").unionByName(batch)

    def process(self, lines: DataFrame, batch_id: int, stream: str = "") -> None:
        spark = lines.sparkSession
        new_lines = lines.where(F.col("batch").isin(TEST, CV))
        self.quarantine.apply(fl.quarantine_feature_lines(new_lines, with_reason=True), batch_id, stream)
        parsed = fl.parse_feature_lines(new_lines)
        fresh = parsed.select("batch", "item_id", F.explode("features").alias("feature_id"))
        self.seen.apply(fresh, batch_id, stream)
        seen = self.seen.read(spark)
        self._touched = parsed.select("batch", "item_id").distinct()
        items = (
            seen.join(self._touched, ["batch", "item_id"], "left_semi")
            .groupBy("batch", "item_id").agg(F.array_sort(F.collect_set("feature_id")).alias("features"))
        )
        recs = []
        for batch in (TEST, CV):
            matches = aud.match_new_items(items.where(F.col("batch") == batch).select("item_id", "features"),
                                          self.centroids, self.params)
            recs.append(aud.recommend_pairs(matches, self.links, self.audiences, self.params)
                        .select(F.lit(batch).alias("batch"), "item_id", "user_id"))
        self.recs.apply(recs[0].unionByName(recs[1]), batch_id, stream, self._touched)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.recs.read(spark).select("item_id", "user_id").distinct()


def score_stream(spark: SparkSession, source: str, model: Model, users: DataFrame, params: Params,
                 root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the scorer over the available feature lines and returns the current recommendations."""
    scorer = NewItemScorer(spark, model, users, params, root)
    stream = parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda lines, n: scorer.process(lines, n, stream_id(spark, f"{root}/checkpoint")))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scorer.result(spark)


def stream_new_item_recommendations(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Scores the new items of the feature-line stream against the saved single-pass model."""
    root = job_dir(spark, "stream_new_item_recommendations", base_dir, params)
    inputs = Inputs(spark, base_dir, params)
    model = Model.load(spark, f"{root}/model") or single_pass_model(inputs, params).save(f"{root}/model")
    return score_stream(spark, table_path(base_dir, FEATURE_LINES), model, inputs.user_vectors(), params, root)

