"""Users' vectors and offers, kept current while ratings arrive.

A factorisation is made now and then; ratings come all the time. Each micro-batch is merged into the current ratings, and
the users it names get a new vector from all their current ratings and the vector of the last factorisation. Their
offers are scored again and replace their earlier ones, so offers that no longer hold are withdrawn. A user's state
depends on the current ratings alone, whatever batches they came in. All tables are dealt by user, and a batch reads and
writes only the buckets of its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators import audiences as aud
from coldstart.operators.fold_in import refresh_users
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import TEST, TRAIN, Inputs, materialize
from coldstart.plans.model import Model, single_pass_model
from coldstart.plans.scoring import score
from coldstart.session import job_dir
from coldstart.sources import sinks
from coldstart.sources.tables import RATINGS, table_path
from coldstart.streaming.merged_tables import MergedTable, stream_id
from coldstart.streaming.ratings import CURRENT_SCHEMA, merge_current, parquet_stream

VECTOR_SCHEMA = "user_id bigint, vector array<double>"
OFFER_SCHEMA = "item_id bigint, user_id bigint"


class UserOffers:
    """The stored tables under ``root`` and the step that a batch of ratings takes."""

    def __init__(self, spark: SparkSession, model: Model, inputs: Inputs, root: str):
        self.params = inputs.params
        self.centroids = model.taste_centroids
        self.items = sinks.write_once(inputs.item_vectors(), f"{root}/item_vectors")
        self.current = MergedTable(f"{root}/ratings", CURRENT_SCHEMA, ["user_id"], merge_current)
        self.factorised = MergedTable(f"{root}/factorised", VECTOR_SCHEMA, ["user_id"], self._replace)
        self.vectors = MergedTable(f"{root}/vectors", VECTOR_SCHEMA, ["user_id"], self._replace)
        self.offers = MergedTable(f"{root}/offers", OFFER_SCHEMA, ["user_id"], self._replace)
        users = materialize(inputs.user_vectors())
        self._touched = users.select("user_id")
        start = score(model, inputs.feature_sets(TEST), users, self.params)
        self.matches = sinks.write_once(start.matches, f"{root}/matches")
        self.links = sinks.write_once(start.links, f"{root}/links")
        for table, rows in ((self.factorised, users), (self.vectors, users), (self.offers, start.recommendations)):
            if not table.places(spark):  # else an earlier run has begun
                table.apply(rows, -1)

    def _replace(self, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return stored.join(self._touched, "user_id", "left_anti").unionByName(fresh)

    def process(self, batch: DataFrame, batch_id: int, stream: str = "") -> None:
        self.current.apply(batch, batch_id, stream)
        touched = self._touched = materialize(batch.select("user_id").distinct())
        own = lambda table: table.read_around(touched).join(touched, "user_id", "left_semi")
        rated = own(self.current).where((F.col("split") == TRAIN) & (F.abs("rating") < float("inf"))).select("user_id", "item_id", "rating")
        fresh = materialize(refresh_users(rated, self.items, own(self.factorised), self.params.rank, self.params))
        self.vectors.apply(fresh, batch_id, stream, touched)
        audiences = aud.taste_audiences(self.centroids, fresh, self.params)
        self.offers.apply(aud.recommend_pairs(self.matches, self.links, audiences, self.params), batch_id, stream, touched)


def refresh_offers(spark: SparkSession, source: str, model: Model, inputs: Inputs, root: str,
                   max_files_per_trigger: int | None = None) -> UserOffers:
    """Takes in all ratings that have arrived under ``source`` since the last run and returns the tables."""
    state, checkpoint = UserOffers(spark, model, inputs, root), f"{root}/checkpoint"
    query = (
        parquet_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, n: state.process(batch, n, stream_id(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def refresh_user_offers(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Current offers of the new items (``item_id, user_id``), with every user's vector brought up to date by the ratings
    log, read as a stream."""
    root = job_dir(spark, "refresh_user_offers", base_dir, params)
    inputs = Inputs(spark, base_dir, params)
    model = Model.load(spark, f"{root}/model") or single_pass_model(inputs, params).save(f"{root}/model")
    return refresh_offers(spark, table_path(base_dir, RATINGS), model, inputs, root).offers.read(spark)
