"""Training: k-means on the content side and on the taste side, and the trained model.

Each clustering starts from sampled seeds of the modulo-k buckets, runs ``updates`` rounds of
reseed -> assign -> average, and ends with one more assignment against the last centroids (no reseed, no
average). There is no convergence test.

Every round's centroids are written as a committed Parquet table under the run folder (in the shared
checkpoint folder). That cuts the lineage each round, so the plan never grows, a lost executor only redoes
the current round, and a stopped run resumes from its last committed round; a round without its
``_SUCCESS`` marker was only partly written and is redone. Centroid tables hold at most k clusters, and the
item tables are checkpointed once per run and scanned once per round.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators import nearest
from coldstart.operators.audiences import audience_lists
from coldstart.operators.buckets import sample_seeds as sample, seed_buckets
from coldstart.operators.centroids import (RESEED_DRAWS, dense_centroids, reseed_dense, reseed_sparse, sparse_centroids,
                                           update_dense, update_sparse)
from coldstart.operators.distances import assign_sparse
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import TEST, TRAIN, Inputs, materialize
from coldstart.plans.model import Model
from coldstart.plans.parsing import quarantine
from coldstart.plans.scoring import score
from coldstart.session import job_dir
from coldstart.sources import sinks
from coldstart.sources.text_folders import TextFolders

CONTENT, TASTE = "content", "taste"


class Stopped(Exception):
    """Raised when a run is asked to stop after a given round (used to exercise resuming)."""


# Seeds and initial centroids

def content_seeds(items: DataFrame, params: Params) -> DataFrame:
    """``item_id, features, bucket`` of the sampled content seeds."""
    return sample(seed_buckets(items, params.k_content), CONTENT, params)


def taste_seeds(vectors: DataFrame, params: Params) -> DataFrame:
    """``item_id, vector, bucket`` of the sampled taste seeds."""
    return sample(seed_buckets(vectors, params.k_taste), TASTE, params)


def init_content(items: DataFrame, params: Params) -> DataFrame:
    """Initial content centroids: feature shares among each bucket's seeds; ``members`` counts the seeds."""
    return sparse_centroids(content_seeds(items, params), cluster_col="bucket")


def init_taste(vectors: DataFrame, params: Params) -> DataFrame:
    """Initial taste centroids: each bucket's mean seed vector, computed independently per bucket."""
    return dense_centroids(taste_seeds(vectors, params), params.rank, cluster_col="bucket")


# One side of the clustering

def centroid_bound(items: DataFrame, params: Params) -> int:
    """Most rows a content centroid table of these items can have: every cluster holds at most the items'
    distinct features plus the features reseeding draws. Counted once per run, so rounds need no count."""
    distinct = items.select(F.explode("features")).distinct().count()
    return params.k_content * (distinct + RESEED_DRAWS)


@dataclass
class Side:
    name: str
    items: DataFrame
    # Upper bound on the rows of a content centroid table, found once per run (see ``centroid_bound``).
    bound: int | None = None

    def init(self, params: Params) -> DataFrame:
        return init_content(self.items, params) if self.name == CONTENT else init_taste(self.items, params)

    def targets(self, centroids: DataFrame, params: Params, round_no: int | None) -> nearest.Centroids | None:
        """What items are assigned to in update ``round_no``: the centroids, and random ones for the missing ids.

        The final assignment (None) takes the centroids as they are. None comes back if they are too many for one matrix.
        """
        content = self.name == CONTENT
        load = lambda c: nearest.content_matrix(c, params, self.bound) if content else nearest.taste_matrix(c, params)
        known = load(centroids)
        k = params.k_content if content else params.k_taste
        if known is None or round_no is None or not params.reseed or len(known.ids) == k:
            return known
        reseed = reseed_sparse if content else reseed_dense
        return load(reseed(centroids, params, round_no, present=known.ids.tolist()))

    def assign(self, known: nearest.Centroids, params: Params, before: nearest.Centroids | None = None) -> DataFrame:
        return nearest.assign(self.items, "features" if self.name == CONTENT else "vector", known, params, before)

    def assign_to_many(self, centroids: DataFrame, params: Params, round_no: int | None) -> DataFrame:
        """The assignment by a join, for content centroids that no task could hold."""
        reseeded = reseed_sparse(centroids, params, round_no) if params.reseed and round_no is not None else centroids
        return assign_sparse(self.items, reseeded, params).withColumn("was", F.lit(None).cast("int"))

    def update(self, placed: DataFrame, previous: DataFrame | None, params: Params) -> DataFrame:
        if self.name == CONTENT:
            return update_sparse(placed, previous)
        return update_dense(placed, previous, params.rank)


def steady(centroids: DataFrame) -> DataFrame:
    """Centroids rounded far below any tolerance: sums of doubles depend on the order of a shuffle in their last
    bits, and a rerun must not drift apart from there."""
    rounded = {"weight": lambda c: F.round(c, 12), "cost": lambda c: F.round(c, 9),
               "vector": lambda c: F.transform(c, lambda v: F.round(v, 12))}
    return centroids.withColumns({c: f(F.col(c)) for c, f in rounded.items() if c in centroids.columns})


# What training reads of a data folder, as tables or as text folders.
TRAINED_ON = ("feature_lines.parquet", "item_factor_lines.parquet", "features", "V")


def open_run(spark: SparkSession, job: str, base_dir: str, params: Params, reads: Sequence[str] = TRAINED_ON) -> str:
    """Folder of the job's unfinished run on these inputs, to be continued, or else of a new run.

    A run is finished once :func:`coldstart.sources.sinks.commit` has marked its folder. Inputs changed since are
    other inputs: their items would not fit the counts of earlier rounds. ``reads`` names what the run reads of the folder.
    """
    read = [f"{base_dir.rstrip('/')}/{name}" for name in reads]
    home = job_dir(spark, job, base_dir, params, sinks.content_state(spark, read))
    last = max((int(n[4:]) for n in sinks.list_children(spark, home) if re.fullmatch(r"run=\d+", n)), default=None)
    if last is None or sinks.is_complete(spark, f"{home}/run={last:06d}"):
        last = 0 if last is None else last + 1
    return f"{home}/run={last:06d}"


def model_home(spark: SparkSession, base_dir: str, params: Params) -> str:
    """Where the current model of these inputs and parameters is kept."""
    return job_dir(spark, "model", base_dir, params)


def _round_path(run_dir: str, side: str, round_no: int) -> str:
    return f"{run_dir}/rounds/{side}/round={round_no:03d}"


def last_complete_round(spark: SparkSession, run_dir: str, side: str, updates: int) -> int | None:
    """Highest round in ``0..updates`` whose centroid table was fully committed."""
    for r in range(updates, -1, -1):
        if sinks.current_version(spark, _round_path(run_dir, side, r)):
            return r
    return None


def run_kmeans(spark: SparkSession, side: Side, params: Params, run_dir: str,
               stop_after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Trains one side; returns ``(centroids of the last round, final assignment)``.

    An update corrects the last centroids by the items that changed cluster since; the first one counts them all.
    The final assignment has the columns ``item_id, cluster_id, distance, was``, the last being the cluster of the last
    update. Resumes from the last committed round under ``run_dir``. With ``stop_after=r`` the run raises
    :class:`Stopped` once round ``r`` is committed, as an interrupted run would end.
    """
    written = lambda r: spark.read.parquet(sinks.current_version(spark, _round_path(run_dir, side.name, r)))
    start = last_complete_round(spark, run_dir, side.name, params.updates)
    if start is None:
        sinks.write_once(steady(side.init(params)), _round_path(run_dir, side.name, 0))
        start = 0
    if stop_after is not None and start >= stop_after:
        raise Stopped(start)
    centroids = written(start)
    before = side.targets(written(start - 1), params, start) if start else None
    for r in range(start + 1, params.updates + 1):
        known = side.targets(centroids, params, r)
        placed = side.assign(known, params, before) if known else side.assign_to_many(centroids, params, r)
        updated = side.update(placed, centroids if known and before else None, params)
        centroids = sinks.write_once(steady(updated), _round_path(run_dir, side.name, r))
        before = known
        if stop_after is not None and r >= stop_after:
            raise Stopped(r)
    known = side.targets(centroids, params, None)
    placed = side.assign(known, params, before) if known else side.assign_to_many(centroids, params, None)
    return centroids.drop("cost", "sums"), placed.select("item_id", "cluster_id", "distance", "was")


def members_of(placed: DataFrame) -> DataFrame:
    return placed.where("cluster_id is not null").select("item_id", "cluster_id", "distance")


def train(spark: SparkSession, inputs: Inputs, params: Params, run_dir: str,
          stop_after: int | None = None) -> Model:
    """Both clusterings on the parsed inputs; the model's member tables are the final assignments.

    The item tables are checkpointed once per run, so every round scans the parsed items rather than the
    raw text. A stop requested after round ``r`` stops both clusterings there.
    """
    items = materialize(inputs.feature_sets(TRAIN))
    content = Side(CONTENT, items, centroid_bound(items, params))
    taste = Side(TASTE, materialize(inputs.item_vectors()))
    # The two clusterings are independent; their jobs are submitted from two threads so Spark's scheduler
    # interleaves their stages instead of running twenty rounds one after another.
    with ThreadPoolExecutor(max_workers=2) as pool:
        content_run = pool.submit(run_kmeans, spark, content, params, run_dir, stop_after)
        taste_run = pool.submit(run_kmeans, spark, taste, params, run_dir, stop_after)
        cc, cm = content_run.result()
        tc, tm = taste_run.result()
    return Model(
        content_centroids=cc.select("cluster_id", "feature_id", "weight", "members"),
        taste_centroids=tc.select("cluster_id", "vector", "members"),
        content_members=members_of(cm),
        taste_members=members_of(tm),
    )


def fit(spark: SparkSession, base_dir: str, params: Params, run_dir: str | None = None,
        model_dir: str | None = None, stop_after: int | None = None, inputs: Inputs | None = None) -> Model:
    """Trains and writes the model, which becomes the current one; returns the written model.

    Continues an earlier run that was stopped or lost. ``inputs`` are those of ``base_dir`` unless given.
    """
    run = run_dir or open_run(spark, "training", base_dir, params)
    model = train(spark, inputs or Inputs(spark, base_dir, params), params, run, stop_after)
    written = model.save(model_dir or model_home(spark, base_dir, params))
    sinks.commit(spark, run)
    return written


# Jobs

def sample_seeds(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The sampled starting members of each content bucket (about a fifth, never an empty bucket)."""
    items = Inputs(spark, base_dir, params).feature_sets(TRAIN)
    return content_seeds(items, params).select("item_id", "bucket")


def init_content_centroids(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Initial content centroids from the sampled seeds of each bucket."""
    items = Inputs(spark, base_dir, params).feature_sets(TRAIN)
    return init_content(items, params).withColumnRenamed("members", "seeds")


def init_taste_centroids(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Initial taste centroids: mean vector of each bucket's sampled seeds."""
    vectors = Inputs(spark, base_dir, params).item_vectors()
    return init_taste(vectors, params).withColumnRenamed("members", "seeds")


def reseed_content_centroids(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Initial content centroids plus random feature sets for the ids without a centroid (round 1)."""
    init = materialize(init_content_centroids(spark, base_dir, params))
    return reseed_sparse(init, params, 1, count_col="seeds")


def reseed_taste_centroids(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Initial taste centroids plus random vectors for the ids without a centroid (round 1)."""
    init = materialize(init_taste_centroids(spark, base_dir, params))
    return reseed_dense(init, params, 1, count_col="seeds")


def _kmeans_job(spark: SparkSession, base_dir: str, params: Params, side_name: str, job: str) -> DataFrame:
    inputs = Inputs(spark, base_dir, params)
    run = open_run(spark, job, base_dir, params)
    if side_name == CONTENT:
        items = materialize(inputs.feature_sets(TRAIN))
        side = Side(CONTENT, items, centroid_bound(items, params))
    else:
        side = Side(TASTE, materialize(inputs.item_vectors()))
    centroids, placed = run_kmeans(spark, side, params, run)
    sinks.replace_table(centroids, f"{run}/centroids")
    written = sinks.replace_table(members_of(placed), f"{run}/assignments")
    sinks.commit(spark, run)
    return written


def kmeans_content(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Content clustering of the known items; the last round's centroids are written beside the result."""
    return _kmeans_job(spark, base_dir, params, CONTENT, "kmeans_content")


def kmeans_taste(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Taste clustering of the known item vectors by cosine distance."""
    return _kmeans_job(spark, base_dir, params.replace(metric="cosine"), TASTE, "kmeans_taste")


def kmeans_taste_squared_product(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Taste clustering with the coded squared-product measure."""
    return _kmeans_job(spark, base_dir, params.replace(metric="squared_product"), TASTE,
                       "kmeans_taste_squared_product")


def _model_rows(model: Model) -> DataFrame:
    return model.content_members.select(F.lit(CONTENT).alias("side"), "item_id", "cluster_id").unionByName(
        model.taste_members.select(F.lit(TASTE).alias("side"), "item_id", "cluster_id")
    )


def fit_model(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The training job: both clusterings, model written; returns each item's final cluster per side.

    Bad input lines are written out with a reason; training uses valid lines only.
    """
    run = open_run(spark, "training", base_dir, params)
    quarantine(Inputs(spark, base_dir, params), run, users=False)
    return _model_rows(fit(spark, base_dir, params, run_dir=run))


def resume_training_after_stop(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                               stop_after: int = 4) -> DataFrame:
    """Trains until round ``stop_after``, stops, starts again in the same run folder and finishes.

    The second run reads the committed round tables instead of recomputing them, so its model equals an
    uninterrupted run's.
    """
    run = open_run(spark, "resume_training_after_stop", base_dir, params)
    try:
        fit(spark, base_dir, params, run, f"{run}/model", stop_after)
    except Stopped:
        pass
    return _model_rows(fit(spark, base_dir, params, run, f"{run}/model"))


def recommend_with_trained_model(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Scores the new items (batch test) against the model that training wrote; trains only if there is none."""
    inputs = Inputs(spark, base_dir, params)
    model = Model.load(spark, model_home(spark, base_dir, params)) or fit(spark, base_dir, params)
    return score(model, inputs.feature_sets(TEST), inputs.user_vectors(), params).recommendations


def kmeans_cost_per_round(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Total assignment distance of both clusterings in each round, and in the final assignment.

    Each round table carries the cost of the assignment that produced it, so the report reads the round
    tables and adds the final assignment.
    """
    run = open_run(spark, "kmeans_cost_per_round", base_dir, params)
    model = fit(spark, base_dir, params, run, f"{run}/model")
    rows = []
    for side in (CONTENT, TASTE):
        for r in range(1, params.updates + 1):
            written = sinks.current_version(spark, _round_path(run, side, r))
            t = spark.read.parquet(written).select("cluster_id", "cost", "members").distinct()
            rows.append(t.agg(
                F.lit(side).alias("side"), F.lit(r).alias("round"),
                F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"),
                F.sum("members").cast("long").alias("assigned"),
                F.count(F.lit(1)).alias("clusters"),
            ))
        members = model.content_members if side == CONTENT else model.taste_members
        rows.append(members.agg(
            F.lit(side).alias("side"), F.lit(params.updates + 1).alias("round"),
            F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
            F.count(F.lit(1)).alias("assigned"),
            F.countDistinct("cluster_id").alias("clusters"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def train_sides(spark: SparkSession, inputs: Inputs, params: Params, run_dir: str, k_content: Sequence[int],
                k_taste: Sequence[int]) -> dict[tuple[int, int], Model]:
    """A model for every pair of cluster numbers, from one clustering per number and side."""
    items, vectors = materialize(inputs.feature_sets(TRAIN)), materialize(inputs.item_vectors())
    content, taste = {}, {}
    for k in k_content:
        own = params.replace(k_content=k)
        content[k] = run_kmeans(spark, Side(CONTENT, items, centroid_bound(items, own)), own, f"{run_dir}/{CONTENT}={k}")
    for k in k_taste:
        taste[k] = run_kmeans(spark, Side(TASTE, vectors), params.replace(k_taste=k), f"{run_dir}/{TASTE}={k}")
    members = {side: materialize(members_of(placed)) for side, (_, placed) in
               [*(((CONTENT, k), v) for k, v in content.items()), *(((TASTE, k), v) for k, v in taste.items())]}
    return {(c, t): Model(content[c][0], taste[t][0], members[CONTENT, c], members[TASTE, t]) for c in k_content for t in k_taste}


def cluster_stability(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per side, how many items change cluster between the last update and the final assignment: whether the
    rounds were enough. Returns ``side, items, moved, share`` over the items that can be clustered."""
    inputs = Inputs(spark, base_dir, params)
    run = open_run(spark, "cluster_stability", base_dir, params)
    nonzero = F.exists("vector", lambda v: v != 0)
    content, taste = materialize(inputs.feature_sets(TRAIN)), materialize(inputs.item_vectors().where(nonzero))
    report = None
    for side in (Side(CONTENT, content, centroid_bound(content, params)), Side(TASTE, taste)):
        placed = run_kmeans(spark, side, params, run)[1]
        row = placed.agg(F.count("*").alias("items"), F.count_if(~F.col("was").eqNullSafe(F.col("cluster_id"))).alias("moved")).select(
            F.lit(side.name).alias("side"), "items", "moved", F.try_divide("moved", "items").alias("share"))
        report = row if report is None else report.unionByName(row)
    written = sinks.replace_table(report, f"{run}/report")
    sinks.commit(spark, run)
    return written


def run_recommender(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                    output: str | None = None) -> DataFrame:
    """The whole program: parse the text inputs, train both clusterings, score the new items (batch test)
    and write the recommendation text. Returns the written lines as ``item_id, line``."""
    inputs = Inputs(spark, base_dir, params)
    model = fit(spark, base_dir, params)
    return _write_lines(model, inputs, output or job_dir(spark, "run_recommender", base_dir, params) + "/text")


def _write_lines(model: Model, inputs: Inputs, output: str) -> DataFrame:
    s = score(model, inputs.feature_sets(TEST), inputs.user_vectors(), inputs.params)
    return sinks.write_recommendation_text(audience_lists(s.recommendations, s.matches, s.links), output)


def recommend_from_folders(spark: SparkSession, train_dir: str, new_dir: str, output: str,
                           params: Params = DEFAULT) -> DataFrame:
    """The whole program over raw text: a training folder, a folder of new items and an output folder.

    Writes the lines that cannot be parsed beside the training run, the model as the current one of the training
    folder, and the recommendation text under ``output``, in place of earlier lines. Returns the written lines as
    ``item_id, line``.
    """
    inputs, model = fit_from_folders(spark, train_dir, new_dir, params)
    return _write_lines(model, inputs, output)


def fit_from_folders(spark: SparkSession, train_dir: str, new_dir: str, params: Params = DEFAULT) -> tuple[Inputs, Model]:
    """The inputs that the two raw text folders hold, and a model trained on them and written as the current one."""
    inputs = Inputs(spark, train_dir, params, TextFolders(spark, {TRAIN: train_dir, TEST: new_dir}))
    run = open_run(spark, "training", train_dir, params)
    quarantine(inputs, run)
    return inputs, fit(spark, train_dir, params, run, inputs=inputs)
