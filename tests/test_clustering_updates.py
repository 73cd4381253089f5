"""Centroids corrected by the items that moved, against centroids counted anew; nearest centroids with and without a
matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldstart.operators import nearest
from coldstart.operators.centroids import dense_centroids, sparse_centroids, sparse_changes
from coldstart.operators.distances import assign_dense, assign_sparse, dense_distances, nearest_of
from coldstart.params import DEFAULT
from coldstart.plans import training
from coldstart.plans.inputs import TRAIN, Inputs, materialize
from coldstart.sources import sinks


@pytest.fixture(scope="module")
def sides(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    return (training.Side(training.CONTENT, materialize(inputs.feature_sets(TRAIN))),
            training.Side(training.TASTE, materialize(inputs.item_vectors())))


def _table(centroids, value):
    keys = ["cluster_id", "feature_id"] if value == "weight" else ["cluster_id"]
    return {tuple(r[k] for k in keys): np.array([r["members"], *np.ravel(r[value])]) for r in centroids.collect()}


@pytest.mark.parametrize("at", [0, 1])
def test_nine_rounds_of_corrections_equal_full_rounds(spark, sides, tmp_path, at):
    side = sides[at]
    value = ("weight", "vector")[at]
    training.run_kmeans(spark, side, DEFAULT, str(tmp_path))
    read = lambda r: spark.read.parquet(sinks.current_version(spark, f"{tmp_path}/rounds/{side.name}/round={r:03d}"))
    shuffled, before = [], None
    for r in range(1, DEFAULT.updates + 1):
        known = side.targets(read(r - 1), DEFAULT, r)
        placed = materialize(side.assign(known, DEFAULT, before))
        members = placed.where("cluster_id is not null")
        whole = sparse_centroids(members) if side.name == training.CONTENT else dense_centroids(members, DEFAULT.rank)
        got, expected = _table(read(r), value), _table(whole, value)
        assert got.keys() == expected.keys()
        # Stored centroids are rounded to twelve digits.
        assert max(np.abs(got[k] - expected[k]).max() for k in got) <= 1.5e-12
        if side.name == training.CONTENT:
            shuffled.append(sparse_changes(placed).select("cluster_id", "feature_id").distinct().count())
        before = known
    if shuffled:
        assert max(shuffled[4:]) < shuffled[0] / 2


def test_matrix_and_join_find_the_same_centroids(spark, sides):
    content, taste = sides
    cents = materialize(content.init(DEFAULT))
    rows = lambda df: {r.item_id: (r.cluster_id, round(r.distance, 9)) for r in df.collect()}
    by_matrix = rows(assign_sparse(content.items, cents, DEFAULT))
    assert by_matrix == rows(assign_sparse(content.items, cents, DEFAULT.replace(broadcast_rows=50)))
    cents = materialize(taste.init(DEFAULT))
    for metric in ("cosine", "squared_product"):
        params = DEFAULT.replace(metric=metric)
        assert rows(assign_dense(taste.items, cents, params)) == rows(nearest_of(dense_distances(taste.items, cents, params), params))


def test_items_without_known_features_and_without_centroids(spark):
    items = spark.createDataFrame([(1, [900, 901]), (2, []), (3, [5])], "item_id bigint, features array<int>")
    cents = spark.createDataFrame([(4, 5, 1.0), (6, 7, 1.0)], "cluster_id int, feature_id int, weight double")
    got = {r.item_id: (r.cluster_id, r.distance) for r in assign_sparse(items, cents, DEFAULT).collect()}
    assert got == {1: (4, 2.0), 2: (4, 0.0), 3: (4, 0.0)}
    assert assign_sparse(items, cents.where("false"), DEFAULT).count() == 0


def test_an_item_set_too_wide_for_one_step_is_summed_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(nearest, "_CELLS_AT_ONCE", 8)
    known = nearest.ContentMatrix(np.array([0, 3]), np.array([1, 2, 5]), np.array([[0.0, 1], [0.25, 0], [1, 0.5], [1, 1]]))
    got = known.distances(pa.array([[1, 2, 5, 9, 10], [], [2], [7], [1, 5]], pa.list_(pa.int32())))
    assert got.tolist() == [[3.25, 3.5], [0, 0], [0.25, 0], [1, 1], [1, 1.5]]


def test_a_large_clustering_trains_by_joins(spark, sides, tmp_path):
    small = DEFAULT.replace(updates=2)
    runs = [training.run_kmeans(spark, sides[0], p, f"{tmp_path}/{i}") for i, p in enumerate((small, small.replace(broadcast_rows=50)))]
    one, other = ({r.item_id: r.cluster_id for r in placed.collect()} for _, placed in runs)
    assert one == other


def test_stability_counts_items_that_still_move(spark, small_dir):
    rows = {r.side: r for r in training.cluster_stability(spark, small_dir).collect()}
    items = Inputs(spark, small_dir).feature_sets(TRAIN).count()
    assert set(rows) == {"content", "taste"} and rows["content"]["items"] == items
    for r in rows.values():
        assert 0 <= r.moved <= r["items"] and r.share == r.moved / r["items"]


def test_changed_input_starts_a_new_run(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in/feature_lines.parquet")
    first = training.open_run(spark, "job", f"{scratch}/in", DEFAULT)
    assert training.open_run(spark, "job", f"{scratch}/in", DEFAULT) == first
    spark.range(3).write.mode("append").parquet(f"{scratch}/in/feature_lines.parquet")
    assert training.open_run(spark, "job", f"{scratch}/in", DEFAULT) != first
