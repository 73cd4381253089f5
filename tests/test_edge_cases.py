"""Edge cases of parsing, distances, assignment, linking and seeding, on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from coldstart.functions.vectors import nearest
from coldstart.operators.audiences import taste_audiences
from coldstart.operators.buckets import sample_seeds, seed_buckets
from coldstart.operators.centroids import dense_centroids, reseed_sparse
from coldstart.operators.distances import assign_dense, assign_sparse, dense_distances, near_minimum, sparse_distances
from coldstart.operators.linking import jaccard_distances, link_clusters
from coldstart.operators.prepare import assemble_vectors, clean_features
from coldstart.params import Params
from coldstart.sources import factor_lines, feature_lines

P = Params()


def _lines(spark, lines, batch="train"):
    rows = [(i, batch, "f", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, batch string, file string, line string")


def test_featureless_and_repeated_features(spark):
    parsed = feature_lines.parse_feature_lines(_lines(spark, ["5,", "6", "7,2,2,1", "8,4, 9 ,", "9,4,,"]))
    assert {r.item_id: list(r.features) for r in parsed.collect()} == {5: [], 6: [], 7: [2, 2, 1], 8: [4, 9], 9: [4]}
    clean = {r.item_id: list(r.features) for r in clean_features(parsed).collect()}
    assert clean == {7: [1, 2], 8: [4, 9], 9: [4]}


def test_malformed_lines_are_quarantined_not_fatal(spark):
    # Deliberately broken lines, made up for the test.
    bad = ["8,x", "8,,3", "12a,1", "3.0,2", "-", "", ",,", "1,١"]
    lines = _lines(spark, bad + ["10,1"])
    assert [r.item_id for r in feature_lines.parse_feature_lines(lines).collect()] == [10]
    q = feature_lines.quarantine_feature_lines(lines, with_reason=True).collect()
    assert sorted(r.line for r in q) == sorted(bad)
    assert all(r.reason for r in q)


def test_item_factor_cells_keep_largest_repeat_and_drop_other_tags(spark):
    rows = ["V,1,9,0.5", "V,1,9,0.25", "V,3,9,2", "E,-1,4,1.5", "V,0,9,1", "V,4,9,1", "V,2,9,NaN", "V,2,9,1e400",
            "v,2,9,1", "V,2,9", "V,2,x,1", "V,2,9,1.5e-1"]
    lines = spark.createDataFrame([(i, "f", r) for i, r in enumerate(rows)], "line_id bigint, file string, line string")
    cells = factor_lines.factor_cells(lines, "V", 3)
    vectors = {r.id: list(r.vector) for r in assemble_vectors(cells, 3).collect()}
    assert vectors == {9: [0.5, 0.15, 2.0]}
    classified = {r.line: r.status for r in factor_lines.classify_factor_lines(lines, "V", 3).collect()}
    assert classified["E,-1,4,1.5"] == "ignored" and classified["v,2,9,1"] == "ignored"
    for line in ("V,0,9,1", "V,4,9,1", "V,2,9,NaN", "V,2,9,1e400", "V,2,9", "V,2,x,1"):
        assert classified[line] == "rejected", line


def test_user_lines_put_the_id_first(spark):
    rows = ["U,5000000000,2,0.5", "u,1,1,9", "", "U,7,1,-0.25"]
    lines = spark.createDataFrame([(i, "f", r) for i, r in enumerate(rows)], "line_id bigint, file string, line string")
    vectors = {r.id: list(r.vector) for r in assemble_vectors(factor_lines.factor_cells(lines, "U", 2), 2).collect()}
    assert vectors == {5000000000: [0.0, 0.5], 7: [-0.25, 0.0]}


def test_bucket_with_no_draw_keeps_its_largest_id(spark):
    items = spark.createDataFrame([(1,), (3,), (5,)], "item_id bigint")
    kept = sample_seeds(seed_buckets(items, 2), "content", P.replace(seed_fraction=0.0)).collect()
    assert [(r.item_id, r.bucket) for r in kept] == [(5, 1)]


def test_dense_means_do_not_leak_between_buckets(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (45, [0.0, 1.0])], "item_id bigint, vector array<double>")
    cents = dense_centroids(seed_buckets(vectors, 100), 2, cluster_col="bucket")
    assert {r.cluster_id: list(r.vector) for r in cents.collect()} == {1: [1.0, 0.0], 45: [0.0, 1.0]}


def test_reseed_fills_only_missing_ids(spark):
    cents = spark.createDataFrame([(0, 1, 0.5, 2), (2, 3, 1.0, 1)], "cluster_id int, feature_id int, weight double, members bigint")
    out = reseed_sparse(cents, P.replace(k_content=3), 1).collect()
    assert {(r.cluster_id, r.feature_id, r.weight) for r in out if r.cluster_id != 1} == {(0, 1, 0.5), (2, 3, 1.0)}
    fresh = [r for r in out if r.cluster_id == 1]
    assert 1 <= len(fresh) <= 10
    assert all(r.weight == 1.0 and 1 <= r.feature_id <= P.n_features for r in fresh)
    assert len({r.feature_id for r in fresh}) == len(fresh)


def _centroids(spark, rows):
    return spark.createDataFrame(rows, "cluster_id int, feature_id int, weight double")


def test_content_distance_is_one_sided(spark):
    items = spark.createDataFrame([(1, [1, 2])], "item_id bigint, features array<int>")
    d = sparse_distances(items, _centroids(spark, [(0, 1, 1.0), (0, 2, 0.5), (0, 3, 1.0)]), P).collect()
    assert [round(r.distance, 12) for r in d] == [0.25]


def test_content_distance_counts_pairs_sharing_nothing(spark):
    items = spark.createDataFrame([(1, [7, 8, 9])], "item_id bigint, features array<int>")
    d = sparse_distances(items, _centroids(spark, [(0, 1, 1.0), (4, 7, 0.5)]), P).collect()
    assert {r.cluster_id: r.distance for r in d} == {0: 3.0, 4: 2.25}


def test_identical_centroids_tie_to_the_lowest_id(spark):
    items = spark.createDataFrame([(1, [1, 2])], "item_id bigint, features array<int>")
    cents = _centroids(spark, [(7, 1, 0.5), (2, 1, 0.5)])
    assert [r.cluster_id for r in assign_sparse(items, cents, P).collect()] == [2]
    vectors = spark.createDataFrame([(1, [1.0, 1.0])], "item_id bigint, vector array<double>")
    dense = spark.createDataFrame([(7, [2.0, 2.0]), (2, [2.0, 2.0])], "cluster_id int, vector array<double>")
    assert [r.cluster_id for r in assign_dense(vectors, dense, P.replace(rank=2)).collect()] == [2]


@pytest.mark.parametrize("metric,expected", [("squared_product", 13.48), ("cosine", 0.0)])
def test_dense_measures(spark, metric, expected):
    vectors = spark.createDataFrame([(1, [3.0, 4.0])], "item_id bigint, vector array<double>")
    cents = spark.createDataFrame([(0, [3.0, 4.0])], "cluster_id int, vector array<double>")
    [row] = dense_distances(vectors, cents, P.replace(rank=2, metric=metric)).collect()
    assert math.isclose(row.distance, expected, abs_tol=1e-12)


def test_zero_vectors_are_left_unassigned(spark):
    vectors = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "item_id bigint, vector array<double>")
    cents = spark.createDataFrame([(0, [0.0, 0.0]), (1, [0.0, 1.0])], "cluster_id int, vector array<double>")
    got = assign_dense(vectors, cents, P.replace(rank=2)).collect()
    assert [(r.item_id, r.cluster_id) for r in got] == [(2, 1)]


def test_near_minimum_keeps_every_zero(spark):
    scores = spark.createDataFrame([(1, 0, 0.0), (1, 1, 0.0), (1, 2, 0.01)], "item_id bigint, cluster_id int, distance double")
    assert sorted(r.cluster_id for r in near_minimum(scores, "item_id", 1.05, P).collect()) == [0, 1]


def _members(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, cluster_id int")


def test_jaccard_counts_one_sided_members_in_the_union(spark):
    jac = jaccard_distances(_members(spark, [(1, 0), (3, 0)]), _members(spark, [(1, 4), (3, 4), (5, 4)])).collect()
    assert [(r.shared, round(r.distance, 12)) for r in jac] == [(2, round(1 / 3, 12))]


@pytest.mark.parametrize("size,linked", [(21, [0, 1]), (20, [0])])
def test_weak_best_match_links_to_disjoint_clusters(spark, size, linked):
    taste = [(i, 0) for i in range(1, size + 1)] + [(100, 1)]
    jac = jaccard_distances(_members(spark, [(1, 0)]), _members(spark, taste))
    assert sorted(r.taste_cluster for r in link_clusters(jac, P).collect()) == linked


def test_every_user_id_is_scored(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (500000, [1.0, 0.0]), (2**40, [0.0, 0.0])],
                                  "user_id bigint, vector array<double>")
    cents = spark.createDataFrame([(0, [1.0, 0.0])], "cluster_id int, vector array<double>")
    assert sorted(r.user_id for r in taste_audiences(cents, users, P.replace(rank=2)).collect()) == [0, 500000]


def test_results_do_not_depend_on_partitioning(spark):
    items = spark.createDataFrame([(i, [i % 5, i % 7 + 10]) for i in range(60)], "item_id bigint, features array<int>")
    cents = _centroids(spark, [(c, f, 0.25 * (1 + (c + f) % 4)) for c in range(4) for f in (0, 1, 2, 10, 12, 15)])
    one = sorted(tuple(r) for r in assign_sparse(items.coalesce(1), cents, P).collect())
    many = sorted(tuple(r) for r in assign_sparse(items.repartition(7), cents, P)
                  .select(F.col("item_id"), "features", "cluster_id", "distance").collect())
    assert [r[:1] + r[2:] for r in one] == [r[:1] + r[2:] for r in many]


@pytest.mark.parametrize("base", [0.25, 0.2500000005, 0.7, 1.3])
def test_close_distances_tie_to_the_lowest_cluster_wherever_they_lie(spark, base):
    row = spark.range(1).select(nearest(F.array(*(
        F.struct(F.lit(d).alias("distance"), F.lit(c).alias("cluster_id")) for c, d in ((7, base), (2, base + 3e-10), (1, base + 3e-9)))), P).alias("n"))
    assert row.first().n.cluster_id == 2
