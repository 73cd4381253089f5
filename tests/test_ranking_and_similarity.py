"""Exact set similarity, ranks within groups, folded-in vectors and bitmap counts, each against a plain version."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldstart.operators.audiences import offered, reach_sets, taste_audiences
from coldstart.operators.bitmaps import audience_bitmaps, numbered_users, union_sizes
from coldstart.operators.fold_in import fold_in_items
from coldstart.operators.nearest import taste_matrix, users_reached
from coldstart.operators.similarity import most_similar
from coldstart.params import DEFAULT
from coldstart.plans import ratings
from coldstart.plans.inputs import Inputs
from coldstart.sources.factor_lines import factor_cells
from tests.conftest import write_tables


@pytest.mark.parametrize("broadcast_rows", [DEFAULT.broadcast_rows, 5])
def test_most_similar_sets_equal_a_comparison_of_all(spark, broadcast_rows):
    rng = random.Random(8)
    # Features 1 and 2 are in most sets; many sets are close copies, so ties are common.
    base = [rng.sample(range(3, 60), rng.randint(1, 12)) for _ in range(25)]
    sets = {i: set(rng.choice(base)[:rng.randint(1, 12)]) | {f for f in (1, 2) if rng.random() < 0.6} for i in range(400)}
    given = {i: sets[i * 7] | {rng.randint(3, 80)} for i in range(20)} | {500: {999}, 501: {1}, 502: {1, 2, 999}}
    table = lambda d: spark.createDataFrame([(i, sorted(s)) for i, s in d.items()], "item_id long, features array<int>")
    got = most_similar(table(given), table(sets), ["item_id"], 10, DEFAULT.replace(broadcast_rows=broadcast_rows)).collect()
    expected = set()
    for i, a in given.items():
        order = sorted((-len(a & b) / len(a | b), k, len(a & b)) for k, b in sets.items() if a & b and k != i)
        expected |= {(i, n + 1, k, shared, -s) for n, (s, k, shared) in enumerate(order[:10])}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_folded_in_vectors_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(9)
    users = {u: rng.normal(size=3).tolist() for u in range(40)} | {40: [0.0, 0.0, 0.0]}
    rows = [(u, i, float(rng.normal())) for i in range(6) for u in rng.choice(44, 5 + 6 * i, replace=False).tolist()] + [(1, 77, 0.0), (43, 78, 1.0)]
    got = {r.item_id: r for r in fold_in_items(spark.createDataFrame(rows, "user_id long, item_id long, rating double"),
                                               spark.createDataFrame(list(users.items()), "user_id long, vector array<double>"), 3).collect()}
    own = {i: [(users[u], r) for u, item, r in rows if item == i and u in users] for i in (*range(6), 77, 78)}
    assert set(got) == {i for i, pairs in own.items() if pairs}
    for i, row in got.items():
        a, b = np.array([u for u, _ in own[i]]), np.array([r for _, r in own[i]])
        plain = np.linalg.lstsq(np.vstack([a, np.eye(3)]), np.concatenate([b, np.zeros(3)]), rcond=None)[0]
        assert row.n == len(b) and np.allclose(row.vector, plain, atol=1e-9)
    assert got[77].vector == [0, 0, 0]


def test_folded_in_lines_are_read_with_the_old_ones(spark, small_dir, scratch):
    rows = {r.item_id: r for r in ratings.fold_in_item_factors(spark, small_dir, output=f"{scratch}/V").collect()}
    inputs = Inputs(spark, small_dir)
    old = inputs.item_vectors()
    assert rows and not set(rows) & {r.item_id for r in old.collect()}
    lines = spark.read.text(f"{scratch}/V").select(F.monotonically_increasing_id().alias("line_id"), F.lit("V").alias("file"),
                                                  F.col("value").alias("line"))
    cells = factor_cells(lines, "V", DEFAULT.rank)
    assert cells.count() == 10 * len(rows)
    for r in cells.collect():
        assert rows[r.id].vector[r.dim - 1] == r.value


def test_bitmaps_count_the_union_of_audiences(spark):
    rng = random.Random(10)
    users = numbered_users(spark.range(70_000, numPartitions=3).select(F.col("id").alias("user_id")))
    rows = users.select(F.explode(F.array(*(F.struct(F.lit(c).alias("taste_cluster"), (F.pmod(F.xxhash64("user_id", F.lit(c)), F.lit(c + 2)) == 0).alias("in"))
                                            for c in range(6)))).alias("a"), "number").where("a.in").select("a.taste_cluster", "number")
    groups = [(g, c) for g in range(9) for c in rng.sample(range(6), rng.randint(1, 6))]
    table = spark.createDataFrame(groups, "item_id int, taste_cluster int")
    got = {r.item_id: r.users for r in union_sizes(audience_bitmaps(rows), table, "item_id", DEFAULT).collect()}
    assert got == {r.item_id: r.n for r in rows.join(table, "taste_cluster").groupBy("item_id").agg(F.countDistinct("number").alias("n")).collect()}


def test_lines_that_end_in_a_line_feed_are_malformed(spark, scratch):
    write_tables(spark, scratch, [("train", "5,1,2\n"), ("train", "6,1")], ["V,1,5,0.3\n", "V,1,6,0.3"], ["U,5,1,0.3\n"])
    inputs = Inputs(spark, scratch)
    assert [r.item_id for r in inputs.parsed_features().collect()] == [6]
    assert [r.id for r in inputs.item_cells().collect()] == [6] and inputs.user_cells().count() == 0


def test_offers_are_counted_as_if_their_pairs_were_made(spark):
    # Made-up centroids, users and reached clusters; cluster 9 has no centroid.
    params = DEFAULT.replace(rank=2)
    centroids = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (4, [-1.0, 0.0])], "cluster_id int, vector array<double>")
    users = spark.range(500).selectExpr("id AS user_id", "array(sin(id), cos(3 * id)) AS vector").repartition(3)
    reach = spark.createDataFrame([(7, 1), (7, 2), (8, 1), (8, 2), (5, 4), (3, 9)], "item_id long, taste_cluster int")
    pairs = taste_audiences(centroids, users, params).join(reach, "taste_cluster").select("item_id", "user_id").distinct()
    expected = {tuple(r) for r in pairs.collect()}
    sets = reach_sets(reach, ["item_id"])
    counted = users_reached(users, taste_matrix(centroids, params), sets, params).join(sets, "set_id")
    assert {m.item_id: r.users for r in counted.collect() for m in r.members} == {
        i: sum(item == i for item, _ in expected) for i in (3, 5, 7, 8)}
    some = users.where("user_id % 7 = 0").selectExpr("explode(array(5, 7, 6)) AS item_id", "user_id", "vector")
    assert {tuple(r) for r in offered(some, reach, centroids, params).collect()} == {
        (i, u) for i, u in expected if i in (5, 7) and u % 7 == 0}
