"""Scoring by content without clusters, and factors made from ratings, each against a plain version."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from coldstart.operators import reasons
from coldstart.operators.regression import fit_feature_weights, predict_vectors
from coldstart.operators.similarity import SetIndex, all_similarities
from coldstart.params import DEFAULT
from coldstart.plans import content_rules, evaluation
from coldstart.plans.content_rules import explain_by_likes
from coldstart.plans.inputs import TEST, TRAIN, Inputs
from coldstart.plans.ratings import latest_ratings
from tests.conftest import write_tables


def test_feature_weights_solve_the_penalised_least_squares_problem(spark):
    rng = np.random.default_rng(4)
    sets = [sorted(rng.choice(np.arange(10, 22), rng.integers(1, 7), replace=False).tolist()) for _ in range(60)] + [[10], [10], [999]]
    vectors = rng.normal(size=(len(sets), 3)) + [2.0, 0.0, -1.0]
    known = spark.createDataFrame([(i, s, v.tolist()) for i, (s, v) in enumerate(zip(sets, vectors))], "item_id long, features array<int>, vector array<double>")
    model = fit_feature_weights(known, 3)
    ids = sorted({f for s in sets for f in s})
    has = np.array([[f in s for f in ids] for s in sets], dtype=float)
    rows = np.vstack([np.hstack([np.ones((len(sets), 1)), has]), np.hstack([np.zeros((len(ids), 1)), np.eye(len(ids))])])
    plain = np.linalg.lstsq(rows, np.vstack([vectors, np.zeros((len(ids), 3))]), rcond=None)[0]
    assert model.features.tolist() == ids
    assert np.allclose(model.start, plain[0]) and np.allclose(model.weights, plain[1:])

    new = spark.createDataFrame([("test", 1, [10, 12]), ("cv", 1, [10, 12, 5000]), ("test", 2, [5000])], "batch string, item_id long, features array<int>")
    got = {(r.batch, r.item_id): r for r in predict_vectors(new, model, ["batch", "item_id"]).collect()}
    assert np.allclose(got["test", 1].vector, plain[0] + plain[1 + ids.index(10)] + plain[1 + ids.index(12)])
    assert got["cv", 1].vector == got["test", 1].vector and got["cv", 1].known_features == 2
    assert got["test", 2].vector == model.start.tolist() and got["test", 2].known_features == 0


def test_no_vectors_are_predicted_without_known_items(spark, scratch):
    write_tables(spark, scratch, [("train", "1,2"), ("test", "5,2")], ["V,1,9,0.5"])
    assert content_rules.factors_from_features(spark, scratch).collect() == []


def test_reasons_equal_a_comparison_of_all_liked_items(spark):
    rng = random.Random(6)
    # Feature 1 is in most sets and ratings repeat, so ties are common.
    sets = {i: {1} | set(rng.sample(range(2, 14), rng.randint(0, 4))) if i % 5 else {50 + i} for i in range(60)}
    new = {i: set(rng.sample(range(1, 14), 3)) for i in range(55, 63)} | {99: {777}}
    liked = {(u, k): rng.choice([0.5, 1.0]) for u in range(40) for k in (range(60) if u == 0 else rng.sample(range(60), u % 6))}
    offers = [(i, u) for i in new for u in range(40) if rng.random() < 0.7]
    table = lambda d: spark.createDataFrame([(i, sorted(s)) for i, s in d.items()], "item_id long, features array<int>")
    for params in (DEFAULT, DEFAULT.replace(broadcast_rows=5)):
        got = explain_by_likes(
            spark.createDataFrame(offers, "item_id long, user_id long"),
            spark.createDataFrame([(u, k, r) for (u, k), r in liked.items()], "user_id long, known_item long, rating double"),
            all_similarities(table(new), table(sets), params), params).collect()
        expected = set()
        for i, u in offers:
            reasons = [(-len(new[i] & sets[k]) / len(new[i] | sets[k]), -r, k) for (v, k), r in liked.items() if v == u and k != i and new[i] & sets[k]]
            similarity, rating, item = min(reasons) if reasons else (None, None, None)
            expected.add((i, u, item, similarity and -similarity, rating and -rating))
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_pair_of_item_and_user_is_shuffled_for_its_reason(spark, small_dir):
    plan = content_rules.because_you_liked(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(item_id#\d+L, user_id", plan)


def test_reasons_do_not_depend_on_how_many_users_are_compared_at_once(spark, monkeypatch):
    rng = random.Random(8)
    given = SetIndex.of(spark.createDataFrame([(i, sorted(rng.sample(range(9), 3))) for i in range(6)], "item_id long, features array<int>"))
    likes = [[rng.randrange(40) for _ in range(n)] for n in (0, 3, 1, 30, 0, 2)]
    batch = pa.RecordBatch.from_pydict({
        "user_id": pa.array(range(6)), "offers": pa.array([[0, 5, 77], [1], [], [2, 3, 4], [5], [0]], pa.list_(pa.int64())),
        "known_items": pa.array([own or None for own in likes], pa.list_(pa.int64())),
        "ratings": pa.array([[1.0] * len(own) or None for own in likes], pa.list_(pa.float64())),
        "features": pa.array([[[k % 9, 9 + k] for k in own] or None for own in likes], pa.list_(pa.list_(pa.int32())))})
    rows = lambda: sorted((r for part in reasons._explained(batch, given) for r in part.to_pylist()), key=lambda r: (r["user_id"], r["item_id"]))
    together = rows()
    monkeypatch.setattr(reasons, "_CELLS_AT_ONCE", 1)
    assert rows() == together and [r["item_id"] for r in together] == [0, 5, 77, 1, 2, 3, 4, 5, 0]
    assert [r["liked_item"] for r in together if r["user_id"] in (0, 4)] == [None] * 4


def test_without_new_or_liked_items_there_are_no_reasons(spark):
    sets = spark.createDataFrame([(1, [2, 3])], "item_id long, features array<int>")
    offers, liked = spark.createDataFrame([(7, 1)], "item_id long, user_id long"), spark.createDataFrame([(1, 1, 0.5)], "user_id long, known_item long, rating double")
    for given, own in ((sets.limit(0), liked), (sets, liked.limit(0))):
        assert [tuple(r) for r in explain_by_likes(offers, own, all_similarities(given, sets, DEFAULT), DEFAULT).collect()] == [(7, 1, None, None, None)]


def test_rules_are_counted_as_their_pairs(spark, small_dir):
    got = {r.method: r for r in evaluation.compare_with_simple_rules(spark, small_dir).collect()}
    inputs = Inputs(spark, small_dir)
    current = latest_ratings(inputs.ratings()).where("rating > 0").collect()
    liked = {(r.item_id, r.user_id) for r in current if r.split == TEST}
    users = {r.user_id: np.array(r.vector) for r in inputs.user_vectors().collect()}
    new = {r.item_id: set(r.features) for r in inputs.feature_sets(TEST).collect()}
    known = {r.item_id: set(r.features) for r in inputs.feature_sets(TRAIN).collect()}
    vectors = {r.item_id: np.array(r.vector) for r in content_rules.factors_from_features(spark, small_dir).where("batch = 'test'").collect()}
    near = {i: sorted((k for k in known if k != i and f & known[k]), key=lambda k: (-len(f & known[k]) / len(f | known[k]), k))[:10] for i, f in new.items()}
    offers = {
        "regression": {(i, u) for i, v in vectors.items() for u, w in users.items() if v @ w > 0.2},
        "neighbours": {(i, r.user_id) for i, own in near.items() for r in current if r.split == TRAIN and r.item_id in own},
        "everyone": {(i, u) for i in new for u in users},
    }
    assert set(got) == {"clusters", *offers}
    for method, pairs in offers.items():
        assert (got[method].recommended, got[method].liked, got[method].hits) == (len(pairs), len(liked), len(pairs & liked))
    overall = evaluation.evaluate_recommendations_overall(spark, small_dir).first()
    assert all(got["clusters"][c] == overall[c] for c in ("recommended", "liked", "hits", "precision", "recall", "f1"))


def test_cluster_counts_are_compared_on_the_same_items(spark, small_dir):
    got = {(r.k_content, r.k_taste): r for r in evaluation.compare_cluster_counts(spark, small_dir).collect()}
    assert set(got) == {(c, t) for c in (80, 100) for t in (100, 200)}
    for (content, taste), r in got.items():
        assert r.content_clusters == got[content, 100].content_clusters <= content
        assert r.taste_clusters == got[80, taste].taste_clusters <= taste
    assert [r.best for r in got.values()].count(True) == 1 and len({r.liked for r in got.values()}) == 1
