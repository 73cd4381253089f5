"""Training laws, checked against brute-force nearest-centroid searches in plain Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from coldstart.params import DEFAULT
from coldstart.plans import training
from coldstart.plans.inputs import TEST, TRAIN, Inputs
from coldstart.plans.scoring import score
from coldstart.sources import sinks


def _sparse_distance(features, weights):
    return sum((1 - weights.get(f, 0.0)) ** 2 for f in features)


def _cosine(x, c):
    nx, nc = math.sqrt(sum(v * v for v in x)), math.sqrt(sum(v * v for v in c))
    if nx == 0 or nc == 0:
        return None
    return 1 - sum(a * b for a, b in zip(x, c)) / (nx * nc)


def _nearest(scores):
    best = min(d for _, d in scores)
    return min(cid for cid, d in scores if d <= best + 1e-9), best


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    run = str(tmp_path_factory.mktemp("fit"))
    return run, training.fit(spark, small_dir, DEFAULT, run_dir=run)


def test_sample_seeds_laws(spark, medium_dir):
    seeds = training.sample_seeds(spark, medium_dir).collect()
    items = Inputs(spark, medium_dir).feature_sets(TRAIN).select("item_id").collect()
    n = len(items)
    buckets = {i.item_id % DEFAULT.k_content for i in items}
    assert {r.bucket for r in seeds} == buckets
    assert all(r.item_id % DEFAULT.k_content == r.bucket for r in seeds)
    drawn = len(seeds) - len(buckets)  # at most one kept item per bucket was not drawn
    assert 0.2 * n - 4 * math.sqrt(0.16 * n) - len(buckets) <= drawn <= 0.2 * n + 4 * math.sqrt(0.16 * n)
    assert sorted(tuple(r) for r in training.sample_seeds(spark, medium_dir).repartition(3).collect()) == \
        sorted(tuple(r) for r in seeds)


def test_initial_centroid_laws(spark, medium_dir):
    content = training.init_content_centroids(spark, medium_dir).collect()
    for r in content:
        assert r.seeds >= 1 and 0 < r.weight <= 1
        assert abs(r.weight * r.seeds - round(r.weight * r.seeds)) < 1e-9
    taste = training.init_taste_centroids(spark, medium_dir).collect()
    assert all(len(r.vector) == DEFAULT.rank and r.seeds >= 1 for r in taste)


def test_reseeded_centroids_fill_every_id(spark, medium_dir):
    content = training.reseed_content_centroids(spark, medium_dir).collect()
    assert {r.cluster_id for r in content} == set(range(DEFAULT.k_content))
    taste = training.reseed_taste_centroids(spark, medium_dir).collect()
    assert {r.cluster_id for r in taste} == set(range(DEFAULT.k_taste))
    assert all(-1 <= v < 1 for r in taste if r.seeds == 0 for v in r.vector)


def test_final_content_assignment_is_nearest(spark, small_dir, trained):
    _, model = trained
    weights = {}
    for r in model.content_centroids.collect():
        weights.setdefault(r.cluster_id, {})[r.feature_id] = r.weight
    items = {r.item_id: r.features for r in Inputs(spark, small_dir).feature_sets(TRAIN).collect()}
    members = {r.item_id: (r.cluster_id, r.distance) for r in model.content_members.collect()}
    assert set(members) == set(items)
    for item, features in items.items():
        cid, best = _nearest([(c, _sparse_distance(features, w)) for c, w in weights.items()])
        assert members[item][0] == cid and math.isclose(members[item][1], best, abs_tol=1e-9)


def test_final_taste_assignment_is_nearest(spark, small_dir, trained):
    _, model = trained
    cents = {r.cluster_id: r.vector for r in model.taste_centroids.collect()}
    vectors = {r.item_id: r.vector for r in Inputs(spark, small_dir).item_vectors().collect()}
    members = {r.item_id: r.cluster_id for r in model.taste_members.collect()}
    for item, x in vectors.items():
        scores = [(c, d) for c, v in cents.items() if (d := _cosine(x, v)) is not None]
        if not scores:
            assert item not in members
            continue
        assert members[item] == _nearest(scores)[0]


def test_written_round_tables_hold_every_round(spark, trained):
    run, _ = trained
    for side in ("content", "taste"):
        for r in range(DEFAULT.updates + 1):
            assert spark.read.parquet(sinks.current_version(spark, f"{run}/rounds/{side}/round={r:03d}")).count() > 0


def test_resumed_run_equals_an_uninterrupted_one(spark, small_dir, trained, tmp_path_factory):
    _, model = trained
    run = str(tmp_path_factory.mktemp("resume"))
    with pytest.raises(training.Stopped):
        training.fit(spark, small_dir, DEFAULT, run_dir=run, stop_after=3)
    resumed = training.fit(spark, small_dir, DEFAULT, run_dir=run)
    for name in ("content_members", "taste_members"):
        a = sorted(tuple(r) for r in getattr(model, name).select("item_id", "cluster_id").collect())
        b = sorted(tuple(r) for r in getattr(resumed, name).select("item_id", "cluster_id").collect())
        assert a == b


def test_trained_model_scoring_follows_the_rule(spark, small_dir, trained):
    _, model = trained
    inputs = Inputs(spark, small_dir)
    recs = score(model, inputs.feature_sets(TEST), inputs.user_vectors(), DEFAULT).recommendations
    got = {(r.item_id, r.user_id) for r in recs.collect()}
    weights = {}
    for r in model.content_centroids.collect():
        weights.setdefault(r.cluster_id, {})[r.feature_id] = r.weight
    content, taste = {}, {}
    for r in model.content_members.collect():
        content.setdefault(r.cluster_id, set()).add(r.item_id)
    for r in model.taste_members.collect():
        taste.setdefault(r.cluster_id, set()).add(r.item_id)
    links = set()
    for a, ma in content.items():
        dist = {b: 1 - len(ma & mb) / len(ma | mb) for b, mb in taste.items()}
        best = min(dist.values())
        links |= {(a, b) for b, d in dist.items() if d <= 1.05 * best + 1e-9}
    cents = {r.cluster_id: r.vector for r in model.taste_centroids.collect()}
    users = {r.user_id: r.vector for r in inputs.user_vectors().collect()}
    audience = {b: {u for u, x in users.items() if sum(p * q for p, q in zip(c, x)) > 0.2 + 1e-9}
                for b, c in cents.items()}
    expected = set()
    for r in inputs.feature_sets(TEST).collect():
        dist = {c: _sparse_distance(r.features, w) for c, w in weights.items()}
        best = min(dist.values())
        for a in (c for c, d in dist.items() if d <= 1.05 * best + 1e-9):
            for (la, b) in links:
                if la == a:
                    expected |= {(r.item_id, u) for u in audience.get(b, ())}
    assert got == expected


def test_cost_report_covers_every_round(spark, small_dir):
    rows = training.kmeans_cost_per_round(spark, small_dir).collect()
    assert sorted((r.side, r.round) for r in rows) == sorted(
        (s, r) for s in ("content", "taste") for r in range(1, DEFAULT.updates + 2))
    # Cosine distances of parallel vectors may come out a rounding error below zero.
    assert all(r.cost >= -1e-9 for r in rows)


def test_recommendation_text_from_the_whole_program(spark, small_dir):
    written = training.run_recommender(spark, small_dir)
    lines = written.collect()
    assert lines
    for r in lines:
        head, _, users = r.line.partition("\t")
        assert int(head) == r.item_id
        ids = [int(u) for u in users.split(", ")] if users else []
        assert ids == sorted(set(ids))
    assert written.where(F.col("line").contains("\t")).count() == len(lines)
