"""A pipeline small enough to work out by hand, run end to end from text lines.

Known items 1-4 have features, item 5 only a featureless line; new items 11-13; rank 2, two clusters per side,
every item a seed and one update round. Expected values were worked out on paper from the scoring rule.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldstart.operators.audiences import audience_lists
from coldstart.params import Params
from coldstart.plans.inputs import TEST, TRAIN, Inputs
from coldstart.plans.model import single_pass_model
from coldstart.plans.scoring import score
from coldstart.plans.training import fit
from coldstart.sources.sinks import recommendation_lines
from tests.conftest import write_tables

FEATURES = [
    ("train", "1,1,2"), ("train", "2,3,4"), ("train", "3,1,2,5"), ("train", "4,3"), ("train", "5,"),
    ("test", "11,1,2"), ("test", "12,3,4"), ("test", "13,9"),
]
ITEM_VECTORS = {1: (1, 0), 2: (0, 1), 3: (3, 0), 4: (0, 3), 5: (2, 0)}
USER_VECTORS = {1: (0.5, 0), 2: (0, 0.5), 3: (0.25, 0.25), 4: (-1, -1), 5: (0.1, 0)}
PARAMS = Params(rank=2, k_content=2, k_taste=2, seed_fraction=1.0, updates=1)

EXPECTED = {
    "cosine": {11: [1, 3], 12: [2, 3], 13: [1, 2, 3]},
    "squared_product": {11: [2, 3], 12: [1, 3], 13: [1, 2, 3]},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item_lines = [f"V,{d + 1},{i},{v[d]}" for i, v in ITEM_VECTORS.items() for d in range(2)] + ["E,-1,4,1.5"]
    user_lines = [f"U,{u},{d + 1},{v[d]}" for u, v in USER_VECTORS.items() for d in range(2)]
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), FEATURES, item_lines, user_lines)


def _by_item(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.item_id, []).append(r.user_id)
    return {k: sorted(v) for k, v in out.items()}


def test_single_pass_model_tables(spark, folder):
    model = single_pass_model(Inputs(spark, folder, PARAMS), PARAMS)
    content = {(r.cluster_id, r.feature_id): r.weight for r in model.content_centroids.collect()}
    assert content == {(0, 3): 1.0, (0, 4): 0.5, (1, 1): 1.0, (1, 2): 1.0, (1, 5): 0.5}
    taste = {r.cluster_id: list(r.vector) for r in model.taste_centroids.collect()}
    assert taste == {0: [0.0, 2.0], 1: [2.0, 0.0]}
    members = {r.item_id: r.cluster_id for r in model.content_members.collect()}
    assert members == {1: 1, 2: 0, 3: 1, 4: 0}
    assert {r.item_id: r.cluster_id for r in model.taste_members.collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}


@pytest.mark.parametrize("metric", ["cosine", "squared_product"])
def test_trained_recommendations(spark, folder, scratch, metric):
    params = PARAMS.replace(metric=metric)
    inputs = Inputs(spark, folder, params)
    model = fit(spark, folder, params, run_dir=f"{scratch}/{metric}")
    recs = score(model, inputs.feature_sets(TEST), inputs.user_vectors(), params).recommendations
    assert _by_item(recs) == EXPECTED[metric]


def test_user_at_the_threshold_is_left_out(spark, folder):
    inputs = Inputs(spark, folder, PARAMS)
    s = score(single_pass_model(inputs, PARAMS), inputs.feature_sets(TEST), inputs.user_vectors(), PARAMS)
    assert 5 not in {r.user_id for r in s.audiences.collect()}


def test_item_without_known_features_matches_every_cluster(spark, folder):
    inputs = Inputs(spark, folder, PARAMS)
    s = score(single_pass_model(inputs, PARAMS), inputs.feature_sets(TEST), inputs.user_vectors(), PARAMS)
    assert sorted(r.content_cluster for r in s.matches.where("item_id = 13").collect()) == [0, 1]


def test_empty_audiences_still_give_a_line(spark, folder):
    params = PARAMS.replace(min_score=100.0)
    inputs = Inputs(spark, folder, params)
    s = score(single_pass_model(inputs, params), inputs.feature_sets(TEST), inputs.user_vectors(), params)
    lines = sorted(r.line for r in recommendation_lines(audience_lists(s.recommendations, s.matches, s.links)).collect())
    assert lines == ["11\t", "12\t", "13\t"]


def test_featureless_item_is_on_the_taste_side_only(spark, folder):
    inputs = Inputs(spark, folder, PARAMS)
    assert 5 not in {r.item_id for r in inputs.feature_sets(TRAIN).collect()}
    assert 5 in {r.item_id for r in inputs.item_vectors().collect()}


def test_text_lines_list_users_ascending(spark, folder):
    inputs = Inputs(spark, folder, PARAMS)
    s = score(single_pass_model(inputs, PARAMS), inputs.feature_sets(TEST), inputs.user_vectors(), PARAMS)
    lines = recommendation_lines(audience_lists(s.recommendations, s.matches, s.links))
    assert sorted(r.line for r in lines.collect()) == ["11\t1, 3", "12\t2, 3", "13\t1, 2, 3"]
    assert lines.where(F.col("line").endswith(", ")).count() == 0
