"""Physical-plan checks and monotonicity of the scoring rule."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from coldstart.operators.audiences import taste_audiences
from coldstart.params import DEFAULT
from coldstart.plans import parsing
from coldstart.plans.inputs import TEST, Inputs
from coldstart.plans.model import single_pass_model
from coldstart.plans.ratings import latest_ratings
from coldstart.plans.scoring import score, user_best_taste_cluster
from tests.conftest import write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    model = single_pass_model(inputs, DEFAULT)
    return inputs, model, score(model, inputs.feature_sets(TEST), inputs.user_vectors(), DEFAULT)


def test_scoring_runs_without_python(scored):
    plan = _plan(scored[2].recommendations)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_users_are_scored_against_broadcast_centroids(scored):
    inputs, model, _ = scored
    plan = _plan(taste_audiences(model.taste_centroids, inputs.user_vectors(), DEFAULT))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_best_taste_cluster_is_found_without_a_row_per_user_and_cluster(spark, small_dir):
    plan = _plan(user_best_taste_cluster(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "collect_list" not in plan


def test_final_pairs_are_not_shuffled_again(scored):
    # Audiences stay partitioned by user, so the distinct (item, user) needs no exchange of its own.
    plan = _plan(scored[2].recommendations)
    assert not re.search(r"Exchange hashpartitioning\(item_id#\d+L, user_id", plan)
    assert "SortMergeJoin" not in plan


def test_ratings_scan_reads_only_needed_columns(spark, small_dir):
    df = latest_ratings(Inputs(spark, small_dir).ratings()).where(F.col("split") == "train").select("user_id", "rating")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "PushedFilters: [IsNotNull(rating)" in plan


@pytest.mark.parametrize("change", [{"match_ratio": 1.25}, {"link_ratio": 1.25}, {"min_score": 0.05}])
def test_looser_thresholds_never_remove_a_recommendation(scored, change):
    inputs, model, base = scored
    looser = score(model, inputs.feature_sets(TEST), inputs.user_vectors(), DEFAULT, **change).recommendations
    before = {tuple(r) for r in base.recommendations.collect()}
    after = {tuple(r) for r in looser.collect()}
    assert before <= after


def test_recommendations_of_few_users_are_made_in_many_tasks(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    made = score(single_pass_model(inputs, DEFAULT), inputs.feature_sets(TEST), inputs.user_vectors(), DEFAULT).recommendations
    assert made.select(F.spark_partition_id()).distinct().count() > 4


def test_degenerate_vectors_combine_their_cells_in_one_shuffle(spark, scratch):
    # Lines made up for the test: repeated, contradictory, malformed and missing cells.
    whole = [f"V,{d},1,0.5" for d in range(1, 11)]
    zeros = [f"V,{d},2,{value}" for d in range(1, 11) for value in ("0", "-0.0")]
    partly = ["V,1,3,0.5", "V,1,3,0.5", "V,2,3,1", "V,2,3,2", "V,3,3,x", "V,11,3,1"]
    users = ["U,7,4,-1", "U,7,4,0", "U,,1,1", "", "u,8,1,1"]
    folder = write_tables(spark, scratch, item_lines=whole + zeros + partly, user_lines=users)
    found = parsing.find_degenerate_vectors(spark, folder)
    assert _plan(found).count("Exchange hashpartitioning(") == 2  # one for items and one for users
    assert sorted(tuple(r) for r in found.collect()) == [("item", 2, True, 0, 0), ("item", 3, False, 8, 1), ("user", 7, True, 9, 1)]
    assert dict(found.dtypes) == {"side": "string", "id": "bigint", "zero": "boolean", "missing_dims": "int", "conflicting_dims": "int"}
