"""Every job with an exact result is compared row for row with its reference SQL, run by DuckDB over the same
input tables. Doubles are compared to 6 decimal places, arrays element by element."""

from __future__ import annotations

import pytest

from coldstart.plans import clusters, content_rules, evaluation, oracles, parsing, ratings, scoring
from coldstart.streaming import ratings as stream_ratings
from tests.compare import diff

JOBS = {
    "parse_feature_lines": parsing.parse_feature_lines,
    "quarantine_feature_lines": parsing.quarantine_feature_lines,
    "clean_features": parsing.clean_features,
    "item_factor_cells": parsing.item_factor_cells,
    "parse_item_factors": parsing.parse_item_factors,
    "parse_user_factors": parsing.parse_user_factors,
    "audit_factor_lines": parsing.audit_factor_lines,
    "find_degenerate_vectors": parsing.find_degenerate_vectors,
    "normalize_feature_dictionary": parsing.normalize_feature_dictionary,
    "duplicate_feature_lines": parsing.duplicate_feature_lines,
    "side_coverage_report": parsing.side_coverage_report,
    "unmatched_feature_new_items": parsing.unmatched_feature_new_items,
    "feature_document_frequency": parsing.feature_document_frequency,
    "seed_buckets": clusters.seed_buckets,
    "content_bucket_centroids": clusters.content_bucket_centroids,
    "taste_bucket_centroids": clusters.taste_bucket_centroids,
    "sparse_distances": clusters.sparse_distances,
    "dense_distances_cosine": clusters.dense_distances_cosine,
    "dense_distances_squared_product": clusters.dense_distances_squared_product,
    "assign_content_items": clusters.assign_content_items,
    "assign_taste_items": clusters.assign_taste_items,
    "assign_taste_items_squared_product": clusters.assign_taste_items_squared_product,
    "cluster_member_lists": clusters.cluster_member_lists,
    "describe_content_clusters": clusters.describe_content_clusters,
    "jaccard_cluster_distances": scoring.jaccard_cluster_distances,
    "link_clusters": scoring.link_clusters,
    "taste_audiences": scoring.taste_audiences,
    "match_new_items": scoring.match_new_items,
    "content_audiences": scoring.content_audiences,
    "recommend_new_items": scoring.recommend_new_items,
    "recommend_new_items_squared_product": scoring.recommend_new_items_squared_product,
    "score_cv_items": scoring.score_cv_items,
    "ranked_audiences": scoring.ranked_audiences,
    "similar_known_items": scoring.similar_known_items,
    "because_you_liked": content_rules.because_you_liked,
    "audience_lists": scoring.audience_lists,
    "new_items_per_cluster": scoring.new_items_per_cluster,
    "write_recommendation_text": scoring.write_recommendation_text,
    "model_roundtrip": scoring.model_roundtrip,
    "taste_audience_sizes": scoring.taste_audience_sizes,
    "user_best_taste_cluster": scoring.user_best_taste_cluster,
    "cluster_link_report": scoring.cluster_link_report,
    "recommendation_counts_per_user": scoring.recommendation_counts_per_user,
    "threshold_sensitivity": scoring.threshold_sensitivity,
    "new_item_reach": scoring.new_item_reach,
    "merge_ratings_latest": ratings.merge_ratings_latest,
    "top_items_by_raters": ratings.top_items_by_raters,
    "hot_key_report": ratings.hot_key_report,
    "user_rating_profile": ratings.user_rating_profile,
    "late_ratings_report": ratings.late_ratings_report,
    "orphan_ratings": ratings.orphan_ratings,
    "rating_rmse": ratings.rating_rmse,
    "evaluate_recommendations_per_item": evaluation.evaluate_recommendations_per_item,
    "evaluate_recommendations_overall": evaluation.evaluate_recommendations_overall,
    "stream_ratings_upsert": stream_ratings.stream_ratings_upsert,
    "daily_item_rating_counts": stream_ratings.daily_item_rating_counts,
}


def test_every_reference_query_has_a_job():
    assert set(oracles.ORACLES) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small_dir, name):
    got, expected, bad = diff(JOBS[name](spark, small_dir), small_dir, oracles.ORACLES[name])
    assert not bad, bad
    assert got == expected


@pytest.mark.parametrize("name", ["recommend_new_items", "merge_ratings_latest", "daily_item_rating_counts",
                                  "parse_feature_lines", "audit_factor_lines"])
def test_matches_reference_sql_on_repeated_and_null_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    import os

    if not os.path.isdir(odd):
        pytest.skip("no folder of odd rows")
    got, expected, bad = diff(JOBS[name](spark, odd), odd, oracles.ORACLES[name])
    assert not bad, bad
