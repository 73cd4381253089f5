"""Users' vectors and offers after a stream of ratings, against a plain solution of the whole log."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from coldstart.params import DEFAULT
from coldstart.plans.inputs import TEST, Inputs
from coldstart.plans.model import single_pass_model
from coldstart.plans.ratings import latest_ratings
from coldstart.plans.scoring import score
from coldstart.streaming.user_offers import refresh_offers, refresh_user_offers


def test_offers_follow_the_ratings_across_restarts(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    log = inputs.ratings()
    model = single_pass_model(inputs, DEFAULT).save(f"{scratch}/model")
    # Late, repeated and superseded ratings fall into either file; the query ends after the first.
    parts = log.withColumn("_p", F.pmod(F.xxhash64("loaded_at"), F.lit(2)))
    for p in (1, 0):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        state = refresh_offers(spark, f"{scratch}/log", model, inputs, f"{scratch}/state")

    old = {r.user_id: np.array(r.vector) for r in inputs.user_vectors().collect()}
    items = {r.item_id: np.array(r.vector) for r in inputs.item_vectors().collect()}
    rated: dict = {}
    for r in latest_ratings(log).where("split = 'train'").collect():
        if r.item_id in items and np.isfinite(r.rating):
            rated.setdefault(r.user_id, []).append((items[r.item_id], r.rating))
    expected = dict(old)
    for user, own in rated.items():
        v, was = np.array([x for x, _ in own]), old.get(user, np.zeros(10))
        expected[user] = np.linalg.lstsq(np.vstack([v, np.eye(10)]), np.concatenate([[r for _, r in own], was]), rcond=None)[0]
    got = {r.user_id: r.vector for r in state.vectors.read(spark).collect()}
    assert set(got) == set(expected) and all(np.allclose(got[u], expected[u], atol=1e-8) for u in expected)

    users = spark.createDataFrame([(u, v.tolist()) for u, v in expected.items()], "user_id long, vector array<double>")
    whole = {tuple(r) for r in score(model, inputs.feature_sets(TEST), users, DEFAULT).recommendations.collect()}
    offers = [tuple(r) for r in state.offers.read(spark).collect()]
    before = {tuple(r) for r in score(model, inputs.feature_sets(TEST), inputs.user_vectors(), DEFAULT).recommendations.collect()}
    assert len(offers) == len(set(offers)) and set(offers) == whole
    assert before - whole and whole - before  # some offers were withdrawn and others made


def test_offers_from_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("feature_lines", "item_factor_lines", "user_factor_lines", "ratings"):
        Inputs(spark, small_dir).tables.read(name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    got, expected = (refresh_user_offers(spark, d).collect() for d in (scratch, small_dir))
    assert got and sorted(got) == sorted(expected)
