"""Sketch error bounds, streaming-equals-batch, threshold tuning and factorisation accuracy."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from coldstart.params import DEFAULT
from coldstart.plans import evaluation, ratings, scoring
from coldstart.plans.inputs import CV, Inputs
from coldstart.plans.model import single_pass_model
from coldstart.plans.scoring import score
from coldstart.streaming import new_items
from coldstart.streaming.ratings import daily_counts, daily_item_rating_counts, stream_ratings_upsert, upsert_ratings


def test_distinct_raters_estimate_within_bound(spark, medium_dir):
    est = {r.item_id: r.raters for r in ratings.approx_distinct_raters_per_item(spark, medium_dir).collect()}
    exact = {r.item_id: r.n for r in Inputs(spark, medium_dir).ratings().groupBy("item_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[i] - n) <= 0.05 * n + 2 for i, n in exact.items())


def test_rating_quartiles_within_rank_bound(spark, medium_dir):
    got = {r.item_id: r for r in ratings.approx_rating_quantiles_per_item(spark, medium_dir).collect()}
    values = {}
    for r in ratings.latest_ratings(Inputs(spark, medium_dir).ratings()).select("item_id", "rating").collect():
        values.setdefault(r.item_id, []).append(r.rating)
    assert set(got) == set(values)
    for item, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[item].n == n
        for q, v in ((0.25, got[item].q25), (0.5, got[item].q50), (0.75, got[item].q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


LOG = "user_id bigint, item_id bigint, rating double, split string, rated_at timestamp, loaded_at timestamp"


def _rating(user, item, rated, loaded, rating=1.0):
    at = lambda text: None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return user, item, rating, "train", at(rated), at(loaded)


def test_streamed_ratings_equal_the_batch_merge_across_restarts(spark, small_dir, scratch):
    source, table, checkpoint = f"{scratch}/log", f"{scratch}/current", f"{scratch}/checkpoint"
    log = Inputs(spark, small_dir).ratings()
    parts = log.withColumn("_p", F.pmod(F.xxhash64("user_id", "item_id", "loaded_at"), F.lit(3)))
    for p in range(3):  # the query ends after each arrival and starts again for the next
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(source)
        again = upsert_ratings(spark, source, table, checkpoint, max_files_per_trigger=1)
    expected = ratings.latest_ratings(log)
    cols = ["user_id", "item_id", "split", "rating", "rated_at", "loaded_at"]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


def test_daily_counts_take_rows_of_any_lateness_and_survive_a_new_checkpoint(spark, scratch):
    # Made-up ratings: the second file brings a row a year late, the third comes through a new checkpoint.
    files = [[_rating(1, 7, "2006-06-01T00:00", "2006-06-01T01:00"), _rating(1, 7, "2006-06-01T23:59", "2006-06-02T01:00")],
             [_rating(2, 7, "2005-05-31T00:30", "2006-06-03T00:00"), _rating(2, 7, None, "2006-06-03T00:00")],
             [_rating(3, 7, "2006-06-01T12:00", "2006-06-04T00:00", None)]]
    table = f"{scratch}/daily"
    for n, rows in enumerate(files):
        source = f"{scratch}/log{n // 2}"
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(source)
        got = daily_counts(spark, source, table, f"{scratch}/checkpoint{n // 2}")
    assert sorted((str(r.day), r.rows, r.raters, r.rating_sum) for r in got.collect()) == [
        ("2005-05-31", 1, 1, 1.0), ("2006-06-01", 3, 2, 2.0)]


def test_days_are_utc_in_any_session(spark, small_dir):
    expected = sorted(map(tuple, ratings.late_ratings_report(spark, small_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, ratings.late_ratings_report(spark, small_dir).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_counts_stream_equals_batch(spark, small_dir, scratch):
    got = daily_counts(spark, f"{small_dir}/ratings.parquet", f"{scratch}/daily", f"{scratch}/ck")
    log = Inputs(spark, small_dir).ratings().where(F.col("rated_at").isNotNull())
    expected = log.groupBy("item_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("raters"))
    assert sorted(map(tuple, got.select("item_id", "day", "rows", "raters").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_daily_counts_of_a_table_stored_as_a_folder(spark, small_dir, scratch):
    Inputs(spark, small_dir).ratings().repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    one, many = (daily_item_rating_counts(spark, d).select("item_id", "day", "rows", "raters") for d in (small_dir, scratch))
    assert many.count() and sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_streamed_ratings_of_a_table_stored_as_a_folder(spark, small_dir, scratch):
    Inputs(spark, small_dir).ratings().repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    got = stream_ratings_upsert(spark, scratch)
    expected = ratings.merge_ratings_latest(spark, small_dir).select(*got.columns)
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()


def test_streamed_new_items_equal_batch_scoring(spark, small_dir):
    got = {tuple(r) for r in new_items.stream_new_item_recommendations(spark, small_dir).collect()}
    test = scoring.recommend_new_items(spark, small_dir)
    cv = scoring.score_cv_items(spark, small_dir)
    assert got == {tuple(r) for r in test.unionByName(cv).collect()}


def test_streamed_new_items_of_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("feature_lines", "item_factor_lines", "user_factor_lines"):
        Inputs(spark, small_dir).tables.read(name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    got, expected = (new_items.stream_new_item_recommendations(spark, d).collect() for d in (scratch, small_dir))
    assert got and sorted(got) == sorted(expected)


def test_tuning_grid_agrees_with_direct_scoring(spark, small_dir):
    grid = evaluation.tune_thresholds_on_cv(spark, small_dir).collect()
    assert len(grid) == 80 and sum(r.best for r in grid) == 1
    inputs = Inputs(spark, small_dir)
    model = single_pass_model(inputs, DEFAULT)
    liked = {tuple(r) for r in evaluation.liked_pairs(inputs.ratings(), CV).collect()}
    for point in [(1.0, 1.0, 0.0), (1.05, 1.05, 0.2), (1.25, 1.1, 0.5)]:
        recs = score(model, inputs.feature_sets(CV), inputs.user_vectors(), DEFAULT, *point).recommendations
        pairs = {(r.item_id, r.user_id) for r in recs.collect()}
        hits = len(pairs & liked)
        row = next(r for r in grid if (r.match_ratio, r.link_ratio, r.min_score) == point)
        precision = hits / len(pairs) if pairs else None
        assert row.precision == pytest.approx(precision)
    best = max(grid, key=lambda r: (r.f1 if r.f1 is not None else -1, -r.match_ratio, -r.link_ratio, r.min_score))
    assert best.best


def test_factorisation_fits_held_in_ratings(spark, small_dir):
    factors = ratings.factorize_ratings(spark, small_dir)
    u = factors.where("side = 'U'").select(F.col("id").alias("user_id"), F.col("vector").alias("u"))
    v = factors.where("side = 'V'").select(F.col("id").alias("item_id"), F.col("vector").alias("v"))
    current = ratings.latest_ratings(Inputs(spark, small_dir).ratings()).where("split = 'train'")
    err = current.join(u, "user_id").join(v, "item_id").select(
        (F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x) - F.col("rating"))
        .alias("e"), "rating")
    stats = err.agg(F.avg(F.col("e") ** 2).alias("mse"), F.avg(F.col("rating") ** 2).alias("zero_mse")).first()
    assert stats.mse < stats.zero_mse


def test_factorisation_predicts_held_out_ratings_of_a_low_rank_matrix(spark):
    # Made-up ratings for the test: an exact rank-2 matrix over 60 users and 40 items, one fifth held out.
    users = {u: (math.sin(u), math.cos(2 * u)) for u in range(60)}
    items = {i: (math.cos(3 * i), math.sin(i)) for i in range(40)}
    rows = [(10**10 + u, 7 * i, users[u][0] * items[i][0] + users[u][1] * items[i][1]) for u in users for i in items]
    held = {(u, i) for (u, i, _) in rows if (u * 31 + i) % 5 == 0}
    fit_rows = spark.createDataFrame([r for r in rows if (r[0], r[1]) not in held], "user_id bigint, item_id bigint, rating double")
    factors = {(r.side, r.id): r.vector for r in ratings.factorize(fit_rows).collect()}
    errors, baseline = [], []
    for u, i, rating in rows:
        if (u, i) in held and ("U", u) in factors and ("V", i) in factors:
            prediction = sum(a * b for a, b in zip(factors[("U", u)], factors[("V", i)]))
            errors.append((prediction - rating) ** 2)
            baseline.append(rating ** 2)
    assert len(errors) > 0.9 * len(held)
    assert sum(errors) < 0.25 * sum(baseline)


def test_factorisation_removes_the_files_of_its_earlier_rounds(spark):
    # Made-up ratings for the test.
    rows = spark.range(4000).selectExpr("id % 200 AS user_id", "id % 37 AS item_id", "sin(id) AS rating")
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name and name.endswith(".data")}
    before = shuffled()
    ratings.factorize(rows, max_iter=20).count()
    assert len(shuffled() - before) < 200  # each of the 20 rounds writes 20


def test_factorisation_reads_its_ratings_once(spark):
    # Made-up ratings for the test.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(600).selectExpr("id % 60 AS user_id", "id % 37 AS item_id", "sin(id) AS rating")
    ratings.factorize(rows.mapInArrow(counted, rows.schema), max_iter=1).count()
    assert read.value == 600
