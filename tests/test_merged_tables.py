"""Tables merged by bucket: only touched buckets are rewritten, and replays and restarts change nothing."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from coldstart.plans.scoring import RecommendationTable, merge_by_item
from coldstart.streaming.merged_tables import MergedTable


def _table(path, buckets=16):
    total = lambda stored, batch: stored.unionByName(batch).groupBy("id").agg(F.sum("n").alias("n"))
    return MergedTable(path, "id long, n long", ["id"], total, buckets)


def _rows(df):
    return dict(tuple(r) for r in df.collect())


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch):
    batch = lambda ids: spark.createDataFrame([(i, 1) for i in ids], "id long, n long")
    table = _table(f"{scratch}/t")
    table.apply(batch(range(500)), 0, "s")
    before = table.places(spark)
    assert len(before) == 16
    files = {str(p): p.stat().st_mtime_ns for p in Path(scratch, "t").rglob("*.parquet")}
    table.apply(batch([3, 4]), 1, "s")
    after = table.places(spark)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert all(Path(p).stat().st_mtime_ns == t for p, t in files.items())  # files still read are never touched
    # The same batch again, and a restart with another number of buckets in mind.
    table.apply(batch([3, 4]), 1, "s")
    restarted = _table(f"{scratch}/t", buckets=5)
    restarted.apply(batch([4]), 2, "s")
    restarted.apply(batch([600]), 0, "another stream")
    assert _rows(restarted.read(spark)) == {i: 1 for i in range(500)} | {3: 2, 4: 3, 600: 1}


def test_a_half_written_merge_is_passed_over(spark, scratch):
    table = _table(f"{scratch}/t")
    assert table.read(spark).count() == 0
    table.apply(spark.createDataFrame([(1, 1)], "id long, n long"), 0)
    spark.createDataFrame([(1, 99)], "id long, n long").write.parquet(f"{scratch}/t/version=000000000001.batch=1.stream=/bucket=0")
    table.apply(spark.createDataFrame([(1, 1)], "id long, n long"), 1)
    assert _rows(table.read(spark)) == {1: 2}


def test_items_of_a_batch_lose_their_old_recommendations(spark, scratch):
    pairs = lambda *rows: spark.createDataFrame(list(rows), "item_id long, user_id long")
    table = RecommendationTable(f"{scratch}/r")
    table.upsert(pairs((1, 1), (1, 2), (2, 1)), 0)
    got = table.upsert(pairs((1, 3)), 1)
    assert {tuple(r) for r in got.collect()} == {(1, 3), (2, 1)}


def test_recommendations_of_a_small_batch_merge_without_comparing_the_stored_ones(spark):
    stored = spark.createDataFrame([(1, 5), (2, 5), (None, 5)], "item_id long, user_id long")
    incoming = spark.createDataFrame([(2, 6), (2, 6), (None, 5), (None, 7)], stored.schema)
    merged = merge_by_item(stored, incoming)
    assert sorted(merged.collect(), key=str) == sorted([(1, 5), (2, 6), (None, 5), (None, 7)], key=str)
    top = merged._jdf.queryExecution().optimizedPlan().nodeName()
    assert top == "Union"  # an aggregate here would shuffle the whole table
