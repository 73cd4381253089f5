"""Writers never remove anything, plain readers get the latest complete output, and text has the documented format."""

from __future__ import annotations

from pathlib import Path

from coldstart.plans.model import PARTS, Model
from coldstart.sources.sinks import add_files, current_version, make_current, replace_table, write_once, write_recommendation_text


def test_other_files_of_the_folder_stay(spark, scratch):
    kept = Path(scratch, "keep.txt")
    kept.write_text("not a table")
    assert replace_table(spark.range(3), scratch).count() == 3
    assert kept.read_text() == "not a table"


def test_a_new_version_takes_the_place_of_the_old_one(spark, scratch):
    path = f"{scratch}/t"
    old = replace_table(spark.range(3), path)
    assert replace_table(spark.range(5), path).count() == 5
    assert spark.read.parquet(path).count() == 5
    assert old.count() == 3


def test_a_half_written_version_is_passed_over(spark, scratch):
    path = f"{scratch}/t"
    assert current_version(spark, path) is None
    spark.range(2).write.parquet(f"{path}/version=000000")
    Path(path, "version=000000", "_SUCCESS").unlink()  # as a crash leaves it
    assert current_version(spark, path) is None
    assert write_once(spark.range(4), path).count() == 4
    assert write_once(spark.range(9), path).count() == 4


def test_text_export_has_each_run_s_lines_only(spark, scratch):
    lists = spark.createDataFrame([(11, [3, 1]), (12, [])], "item_id bigint, users array<bigint>")
    path = f"{scratch}/text"
    write_recommendation_text(lists, path)
    rows = write_recommendation_text(lists, path).collect()
    assert sorted((r.item_id, r.line) for r in rows) == [(11, "11\t1, 3"), (12, "12\t")]
    assert spark.read.text(path).count() == 2
    # A run that ends before its files are named leaves the earlier lines.
    add_files(spark, path, spark.createDataFrame([("half",)], "line string").write.text)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["11\t1, 3", "12\t"]
    write_recommendation_text(lists.where("item_id = 12"), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["12\t"]
    write_recommendation_text(lists.where("false"), path)
    assert spark.read.text(path).count() == 0


def test_a_saved_model_is_one_copy_and_survives_a_crash(spark, scratch):
    path = f"{scratch}/model"
    model = lambda n: Model(*(spark.range(n).withColumnRenamed("id", name) for name in PARTS))
    counts = lambda m: [getattr(m, name).count() for name in PARTS]
    assert Model.load(spark, path) is None
    model(3).save(path)
    assert counts(model(4).save(path)) == counts(Model.load(spark, path)) == [4] * 4
    assert all(spark.read.parquet(f"{path}/{name}").count() == 4 for name in PARTS)
    # A run that ends after it switched the first table only.
    make_current(spark, f"{path}/{PARTS[0]}", add_files(spark, f"{path}/{PARTS[0]}", spark.range(9).write.parquet))
    assert counts(Model.load(spark, path)) == [4] * 4
    model(5).save(path)
    assert counts(Model.load(spark, path)) == [5] * 4
