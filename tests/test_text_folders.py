"""Raw text folders in, recommendation text out, on the pipeline that is small enough to work out by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from coldstart import __main__ as command
from coldstart.plans import evaluation, parsing, training
from coldstart.session import job_dir
from tests.test_small_pipeline import EXPECTED, FEATURES, ITEM_VECTORS, PARAMS, USER_VECTORS


def _write(folder: Path, lines: list[str]) -> None:
    """The lines over two files."""
    folder.mkdir(parents=True)
    for n in range(2):
        (folder / f"part-{n}").write_text("".join(f"{line}\n" for line in lines[n::2]))


@pytest.fixture()
def folders(scratch) -> dict[str, str]:
    # The corrupt lines ("x", a vector of "abc", an empty one) are made up for the test.
    root = Path(scratch)
    _write(root / "train/features", [line for batch, line in FEATURES if batch == "train"] + ["x,1", ""])
    _write(root / "new/features", [line for batch, line in FEATURES if batch == "test"] + ["11,2,1"])
    _write(root / "train/V", [f"V,{d + 1},{i},{v[d]}" for i, v in ITEM_VECTORS.items() for d in range(2)] + ["E,-1,4,1.5"])
    _write(root / "train/U", [f"U,{u},{d + 1},{v[d]}" for u, v in USER_VECTORS.items() for d in range(2)] + ["U,9,1,abc"])
    return {"train": f"{root}/train", "test": f"{root}/new"}


def test_folders_hold_what_the_lines_say(spark, folders):
    rows = {(r.folder, r.id): (r.features, r.vector) for r in parsing.load_text_folders(spark, folders, PARAMS).collect()}
    assert len(rows) == 4 + 3 + len(ITEM_VECTORS) + len(USER_VECTORS)
    assert rows["train/features", 3] == ([1, 2, 5], None)
    assert rows["test/features", 11] == ([1, 2], None)
    assert rows["train/V", 5] == (None, [2.0, 0.0])
    assert rows["train/U", 4] == (None, [-1.0, -1.0])
    home = job_dir(spark, "load_text_folders", *sorted(folders.items())) + "/quarantine"
    bad = {name: {(r.line, r.reason) for r in spark.read.parquet(f"{home}/{name}").collect()}
           for name in ("feature_lines", "user_factor_lines")}
    assert bad == {"feature_lines": {("x,1", "not an integer"), ("", "no fields")}, "user_factor_lines": {("U,9,1,abc", "bad value")}}


def test_recommendation_text_from_folders(spark, folders, scratch):
    expected = {f"{item}\t{', '.join(map(str, users))}" for item, users in EXPECTED["cosine"].items()}
    for _ in range(2):
        lines = training.recommend_from_folders(spark, folders["train"], folders["test"], f"{scratch}/out", PARAMS)
        assert sorted(r.line for r in lines.collect()) == sorted(expected)


def test_one_command_evaluates_the_ratings_of_a_folder(spark, folders, scratch):
    offered = EXPECTED["cosine"]
    item, users = next((i, u) for i, u in offered.items() if u)
    # Ratings made up for the test: one hit, one like of an item without features, one dislike and corrupt lines.
    _write(Path(folders["test"], "ratings"), [f"{users[0]},{item},0.5", f" {users[0]} , {item}, -1e-3", "7,99,1", f"8,{item},-1", "1,2", "a,1,1", ""])
    command.main(["evaluate", folders["train"], folders["test"], f"{scratch}/scores"])
    rows = {r.item_id: r for r in spark.read.parquet(f"{scratch}/scores").collect()}
    assert tuple(rows[99])[1:] == (0, 1, 0, None, 0.0, None)
    scored = {r.item_id: r for r in evaluation.evaluate_from_folders(spark, folders["train"], folders["test"], PARAMS).collect()}
    share = 1 / len(users)
    assert tuple(scored[item])[1:] == (len(users), 1, 1, share, 1.0, pytest.approx(2 * share / (share + 1)))
    assert set(rows) == {int(line.split(",")[0]) for batch, line in FEATURES if batch == "test" and line.split(",")[1:] != [""]} | {99}
