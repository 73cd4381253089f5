"""Shared fixtures: one local Spark session, the data folders, and builders of small text tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from coldstart.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    # Local runs have no cluster-wide checkpoint folder, so the session gets a fresh one of its own.
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("coldstart-tests", cores="4", checkpoint_dir=checkpoint, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))


def write_tables(spark, folder: str, feature_lines=(), item_lines=(), user_lines=(), ratings=None,
                 dictionary=None) -> str:
    """Writes small input tables in the layout the jobs read (one Parquet folder per table)."""
    feats = [(i, batch, f"{batch}/features/part-0", line) for i, (batch, line) in enumerate(feature_lines)]
    spark.createDataFrame(feats, "line_id bigint, batch string, file string, line string") \
        .write.parquet(f"{folder}/feature_lines.parquet")
    items = [(i, "train/V/part-0", line) for i, line in enumerate(item_lines)]
    spark.createDataFrame(items, "line_id bigint, file string, line string").write.parquet(
        f"{folder}/item_factor_lines.parquet")
    users = [(i, "train/U/part-0", line) for i, line in enumerate(user_lines)]
    spark.createDataFrame(users, "line_id bigint, file string, line string").write.parquet(
        f"{folder}/user_factor_lines.parquet")
    spark.createDataFrame(ratings or [], "user_id bigint, item_id bigint, rating double, split string, "
                                         "rated_at timestamp, loaded_at timestamp") \
        .write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame(dictionary or [(1, "genre", "Drama")], "feature_id int, kind string, name string") \
        .write.parquet(f"{folder}/feature_dictionary.parquet")
    return folder
