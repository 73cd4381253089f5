"""Writers of tables and text, and of the steps of a run.

An output folder holds what its last complete run wrote, for every Spark reader, though nothing that an earlier run or
somebody else wrote is removed. A small file names the current files: the log that Spark's own file sink keeps in
``_spark_metadata`` and that all Spark readers of a folder go by. It is put in place by one rename, once the files are
there, so a crash before leaves the earlier output current. Files no longer named are left for the owner of the
folder to expire.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed Spark output (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def commit(spark: SparkSession, path: str) -> None:
    """Marks a folder of several tables as complete, as Spark marks each table."""
    fs, p = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(p, True).close()


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small new file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table of several files."""
    fs, p = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def content_state(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and change times of all files under ``paths``: it differs once any of them was changed."""
    found = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        files = fs.listFiles(p, True) if fs.exists(p) else None
        while files is not None and files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in list_children(spark, path) if re.fullmatch(r"version=\d{6}", n))


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder under ``path`` for its next version, numbered after all others, complete or not."""
    used = _versions(spark, path)
    return f"{path.rstrip('/')}/version={int(used[-1][8:]) + 1 if used else 0:06d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version under ``path``; None if there is none."""
    folders = (f"{path.rstrip('/')}/{name}" for name in reversed(_versions(spark, path)))
    return next((f for f in folders if is_complete(spark, f)), None)


_LISTS = "_spark_metadata"
_EVERY = 10  # Spark reads lists of this spacing as complete ones, which need none before them


def listings(spark: SparkSession, path: str) -> set[int]:
    """Numbers of the lists of current files that the folder has had, the last of which counts."""
    found = (re.fullmatch(r"(\d+)\.compact", name) for name in list_children(spark, f"{path}/{_LISTS}"))
    return {int(m[1]) for m in found if m}


def add_files(spark: SparkSession, path: str, write: Callable[[str], None]) -> list[str]:
    """Puts the files that ``write(folder)`` makes into ``path``, where no reader sees them yet; returns their entries."""
    made = f"{path}/_new-{uuid.uuid4().hex}"
    write(made)
    fs, folder = _fs_path(spark, made)
    new_path, entries = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, []
    for part in fs.listStatus(folder):
        if not part.getPath().getName().startswith("part-"):
            continue
        target = new_path(folder.getParent(), part.getPath().getName())
        if not fs.rename(part.getPath(), target):
            raise OSError(f"cannot move {part.getPath()} to {target}")
        at = fs.getFileStatus(target)
        entries.append(json.dumps({
            "path": at.getPath().toUri().toString(), "size": at.getLen(), "isDir": False, "modificationTime": at.getModificationTime(),
            "blockReplication": at.getReplication(), "blockSize": at.getBlockSize(), "action": "add"}))
    remove_own(spark, made)
    return entries


def following(numbers: set[int]) -> int:
    """The number of the list after these."""
    return max(numbers, default=-1) + _EVERY


def make_current(spark: SparkSession, path: str, entries: list[str], number: int | None = None) -> None:
    """Names the files of ``entries`` as all that the folder holds."""
    number = following(listings(spark, path)) if number is None else number
    fs, draft = _fs_path(spark, f"{path}/{_LISTS}/.{uuid.uuid4().hex}")
    write_file(spark, str(draft), "\n".join(["v1", *entries]))
    if not fs.rename(draft, _fs_path(spark, f"{path}/{_LISTS}/{number}.compact")[1]):
        raise OSError(f"another run has just written {path}")


def listed_files(spark: SparkSession, path: str, number: int) -> list[str]:
    """The files that a list names."""
    fs, p = _fs_path(spark, f"{path}/{_LISTS}/{number}.compact")
    stream = fs.open(p)
    lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")[1:]
    stream.close()
    return [json.loads(line)["path"] for line in lines]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as the table under ``path``, in place of what Spark read there before, and reads it back."""
    spark, path = df.sparkSession, path.rstrip("/")
    make_current(spark, path, add_files(spark, path, df.write.parquet))
    return spark.read.parquet(path)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Writes the only column of ``lines`` as text under ``path``, in place of what Spark read there before."""
    spark, path = lines.sparkSession, path.rstrip("/")
    make_current(spark, path, add_files(spark, path, lines.write.text))
    return spark.read.text(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` under ``path`` unless a complete copy is already there, and reads it back.

    Used for work identified by a run and step, such as a training round: a retry after a crash finds the
    complete copy and reuses it; a partly written one is passed over.
    """
    spark = df.sparkSession
    done = current_version(spark, path)
    if not done:
        done = next_version(spark, path)
        df.write.parquet(done)
    return spark.read.parquet(done)


def recommendation_lines(lists: DataFrame) -> DataFrame:
    """``item_id, line`` where line is ``item<TAB>u1, u2, ...`` with users ascending (just ``item<TAB>`` if none)."""
    return lists.select(
        "item_id",
        F.concat(
            F.col("item_id").cast("string"),
            F.lit("\t"),
            F.array_join(F.transform(F.array_sort("users"), lambda u: u.cast("string")), ", "),
        ).alias("line"),
    )


def write_recommendation_text(lists: DataFrame, path: str) -> DataFrame:
    """Exports one text line per item (no header, no quoting) under ``path``, in place of earlier lines.

    Returns the written lines as ``item_id, line``.
    """
    return write_lines(recommendation_lines(lists).select("line"), path).select(
        F.split("value", "\t")[0].cast("long").alias("item_id"), F.col("value").alias("line"))
