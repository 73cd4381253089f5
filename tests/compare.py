"""Helpers that compare a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from coldstart.sources.tables import NAMES, table_path


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows, cols: list[str], order: list[str], places: int = 6) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(_norm(r[i], places) for i in idx) for r in rows]
    return sorted(out, key=repr)


def diff(spark_df, base_dir: str, sql: str, places: int = 6) -> tuple[int, int, list]:
    """``(spark rows, oracle rows, first mismatches)`` after normalising both sides."""
    cols, rows = duckdb_rows(base_dir, sql)
    scols = spark_df.columns
    assert sorted(scols) == sorted(cols), (scols, cols)
    a = normalized([tuple(r) for r in spark_df.collect()], scols, sorted(cols), places)
    b = normalized(rows, cols, sorted(cols), places)
    sa, sb = set(a), set(b)
    bad = [("spark-only", r) for r in a if r not in sb][:3] + [("oracle-only", r) for r in b if r not in sa][:3]
    if not bad and len(a) != len(b):
        bad = [("multiplicity", len(a), len(b))]
    return len(a), len(b), bad
