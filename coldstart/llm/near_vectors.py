"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Every vector is projected on many random directions. Two vectors of high cosine lie close to each other on almost all
of them, so a pair counts the directions on which one lies in the window around the other, and only pairs
that reach the count that true neighbours reach with near certainty are verified. The window of a single
direction holds a good part of all pairs, so vectors are first dealt into cells, each made of the rounded
values of several directions, and lie sorted by one more direction within a cell. Many such tables
make up for neighbours that a cell's border parts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.llm.components import connected_components
from coldstart.llm.lineage import few, settled

_GROUP = 1024  # rows of a cell compared in one piece; larger cells are compared piece by piece


@dataclass(frozen=True)
class VectorParams:
    """``missed`` is the greatest chance of missing a pair at exactly the least ``cosine``."""

    cosine: float = 0.98
    directions: int = 64
    missed: float = 1e-3
    seed: int = 9


@dataclass(frozen=True)
class Projections:
    """Directions, the tables of cells built on them, and the windows and count of a collision."""

    directions: np.ndarray
    members: np.ndarray
    offsets: np.ndarray
    cell_width: float
    window: float
    least_count: int
    seed: int

    @staticmethod
    def calibrated(size: int, rows: int, params: VectorParams) -> "Projections":
        """Cells fine enough that strangers rarely meet among ``rows``, and tables enough to miss few neighbours.

        On a random direction, two unit vectors of the least cosine differ by a normal variable of deviation
        ``sqrt(2 - 2 * cosine)``, unrelated ones by one of deviation ``sqrt(2)``.
        """
        near = math.sqrt(2 - 2 * params.cosine)
        width = 6 * near
        together = lambda s: math.erf(width / s / math.sqrt(2)) - s / width * math.sqrt(2 / math.pi) * (1 - math.exp(-width**2 / 2 / s**2))
        depth = min(max(4, math.ceil(math.log(max(rows, 2)) / -math.log(together(math.sqrt(2))))), params.directions // 2)
        tables = math.ceil(math.log(params.missed / 4) / math.log(1 - together(near) ** depth))
        inside = math.erf(math.sqrt(2))  # within two deviations
        chances = [math.comb(params.directions, k) * inside**k * (1 - inside) ** (params.directions - k) for k in range(params.directions + 1)]
        count = next(k for k in range(params.directions, -1, -1) if sum(chances[k:]) >= 1 - params.missed / 4)
        rng = np.random.default_rng(params.seed)
        return Projections(
            rng.standard_normal((size, params.directions)), np.array([rng.permutation(params.directions)[:depth] for _ in range(tables)]),
            rng.uniform(0, width, (tables, depth)), width, 2 * near, count, params.seed)

    def of(self, unit: np.ndarray) -> np.ndarray:
        return (unit @ self.directions).astype(np.float32)

    def cells(self, values: np.ndarray) -> np.ndarray:
        """One 64-bit cell name per vector and table."""
        places = np.floor((values[:, self.members] + self.offsets) / self.cell_width).astype(np.int64)
        weights = np.random.default_rng(self.seed + 1).integers(1, 2**62, places.shape[1:], dtype=np.int64) | 1
        return (places * weights).sum(axis=2)


def near_vectors(vectors: DataFrame, params: VectorParams = VectorParams()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of the same label are linked if their cosine is at least ``params.cosine``. ``n_links`` counts the
    others linked directly, ``component_id`` is the smallest ``vec_id`` that links reach, and the vector of that
    id is ``kept``. Vectors that are null, empty, zero or not finite, and those without a label, have no link.
    Equal vectors are compared once. A null ``vec_id`` has no link either and is not kept.
    """
    number = F.transform("embedding", lambda v: v.cast("double"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("embedding", lambda v: v != 0))
    valid = vectors.where(sound).select("vec_id", "label", number.alias("x"))
    copies = settled(valid.groupBy("label", "x").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    found = None
    for (size,) in copies.select(F.size("x")).distinct().collect():
        part = _linked(copies.where(F.size("x") == size), size, params)
        found = part if found is None else found.union(part)
    ids = vectors.select("vec_id")
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.col("vec_id").isNotNull().alias("kept"))
    found = settled(found)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = copies.join(links, "node", "left").join(classes, "node", "left").where(F.col("links").isNotNull() | (F.col("copies") > 1))
    per_copy = settled(nodes.select("label", "x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                    F.coalesce("component", "node").alias("component_id")))
    per_id = settled(valid.join(per_copy, ["label", "x"]).select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"]))
    return ids.join(few(per_id), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))


def _linked(copies: DataFrame, size: int, params: VectorParams) -> DataFrame:
    """``node, links, root``: partial counts of a vector's links, and another node in its component."""
    largest = copies.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    shared = copies.sparkSession.sparkContext.broadcast(Projections.calibrated(size, largest, params))

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, size)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
            values = shared.value.of(x)
            cells = shared.value.cells(values)
            rows = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), batch.column("label"), rows(x), rows(values), pa.array(list(cells))],
                names=["node", "copies", "label", "unit", "projected", "cells"])

    rows = settled(copies.select("node", "copies", "label", "x").mapInArrow(
        project, f"node long, copies long, label {copies.schema['label'].dataType.simpleString()}, unit binary, projected binary, cells array<long>"))
    placed = rows.select("node", "label", F.posexplode("cells").alias("table", "cell"))
    crowded = placed.groupBy("label", "table", "cell").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / _GROUP).cast("int")
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    every = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.struct(
        F.least(other, "piece").alias("i"), F.greatest(other, "piece").alias("j")))
    dealt = (placed.join(crowded, ["label", "table", "cell"]).withColumn("pieces", pieces).withColumn("piece", piece)
             .withColumn("meet", F.explode(every))
             .select("node", "table", "piece", (F.col("meet.i") != F.col("meet.j")).alias("across"),
                     F.xxhash64("label", "table", "cell", "meet").alias("group")))

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if not held.num_rows:
                continue
            group = held.column("group").to_numpy()
            start = int(np.searchsorted(group, group[-1]))
            if start:
                yield from _links_within(held.slice(0, start), size, shared.value, params.cosine)
                held = held.slice(start)
        if held is not None and held.num_rows:
            yield from _links_within(held, size, shared.value, params.cosine)

    return dealt.join(rows.drop("label"), "node").repartition("group").sortWithinPartitions("group").mapInArrow(
        compare, "node long, links long, root long")


def _links_within(table: pa.Table, size: int, known: Projections, least: float):
    """Links among the rows of each group, each pair counted in the first table where it meets."""
    column = lambda name: table.column(name).to_numpy()
    stacked = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind).reshape(table.num_rows, -1)
    projected, turn = stacked("projected", np.float32), column("table")
    along = projected[np.arange(len(turn)), turn % projected.shape[1]]
    order = np.lexsort((along, column("group")))
    group, along, turn, node, copies, piece, across = (a[order] for a in (
        column("group"), along, turn, column("node"), column("copies"), column("piece"), column("across")))
    projected, unit = projected[order], stacked("unit", np.float64)[order]
    cells = np.stack(table.column("cells").to_pylist())[order]
    width = 3 * known.window  # six deviations: the sorted order ends the search and loses nobody
    lefts, rights = [], []
    for step in range(1, len(node)):
        a = np.flatnonzero((group[step:] == group[:-step]) & (along[step:] - along[:-step] <= width))
        if not len(a):
            break
        a = a[~across[a] | (piece[a] != piece[a + step])]
        for at in range(0, len(a), 65536):
            i = a[at:at + 65536]
            i = i[(np.abs(projected[i] - projected[i + step]) <= known.window).sum(axis=1) >= known.least_count]
            i = i[(unit[i] * unit[i + step]).sum(axis=1) >= least]
            met = (cells[i] == cells[i + step]) & (np.arange(cells.shape[1]) < turn[i, None])
            i = i[~met.any(axis=1)]
            lefts.append(i), rights.append(i + step)
    if not lefts or not sum(map(len, lefts)):
        return
    left, right = np.concatenate(lefts), np.concatenate(rights)
    links = np.zeros(len(node), dtype=np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    root = np.arange(len(node))
    while True:
        least_root = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least_root), np.minimum.at(new, right, least_root)
        new = new[new]
        if (new == root).all():
            break
        root = new
    some = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays([pa.array(v) for v in (node[some], links[some], node[root[some]])], names=["node", "links", "root"])
