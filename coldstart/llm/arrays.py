"""Whole texts as numpy arrays: words, their hashes, and runs of words, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes that are not ASCII white space) of UTF-8 bytes."""
    solid = np.empty(len(data) + 2, dtype=bool)
    solid[0] = solid[-1] = False
    np.logical_not(SPACE[data], out=solid[1:-1])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    factors = _PLACE[place & 1023]
    if lengths.max() > 1024:
        far = np.flatnonzero(place >= 1024)
        factors[far] = mixed(place[far].astype(np.uint64)) | np.uint64(1)
    values = _BYTE[data[place + np.repeat(starts, lengths)]] * factors
    return mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total += words[i:i + count] * _PLACE[i]
    return mixed(total)


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places`` (from 0), in time that grows with the lines alone."""
    # The outer lambda holds the split lines, so that they are not split again for each one.
    rest = lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda i: F.get(lines, i)), "\n")
    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, text: str, function: Callable[..., dict[str, list]], schema: str, rows: int = 256,
              beside: Column | None = None) -> DataFrame:
    """Replaces column ``text`` by the columns that ``function`` makes of a list of UTF-8 texts.

    All other columns of ``df`` are kept, ahead of the new ones, but for those that a new one replaces by
    name. ``schema`` describes the new columns. ``function`` also takes the list of values of ``beside``, if given.
    """
    new = to_arrow_schema(StructType.fromDDL(schema))
    side, paired = free_name(df, "beside"), beside is not None
    if paired:
        df = df.withColumn(side, beside)
    replaced = {text.lower(), side, *(c.lower() for c in new.names)}
    kept = [c for c in df.columns if c.lower() not in replaced]
    whole = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                texts = part.column(text).cast(pa.large_binary()).to_pylist()
                made = function(texts, part.column(side).to_pylist()) if paired else function(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *(pa.array(made[f.name], f.type) for f in new)], names=[*kept, *new.names])
        # A Python worker outlives the task, and would keep the memory of its batches from others on the machine.
        batch = part = texts = made = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, whole)
