"""Removal of lines that repeat across a corpus, exactly or but for one character.

Two lines are within one edit exactly if one is the other with a character deleted, or if deleting the character
at the same place makes them equal. So every line is known by its deletion neighbourhood, the hashes of all
variants with one character less, and equal variants meet in a join. The places of the deletions then
give the edit distance. Of all lines that are alike, the earliest stays.

Variants are many, so they are made only where they can matter: within one edit, two lines share their first or
their last half, and a line whose halves nobody shares has no such neighbour.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstart.llm.arrays import map_texts, mixed, without_lines
from coldstart.llm.lineage import few, few_numbers, row_key, settled

_RANDOM = np.random.default_rng(20240502)
_SALT = _RANDOM.integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
_FIRST, _LAST = 1, 2


def deletion_keys(line: str, halves: int = _FIRST | _LAST) -> np.ndarray:
    """Hash of the line, then of each variant with one character deleted, as signed 64-bit numbers.

    ``halves`` says which halves of the line a neighbour shares. Variants whose deletion lies in a shared half
    that cannot hold the edit are 0.
    """
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    n = len(codes)
    values = mixed(codes + _SALT[0])
    powers = np.multiply.accumulate(np.full(n + 1, _SALT[1], dtype=np.uint64))
    before = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[:n], dtype=np.uint64)])
    # Characters after the deleted one move one place ahead.
    ahead = np.concatenate([[np.uint64(0)], np.cumsum(values[1:] * powers[:n - 1], dtype=np.uint64)])
    without = before[:n] + (ahead[n - 1] - ahead[:n])
    keys = mixed(np.concatenate([before[n:], without]) ^ _SALT[2]).view(np.int64)
    place = np.arange(n)
    wanted = np.zeros(n, dtype=bool)
    if halves & _FIRST:
        wanted |= place >= n // 2
    if halves & _LAST:
        wanted |= place <= (n + 1) // 2
    keys[1:][~wanted] = 0
    return keys


def _half_keys(line: str) -> Column:
    """Hashes of the halves that a line has in common with any line within one edit: ``(key, half)``."""
    text, n = F.col(line), F.char_length(line)
    made = []
    for size in (F.floor(n / 2).cast("int"), F.floor((n + 1) / 2).cast("int")):
        made += [F.struct(F.xxhash64(F.lit(_FIRST), size, F.substring(text, F.lit(1), size)).alias("key"), F.lit(_FIRST).alias("half")),
                 F.struct(F.xxhash64(F.lit(_LAST), size, F.substring(text, n - size + 1, size)).alias("key"), F.lit(_LAST).alias("half"))]
    return F.array_distinct(F.array(*made))


def dedup_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """``docs(doc_id, text, ...)`` without lines that repeat an earlier one.

    Lines come in the order of ``doc_id`` (nulls last), then of the text. A line goes if an earlier line equals it, be
    that line kept itself or not, however short it is: menus and buttons are short. Of two lines of ``least_chars``
    characters or more, the later also goes if they are one inserted, deleted or replaced character apart; in shorter
    ones, such as numbers and names, one character may be all that matters. Blank lines stay. A document left without a word by
    this goes too; others, null and empty texts among them, keep all their columns, whatever these are called. Rows
    that repeat both id and text are treated as one document.
    """
    named = docs.select("doc_id", "text", F.struct(*docs.columns).alias("own"), row_key("doc_id", "text").alias("_row"))
    at = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "line_no")
    split = named.select("doc_id", "_row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"\S"))
    halves = F.when(F.char_length("line") >= least_chars, _half_keys("line"))
    lines = settled(split.select("_row", "line_no", at.alias("at"), F.xxhash64("line").alias("hash"), halves.alias("halves")))
    first = lines.groupBy("hash").agg(F.min("at").alias("at"), F.count("*").alias("times"))

    halves = lines.select("hash", F.explode("halves").alias("h")).select("hash", "h.key", "h.half")
    shared = halves.groupBy("key").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a <> b").select("key")
    likely = halves.join(shared, "key").groupBy("hash").agg(F.bit_or("half").alias("half"))
    wanted = settled(first.join(likely, "hash").select("hash", "at", "half"))
    near = settled(_near_earlier(named, wanted))

    gone = settled(first.join(near, "hash", "left").where(F.col("near") | (F.col("times") > 1)).select(
        "hash", F.col("at").alias("first"), F.coalesce("near", F.lit(False)).alias("near")))
    dropped = settled(lines.join(few(gone), "hash").where(F.col("near") | (F.col("at") != F.col("first"))).groupBy("_row").agg(
        F.collect_set("line_no").alias("_drop")))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("_drop")))
    return (
        named.join(few_numbers(dropped, F.size("_drop")), "_row", "left")
        .withColumn("text", text).where(F.col("_drop").isNull() | F.col("text").rlike(r"\S"))
        .select(*(F.col("text") if c.lower() == "text" else F.col("own").getField(c).alias(c) for c in docs.columns))
    )


def _near_earlier(named: DataFrame, wanted: DataFrame) -> DataFrame:
    """Hashes of the lines in ``wanted(hash, at, half)`` that an earlier one is exactly one edit away from."""
    places = settled(wanted.groupBy("at._row").agg(F.collect_list(F.struct("at", "hash", "half")).alias("lines")))
    texts = named.select("_row", "text").join(few_numbers(places, 10 * F.size("lines")), "_row").select(
        F.explode("lines").alias("l"), F.split("text", "\n").alias("all")).select(
        "l.hash", "l.at", F.concat(F.col("l.half").cast("string"), F.get("all", F.col("l.at.line_no"))).alias("line"))

    def keys(marked: list[bytes | None]) -> dict[str, list]:
        made = (m.decode("utf-8", "replace") for m in marked)
        return {"keys": [deletion_keys(m[1:], int(m[0])) for m in made]}

    placed = map_texts(texts, "line", keys, "keys array<bigint>").select(
        "hash", "at", F.posexplode("keys").alias("place", "key")).where("key <> 0 or place = 0")
    same, any_place = Window.partitionBy("key", "place"), Window.partitionBy("key")
    whole = F.min(F.when(F.col("place") == 0, F.col("at"))).over(any_place)
    shorter = F.min(F.when(F.col("place") > 0, F.col("at"))).over(any_place)
    earlier = F.when(F.col("place") == 0, shorter).otherwise(F.least(F.min("at").over(same), whole))
    return placed.withColumn("earlier", earlier).where(F.col("earlier") < F.col("at")).select("hash").distinct().withColumn(
        "near", F.lit(True))
