"""Near-duplicate documents by order min-hashing.

A text is its sequence of five-word shingles, each labelled with its occurrence. A sketch picks the two labelled
shingles that come first in a random order and keeps them in the order of the text, so that equal sketches
speak for a small edit distance and not only for a shared vocabulary. Texts that share a sketch form a bucket.
Small buckets are compared whole. In large ones every member first meets a few central texts, which joins most
copies; members still in different classes are then compared with each other, block by block. Pairs are
verified by aligning their shingles within the band that the similarity allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.llm.arrays import map_texts, mixed, window_hashes, word_hashes, word_spans
from coldstart.llm.components import connected_components
from coldstart.llm.lineage import few, join_spread, settled

SMALL_BUCKET = 32  # so many texts or fewer are all compared with each other at once
BLOCK = 500  # texts of a large bucket that are compared as one side of a block
_RARE = 16  # shingles in fewer texts of a block are counted pair by pair, others by a matrix product


@dataclass(frozen=True)
class NearParams:
    """``similarity`` is the share of shingles, of all that either text has, that align in order.

    Texts just that similar share 15 of 24 sketches on average, and fewer than ``least_shared`` about once in
    five thousand pairs. ``leaders`` is how many texts of a large bucket every member is compared with first.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 24
    least_shared: int = 7
    leaders: int = 8
    seed: int = 3


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Hashes of the runs of ``size`` words of a whole text, in order; a shorter text is one run."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text, dtype=np.uint8)
    return window_hashes(word_hashes(data, *word_spans(data)), size)


def _name(runs: np.ndarray) -> int | None:
    """One number for a whole sequence of shingles; None for a text without a word."""
    if not len(runs):
        return None
    total = (runs * np.arange(1, 2 * len(runs), 2, dtype=np.uint64)).sum(keepdims=True)
    return int(mixed(total + np.uint64(len(runs))).view(np.int64)[0])


def sketches(runs: np.ndarray, params: NearParams = NearParams()) -> np.ndarray:
    """``params.sketches`` bucket keys of a text's shingles."""
    _, of, often = np.unique(runs, return_inverse=True, return_counts=True)
    if len(often) < len(runs):  # label each shingle with how often it came before
        order = np.argsort(of, kind="stable")
        before = np.arange(len(runs)) - np.repeat(np.cumsum(often) - often, often)
        runs = runs.copy()
        runs[order] += before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    orders = np.random.default_rng(params.seed).integers(1, 2**63, (2, params.sketches, 1), dtype=np.uint64)
    out = np.empty(params.sketches, dtype=np.uint64)
    step = max(1, 2_000_000 // len(runs))
    for at in range(0, params.sketches, step):
        ranked = (runs ^ orders[0, at:at + step]) * (orders[1, at:at + step] | np.uint64(1))
        rows = np.arange(len(ranked))
        least = ranked.argmin(axis=1)
        ranked[rows, least] = np.uint64(2**64 - 1)
        second = ranked.argmin(axis=1)
        ahead, behind = runs[np.minimum(least, second)], runs[np.maximum(least, second)]
        out[at:at + step] = ahead * np.uint64(3) + mixed(behind)
    return mixed(out + np.arange(params.sketches, dtype=np.uint64)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of shingles that align in order, ``x / (len(a) + len(b) - x)``; 0 if it is below ``least``.

    At the least similarity only so many shingles may be left over, and only partners whose places differ by no
    more can be aligned. The alignment is worked out in that band, a row of it at a time as the bits of a
    whole number.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least)
    if min(len(a), len(b)) < need - 1e-9:
        return 0.0
    shortest = min(len(a), len(b))
    differs = np.flatnonzero(a[:shortest] != b[:shortest])
    head = int(differs[0]) if len(differs) else shortest
    a, b, shortest = a[head:], b[head:], shortest - head
    differs = np.flatnonzero(a[len(a) - shortest:][::-1] != b[len(b) - shortest:][::-1])
    tail = int(differs[0]) if len(differs) else shortest
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    x = head + tail
    if x + min(len(a), len(b)) >= need - 1e-9 and len(a) and len(b) and x + len(np.intersect1d(a, b)) + _repeats(a, b) >= need - 1e-9:
        x += _banded_matches(a.tolist(), b.tolist(), int(total - 2 * need) + 1)
    return x / (total - x) if total and x >= need - 1e-9 else 0.0


def _repeats(a: np.ndarray, b: np.ndarray) -> int:
    """At most so many more matches than distinct values in common."""
    return min(len(a) - len(np.unique(a)), len(b) - len(np.unique(b)))


def _banded_matches(a: list[int], b: list[int], band: int) -> int:
    """Most matches in order between ``a`` and ``b`` whose places differ by at most ``band``."""
    places: dict[int, int] = {}
    for i, value in enumerate(a):
        places[value] = places.get(value, 0) | 1 << i
    width = 2 * band + 1
    full = (1 << width) - 1
    row, matches = full, 0  # a zero bit is a place of ``a`` where one more match ends
    for j, value in enumerate(b):
        low = j - band
        hits = places.get(value, 0)
        hits = (hits >> low if low >= 0 else hits << -low) & full
        row = ((row + (row & hits)) | (row & ~hits)) & full
        matches += not row & 1
        row = row >> 1 | 1 << (width - 1)
    return matches + width - row.bit_count()


def near_duplicates(docs: DataFrame, params: NearParams = NearParams()) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``docs(doc_id, text)``.

    Documents are in one class if a chain of similar texts joins them; ``class_id`` is its smallest ``doc_id``,
    which is the one ``kept``. Texts of the same words are copies, whatever white space lies between them.
    Null, empty and blank texts are like no other and each forms a class of its own. Of repeated rows with
    the same ``doc_id`` all are kept or none. A null ``doc_id`` comes last and is kept only where it stands alone.
    """

    def sketched(texts: list[bytes | None]) -> dict[str, list]:
        out = {"words": [], "keys": []}
        for text in texts:
            runs = shingles(text, params.shingle_words)
            out["words"].append(_name(runs))
            out["keys"].append(sketches(runs, params).tolist() if len(runs) else [])
        return out

    rows = settled(map_texts(docs.select("doc_id", "text"), "text", sketched, "words long, keys array<long>"))
    known = rows.where("words is not null").select("words", "keys").dropDuplicates(["words"])
    members = known.select("words", F.explode("keys").alias("key"))
    crowded = settled(members.join(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    pairs, crowds = settled(_candidates(known, crowded, params)), settled(_crowds(crowded, params))
    wanted = pairs.select("words").union(pairs.select("leader")).union(crowds.select("words")).distinct()
    texts = settled(_candidate_texts(docs, wanted, params))
    links = settled(_verified(pairs, texts, params).toDF("a", "b"))
    classes = settled(connected_components(links))
    if not crowds.isEmpty():
        missed = settled(_links_between_classes(crowds, classes, texts, params))
        if not missed.isEmpty():
            classes = settled(connected_components(links.union(missed)))

    joined = join_spread(rows.select("doc_id", "words"), classes.select(F.col("node").alias("words"), "component"), "words", "component", "doc_id")
    joined = settled(joined.select("doc_id", F.coalesce("component", "words").alias("group")))
    least = joined.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return join_spread(joined, least, "group", "class_id", "doc_id").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("class_id", "doc_id"), F.col("class_id").isNull()).alias("kept"))


def _candidates(known: DataFrame, crowded: DataFrame, params: NearParams) -> DataFrame:
    """Pairs ``(words, leader)`` worth verifying among ``known(words, keys)``, with buckets ``crowded(key, words, n)``.

    A text is central if many others share its buckets. Each large bucket is dealt into parts and each part names
    its most central text a leader; in a small one all texts are leaders. Every member meets all leaders of its
    bucket. A pair is worth verifying if its texts share as many sketches as texts at the least similarity
    hardly ever fall short of.
    """
    central = crowded.groupBy("words").agg(F.sum("n").alias("weight"))
    part = F.when(F.col("n") <= SMALL_BUCKET, F.col("words")).otherwise(F.pmod(F.xxhash64("words"), F.lit(params.leaders)))
    leaders = (crowded.join(central, "words").groupBy("key", part.alias("part"))
               .agg(F.max(F.struct("weight", "words")).alias("l")).groupBy("key").agg(F.collect_list("l.words").alias("leaders")))
    pairs = crowded.join(leaders, "key").select("words", F.explode("leaders").alias("leader")).where("words <> leader").select(
        F.greatest("words", "leader").alias("words"), F.least("words", "leader").alias("leader")).distinct()
    return (pairs.join(known, "words").join(known.select(F.col("words").alias("leader"), F.col("keys").alias("others")), "leader")
            .where(F.size(F.array_intersect("keys", "others")) >= params.least_shared).select("words", "leader"))


def _crowds(crowded: DataFrame, params: NearParams) -> DataFrame:
    """``key, words``: large buckets in which every pair worth verifying that shares no small one still meets.

    Of the sketches that a pair shares, the one with the smallest bucket has ``least_shared - 1`` others after it.
    So each text can leave that many of its largest buckets, which are those of common passages.
    """
    largest = F.sort_array(F.collect_list(F.struct("n", "key")), asc=False)
    return (crowded.where(F.col("n") > SMALL_BUCKET).groupBy("words").agg(largest.alias("b"))
            .select("words", F.explode(F.slice("b", params.least_shared, params.sketches)).alias("b")).select("b.key", "words"))


def _links_between_classes(crowds: DataFrame, classes: DataFrame, texts: DataFrame, params: NearParams) -> DataFrame:
    """Links ``(a, b)`` that join all similar texts of a bucket of ``crowds`` which ``classes`` has apart.

    Buckets are dealt into blocks, and each two blocks meet in a group of their own. A class that fills blocks
    alone has no block in common with others, and its blocks do not meet each other.
    """
    members = settled(crowds.join(classes.select(F.col("node").alias("words"), "component"), "words", "left").select(
        "key", "words", F.coalesce("component", "words").alias("component")))
    inside = members.groupBy("key", "component").agg(F.count("*").alias("m"))
    mixed_keys = inside.groupBy("key").agg(F.sum("m").alias("n"), F.count("*").alias("c")).where("c > 1").select("key", "n")
    own = F.col("m").isNotNull()
    parts = F.ceil(F.coalesce("m", "n") / BLOCK)
    dealt = settled(members.join(few(settled(mixed_keys)), "key")
                    .join(few(settled(inside.where(F.col("m") > BLOCK))), ["key", "component"], "left")
                    .select("key", "words", "component", F.struct(
                        own.alias("own"), F.when(own, F.col("component")).otherwise(0).alias("of"),
                        F.pmod(F.xxhash64("words"), parts).alias("part")).alias("block")))
    blocks = settled(dealt.select("key", "block").distinct())
    meetings = blocks.withColumnRenamed("block", "low").join(blocks.withColumnRenamed("block", "high"), "key").where(
        "low <= high and not (low.own and high.own and low.of = high.of)")
    sides = meetings.select("key", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    groups = dealt.join(sides, ["key", "block"]).join(texts, "words").select(
        F.xxhash64("key", "low", "high").alias("group"), "words", "component", (F.col("block") == F.col("low")).alias("first"), "runs")

    def compared(table: pa.Table) -> pa.Table:
        words, component, first = (table.column(c).to_numpy() for c in ("words", "component", "first"))
        runs = [np.frombuffer(x, dtype=np.uint32) for x in table.column("runs").to_pylist()]
        found = similar_across(runs, component, first, params.similarity)
        return pa.table({"a": pa.array([words[i] for i, _ in found], pa.int64()), "b": pa.array([words[j] for _, j in found], pa.int64())})

    return groups.groupBy("group").applyInArrow(compared, "a long, b long").distinct()


def common_shingles(runs: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two texts have in common, repeated ones as often as both have them."""
    owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    value = np.concatenate(runs).astype(np.uint64)
    order = np.lexsort((owner, value))
    owner, value = owner[order], value[order]
    starts = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])])
    nth = np.arange(len(value)) - np.repeat(starts, np.diff(np.r_[starts, len(value)]))
    _, shingle, texts = np.unique(value << np.uint64(32) | nth.astype(np.uint64), return_inverse=True, return_counts=True)
    order = np.lexsort((owner, shingle))
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(runs), len(runs)), dtype=np.float32)
    rare = texts[shingle] < _RARE
    of, by = shingle[rare], owner[rare]
    for ahead in range(1, _RARE - 1):
        at = np.flatnonzero(of[ahead:] == of[:-ahead])
        np.add.at(common, (by[at], by[at + ahead]), 1)
    common += common.T
    _, column = np.unique(shingle[~rare], return_inverse=True)
    by = owner[~rare]
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        at = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(runs), 4096), dtype=np.float32)
        has[by[at], column[at] - low] = 1
        common += has @ has.T
    return common


def similar_across(runs: list[np.ndarray], component: np.ndarray, first: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all components with such a pair between them.

    If the texts are of two sides, as ``first`` says, only pairs between the sides count.
    """
    length = np.array([len(r) for r in runs])
    fit = common_shingles(runs) >= least * (length[:, None] + length) / (1 + least) - 1e-3
    fit &= component[:, None] != component
    if not first.all():
        fit &= first[:, None] != first
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.get(node, node)) != node:
            node = up
        return node

    found = []
    for i, j in np.argwhere(np.triu(fit)).tolist():
        a, b = root(component[i]), root(component[j])
        if a != b and aligned_similarity(runs[i], runs[j], least) > 0:
            above[max(a, b)] = min(a, b)
            found.append((i, j))
    return found


def _candidate_texts(docs: DataFrame, wanted: DataFrame, params: NearParams) -> DataFrame:
    """``words, runs`` for each wanted text, its shingles as bytes."""

    def runs(texts: list[bytes | None]) -> dict[str, list]:
        out = {"words": [], "runs": []}
        for text in texts:
            own = shingles(text, params.shingle_words)
            out["words"].append(_name(own))
            out["runs"].append((own >> np.uint64(32)).astype(np.uint32).tobytes())
        return out

    return map_texts(docs.select("text"), "text", runs, "words long, runs binary").join(few(wanted), "words", "left_semi").dropDuplicates(["words"])


def _verified(pairs: DataFrame, texts: DataFrame, params: NearParams) -> DataFrame:
    """The pairs ``(words, leader)`` whose texts are similar enough."""
    both = pairs.join(texts.withColumnRenamed("runs", "a"), "words").join(
        texts.select(F.col("words").alias("leader"), F.col("runs").alias("b")), "leader")

    def similar(batches):
        for batch in batches:
            a, b = (batch.column(c).to_pylist() for c in ("a", "b"))
            read = lambda x: np.frombuffer(x, dtype=np.uint32)
            yield batch.select(["words", "leader"]).filter(pa.array(
                [aligned_similarity(read(x), read(y), params.similarity) > 0 for x, y in zip(a, b)], pa.bool_()))

    return both.mapInArrow(similar, "words long, leader long")
