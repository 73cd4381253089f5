"""Packing token sequences of documents into training sequences of one length.

Lengths are whole numbers up to the capacity, so how to pack is decided on their histogram alone, which is as small
for a huge corpus as for a tiny one. Pieces above a third of the capacity fit at most twice into a sequence
and are matched first, each of the largest with the largest partner that fits; smaller pieces then go, from
the largest down, into the smallest gap that holds them. The plan says how many sequences of each make-up
there are; every document finds its place in it from the rank of its piece among those of equal length.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldstart.llm.arrays import map_texts
from coldstart.llm.lineage import few_numbers, settled

END_OF_DOCUMENT = 0
_PIECE = ("doc_id", "piece", "start", "length")
_RECENT_WORDS = 100_000
# Below this code point, a letter's lower case is one letter, whatever stands around it.
LATIN_END = 0x100


class RecentWords(dict):
    """Ids of the words met lately. When it is full, the words used since the last time are kept and others go."""

    def __init__(self, ids_of: Callable[[str], bytes], most: int):
        super().__init__()
        self.ids_of, self.most, self.older = ids_of, most, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.ids_of(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins words across blanks or line ends.

    It also parts letters from punctuation and ignores the case of letters, so a word is tokenised once for all
    its spellings. Ids are kept as bytes (unsigned little-endian 32-bit numbers); a text's are the join of its
    words'.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        self.forms = {ord(c): self._form(c) for c in map(chr, range(LATIN_END)) if c.isalpha()}
        self.letters = RecentWords(self._encoded, _RECENT_WORDS)
        self.words = RecentWords(self._parted, _RECENT_WORDS)

    def _form(self, letter: str) -> str:
        """A letter as the tokenizer's vocabulary writes it."""
        plain = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def _encoded(self, word: str) -> bytes:
        if word.isalpha() and _is_latin(word):  # one run of letters, each with a known form
            found = self.model.tokenize(word.translate(self.forms) if not word.isascii() or not word.islower() else word)
            return struct.pack(f"<{len(found)}I", *[t.id for t in found])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _parted(self, word: str) -> bytes:
        body = word.rstrip(punctuation)
        if not body.isalpha():
            return self._encoded(word)
        ids = self.letters[body.lower() if _is_latin(body) else body]
        return ids + self.letters[word[len(body):]] if len(body) < len(word) else ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def _is_latin(word: str) -> bool:
    return word.isascii() or ord(max(word)) < LATIN_END


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def plan_sequences(sizes: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """``(sequences, [(length, copies), ...])`` for each make-up, given how many pieces have each length."""
    left = {s: n for s, n in sizes.items() if n}
    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # by gap
    gaps: list[int] = []

    def put(count: int, content: list[tuple[int, int]], gap: int) -> None:
        if count:
            if not open_bins[gap]:
                insort(gaps, gap)
            open_bins[gap].append((count, content))

    large = sorted(s for s in left if 3 * s > capacity)
    while large:
        size = large[-1]
        at = bisect_left(large, capacity - size + 1) - 1
        if at < 0:
            put(left.pop(size), [(size, 1)], capacity - size)
            large.pop()
            continue
        mate = large[at]
        pairs = left[size] // 2 if mate == size else min(left[size], left[mate])
        if not pairs:
            put(left.pop(size), [(size, 1)], capacity - size)
            large.pop()
            continue
        put(pairs, [(size, 2)] if mate == size else [(size, 1), (mate, 1)], capacity - size - mate)
        for s in (size, mate):
            left[s] -= pairs
        for s in {size, mate}:
            if not left[s]:
                large.remove(s)
                left.pop(s)
    for size in sorted(left, reverse=True):
        count = left[size]
        while count:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                each = capacity // size
                put(count // each, [(size, each)], capacity - size * each)
                if count % each:
                    put(1, [(size, count % each)], capacity - size * (count % each))
                break
            gap = gaps[at]
            bins, content = open_bins[gap].pop()
            if not open_bins[gap]:
                gaps.pop(at)
            each = gap // size
            full = min(bins, count // each)
            put(full, [*content, (size, each)], gap - size * each)
            count -= full * each
            if full < bins:
                rest = bins - full
                if count:
                    put(1, [*content, (size, count)], gap - size * count)
                    rest, count = rest - 1, 0
                put(rest, content, gap)
    return [x for group in open_bins.values() for x in group]


def _slots(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows ``(length, first rank, copies, first sequence, offset)``, by length and rank."""
    used: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for count, content in plan:
        offset = 0
        for size, copies in content:
            rows.append((size, used[size], copies, first, offset))
            used[size] += count * copies
            offset += size * copies
        first += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _narrow(ids: bytes) -> bytes:
    """32-bit ids as 16-bit ones if all fit, which halves what is stored on the way."""
    wide = np.frombuffer(ids, dtype="<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def _wide(ids: bytes, length: int) -> bytes:
    return ids if len(ids) == 4 * length else np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Packs every document of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    A document is the ids of its text and an end mark (id 0); null and empty texts are the end mark alone.
    Documents longer than a sequence are cut into pieces of ``capacity``, the last one shorter. Returns, for
    each piece, ``doc_id, piece, start, length, ids, sequence_id, offset``: pieces of a sequence lie one after
    the other from offset 0, so their ``ids`` (unsigned little-endian 32-bit numbers) joined by offset are the
    sequence. Repeated rows are packed once each.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    step = 4 * capacity
    ranks: dict[tuple[int, int], int] = {}

    def pieces(texts: list[bytes | None]) -> dict[str, list]:
        ids_of, task = _tokenizer(tokenizer_file).ids, TaskContext.get()
        out = []
        for text in texts:
            ids = (ids_of(text.decode("utf-8", "replace")) if text else b"") + end
            own = []
            for n, at in enumerate(range(0, len(ids), step)):
                part = ids[at:at + step]
                length = len(part) // 4
                key = (task.taskAttemptId(), length)
                rank = ranks.get(key, 0)
                ranks[key] = rank + 1
                own.append({"piece": n, "start": at // 4, "length": length, "ids": _narrow(part), "rank": rank})
            out.append(own)
        return {"task": [task.partitionId()] * len(texts), "pieces": out}

    schema = "task int, pieces array<struct<piece:int,start:long,length:long,ids:binary,rank:long>>"
    cut = settled(map_texts(docs.select("doc_id", "text"), "text", pieces, schema).select(
        "doc_id", "task", F.explode("pieces").alias("p")).select("doc_id", "task", "p.*"))
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = settled(counts.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    sizes = {r[0]: r[1] for r in shifts.groupBy("length").agg(F.sum("n")).collect()}
    # A row per task with its shifts by length, so that the tasks of a large corpus are still few enough to send around.
    by_task = settled(shifts.groupBy("task").agg(F.collect_list(F.struct("length", "shift")).alias("s")).select(
        "task", F.col("s.length").alias("lengths"), F.col("s.shift").alias("shifts")))
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan_sequences(sizes, capacity)))

    def place(batches):
        table = slots.value
        order = table[:, 0] << 48 | table[:, 1]
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = table[np.searchsorted(order, length << 48 | rank, side="right") - 1]
            nth = rank - row[:, 1]
            places = {"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * length}
            ids = pa.array(map(_wide, batch.column("ids").to_pylist(), length.tolist()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _PIECE), ids, *map(pa.array, places.values())], names=[*_PIECE, "ids", *places])

    shift = F.get("shifts", (F.array_position("lengths", F.col("length")) - 1).cast("int"))
    placed = cut.join(few_numbers(by_task, 2 * F.size("lengths")), "task").select(
        "doc_id", "piece", "start", "length", "ids", (F.col("rank") + shift).alias("rank"))
    kept = ", ".join(f"{c} {placed.schema[c].dataType.simpleString()}" for c in _PIECE)
    return placed.mapInArrow(place, f"{kept}, ids binary, sequence_id long, offset long")
