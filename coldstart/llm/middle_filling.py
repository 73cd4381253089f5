"""Fill-in-the-middle documents: prefix, suffix and middle of a text in an order that asks for the middle last.

A text is cut between words, so the words before every place must be known. A rolling hash divides the text into
chunks whose ends depend on the text around them alone, so that a passage found in many documents falls into the
same chunks everywhere. What a chunk adds to the counts (its words, its characters, whether a word runs over
its edges) is found once and kept with the chunk's content. A text's counts are the sums of its chunks', and
only the chunks that a cut falls into are looked at again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstart.llm.arrays import SPACE, map_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_MARKS = "<[PSM]>"

_GEAR = np.random.default_rng(20240503).integers(0, 2**32, 256, dtype=np.uint32)
_WINDOW_DOUBLINGS = 4  # the hash covers 16 bytes
_CHUNK_BITS = 10  # one place in 1024 ends a chunk
_SHORTEST, _LONGEST = 64, 16_384
_KNOWN_CHUNKS = 20_000


@dataclass(frozen=True)
class MiddleParams:
    """``percent`` of the documents are cut; of these, ``suffix_first_percent`` start with the suffix."""

    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text begin, the first at 0; none for an empty text."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    rolled = _GEAR[data]
    for doubling in range(_WINDOW_DOUBLINGS):
        width = 1 << doubling
        if len(rolled) > width:
            rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    ends = np.flatnonzero(rolled >> np.uint32(32 - _CHUNK_BITS) == 0) + 1
    ends = ends[np.diff(ends, prepend=0) >= _SHORTEST]
    starts = np.concatenate([[0], ends[ends < len(data)]])
    lengths = np.diff(starts, append=len(data))
    if lengths.max() > _LONGEST:
        parts = -(-lengths // _LONGEST)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + within * _LONGEST
    return starts


def _solid(chunk: bytes) -> np.ndarray:
    return ~SPACE[np.frombuffer(chunk, dtype=np.uint8)]


def _ends(chunk: bytes) -> np.ndarray:
    """Where a word ends within a chunk."""
    solid = _solid(chunk)
    return np.flatnonzero(solid[:-1] & ~solid[1:]) + 1


def _characters(part: bytes) -> int:
    return int(((np.frombuffer(part, dtype=np.uint8) & 0xC0) != 0x80).sum())


@lru_cache(maxsize=_KNOWN_CHUNKS)
def _summary(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Word ends and characters of a chunk, and whether its first and its last byte belong to words."""
    solid = _solid(chunk)
    return len(_ends(chunk)), _characters(chunk), bool(solid[0]), bool(solid[-1])


class CountedText:
    """A text whose units can be found by number.

    A unit is a word (whatever lies between ASCII white space) with the white space before it; white space at the end
    is a unit of its own. ``n`` counts them.
    """

    def __init__(self, text: bytes):
        self.text = text
        self.starts = chunk_starts(np.frombuffer(text, dtype=np.uint8)).tolist()
        self.stops = [*self.starts[1:], len(text)]
        if not text:
            self.n = 0
            return
        found = np.array([_summary(text[a:b]) for a, b in zip(self.starts, self.stops)], dtype=np.int64)
        ends, characters, opens, closes = found.T
        # A word may also end exactly where a chunk begins.
        self.seam = np.concatenate([[0], closes[:-1] & (1 - opens[1:])])
        self.ends_upto = np.cumsum(ends + self.seam)
        self.characters_upto = np.cumsum(characters)
        self.n = int(self.ends_upto[-1]) + 1  # the last word, or the white space after it

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and characters up to the end of the ``unit``-th unit, counted from 1; 0 is the start of the text."""
        if unit == 0:
            return 0, 0
        if unit == self.n:
            return len(self.text), int(self.characters_upto[-1])
        at = int(np.searchsorted(self.ends_upto, unit))
        nth = unit - int(self.ends_upto[at - 1] if at else 0) - int(self.seam[at])
        chunk = self.text[self.starts[at]:self.stops[at]]
        inside = int(_ends(chunk)[nth - 1]) if nth else 0
        return self.starts[at] + inside, int(self.characters_upto[at - 1] if at else 0) + _characters(chunk[:inside])


def rearrange(text: bytes, draws: tuple[int, int, int, int], params: MiddleParams = MiddleParams()) -> dict:
    """One document's new text, its form and its sizes, given four whole numbers drawn for it."""
    counted = CountedText(text)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= params.percent:
        return {"n": counted.n, "form": PLAIN, "prefix_chars": None, "middle_chars": None, "text": text}
    low, high = sorted(d % (counted.n + 1) for d in draws[:2])
    (a, before), (b, upto) = counted.end_of(low), counted.end_of(high)
    first, middle, last = text[:a], text[a:b], text[b:]
    suffix_first = draws[3] % 100 < params.suffix_first_percent
    parts = (SUFFIX, last, PREFIX, first) if suffix_first else (PREFIX, first, SUFFIX, last)
    return {"n": counted.n, "form": SUFFIX_FIRST if suffix_first else PREFIX_FIRST, "prefix_chars": before,
            "middle_chars": upto - before, "text": b"".join((*parts, MIDDLE, middle))}


def fill_in_middle(docs: DataFrame, params: MiddleParams = MiddleParams()) -> DataFrame:
    """``docs(doc_id, text, ...)`` with the text of a share of them rearranged.

    Adds ``n`` (units of the text), ``form`` (``plain``, ``psm`` or ``spm``, after the order of the parts), and
    ``prefix_chars`` and ``middle_chars`` (null if plain); columns of these names are replaced, all others kept. What
    happens to a document depends on the seed and its id alone, so repeated rows are treated alike, and rows
    without an id as if they shared one. A null text becomes an empty one. Empty texts, and texts that hold one of
    the marks, stay plain, so that ``restored`` gives back every text exactly.
    """
    draw = F.sha2(F.concat_ws(":", F.lit(str(params.seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def made(texts: list[bytes | None], drawn: list[str]) -> dict[str, list]:
        rows = [rearrange(t or b"", tuple(int(d[i:i + 8], 16) for i in (0, 8, 16, 24)), params) for t, d in zip(texts, drawn)]
        return {name: [r[name] for r in rows] for name in rows[0]} if rows else {}

    schema = "n long, form string, prefix_chars long, middle_chars long, text binary"
    return map_texts(docs, "text", made, schema, beside=draw).withColumn("text", F.col("text").cast("string"))


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    parts = F.split(text, _MARKS, -1)
    join = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == PLAIN, text).when(form == PREFIX_FIRST, join(1, 3, 2)).otherwise(join(2, 3, 1))
