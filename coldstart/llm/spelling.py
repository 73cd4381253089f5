"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the other. All deletions and
replacements of every word are generated where the word is and looked up in Bloom filters of the vocabulary, one
for each word length, which are small enough to be everywhere. Only the few edits that a filter lets through are
joined with the vocabulary itself, which removes the rest of the chance hits. An insertion is a deletion seen
from the other word, so it need not be generated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.llm.arrays import mixed
from coldstart.llm.lineage import settled

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters of words once A to Z are lower-cased, in code-point order.
LETTERS = _SMALL + "".join(map(chr, range(0xC0, 0x100)))
_CODES = np.array([ord(c) for c in LETTERS], dtype=np.int64)

_RANDOM = np.random.default_rng(20240504)
_VALUE = _RANDOM.integers(1, 2**63, 0x100, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, dtype=np.uint64) | np.uint64(1)
_EDITS_AT_ONCE = 1 << 20
_BITS_SET = 5


@dataclass(frozen=True)
class SpellingParams:
    """Words have ``least_chars`` characters and ``least_count`` occurrences at least; a variant's form is at least
    ``times_as_many`` times as frequent. ``filter_blocks`` bounds the filters sent to every executor, at eight
    bytes a block; a vocabulary that needs more is searched in several passes.
    """

    least_chars: int = 6
    least_count: int = 5
    times_as_many: int = 5
    filter_blocks: int = 1 << 22


def count_words(docs: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """``(word, n)``: runs of Latin letters in ``docs(text)``, with A to Z in lower case, and their occurrences."""
    runs = F.regexp_extract_all("text", F.lit(r"[A-Za-zÀ-ÿ]{%d,}" % params.least_chars), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", _CAPITALS, _SMALL).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= params.least_count)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length at a time: the length, their positions in the list and their characters as a table."""
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[len(word)].append(i)
    for length, own in places.items():
        each = max(1, _EDITS_AT_ONCE // (length * len(LETTERS)))
        for at in range(0, len(own), each):
            some = own[at:at + each]
            text = "".join(words[i] for i in some).encode("latin-1")
            yield length, np.array(some), np.frombuffer(text, dtype=np.uint8).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length - 1, _PLACE, dtype=np.uint64)]))


def _sums(codes: np.ndarray) -> np.ndarray:
    return (_VALUE[codes] * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)


def _mask(hashes: np.ndarray) -> np.ndarray:
    """The bits that a hash sets within its block."""
    mask = np.zeros_like(hashes)
    for i in range(_BITS_SET):
        mask |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return mask


@dataclass(frozen=True)
class LengthFilters:
    """Bloom filters by word length, each an array of 64-bit blocks; they hold one of ``parts`` parts of all words."""

    blocks: dict[int, np.ndarray]
    part: int
    parts: int

    def may_have(self, length: int, sums: np.ndarray) -> np.ndarray:
        """Whether words of this length may be in the vocabulary; sometimes true for one that is not."""
        held = self.blocks.get(length)
        if held is None:
            return np.zeros(sums.shape, dtype=bool)
        hashes = mixed(sums)
        mask = _mask(hashes)
        found = held[(hashes >> np.uint64(32)).astype(np.int64) & (len(held) - 1)] & mask == mask
        return found if self.parts == 1 else found & (_part(hashes, self.parts) == self.part)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(hashes) % np.uint64(parts)).astype(np.int64)


def _filters(vocabulary: DataFrame, params: SpellingParams) -> Iterator[LengthFilters]:
    """Filters of the whole vocabulary, as many at a time as may be sent around.

    Long words have more edits and get more room, so that each word has about as many chance hits.
    """
    counts = vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()
    wanted = {r.length: r.n * max(r.length, 8) / 16 for r in counts}
    parts = max(1, -(-int(2 * sum(wanted.values())) // params.filter_blocks))
    sizes = {length: 1 << max(0, int(np.ceil(np.log2(w / parts)))) for length, w in wanted.items()}

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in _by_length(batch.column("word").to_pylist()):
                hashes = mixed(_sums(codes))
                block = (hashes >> np.uint64(32)).astype(np.int64) & (sizes[length] - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_part(hashes, parts)), pa.array(np.full(len(block), length)), pa.array(block),
                     pa.array(_mask(hashes).view(np.int64))], names=["part", "length", "block", "mask"])

    marked = vocabulary.select("word").mapInArrow(bits, "part long, length long, block long, mask long")
    blocks = marked.groupBy("part", "length", "block").agg(F.bit_or("mask").alias("mask"))
    blocks = blocks if parts == 1 else settled(blocks)
    for part in range(parts):
        table = blocks.where(F.col("part") == part).toArrow()
        length, block, mask = (table.column(c).to_numpy() for c in ("length", "block", "mask"))
        held = {size: np.zeros(sizes[size], dtype=np.uint64) for size in np.unique(length).tolist()}
        for size, filled in held.items():
            own = length == size
            filled[block[own]] = mask[own].view(np.uint64)
        yield LengthFilters(held, part, parts)


def likely_neighbours(words: list[str], filters: LengthFilters) -> tuple[list[int], list[str]]:
    """Edits of the words that the filters let through: the positions of the words, and the edits.

    Edits are deletions, and replacements by a later letter; the others are found from the word at their end.
    """
    at, edits = [], []
    for length, places, codes in _by_length(words):
        powers = _powers(length)
        terms = _VALUE[codes] * powers
        total = terms.sum(axis=1, dtype=np.uint64)[:, None]
        if length > 1:
            # Characters after the deleted one move one place ahead.
            before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
            ahead = np.zeros_like(terms)
            ahead[:, :-1] = _VALUE[codes[:, 1:]] * powers[:-1]
            after = np.cumsum(ahead[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
            seen = set()
            for i, place in np.argwhere(filters.may_have(length - 1, before + after)).tolist():
                word = words[places[i]]
                edit = word[:place] + word[place + 1:]
                if (i, edit) not in seen:
                    seen.add((i, edit)), at.append(int(places[i])), edits.append(edit)
        step = max(1, _EDITS_AT_ONCE // (len(codes) * len(LETTERS)))
        for first in range(0, length, step):
            some = slice(first, first + step)
            changed = total[:, :, None] + (_VALUE[_CODES] - _VALUE[codes[:, some]][:, :, None]) * powers[some][None, :, None]
            found = filters.may_have(length, changed) & (_CODES > codes[:, some, None])
            for i, place, letter in np.argwhere(found).tolist():
                word, place = words[places[i]], first + place
                at.append(int(places[i])), edits.append(word[:place] + LETTERS[letter] + word[place + 1:])
    return at, edits


def near_words(vocabulary: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of words of ``vocabulary(word, n)`` one edit apart, both ways round."""
    context = vocabulary.sparkSession.sparkContext
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = None
    for held in _filters(vocabulary, params):
        shared = context.broadcast(held)

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, edits = likely_neighbours(batch.column("word").to_pylist(), shared.value)
                own = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), pa.array(edits, pa.string())],
                                                 names=["word", "n", "near"])

        likely = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found = likely.join(known, "near").select("word", "n", "near", "near_n")
        pairs = found if pairs is None else pairs.union(found)
    turned = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(turned.alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the links of ``forms(word, form)`` lead in the end.

    Forms are several times as frequent as their variants, so chains are as short as a logarithm. They are followed
    from their ends: a step joins the words reached last, each once, with their own variants, of which a word has
    no more than it has edits.
    """
    level = settled(forms.join(forms.select(F.col("word").alias("form")), "form", "left_anti").select(
        "word", F.col("form").alias("root")))
    reached = level
    while not level.isEmpty():
        above = level.select(F.col("word").alias("form"), "root")
        level = settled(forms.join(above, "form").select("word", "root"))
        reached = reached.union(level)
    return reached


def group_variants(docs: DataFrame, params: SpellingParams = SpellingParams()) -> DataFrame:
    """Every frequent word of ``docs(text)`` with the more frequent spelling it seems to stand for.

    Returns ``word, form, root, n, n_near, form_n``. ``n_near`` counts the words one edit away. ``form`` is the most
    frequent of them (ties: the first in code-point order) if it is ``times_as_many`` times as frequent as the word,
    else null, and ``form_n`` its occurrences. ``root`` is where following the forms ends, the word itself if it
    has none. Null and empty texts have no words; repeated rows count each; other columns are not looked at.
    """
    vocabulary = settled(count_words(docs, params))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary, params).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    chosen = -F.col("best.less") >= params.times_as_many * F.col("n")
    rows = settled(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")))
    roots = _roots(rows.where("form is not null").select("word", "form"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
