"""Token counts of a unigram tokenizer, without making tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi pass over the ends of the pieces
keeps, for each position, the best score and how many pieces reach it. Nothing else is needed to count.
Ties go to the piece that starts first, and a run of unknown characters is one token, as in the tokenizer.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from coldstart.llm.arrays import map_texts

MARK = "▁"
UNKNOWN_PENALTY = 10.0
_CACHED_WORDS = 400_000


def vocabulary_from_ranks(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with unigram log-probabilities from their frequency ranks.

    Pieces are stored from the most frequent on, and a piece's probability falls as one over its rank.
    Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=model_file)
    pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())
              if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i))]
    total = math.log(sum(1 / (n + 1) for n in range(len(pieces))))
    return [(piece, -math.log(n + 1) - total) for n, piece in enumerate(pieces)]


class UnigramCounter:
    """Counts the tokens of words, each marked at its front as SentencePiece marks it."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of the best segmentation of one word."""
        text = MARK + word
        size = len(text)
        best, count, loose = [0.0] + [-math.inf] * size, [0] * (size + 1), [False] * (size + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for last, piece in self.found.iter(text):
            matches[last].append(piece)
        for end in range(1, size + 1):
            single = False
            for length, score in sorted(matches[end - 1], reverse=True):
                single |= length == 1
                start = end - length
                if best[start] + score > best[end]:
                    best[end], count[end], loose[end] = best[start] + score, count[start] + 1, False
            if not single and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                count[end], loose[end] = count[end - 1] + (not loose[end - 1]), True
        return count[size]

    def count_text(self, text: bytes | None) -> int:
        """Tokens of a whole text; words lie between ASCII white space."""
        if not text:
            return 0
        known, total = self.known, 0
        for word in text.split():
            n = known.get(word)
            if n is None:
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                n = known[word] = self.count_word(word.decode("utf-8", "replace"))
            total += n
        return total


@lru_cache(maxsize=2)
def _shared_counter(vocabulary: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(list(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Replaces ``text`` by ``n_words`` and ``n_tokens``; both are 0 for null, empty and blank texts.

    ``vocabulary`` lists pieces and log-probabilities. Other columns are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count(texts: list[bytes | None]) -> dict[str, list]:
        counter = _shared_counter(shared.value)
        return {"n_words": [len(t.split()) if t else 0 for t in texts], "n_tokens": [counter.count_text(t) for t in texts]}

    return map_texts(docs, "text", count, "n_words long, n_tokens long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
