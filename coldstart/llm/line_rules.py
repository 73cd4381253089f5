"""Rule-based quality of texts, with lines that many documents of a host share.

Menus, notices and licence texts repeat over a host's documents. Each normalised line is hashed and counted over the
distinct documents of its host; lines above the limit are taken out, and a document that loses most of its
words that way had little of its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from coldstart.llm.arrays import map_texts, window_hashes, without_lines, word_hashes, word_spans
from coldstart.llm.lineage import few, few_numbers, row_key, settled

_SYMBOLS = b"#*$%&|<>"
_DIGITS = re.compile(rb"[0-9]+")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: bytes | None, counts: bool = True, lines: bool = True) -> dict:
    """Counts of one whole text, and the hash, word count and places of each of its distinct normalised lines.

    Lines are normalised by lower case for ASCII letters, one blank between words and 0 for each number. ``counts``
    and ``lines`` say which of the two are wanted; each costs about as much as the other.
    """
    return (_counts(text or b"") if counts else {}) | ({"lines": _lines(text or b"")} if lines else {})


def _counts(text: bytes) -> dict[str, int]:
    if not text.strip():
        return dict.fromkeys(_COUNTS, 0)
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data)
    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts) >= 3:
        runs = window_hashes(word_hashes(data, starts, ends), 3)
        ordered = np.sort(runs)
        several = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(several):
            at = np.flatnonzero(np.isin(runs, several))
            for i in range(3):
                repeated[at + i] = True
    continuation = (data & 0xC0) == 0x80
    solid = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(starts), "word_chars": int((ends - starts).sum() - continuation.sum()),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)), "n_dup_lines": len(solid) - len(set(solid)),
        "n_repeat_words": int(repeated.sum()),
    }


def _lines(text: bytes) -> list[dict]:
    lines: dict[int, dict] = {}
    for place, line in enumerate(_DIGITS.sub(b"0", text.lower()).split(b"\n")):
        own = line.split()
        if own:
            key = xxh3_64_intdigest(b" ".join(own)) - 2**63
            known = lines.setdefault(key, {"line": key, "words": 0, "places": []})
            known["words"] += len(own)
            known["places"].append(place)
    return list(lines.values())


def _columns(*names: str) -> Callable[[list[bytes | None]], dict[str, list]]:
    def measured(texts: list[bytes | None]) -> dict[str, list]:
        rows = [measure(t, counts=names != ("lines",), lines="lines" in names) for t in texts]
        return {k: [r[k] for r in rows] for k in names}

    return measured


def judge_lines(docs: DataFrame, host: str = "source", most_documents: int = 20, least_left: float = 0.5,
                least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Counts, a verdict and the text without shared lines for every document of ``docs(doc_id, text, <host>)``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than ``most_repeated`` of
    their words in repeated runs of three. ``shared_words`` are the words of lines found in more than
    ``most_documents`` documents of the same host; ``text`` comes back without these lines. ``kept`` is false if the base fails or less than
    ``least_left`` of the words remain without those lines. Null and empty texts fail; rows without a host
    form one host; a repeated row counts as a document of its own.
    """
    named = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text").withColumn(
        "row", row_key("doc_id", "host", "text"))
    schema = "lines array<struct<line:long,words:long,places:array<int>>>"
    lines = settled(map_texts(named.select("row", "host", "text"), "text", _columns("lines"), schema)).select(
        "row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*")
    common = settled(lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > most_documents))
    # Repeated rows have the same key and the same lines, which count once for each of them.
    shared = settled(lines.join(few(common), ["host", "line"]).dropDuplicates(["row", "line"]).groupBy("row").agg(
        F.sum("words").alias("shared_words"), F.flatten(F.collect_list("places")).alias("places")))

    # Texts are read again rather than stored between the two passes.
    counted = map_texts(named.select("doc_id", "row", F.col("text").alias("whole"), "text"), "text", _columns(*_COUNTS),
                        ", ".join(f"{c} long" for c in _COUNTS))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    taken = F.coalesce("shared_words", F.lit(0))
    rest = without_lines(F.col("whole"), F.col("places"))
    return (
        counted.join(few_numbers(shared, F.size("places")), "row", "left")
        .withColumns({"shared_words": taken, "base_failed": failed,
                      "kept": ~failed & (F.col("n_words") - taken >= least_left * F.col("n_words")),
                      "text": F.when(F.col("places").isNull(), F.col("whole")).otherwise(rest)})
        .select("doc_id", *_COUNTS, "shared_words", "base_failed", "kept", "text")
    )
