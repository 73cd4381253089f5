"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, row string, block int, n long, words string"


def prose(rng: random.Random, words: int, stems: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture()
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and extra columns whose names the
    operators use themselves."""
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b\nc d e", prose(rng, 60), prose(rng, 60_000), "x" * 300_000,
             "naïve Straße   日本語 \U0001f600 " * 30, "\n".join([prose(rng, 12)] * 5)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 == 0 else f"s{i % 2}", 1.0, "r", 1, 2, "w") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "text without an id " * 9, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
