"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from coldstart.llm import spelling
from coldstart.llm.spelling import SpellingParams


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plainly(texts):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((x for x in words if one_edit(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 5 * words[w] else None for w in words}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def slipped(rng, word):
    """A word with one made-up slip."""
    at, letter = rng.randrange(len(word)), rng.choice("aeiouéÀÿ")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    counts = Counter()
    for word in base:
        counts[word] += rng.randint(150, 900)
        for _ in range(6):
            once = slipped(rng, word)
            counts[once] += rng.randint(3, 60)
            counts[slipped(rng, once)] += rng.randint(3, 12)
    counts["w" * 3000] += 5
    counts["w" * 2999] += 30
    words = [rng.choice([w, w.capitalize()]) if w[0] < "z" else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    return [None, "", "12 _ -", *(" ".join(words[i:i + 500]) for i in range(0, len(words), 500))]


@pytest.mark.parametrize("blocks", [1 << 22, 64])
def test_groups_equal_a_comparison_of_all_words(spark, texts, blocks):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    rows = spelling.group_variants(docs, SpellingParams(filter_blocks=blocks)).collect()
    assert len(rows) == len({r.word for r in rows})
    expected = plainly(texts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected
    assert any(root not in (w, form) for w, (form, root, *_) in expected.items())  # chains of forms occur


def test_odd_rows(odd_docs, no_docs):
    assert spelling.group_variants(no_docs).count() == 0
    rows = {r.word: r for r in spelling.group_variants(odd_docs).collect()}
    assert rows["straße"].n == 30 and rows["straße"].form is None
