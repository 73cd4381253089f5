"""Deduplication, vector links and mixing against brute-force versions, on rows made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coldstart.llm import components, line_dedup, mixing, near_texts, near_vectors
from coldstart.llm.lineage import join_spread

from .conftest import prose


def _classes(n, links):
    parent = list(range(n))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [root(i) for i in range(n)]


@pytest.mark.parametrize("few", [0, 10**6])
def test_components_of_chains_and_stars(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    rng = random.Random(few)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = _classes(300, edges)
    assert got == {n: expected[n] for a, b in edges if a != b for n in (a, b)}


def test_similarity_is_the_best_alignment_in_order():
    rng = np.random.default_rng(4)
    for _ in range(150):
        a = rng.integers(0, 12 if rng.random() < 0.5 else 10**6, rng.integers(1, 60)).astype(np.uint64)
        b = np.array([x for x in a if rng.random() > 0.08], dtype=np.uint64)
        b = np.insert(b, rng.integers(0, len(b) + 1, rng.integers(0, 4)), 5)
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        exact = table[-1, -1] / (len(a) + len(b) - table[-1, -1]) if len(a) + len(b) else 0
        assert near_texts.aligned_similarity(a, b, 0.8) == pytest.approx(exact if exact >= 0.8 - 1e-12 else 0)


def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(7)
    rows, family = [], {}
    for f in range(25):
        words = prose(rng, rng.randint(60, 400)).split()
        for copy in range(rng.choice([1, 2, 6])):
            own = list(words)
            for _ in range(copy and len(own) // 150):
                own[rng.randrange(len(own))] = "changed"
            family[len(rows)] = f
            rows.append((len(rows), ("  " if copy == 2 else " ").join(own)))
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "short text"), (1004, "short  text")]
    got = {r.doc_id: r for r in near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = {f: min(d for d, g in family.items() if g == f) for f in family.values()}
    assert {d: got[d].class_id for d in family} == {d: first[f] for d, f in family.items()}
    assert [got[d].class_id for d in (1000, 1001, 1002, 1003, 1004)] == [1000, 1001, 1002, 1003, 1003]
    assert all(r.kept == (r.class_id == d) for d, r in got.items())


@pytest.mark.parametrize("block", [500, 60])
def test_near_copies_within_a_template_family_meet(spark, monkeypatch, block):
    monkeypatch.setattr(near_texts, "BLOCK", block)
    rng = random.Random(11)
    template = prose(rng, 600).split()[:600]
    rows = []
    for pair in range(200):
        places = rng.sample(range(0, 600, 5), 14)
        for copy, own in enumerate((places[6:10], places[10:])):
            words = list(template)
            for at in places[:6]:
                words[at] = f"pair{pair}at{at}"
            for at in own:
                words[at] = f"copy{copy}of{pair}at{at}"
            rows.append((2 * pair + copy, " ".join(words)))
    got = {r.doc_id: r.class_id for r in near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {d: d - d % 2 for d, _ in rows}


def test_common_shingles_are_counted_with_repeats():
    rng = np.random.default_rng(12)
    runs = [rng.integers(0, 40 if n % 2 else 400, rng.integers(1, 90)).astype(np.uint32) for n in range(50)]
    count = [np.bincount(r, minlength=400) for r in runs]
    got = near_texts.common_shingles(runs)
    assert all(got[i, j] == np.minimum(count[i], count[j]).sum() for i in range(50) for j in range(50) if i != j)


def test_a_group_of_most_rows_is_joined_where_they_are(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 10 > 0, F.col("id")).alias("k"))
    side = spark.createDataFrame([(7, 70), (30_003, 1), (8, 2)], "k long, v long")
    joined = join_spread(rows, side, "k", "v", "id")
    assert joined.where("v is distinct from case k when 7 then 70 when 30003 then 1 end").count() == 0 and joined.count() == 40_000
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()


def test_near_texts_of_odd_rows(odd_docs, no_docs):
    rows = near_texts.near_duplicates(odd_docs).collect()
    assert len(rows) == 13 and [r.kept for r in rows if r.doc_id == 5] == [True] * 3
    assert near_texts.near_duplicates(no_docs).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 32))
    rows = []
    for i in range(900):
        spread = rng.choice([0.02, 0.1, 0.15])
        rows.append((i, (centres[rng.integers(60)] + spread * rng.standard_normal(32)).tolist(), int(rng.integers(3))))
    rows += [(900 + k, rows[0][1], rows[0][2]) for k in range(3)]  # equal vectors
    odd = [(2000, None, 1), (2001, [0.0] * 32, 1), (2002, [float("nan")] * 32, 1), (2003, rows[0][1], None), (2004, [], 1), (2005, [1.0, None], 1)]
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.995 * near.sum()
    expected = _classes(len(rows), np.argwhere(near))
    assert np.mean([got[i].component_id == expected[i] for i in range(len(rows))]) > 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(2000, 2006))
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_lines_go_if_an_earlier_one_is_within_an_edit(spark):
    rng = random.Random(9)
    seeds = [prose(rng, 6, "abü") + " end of it all" for _ in range(12)]

    def changed(line):
        at, kind = rng.randrange(len(line)), rng.randrange(4)
        return [line, line[:at] + line[at + 1:], line[:at] + "x" + line[at:], line[:at] + "y" + line[at + 1:]][kind]

    docs = [(i, "\n".join([changed(changed(rng.choice(seeds))) for _ in range(5)] + ["short", f"Page {i % 30}", "", f"only here {i} " + prose(rng, 9)])) for i in range(40)]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    seen = []
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            if not any(line == s or min(len(line), len(s)) >= 20 and _one_edit(line, s) for s in seen):
                kept.append(line)
            if line:
                seen.append(line)
        assert got[i] == "\n".join(kept)


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    rows = line_dedup.dedup_lines(odd_docs)
    assert rows.columns == odd_docs.columns and rows.count() == 13
    assert line_dedup.dedup_lines(no_docs).count() == 0
    # Names that the operator uses itself come back with their own values.
    named = odd_docs.selectExpr("*", "1 as _row", "2 as _drop", "3 as own", "4 as at", "5 as line_no")
    assert {tuple(r) for r in line_dedup.dedup_lines(named).select("_row", "_drop", "own", "at", "line_no").collect()} == {(1, 2, 3, 4, 5)}


def _sources(spark):
    sizes = {"big": 3000, "mid": 600, "small": 150, "tiny": 60}
    rows = [(n, "word " * 20, s) for n, s in enumerate(s for s, k in sizes.items() for _ in range(k))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string"), sizes


def test_mixing_keeps_every_document_and_limits_repetition(spark):
    docs, sizes = _sources(spark)
    mixed = mixing.mix_sources(docs, params=mixing.MixParams(most_epochs=3.0, block_tokens=10_000)).cache()
    assert mixed.select("doc_id").distinct().count() == sum(sizes.values())
    read = {r.source: r["count"] / sizes[r.source] for r in mixed.groupBy("source").count().collect()}
    assert read["big"] == 1 and read["tiny"] == pytest.approx(3, abs=0.05)
    exponent = 1 - math.log(3) / math.log(3000 / 60)
    assert read["mid"] == pytest.approx((600 / 3000) ** (exponent - 1), rel=0.02)
    share = mixed.groupBy("block").agg(F.avg((F.col("source") == "big").cast("int")).alias("s"), F.count("*").alias("n")).where("n > 200").collect()
    assert all(abs(r.s - 3000 / mixed.count()) < 0.12 for r in share)


def test_mixing_meets_a_budget_and_an_entropy(spark):
    docs, sizes = _sources(spark)
    params = mixing.MixParams(most_epochs=None, entropy=1.0, budget=30_000)
    plan = mixing.mix_plan(docs, params=params).collect()
    assert -sum(r.weight * math.log(r.weight) for r in plan) == pytest.approx(1.0, abs=1e-4)
    mixed = mixing.mix_sources(docs, params=params)
    assert 20 * mixed.count() == pytest.approx(30_000, rel=0.005)
    read = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(20 * read[r.source] - 30_000 * r.weight) <= 40 for r in plan)


def test_mixed_documents_come_in_the_order_of_the_mix(spark):
    docs, _ = _sources(spark)
    expected = [r.doc_id for r in sorted(mixing.mix_sources(docs).collect(), key=lambda r: (r.block, r.place))]
    assert [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()] == expected


def test_mixing_of_odd_rows(odd_docs, no_docs):
    rows = mixing.mix_sources(odd_docs)
    assert rows.select("doc_id", "text").distinct().count() == 11 and {"epoch", "block", "place"} <= set(rows.columns)
    assert mixing.mix_sources(no_docs).count() == 0
