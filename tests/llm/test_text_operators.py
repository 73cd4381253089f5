"""Language, quality, secrets, token counts, packing and line rules against plain versions of themselves."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from coldstart.llm import jobs, language_id, line_rules, packing, quality_classifier, secret_scan, token_counts

from .conftest import prose

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_languages_of_held_out_texts_are_recognised(spark, medium_dir):
    got = jobs.identify_languages(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id")
    held = got.where("held_out and lang is not null and lang_pred <> 'und'").select("lang", "lang_pred", "accepted").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert np.mean([r.accepted for r in held]) > 0.97


def test_language_of_odd_rows(odd_docs, no_docs):
    for model in (language_id.train(odd_docs), None):
        rows = language_id.identify(odd_docs, model).collect()
        assert len(rows) == 13
        for r in rows:
            assert 0 <= r.score <= 1 and (model or not r.accepted)
            if r.doc_id in (0, 1, 2):
                assert (r.lang_pred, r.accepted) == ("und", False)
    assert language_id.train(no_docs) is None and language_id.identify(no_docs, None).count() == 0


def test_numerals_are_no_letters_and_rare_languages_are_learnt(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, 40, "abcd"), "aa") for i in range(3000)] + [(i, prose(rng, 40, "wxyz"), "zz") for i in range(3000, 3006)]
    params = language_id.LanguageParams(sample_documents=200, least_of_each=50)
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), params)
    assert model.languages == ["aa", "zz"]
    texts = ["½ ²", "①", "12 _", "Ⅷ ½a wxyz zyxw", None]
    got = language_id.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r.lang_pred for r in got.orderBy("doc_id").collect()] == ["und", "und", "und", "zz", "und"]


def test_quality_of_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller folders hold out only a dozen bad texts
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = jobs.classify_quality(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    for quality in (0, 1):
        assert np.mean([r.predicted == quality for r in held if r.quality == quality]) > 0.95


def test_positive_unlabelled_learning_finds_the_prior_and_the_classes():
    # Made-up features: good rows lie above, bad rows below; three quarters of the unlabelled rows are good.
    rng = np.random.default_rng(0)
    rows = lambda n, at: rng.normal(at, 1, (n, 5))
    model = quality_classifier.fit(rows(2000, 1.5), np.vstack([rows(3000, 1.5), rows(1000, -1.5)]))
    assert abs(model.prior - 0.75) < 0.06
    assert (model.score(rows(1000, 1.5)) >= 0.5).mean() > 0.97 and (model.score(rows(1000, -1.5)) < 0.5).mean() > 0.97


def test_quality_of_odd_rows(odd_docs, no_docs):
    rows = quality_classifier.with_features(odd_docs)
    assert all(r.score == 0.5 for r in quality_classifier.score(rows, None).collect())
    assert quality_classifier.with_features(no_docs).count() == 0
    known = rows.selectExpr("doc_id as key", "features", "doc_id is null or doc_id % 2 = 0 as positive")
    model = quality_classifier.train(known.union(known), quality_classifier.QualityParams(epochs=2))
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(rows, model).collect())


def test_secrets_match_a_plain_search(spark):
    # Credentials made up for the test.
    pieces = ["password = hunter2hunter2", 'TOKEN:"abcdefgh1"', "api_key=short", "password: token: abcdefghij", "AKIA" + "Q" * 12,
              "AKIASHORT", "0123456789abcdef" * 2, "f" * 31, "secret='" + "9f" * 20 + "'", "ſecret=abcdefghijk", "é"]
    rng = random.Random(2)
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "\n", "x", ""]) for _ in range(12)) for _ in range(60)]
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for text in texts:
        plain = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 8]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert secret_scan.pattern_spans(text) == sorted(plain)


def test_widely_copied_strings_are_no_live_secrets(spark):
    # Made-up random strings: one in the texts of four owners, one in those of a single owner.
    common, own = "Zx9Kq2Lm7Pw4Rt8Yv3Bn", "Hj5Gf1Ds6Aa0Qw2Er4Ty"
    rows = [(i, f"see {common} here", f"o{i}") for i in range(4)] + [(9, f"see {own} here", "o1"), (10, None, None)]
    got = {r.doc_id: r.found for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i] for i in (0, 1, 2, 3, 10))
    assert [(f.start, f.end, f.owners, f.live) for f in got[9]] == [(4, 24, 1, True)]


def test_examples_copied_within_one_source_are_no_live_secrets(spark, scratch):
    # A made-up key in 25 documents of one owner, another in one; neither is ever written down.
    common, own = "Zx9Kq2Lm7Pw4Rt8Yv3Bn", "password=hunter2hunter2"
    rows = [(i, f"see {common} in {i}", "o") for i in range(25)] + [(99, f"{own} here", "o")]
    context, before = spark.sparkContext, spark.sparkContext.getCheckpointDir()
    context.setCheckpointDir(scratch)
    got = {r.doc_id: r.found for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    context.setCheckpointDir(before.rsplit("/", 1)[0])
    assert not any(got[i] for i in range(25)) and [f.live for f in got[99]] == [True]
    written = [p.read_bytes() for p in Path(scratch).rglob("part-*")]
    assert written and not any(secret in data for data in written for secret in (common.encode(), b"hunter2"))


def test_secrets_of_odd_rows(odd_docs, no_docs):
    assert secret_scan.scan_secrets(odd_docs).count() == 13 and secret_scan.scan_secrets(no_docs).count() == 0


def test_token_counts_equal_the_tokenizer(odd_docs):
    vocabulary = token_counts.vocabulary_from_ranks(f"{TOKENIZERS}/piece_bpe_32k.model")
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    exact.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counter, rng = token_counts.UnigramCounter(vocabulary), random.Random(3)
    for _ in range(300):
        word = "".join(rng.choice("theingaousé日\U0001f600ß.,!") for _ in range(rng.randint(1, 30)))
        assert counter.count_word(word) == len(exact.encode(word).ids), word
    rows = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, vocabulary).collect()}
    assert [rows[i].n_tokens for i in (0, 1, 2)] == [0, 0, 0] and rows[6].n_words == 60_000


def test_equal_scores_go_to_the_piece_that_starts_first():
    vocabulary = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("▁a", -2.0), ("ab", -2.0), ("▁ab", -3.0)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    for word in ("ab", "abab", "aab", "xab", "axxb"):
        assert token_counts.UnigramCounter(vocabulary).count_word(word) == len(exact.encode("▁" + word).ids)


def _check_packing(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == key)
        assert own == [(n, a, len(ids[a:a + capacity]), ids[a:a + capacity].tobytes()) for n, a in enumerate(range(0, len(ids), capacity))]
    return len(sequences)


def test_words_get_the_ids_of_the_whole_text():
    # Made-up words with accents, ligatures, marks and punctuation in odd places.
    odd = ["Straße ÀÉ µ ª º ÿ Ÿ", "don't we'll x'S it's, 'quoted' a_b", "ǅ İ ΑΣ Σ. é ﬁ ŉ", "12,3 \t\x0b a\u00a0b  ---  …,.", "",
           "end*** (782) Ende.!! e\u0301t\u00e9,,", "\n\nA\nb. \U0001f600x 漢字, Ärger$$$"]
    words = packing.WordTokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    for text in odd:
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == ids


def test_packing_keeps_every_token_and_leaves_no_gap(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    _check_packing(packing.pack(docs, f"{TOKENIZERS}/word_bpe_49k.json", 256).collect(), texts, 256)
    assert packing.pack(odd_docs, f"{TOKENIZERS}/word_bpe_49k.json").where("doc_id is null").count() == 1
    assert packing.pack(no_docs, f"{TOKENIZERS}/word_bpe_49k.json").count() == 0


def test_packing_leaves_token_ids_where_they_are(spark, odd_docs):
    packed = packing.pack(odd_docs.where("doc_id is not null").repartition(60), f"{TOKENIZERS}/word_bpe_49k.json", 256)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_wide_token_ids_survive_packing():
    for ids in ([0, 65535], [65536, 1]):
        whole = np.array(ids, dtype="<u4").tobytes()
        assert packing._wide(packing._narrow(whole), 2) == whole


@pytest.mark.parametrize("seed", range(6))
def test_packing_plans_are_whole_and_tight(seed):
    rng, capacity = random.Random(seed), 100
    sizes = Counter(min(capacity, int(rng.expovariate(1 / rng.choice([10, 30, 60]))) + 1) for _ in range(3000))
    plan = packing.plan_sequences(dict(sizes), capacity)
    packed = Counter()
    for count, content in plan:
        assert count > 0 and sum(s * n for s, n in content) <= capacity
        assert sum(n for s, n in content if 3 * s > capacity) <= 2
        for s, n in content:
            packed[s] += count * n
    assert packed == sizes
    least = max(sum(s * n for s, n in sizes.items()) / capacity, sum(n for s, n in sizes.items() if 2 * s > capacity))
    assert sum(count for count, _ in plan) <= 1.03 * least + 1


def test_very_long_words_differ_if_their_characters_change_places():
    one, other = ("x" * at + "a" + "x" * 1023 + "b" + "x" * 2000 for at in (500, 500))
    other = other.replace("b", "?").replace("a", "b").replace("?", "a")
    text = f"{one} c d {other} c d".encode()
    assert line_rules.measure(text)["n_repeat_words"] == 0
    assert line_rules.measure(f"{one} c d {one} c d".encode())["n_repeat_words"] == 6


def test_line_measures_match_plain_counts():
    rng = random.Random(5)
    word = re.compile("[^\x20\x09-\x0d]+")
    for _ in range(150):
        text = "".join(rng.choice(["a", "b", "é|", "#x", "日", " ", " ", "\n", "\n", "\t", "\x1c", "\xa0"]) for _ in range(rng.randint(0, 120)))
        words = word.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if word.search(x)]
        got = line_rules.measure(text.encode())
        assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_line_measures_do_only_the_work_asked_for(monkeypatch):
    text = b"One 12 two\n\none  7 two\nOne 12 two\nx # y"
    whole = line_rules.measure(text)
    assert [(line["words"], line["places"]) for line in whole["lines"]] == [(9, [0, 2, 3]), (3, [4])]
    with monkeypatch.context() as patch:
        patch.setattr(line_rules, "word_hashes", None)
        assert line_rules.measure(text, counts=False) == {"lines": whole["lines"]}
    monkeypatch.setattr(line_rules, "xxh3_64_intdigest", None)
    assert line_rules.measure(text, lines=False) == {k: v for k, v in whole.items() if k != "lines"}
    assert all(set(line_rules.measure(blank, lines=False).values()) == {0} for blank in (None, b"", b" \n\t"))


def test_documents_of_shared_lines_are_rejected(spark, odd_docs, no_docs):
    rng = random.Random(6)
    notice = prose(rng, 60)
    rows = [(i, f"{notice} {i}\n{prose(rng, 20)}", "host") for i in range(30)]  # only the number in the notice differs
    rows += [(100 + i, f"{notice}\n{prose(rng, 200)}", "host") for i in range(5)] + [(200, f"{notice} 7", "other")]
    own = prose(rng, 200)
    rows.append((300, f"\n{notice} 8\n{own}\n{notice.upper()} 9\n", "host"))
    got = {r.doc_id: r for r in line_rules.judge_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(got[i].kept for i in range(30)) and all(got[100 + i].kept for i in range(5)) and got[200].kept
    assert got[300].kept and got[300].text == f"\n{own}\n"
    assert all(got[i].text == (text.split("\n")[1] if i < 30 else text) for i, text, _ in rows if i < 300)
    assert line_rules.judge_lines(odd_docs).count() == 13 and line_rules.judge_lines(no_docs).count() == 0
