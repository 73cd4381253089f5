"""Fill-in-the-middle documents against a plain version on whole texts."""

from __future__ import annotations

import hashlib
import random
import re

from coldstart.llm import jobs, middle_filling as fim

from .conftest import prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """Form, sizes and new text of a document, found by matching its units one after another."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_where_a_plain_version_cuts_them(spark):
    rng = random.Random(4)
    passage = prose(rng, 900)
    texts = [None, "", " ", "\n\n\t", "a", " a", "a ", "a\x0bb", "x" * 40_000, " " * 40_000, "ab " * 20_000, "日本 語 é \U0001f600" * 900,
             "a <P> b", "a <P b", "a<S", ">", "a b\x1cc"]
    texts += [prose(rng, rng.randint(1, 2000)) + rng.choice(["", " ", "\n", " \n "]) + passage + prose(rng, 50) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts * 3)]
    made = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    got = made.withColumn("back", fim.restored(made.text, made.form)).collect()
    assert len(got) == len(rows)
    forms = set()
    for r in got:
        text = texts[r.doc_id % len(texts)]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == plainly(r.doc_id, text), r.doc_id
        assert r.back == (text or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_shared_passages_fall_into_the_same_chunks():
    rng = random.Random(5)
    passage = prose(rng, 4000).encode()

    def chunks(text):
        whole = fim.CountedText(text)
        return {text[a:b] for a, b in zip(whole.starts, whole.stops)}

    one, other = (chunks(prose(rng, 100).encode() + passage) for _ in range(2))
    assert sum(map(len, one & other)) > 0.7 * len(passage)


def test_odd_rows_keep_their_other_columns(odd_docs, no_docs):
    rows = fim.fill_in_middle(odd_docs.withColumnRenamed("words", "beside")).collect()
    assert len(rows) == 13 and {r.beside for r in rows if r.doc_id is not None} == {"w"}
    assert all(r.n == plainly(r.doc_id, None)[0] for r in rows if r.doc_id in (0, 1))
    assert fim.fill_in_middle(no_docs).count() == 0


def test_every_document_of_a_folder_is_restored(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.fill_in_middle(spark, small_dir).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    for r in rows:
        n, form, prefix, middle, text = plainly(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:6] == (n, form, prefix, middle, hashlib.sha256(text.encode()).hexdigest())
