"""Every stage of the corpus pipeline and every job, on odd and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from coldstart.llm import jobs

CLASHING = ["score", "accepted", "lang_pred", "_text", "document", "epoch"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_whatever_their_names(spark, odd_docs, no_docs, name, stage):
    odd = odd_docs.drop("score").selectExpr("*", "text as copy", *(f"'{c}' as `{c}`" for c in CLASHING if name != "mixing" or c != "epoch"))
    rows = stage(spark, odd, "")
    assert rows.columns == odd.columns
    got = rows.collect()
    assert got and all(r[c] == c for r in got for c in CLASHING if c in rows.columns)
    if name != "line_dedup":
        assert all(r.text == r.copy for r in got)
    assert stage(spark, no_docs.withColumnsRenamed({}), "").count() == 0


def test_the_last_stage_packs_odd_and_no_rows(spark, odd_docs, no_docs):
    stage = corpus_pipeline.STAGES[-1][1]
    assert stage(spark, odd_docs, "").where("piece = 0").count() == 13 and stage(spark, no_docs, "").count() == 0


@pytest.mark.parametrize("job", [jobs.near_duplicate_texts, jobs.near_duplicate_vectors, jobs.classify_quality, jobs.drop_repeated_lines,
                                 jobs.find_secrets, jobs.pack_documents, jobs.judge_by_lines, jobs.mix_document_sources,
                                 jobs.identify_languages, jobs.fill_in_middle])
def test_jobs_take_tables_without_rows(spark, small_dir, scratch, job):
    for name in ("documents", "embeddings", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).count() == 0
