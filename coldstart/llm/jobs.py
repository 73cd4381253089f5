"""The corpus operators applied to the tables of a data folder.

Each job reads ``<folder>/<table>.parquet``, runs one operator over the whole table and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.llm import (language_id, line_dedup, line_rules, middle_filling, mixing, near_texts, near_vectors, packing,
                           quality_classifier, secret_scan, token_counts)
from coldstart.llm.lineage import settled
from coldstart.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
UNIGRAM_PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, and whether it is the one of its class to keep."""
    return near_texts.near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled good ones."""
    docs = _table(spark, folder, "documents")
    held = language_id.held_out("doc_id", 3, 1)
    rows = settled(quality_classifier.with_features(docs.select("doc_id", "text")).withColumn("held_out", held))
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    known = rows.where("not held_out").join(good, "doc_id", "left").select(
        F.col("doc_id").alias("key"), "features", F.coalesce("good", F.lit(False)).alias("positive"))
    return quality_classifier.score(rows, quality_classifier.train(known))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one, exactly or but for one character."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and places by kind, and how many look live by their spread over sources."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents")).withColumn("found", F.coalesce("found", F.array()))
    patterned = F.filter("found", lambda f: f.kind < 3)
    count = lambda kind: F.size(F.filter("found", lambda f: f.kind == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_places(patterned), 256).alias("base_sha256"), _places(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda f: f.live)).cast("long").alias("n_live"))


def _places(found: Column) -> Column:
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", F.get(kinds, f.kind), f.start, f.end)), ",")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token and word counts of every document."""
    vocabulary = token_counts.vocabulary_from_ranks(token_counts.tokenizer_file(UNIGRAM_PIECES))
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "source", "text"), vocabulary)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of every document's tokens in training sequences of 2048, with a checksum of each piece's ids."""
    packed = packing.pack(_table(spark, folder, "documents"), token_counts.tokenizer_file(PACKING_TOKENIZER))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def judge_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document, with the lines shared over its source taken out."""
    return line_rules.judge_lines(_table(spark, folder, "documents")).drop("text")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The reading order of all documents, with each source at its tempered weight."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held = language_id.held_out("doc_id", 4, 2)
    model = language_id.train(docs.where(~held))
    return language_id.identify(docs.select("doc_id", held.alias("held_out"), "text"), model)


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form and sizes of every document prepared for filling in the middle, with checksums of its new text and of
    the original got back from it."""
    made = middle_filling.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = middle_filling.restored(F.col("text"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
