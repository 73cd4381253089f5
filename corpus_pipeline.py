"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents with the same columns; the last one
returns the packed pieces. ``run`` applies them in turn, with each stage's result written to the shared
checkpoint folder, so that a lost executor or a failed stage never repeats the ones before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.llm import jobs, language_id, line_dedup, mixing, near_texts, packing, token_counts
from coldstart.llm.lineage import few, settled
from coldstart.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough confidence."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return language_id.identify(whole, language_id.train(docs)).where("accepted").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has, and ``n_chars`` as it then is."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    gone = settled(near_texts.near_duplicates(docs).where("not kept").select("doc_id").distinct())
    return docs.join(few(gone), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document at least once, and those of small sources again until the mix has its weights.

    They come in the order of the mix, block by block.
    """
    return mixing.mix_sources(docs).orderBy("block", "place").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids and their places in sequences of 2048."""
    return packing.pack(docs, token_counts.tokenizer_file(jobs.PACKING_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the folder's ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
