"""Input jobs: parse, quarantine, audit and describe the raw text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.operators.prepare import clean_features as union_features
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import CV, TEST, TRAIN, Inputs
from coldstart.session import job_dir
from coldstart.sources import factor_lines, feature_lines
from coldstart.sources.dictionary import normalize_feature_dictionary as normalize
from coldstart.sources.sinks import replace_table
from coldstart.sources.text_folders import TextFolders


def parse_feature_lines(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Valid feature lines as ``line_id, batch, item_id, features``.

    As side outputs the job writes the quarantine (malformed lines with a reason) and the valid and rejected
    counts per batch to its folder, so bad input is visible instead of failing the job.
    """
    lines = Inputs(spark, base_dir, params).feature_lines()
    out = job_dir(spark, "parse_feature_lines", base_dir)
    replace_table(feature_lines.quarantine_feature_lines(lines, with_reason=True), f"{out}/quarantine")
    replace_table(feature_lines.feature_line_counts(lines), f"{out}/counts")
    return feature_lines.parse_feature_lines(lines)


def quarantine_feature_lines(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Feature lines that cannot be parsed, copied unchanged."""
    return feature_lines.quarantine_feature_lines(Inputs(spark, base_dir, params).feature_lines())


def clean_features(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """One sorted, distinct feature set per ``(batch, item_id)``; featureless items dropped."""
    return union_features(Inputs(spark, base_dir, params).parsed_features())


def _write_rejected(spark: SparkSession, lines: DataFrame, tag: str, params: Params, job: str, base_dir: str) -> None:
    replace_table(factor_lines.rejected_factor_lines(lines, tag, params.rank), job_dir(spark, job, base_dir) + "/quarantine")


def quarantine(inputs: Inputs, folder: str, users: bool = True) -> None:
    """Writes the lines that cannot be parsed under ``folder``, with the reason; those of users if asked for."""
    tables, rank = inputs.tables, inputs.params.rank
    rejected = {
        "feature_lines": feature_lines.quarantine_feature_lines(tables.feature_lines(), with_reason=True),
        "item_factor_lines": factor_lines.rejected_factor_lines(tables.item_factor_lines(), factor_lines.ITEM, rank),
    }
    if users:
        rejected["user_factor_lines"] = factor_lines.rejected_factor_lines(tables.user_factor_lines(), factor_lines.USER, rank)
    for name, lines in rejected.items():
        replace_table(lines, f"{folder}/quarantine/{name}")


def load_text_folders(spark: SparkSession, batches: dict[str, str], params: Params = DEFAULT) -> DataFrame:
    """Feature sets and factor vectors of raw text folders, as ``folder, id, features, vector``.

    ``batches`` gives the folder of each batch (see :class:`coldstart.sources.text_folders.TextFolders`).
    ``folder`` is ``<batch>/features``, ``train/V`` or ``train/U``. Lines that cannot be parsed are written to the
    job's quarantine.
    """
    inputs = Inputs(spark, batches[TRAIN], params, TextFolders(spark, batches))
    quarantine(inputs, job_dir(spark, "load_text_folders", *sorted(batches.items())))
    features = inputs.clean_features().select(
        F.concat("batch", F.lit("/features")).alias("folder"), F.col("item_id").alias("id"), "features",
        F.lit(None).cast("array<double>").alias("vector"))
    vectors = lambda df, name, key: df.select(
        F.lit(name).alias("folder"), F.col(key).alias("id"), F.lit(None).cast("array<int>").alias("features"), "vector")
    return features.unionByName(vectors(inputs.item_vectors(), "train/V", "item_id")).unionByName(
        vectors(inputs.user_vectors(), "train/U", "user_id"))


def item_factor_cells(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Valid V cells ``line_id, dim, item_id, value``; rejected V lines are written to a quarantine table."""
    inputs = Inputs(spark, base_dir, params)
    _write_rejected(spark, inputs.tables.item_factor_lines(), factor_lines.ITEM, params, "item_factor_cells", base_dir)
    return inputs.item_cells().select("line_id", "dim", F.col("id").alias("item_id"), "value")


def parse_item_factors(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """V: one dense factor vector per known item; rejected lines go to a quarantine table."""
    inputs = Inputs(spark, base_dir, params)
    _write_rejected(spark, inputs.tables.item_factor_lines(), factor_lines.ITEM, params, "parse_item_factors", base_dir)
    return inputs.item_vectors()


def parse_user_factors(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """U: one dense factor vector per user; rejected lines go to a quarantine table."""
    inputs = Inputs(spark, base_dir, params)
    _write_rejected(spark, inputs.tables.user_factor_lines(), factor_lines.USER, params, "parse_user_factors", base_dir)
    return inputs.user_vectors()


def _audit(lines: DataFrame, tag: str, rank: int) -> DataFrame:
    classified = factor_lines.classify_factor_lines(lines, tag, rank)
    per_file = classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("status") == "ignored", 1)).alias("ignored"),
    )
    # The first line of each cell (lowest line id) and the file holding it; a partial aggregate per cell.
    firsts = (
        classified.where(F.col("status") == "valid")
        .groupBy("id", "dim")
        .agg(F.min(F.struct("line_id", "file")).alias("_first"))
        .groupBy(F.col("_first.file").alias("file"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_file.join(firsts, "file", "left").select(
        F.lit(tag).alias("matrix"),
        "file",
        "lines",
        "valid",
        "rejected",
        "ignored",
        (F.col("valid") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated_cells"),
    )


def audit_factor_lines(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per factor file: lines, valid, rejected, ignored and repeated cells, for V and U."""
    tables = Inputs(spark, base_dir, params).tables
    return _audit(tables.item_factor_lines(), factor_lines.ITEM, params.rank).unionByName(
        _audit(tables.user_factor_lines(), factor_lines.USER, params.rank)
    )


def _degenerate(cells: DataFrame, side: str, rank: int) -> DataFrame:
    # One row per id holds the largest and smallest value of each dimension, so cells are combined before one shuffle.
    dims = range(1, rank + 1)
    of = lambda d: F.when(F.col("dim") == d, F.col("value"))
    count = lambda flags: sum((F.coalesce(flag.cast("int"), F.lit(0)) for flag in flags), F.lit(0))
    return (
        cells.groupBy("id")
        .agg(*(f(of(d)).alias(f"_{name}{d}") for d in dims for name, f in (("max", F.max), ("min", F.min))))
        .select(
            F.lit(side).alias("side"),
            "id",
            (count(F.col(f"_max{d}") != 0 for d in dims) == 0).alias("zero"),
            count(F.col(f"_max{d}").isNull() for d in dims).alias("missing_dims"),
            count(F.col(f"_max{d}") != F.col(f"_min{d}") for d in dims).alias("conflicting_dims"),
        )
        .where(F.col("zero") | (F.col("missing_dims") > 0))
    )


def find_degenerate_vectors(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Item and user vectors that are all zero or built from fewer than ``rank`` valid dimensions."""
    inputs = Inputs(spark, base_dir, params)
    return _degenerate(inputs.item_cells(), "item", params.rank).unionByName(
        _degenerate(inputs.user_cells(), "user", params.rank)
    )


def normalize_feature_dictionary(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Display names of the content features and the features whose names collide after cleaning."""
    return normalize(Inputs(spark, base_dir, params).feature_dictionary())


def duplicate_feature_lines(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Items given on several valid lines of a batch, with the number of distinct feature sets among them."""
    parsed = Inputs(spark, base_dir, params).parsed_features()
    sets = parsed.select("batch", "item_id", F.array_sort(F.array_distinct("features")).alias("_set"))
    return (
        sets.groupBy("batch", "item_id", "_set")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch", "item_id")
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_sets"))
        .where(F.col("lines") >= 2)
        .select("batch", "item_id", "lines", "distinct_sets", (F.col("distinct_sets") > 1).alias("conflicting"))
    )


def side_coverage_report(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Known items present only on the content side or only on the factor side."""
    inputs = Inputs(spark, base_dir, params)
    content = inputs.feature_sets(TRAIN).select("item_id", F.lit(True).alias("_c"))
    taste = inputs.item_vectors().select("item_id", F.lit(True).alias("_t"))
    has_line = (
        inputs.parsed_features().where(F.col("batch") == TRAIN).select("item_id").distinct()
        .withColumn("_l", F.lit(True))
    )
    return (
        content.join(taste, "item_id", "full")
        .where(F.col("_c").isNull() | F.col("_t").isNull())
        .join(has_line, "item_id", "left")
        .select(
            "item_id",
            F.when(F.col("_c").isNotNull(), F.lit("content_only")).otherwise(F.lit("taste_only")).alias("side"),
            F.coalesce(F.col("_l"), F.lit(False)).alias("has_line"),
        )
    )


def unmatched_feature_new_items(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """New items none of whose features any known item carries."""
    features = Inputs(spark, base_dir, params).clean_features()
    known = features.where(F.col("batch") == TRAIN).select(F.explode("features").alias("feature_id")).distinct()
    new = features.where(F.col("batch").isin(TEST, CV))
    exploded = new.select("batch", "item_id", F.explode("features").alias("feature_id"))
    hit = exploded.join(known, "feature_id", "left_semi").select("batch", "item_id").distinct()
    return new.join(hit, ["batch", "item_id"], "left_anti").select(
        "batch", "item_id", F.size("features").alias("n_features")
    )


def feature_document_frequency(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """How many known and how many new items carry each feature, with its kind and cleaned name."""
    inputs = Inputs(spark, base_dir, params)
    counts = (
        inputs.clean_features()
        .select("batch", F.explode("features").alias("feature_id"))
        .groupBy("feature_id")
        .agg(
            F.count(F.when(F.col("batch") == TRAIN, 1)).alias("known"),
            F.count(F.when(F.col("batch").isin(TEST, CV), 1)).alias("new"),
        )
    )
    names = normalize(inputs.feature_dictionary()).select("feature_id", "kind", F.col("clean_name").alias("name"))
    return counts.join(names, "feature_id", "left").select("feature_id", "kind", "name", "known", "new")
