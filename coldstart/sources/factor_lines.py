"""Parsing of factor-matrix lines.

Item factors V come as ``V,dim,item,value`` (dimension first) mixed with ``E`` rows of factorisation error
totals; user factors U come as ``U,user,dim,value`` (id first) mixed with stray lower-case ``u`` rows and
empty lines. A line whose first field is not exactly the matrix tag is *ignored*. A tagged line is *valid*
with exactly four fields, an id fitting 64 bits, a dimension in ``1..rank`` and a finite decimal value;
otherwise it is *rejected* with a reason.

The line is split once and each field is validated once, in stacked projections, so the per-row cost stays
a single split plus a few casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.functions.text import INTEGER_PATTERN, NUMBER_PATTERN

ITEM = "V"
USER = "U"


def classify_factor_lines(lines: DataFrame, tag: str, rank: int) -> DataFrame:
    """Adds ``status`` (valid, rejected, ignored), ``reason``, ``id``, ``dim`` and ``value``."""
    id_pos, dim_pos = (2, 1) if tag == ITEM else (1, 2)
    split = lines.select("*", F.split("line", ",", -1).alias("_f"))
    fields = split.select(
        "*",
        (F.get("_f", 0) == F.lit(tag)).alias("_tagged"),
        F.size("_f").alias("_n"),
        F.get("_f", id_pos).alias("_id_text"),
        F.get("_f", dim_pos).alias("_dim_text"),
        F.get("_f", 3).alias("_value_text"),
    ).drop("_f")
    parsed = fields.select(
        "*",
        F.when(F.col("_id_text").rlike(INTEGER_PATTERN), F.col("_id_text").try_cast("bigint")).alias("_id"),
        F.when(F.col("_dim_text").rlike(INTEGER_PATTERN), F.col("_dim_text").try_cast("int")).alias("_dim"),
        F.when(F.col("_value_text").rlike(NUMBER_PATTERN), F.col("_value_text").try_cast("double")).alias("_value"),
    )
    reason = (
        F.when(F.col("_n") != 4, F.lit("field count"))
        .when(F.col("_id").isNull(), F.lit("bad id"))
        .when(F.col("_dim").isNull(), F.lit("bad dimension"))
        .when((F.col("_dim") < 1) | (F.col("_dim") > rank), F.lit("dimension out of range"))
        .when(F.col("_value").isNull() | ~(F.abs(F.col("_value")) < F.lit(float("inf"))), F.lit("bad value"))
    )
    checked = parsed.select("*", F.when(F.col("_tagged"), reason).alias("reason"))
    valid = F.col("_tagged") & F.col("reason").isNull()
    return checked.select(
        *lines.columns,
        F.when(~F.col("_tagged"), F.lit("ignored")).when(F.col("reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(valid, F.col("_id")).alias("id"),
        F.when(valid, F.col("_dim")).alias("dim"),
        F.when(valid, F.col("_value")).alias("value"),
    )


def valid_line_pattern(tag: str) -> str:
    """Whole-line pattern of a well-formed tagged line: tag, two integers, one decimal number."""
    return "^" + tag + ",-?[0-9]+,-?[0-9]+," + NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z").join("()") + r"\z"


def factor_cells(lines: DataFrame, tag: str, rank: int) -> DataFrame:
    """Valid cells ``line_id, file, id, dim, value``; a repeated cell keeps one row per line.

    Equivalent to the ``valid`` status of :func:`classify_factor_lines`, written for the hot path: one
    whole-line pattern match, then one split and the range checks on the parsed fields.
    """
    id_pos, dim_pos = (2, 1) if tag == ITEM else (1, 2)
    parsed = (
        lines.where(F.col("line").rlike(valid_line_pattern(tag)))
        .select("line_id", "file", F.split("line", ",", 4).alias("_f"))
        .select(
            "line_id",
            "file",
            F.col("_f")[id_pos].try_cast("bigint").alias("id"),
            F.col("_f")[dim_pos].try_cast("int").alias("dim"),
            F.col("_f")[3].try_cast("double").alias("value"),
        )
    )
    return parsed.where(
        F.col("id").isNotNull() & F.col("dim").between(1, rank) & (F.abs(F.col("value")) < F.lit(float("inf")))
    )


def rejected_factor_lines(lines: DataFrame, tag: str, rank: int) -> DataFrame:
    """Tagged lines that failed validation, with the reason."""
    return (
        classify_factor_lines(lines, tag, rank)
        .where(F.col("status") == "rejected")
        .select("line_id", "file", "line", "reason")
    )
