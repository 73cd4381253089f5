"""Mixing sources to tempered weights.

A source's weight is its share of all tokens raised to an exponent, so that small sources count for more than their
size. The exponent is the smallest (the flattest mix) that keeps within a target entropy and a limit on how
often any document is repeated. The weights are then realised exactly: each source is read in random
permutations, whole ones and a part of one that ends at its token budget, and these are dealt into blocks
that all hold the same mix. Everything is a DataFrame expression, and texts are never shuffled for it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstart.llm.lineage import few, settled

_CELLS = 1 << 16
_STEPS = 16  # exponents tried at once: four bisections in one pass over the sources


@dataclass(frozen=True)
class MixParams:
    """``most_epochs`` limits repetition, ``entropy`` (nats) the evenness of the mix; None is no limit.

    ``budget`` is the number of tokens wanted. Without one, it is the least at which every document is used
    at least once, so that nothing is lost. ``block_tokens`` is the size of a block.
    """

    most_epochs: float | None = 2.0
    entropy: float | None = None
    budget: float | None = None
    block_tokens: int = 1_000_000
    seed: int = 5


def words(text: str) -> Column:
    """Words of a text, at least one, as the measure of its tokens."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _uniform(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def find_exponent(shares: DataFrame, total: float, params: MixParams) -> float:
    """Smallest exponent in 0..1 whose weights keep the limits, for ``shares(share)``; 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        tried = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        made = []
        for a in tried:
            power = F.pow("share", F.lit(a))
            made += [F.sum(power), F.sum(power * a * F.log("share")), F.max(power / F.col("share")), F.min(power / F.col("share"))]
        row = shares.agg(*(c.alias(f"v{i}") for i, c in enumerate(made))).first()

        def keeps(i: int) -> bool:
            mass, logs, most, least = row[4 * i:4 * i + 4]
            epochs = most / least if params.budget is None else most / mass * params.budget / total
            evenness = math.log(mass) - logs / mass
            return ((params.most_epochs is None or epochs <= params.most_epochs + 1e-9)
                    and (params.entropy is None or evenness <= params.entropy + 1e-9))

        at = next((i for i in range(len(tried)) if keeps(i)), None)
        if at is None:
            return 1.0
        if at == 0:
            return tried[0]
        low, high = tried[at - 1], tried[at]
    return high


def mix_plan(docs: DataFrame, source: str = "source", params: MixParams = MixParams()) -> DataFrame:
    """One row per source: ``source, tokens, share, weight, epochs, whole, cut``.

    ``epochs`` is how often the source is read. ``whole`` permutations are complete; of one more, the documents
    whose draw is below ``cut`` are taken, so that their tokens meet the rest of the budget to within a
    65,536th of the source.
    """
    cell = F.floor(_draw(params) * _CELLS)
    cells = settled(docs.select(_named(source).alias("source"), cell.alias("cell"), words("text").alias("tokens"))
                    .groupBy("source", "cell").agg(F.sum("tokens").alias("tokens")))
    sums = settled(cells.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    shares = settled(sums.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1)))))
    exponent = find_exponent(shares, total, params) if total else 1.0
    power = F.pow("share", F.lit(exponent))
    row = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    mass, least = row[0] or 1.0, row[1] or 1.0
    budget = params.budget if params.budget is not None else total * mass / least
    plan = (shares.withColumn("weight", power / mass)
            .withColumn("epochs", F.round(F.col("weight") * budget / F.col("tokens"), 9))
            .withColumn("whole", F.floor("epochs")))
    upto = Window.partitionBy("source").orderBy("cell")
    part = (F.col("epochs") - F.col("whole")) * F.col("all_tokens")
    cuts = (cells.withColumn("upto", F.sum("tokens").over(upto))
            .join(plan.withColumnRenamed("tokens", "all_tokens"), "source").where(F.col("upto") <= part + F.col("tokens") / 2)
            .groupBy("source").agg(((F.max("cell") + 1) / _CELLS).alias("cut")))
    return settled(plan.join(cuts, "source", "left").withColumn("cut", F.coalesce("cut", F.lit(0.0))))


def _named(source: str) -> Column:
    return F.coalesce(F.col(source).cast("string"), F.lit(""))


def _draw(params: MixParams) -> Column:
    return _uniform(F.lit(params.seed), F.col("doc_id"), F.col("text"))


def mix_sources(docs: DataFrame, source: str = "source", params: MixParams = MixParams()) -> DataFrame:
    """``docs(doc_id, text, <source>, ...)`` with each row as often as the mix wants it, and where.

    Adds ``epoch`` (from 0), ``block`` and ``place`` (0 to 1, the order within a block); columns of these
    names are replaced. Rows without a source form one source; null and empty texts weigh one token; repeated
    rows are drawn alike.
    """
    plan = mix_plan(docs, source, params)
    tokens = plan.agg(F.sum(F.col("epochs") * F.col("tokens"))).first()[0] or 0
    blocks = max(1, math.ceil(tokens / params.block_tokens))
    side = plan.select(F.col("source").alias("_mix_source"), *(F.col(c).alias(f"_mix_{c}") for c in ("epochs", "whole", "cut")))
    drawn = docs.drop("epoch", "block", "place").withColumns({"_mix_source": _named(source), "_mix_draw": _draw(params)})
    copies = F.col("_mix_whole") + F.when(F.col("_mix_draw") < F.col("_mix_cut"), 1).otherwise(0)
    read = drawn.join(few(side), "_mix_source").withColumn("_mix_copies", copies.cast("int")).where("_mix_copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("_mix_copies") - 1)))
    order = F.when(F.col("epoch") < F.col("_mix_whole"), _uniform(F.lit(params.seed + 1), F.col("epoch"), F.col("_mix_draw"))
                   ).otherwise(F.col("_mix_draw"))
    along = F.least((F.col("epoch") + order) / F.col("_mix_epochs"), F.lit(1 - 1e-12)) * blocks
    return read.withColumns({"block": F.floor(along), "place": along - F.floor(along)}).drop(
        *(f"_mix_{c}" for c in ("source", "draw", "epochs", "whole", "cut", "copies")))
