"""Jobs over the ratings log: current ratings, profiles, skew, lateness and the factorisation check.

The log is the largest table and may hold a third of its rows under one item or user. Every per-key step is
therefore a grouped aggregate that combines map-side (``max`` of a struct, counts, sums, HyperLogLog, quantile
sketches) instead of a window that would gather a hot key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstart.functions.times import utc_day
from coldstart.functions.vectors import dot
from coldstart.operators.fold_in import factor_lines_of, fold_in_items
from coldstart.operators.indexing import dense_index, top_per_group
from coldstart.operators.joins import fanout_join, fits_broadcast
from coldstart.params import DEFAULT, Params
from coldstart.plans.inputs import Inputs, materialize
from coldstart.session import job_dir
from coldstart.sources.sinks import replace_table, write_lines

KEY = ["user_id", "item_id"]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each ``(user_id, item_id)``.

    Null ratings are ignored. The row with the greatest ``loaded_at`` wins; ties go to the greatest rating,
    then the greatest ``rated_at`` (a null ``rated_at`` is lowest). The choice is ``max`` of one struct per
    key, an associative and commutative merge, so it is computed partially per partition, is the same
    whatever the order or batching of the log, and is also the merge rule of the streaming upsert.
    """
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(F.struct("loaded_at", "rating", "rated_at", "split")).alias("_r"))
        .select(*KEY, "_r.split", "_r.rating", "_r.rated_at", "_r.loaded_at")
    )


def merge_ratings_latest(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                         output: str | None = None) -> DataFrame:
    """Writes the current-ratings table (replacing earlier output) and returns it."""
    current = latest_ratings(Inputs(spark, base_dir, params).ratings())
    return replace_table(current, output or job_dir(spark, "merge_ratings_latest", base_dir) + "/current")


def approx_distinct_raters_per_item(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct raters of each item over the whole log."""
    return Inputs(spark, base_dir, params).ratings().groupBy("item_id").agg(
        F.first("split").alias("split"), F.approx_count_distinct("user_id", rsd).alias("raters")
    )


def approx_rating_quantiles_per_item(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                                     accuracy: int = 10000) -> DataFrame:
    """Quartiles of each item's current ratings from a mergeable quantile sketch; ``n`` is exact."""
    current = latest_ratings(Inputs(spark, base_dir, params).ratings())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "item_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


TOP_ITEMS = 20


def top_items_by_raters(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """The 20 items with the most distinct raters of a current rating, per split.

    Per-item counts are a partial aggregate; the ranking is a salted two-level top-k, so a split holding
    nearly every item is never ranked in one task.
    """
    current = latest_ratings(Inputs(spark, base_dir, params).ratings())
    per_item = current.groupBy("split", "item_id").agg(
        F.count(F.lit(1)).alias("raters"),
        F.count(F.when(F.col("rating") > 0, 1)).alias("liked"),
        F.avg("rating").alias("mean_rating"),
    )
    top = top_per_group(per_item, "split", [F.col("raters").desc(), F.col("item_id")], TOP_ITEMS, spread="item_id")
    return top.select("split", F.col("rank").cast("int"), "item_id", "raters", "liked", "mean_rating")


HOT_SHARE = 0.005


def hot_key_report(spark: SparkSession, base_dir: str, params: Params = DEFAULT, share: float = HOT_SHARE) -> DataFrame:
    """Items and users holding at least ``share`` of all rating rows."""
    ratings = Inputs(spark, base_dir, params).ratings()
    total = ratings.agg(F.count(F.lit(1)).alias("_total"))

    def hot(kind: str, col: str) -> DataFrame:
        return (
            ratings.groupBy(F.col(col).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
            .crossJoin(F.broadcast(total))
            .where(F.col("rows") >= F.lit(share) * F.col("_total"))
            .select(F.lit(kind).alias("kind"), "key", "rows", (F.col("rows") / F.col("_total")).alias("share"))
        )

    return hot("item", "item_id").unionByName(hot("user", "user_id"))


def user_rating_profile(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per user: current ratings, known-item ratings and their mean, zeros, first and last rating time."""
    current = latest_ratings(Inputs(spark, base_dir, params).ratings())
    train = F.col("split") == "train"
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(train, 1)).alias("known"),
        F.avg(F.when(train, F.col("rating"))).alias("mean"),
        F.count(F.when(F.col("rating") == 0, 1)).alias("zero"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def late_ratings_report(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Per arrival day (UTC): rows, timed rows, rows more than a day late, and the largest delay in hours."""
    ratings = Inputs(spark, base_dir, params).ratings()
    delay = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / F.lit(3600.0 * 1e6)
    return ratings.groupBy(utc_day("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rated_at").alias("timed"),
        F.count(F.when(delay > 24.0, 1)).alias("late"),
        F.max(delay).alias("max_delay_hours"),
    )


def orphan_ratings(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Rating pairs whose item or user is unknown to the catalogue or the factor tables.

    Pairs are first reduced to one row each (a partial aggregate), then checked with two left joins against
    the distinct known ids.
    """
    inputs = Inputs(spark, base_dir, params)
    pairs = inputs.ratings().groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    items = inputs.known_item_ids().withColumn("_i", F.lit(True))
    users = inputs.user_cells().select(F.col("id").alias("user_id")).distinct().withColumn("_u", F.lit(True))
    return (
        pairs.join(items, "item_id", "left")
        .join(users, "user_id", "left")
        .select(
            *KEY,
            F.col("_i").isNotNull().alias("item_known"),
            F.col("_u").isNotNull().alias("user_known"),
            "rows",
        )
        .where(~F.col("item_known") | ~F.col("user_known"))
    )


def rating_rmse(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Error of the predicted ratings ``U[u] . V[i]`` against the current known-item ratings."""
    inputs = Inputs(spark, base_dir, params)
    current = latest_ratings(inputs.ratings()).where(F.col("split") == "train")
    u = inputs.user_vectors().select("user_id", F.col("vector").alias("_u"))
    v = inputs.item_vectors().select("item_id", F.col("vector").alias("_v"))
    # An item can hold a large share of the ratings, so V joins by a size-checked broadcast (salted beyond it);
    # the user side is spread over many users and joins by hash, with AQE splitting any skewed partition.
    err = (
        fanout_join(current, v, ["item_id"], "user_id", params).join(u, "user_id")
        .select("split", (dot(F.col("_u"), F.col("_v"), params.rank) - F.col("rating")).alias("_e"))
    )
    present = current.select("split").distinct()
    stats = err.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.abs("_e")).alias("mae"),
    )
    return present.join(stats, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rmse", "mae"
    )


# Rounds of a factorisation between checkpoints of the item vectors. The shuffle files of earlier rounds, which hold every
# user's vector many times, are removed at each, so the disk holds those of a few rounds only.
CHECKPOINT_EVERY = 2


def factorize(current: DataFrame, params: Params = DEFAULT, max_iter: int = 10, reg: float = 0.05) -> DataFrame:
    """Factorises ``user_id, item_id, rating`` rows into ``rank``-dimensional user and item vectors.

    Uses Spark ML's alternating least squares, a distributed factorisation that produces U and V in the input
    format. Returns ``side, id, vector`` rows for users (``U``) and items (``V``).
    """
    from pyspark.ml.recommendation import ALS

    current = materialize(current.select("user_id", "item_id", "rating"))  # read once to number each side and once to fit

    als = ALS(rank=params.rank, maxIter=max_iter, regParam=reg, userCol="user_id", itemCol="item_id",
              ratingCol="rating", seed=params.seed, coldStartStrategy="drop", nonnegative=False,
              checkpointInterval=CHECKPOINT_EVERY)
    # ALS needs 32-bit ids; ids are numbered densely (in parallel) and mapped back afterwards.
    user_ids = dense_index(current, "user_id", "_u")
    item_ids = dense_index(current, "item_id", "_i")
    data = current.join(user_ids, "user_id").join(item_ids, "item_id").select(
        F.col("_u").cast("int").alias("user_id"), F.col("_i").cast("int").alias("item_id"), "rating"
    )
    fitted = als.fit(data)
    users = fitted.userFactors.join(user_ids, F.col("id") == F.col("_u")).select(
        F.lit("U").alias("side"), F.col("user_id").alias("id"), F.col("features").cast("array<double>").alias("vector")
    )
    items = fitted.itemFactors.join(item_ids, F.col("id") == F.col("_i")).select(
        F.lit("V").alias("side"), F.col("item_id").alias("id"), F.col("features").cast("array<double>").alias("vector")
    )
    return users.unionByName(items)


def factorize_ratings(spark: SparkSession, base_dir: str, params: Params = DEFAULT,
                      max_iter: int = 10, reg: float = 0.05) -> DataFrame:
    """Factorises the current known-item ratings into user and item factor vectors (``side, id, vector``)."""
    current = latest_ratings(Inputs(spark, base_dir, params).ratings()).where(F.col("split") == "train")
    return factorize(current.select("user_id", "item_id", "rating"), params, max_iter, reg)


def fold_in_item_factors(spark: SparkSession, base_dir: str, params: Params = DEFAULT, output: str | None = None) -> DataFrame:
    """A factor vector for every rated item that lacks one, with the users' vectors held fixed.

    The vectors are also written as item factor lines, as the current version under ``output``, for the next training
    to read beside the old ones. Returns ``item_id, n, vector``, where ``n`` counts the ratings used.
    """
    inputs = Inputs(spark, base_dir, params)
    current = latest_ratings(inputs.ratings()).where(F.abs("rating") < float("inf")).select(*KEY, "rating")
    known = inputs.item_cells().select(F.col("id").alias("item_id")).distinct()
    side = F.broadcast(known) if fits_broadcast(known, params.broadcast_rows) else known
    made = fold_in_items(current.join(side, "item_id", "left_anti"), inputs.user_vectors(), params.rank).checkpoint()
    write_lines(factor_lines_of(made), output or job_dir(spark, "fold_in_item_factors", base_dir, params) + "/V")
    return made
