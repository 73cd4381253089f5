"""Evaluation of recommendations against held-out ratings, and threshold tuning on the validation items."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstart.operators.audiences import best_per_reach_set, item_taste_clusters, offered, reach_sets, taste_audiences
from coldstart.operators.distances import sparse_distances
from coldstart.operators.joins import fanout_join
from coldstart.operators.linking import jaccard_distances
from coldstart.operators.nearest import taste_matrix, users_reached
from coldstart.operators.similarity import most_similar
from coldstart.params import DEFAULT, Params
from coldstart.plans.content_rules import predicted_vectors
from coldstart.plans.inputs import CV, TEST, TRAIN, Inputs, materialize
from coldstart.plans.model import single_pass_model
from coldstart.plans.ratings import latest_ratings
from coldstart.plans.scoring import SIMILAR_ITEMS, score
from coldstart.plans.training import fit_from_folders, open_run, train_sides
from coldstart.session import job_dir
from coldstart.sources.rating_lines import classify_rating_lines, largest_ratings
from coldstart.sources.sinks import commit, replace_table

PAIR = ["item_id", "user_id"]


def liked_pairs(ratings: DataFrame, split: str) -> DataFrame:
    """Distinct ``item_id, user_id`` whose current rating in ``split`` is positive."""
    return latest_ratings(ratings).where((F.col("split") == split) & (F.col("rating") > 0)).select(*PAIR)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r))


def _flags(recommended: DataFrame, liked: DataFrame) -> DataFrame:
    """``item_id, user_id, rec, liked`` over the union of both pair sets (a join on the unique pair)."""
    r = recommended.select(*PAIR, F.lit(True).alias("rec"))
    lk = liked.select(*PAIR, F.lit(True).alias("liked"))
    return r.join(lk, PAIR, "full").select(
        *PAIR, F.coalesce("rec", F.lit(False)).alias("rec"), F.coalesce("liked", F.lit(False)).alias("liked")
    )


def _counts() -> list[Column]:
    return [
        F.count(F.when(F.col("rec"), 1)).alias("recommended"),
        F.count(F.when(F.col("liked"), 1)).alias("liked"),
        F.count(F.when(F.col("rec") & F.col("liked"), 1)).alias("hits"),
    ]


def _with_scores(df: DataFrame) -> DataFrame:
    p = _ratio(F.col("hits"), F.col("recommended"))
    r = _ratio(F.col("hits"), F.col("liked"))
    return df.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", _f1(F.col("precision"), F.col("recall"))
    )


def _test_flags(spark: SparkSession, base_dir: str, params: Params) -> DataFrame:
    inputs = Inputs(spark, base_dir, params)
    model = single_pass_model(inputs, params)
    recs = score(model, inputs.feature_sets(TEST), inputs.user_vectors(), params).recommendations
    return _flags(recs, liked_pairs(inputs.ratings(), TEST))


def evaluate_recommendations_per_item(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Precision, recall and F-score of each new item's recommendations against its held-out likes."""
    per_item = _test_flags(spark, base_dir, params).groupBy("item_id").agg(*_counts())
    return _with_scores(per_item).select("item_id", "recommended", "liked", "hits", "precision", "recall", "f1")


def evaluate_recommendations_overall(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Pooled precision, recall and F-score over all new items, with reached and liking user counts."""
    flags = _test_flags(spark, base_dir, params)
    # One aggregate over the flagged pairs; the reached and liking users are distinct counts within it.
    totals = flags.agg(
        *_counts(),
        F.countDistinct(F.when(F.col("rec"), F.col("user_id"))).alias("users_reached"),
        F.countDistinct(F.when(F.col("liked"), F.col("user_id"))).alias("liked_users"),
    )
    return _with_scores(totals).select(
        "recommended", "liked", "hits", "precision", "recall", "f1", "users_reached", "liked_users"
    )


def evaluate_from_folders(spark: SparkSession, train_dir: str, new_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Trains on one raw text folder, scores the new items of another, and measures them against its ratings.

    One row per item with features or a liked rating there, as ``evaluate_recommendations_per_item``. Rating lines that
    cannot be parsed are written to the job's quarantine with a reason.
    """
    inputs, model = fit_from_folders(spark, train_dir, new_dir, params)
    lines = inputs.tables.rating_lines(TEST)
    replace_table(classify_rating_lines(lines).where("reason is not null").select("file", "line", "reason"),
                  job_dir(spark, "evaluate_from_folders", train_dir, new_dir, params) + "/quarantine/ratings")
    items = inputs.feature_sets(TEST)
    recommended = score(model, items, inputs.user_vectors(), params).recommendations
    liked = largest_ratings(lines).where("rating > 0")
    counted = _flags(recommended, liked).groupBy("item_id").agg(*_counts())
    every = items.select("item_id").join(counted, "item_id", "full").na.fill(0, ["recommended", "liked", "hits"])
    return _with_scores(every).select("item_id", "recommended", "liked", "hits", "precision", "recall", "f1")


def compare_with_simple_rules(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Whether clustering pays: F-scores on the new items (batch test) of the recommender and of simpler rules.

    ``clusters`` is the scoring job. ``regression`` offers an item to the users whose vector fits the one predicted from
    its features, ``neighbours`` to those who liked one of the ten known items most like it, and ``everyone`` to all
    users, which is counted without making the pairs.
    """
    inputs = Inputs(spark, base_dir, params)
    items, users = materialize(inputs.feature_sets(TEST)), materialize(inputs.user_vectors())
    positive = materialize(latest_ratings(inputs.ratings()).where("rating > 0").select(*PAIR, "split"))
    liked = positive.where(F.col("split") == TEST).select(*PAIR)

    # New items are few, as clusters are, and are scored for all users in the same way.
    vectors = predicted_vectors(inputs, [TEST]).select(F.col("item_id").alias("cluster_id"), "vector")
    fitting = taste_audiences(materialize(vectors), users, params).select(F.col("taste_cluster").alias("item_id"), "user_id")
    near = most_similar(items, inputs.feature_sets(TRAIN), ["item_id"], SIMILAR_ITEMS, params).select("item_id", "known_item")
    likers = positive.where(F.col("split") == TRAIN).select("user_id", F.col("item_id").alias("known_item"))
    offers = {
        "clusters": score(single_pass_model(inputs, params), items, users, params).recommendations,
        "regression": fitting,
        "neighbours": fanout_join(likers, materialize(near), ["known_item"], "user_id", params).select(*PAIR).distinct(),
    }
    hit = liked.withColumn("hit", F.lit(True))
    counts = [pairs.join(hit, PAIR, "left").agg(F.count("*").alias("recommended"), F.count("hit").alias("hits")).select(
        F.lit(method).alias("method"), "recommended", "hits") for method, pairs in offers.items()]
    reachable = liked.join(F.broadcast(items.select("item_id")), "item_id", "left_semi").join(users, "user_id", "left_semi")
    counts.append(reachable.agg(F.count("*").alias("hits")).select(
        F.lit("everyone").alias("method"), F.lit(items.count() * users.count()).alias("recommended"), "hits"))
    every = reduce(DataFrame.unionByName, counts).crossJoin(liked.agg(F.count("*").alias("liked")))
    return _with_scores(every).select("method", "recommended", "liked", "hits", "precision", "recall", "f1")


K_CONTENT = (80, 100)
K_TASTE = (100, 200)


def compare_cluster_counts(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """F-score on the validation items (batch cv) of models trained with different numbers of clusters.

    One row per pair of ``k_content`` and ``k_taste``, with the clusters that have members in the end. ``best`` marks the
    greatest F-score; ties go to the smaller numbers. Each clustering is trained once and used in several models.
    Recommendations are counted without making their pairs, and hits are looked for among the liked pairs only.
    """
    inputs = Inputs(spark, base_dir, params)
    run = open_run(spark, "compare_cluster_counts", base_dir, params)
    items, users = materialize(inputs.feature_sets(CV)), materialize(inputs.user_vectors())
    liked = materialize(liked_pairs(inputs.ratings(), CV))
    fans = materialize(liked.join(users, "user_id"))
    counts = []
    for (content, taste), model in train_sides(spark, inputs, params, run, K_CONTENT, K_TASTE).items():
        own = params.replace(k_content=content, k_taste=taste)
        scored = score(model, items, users, own)
        reach = materialize(item_taste_clusters(scored.matches, scored.links))
        sets = materialize(reach_sets(reach, ["item_id"]))
        reached = users_reached(users, taste_matrix(model.taste_centroids, own), sets, own)
        clusters = [t.agg(F.countDistinct("cluster_id").alias(f"{side}_clusters")) for side, t in
                    (("content", model.content_members), ("taste", model.taste_members))]
        recommended = reached.join(sets, "set_id").agg(F.coalesce(F.sum(F.col("users") * F.size("members")), F.lit(0)).alias("recommended"))
        hits = offered(fans, reach, model.taste_centroids, own).agg(F.count("*").alias("hits"))
        counts.append(clusters[0].crossJoin(clusters[1]).crossJoin(recommended).crossJoin(hits).withColumns({"k_content": F.lit(content), "k_taste": F.lit(taste)}))
    scored = _with_scores(reduce(DataFrame.unionByName, counts).crossJoin(liked.agg(F.count("*").alias("liked"))))
    order = Window.orderBy(F.desc_nulls_last("f1"), "k_content", "k_taste")  # four rows
    table = replace_table(scored.withColumn("best", F.row_number().over(order) == 1).select(
        "k_content", "k_taste", "content_clusters", "taste_clusters", "recommended", "liked", "hits", "precision", "recall", "f1", "best"),
        f"{run}/report")
    commit(spark, run)
    return table


MATCH_RATIOS = (1.0, 1.05, 1.1, 1.25)
LINK_RATIOS = (1.0, 1.05, 1.1, 1.25)
MIN_SCORES = (0.0, 0.1, 0.2, 0.3, 0.5)


def tune_thresholds_on_cv(spark: SparkSession, base_dir: str, params: Params = DEFAULT) -> DataFrame:
    """F-score on the validation items (batch cv) for every grid point of the three thresholds.

    Rather than scoring 80 times, each ingredient is computed once: the new items' distances (matched per
    match ratio), the Jaccard distances (linked per link ratio), and user scores above the lowest threshold.
    A pair ``(item, user)`` is recommended at threshold ``t`` exactly when its best score over the reachable
    taste clusters exceeds ``t``, so one table of best scores per ``(match ratio, link ratio, item, user)``
    answers every threshold with conditional counts.
    """
    inputs = Inputs(spark, base_dir, params)
    model = single_pass_model(inputs, params)
    tol = params.tolerance

    dist = sparse_distances(inputs.feature_sets(CV), model.content_centroids, params)
    mins = dist.groupBy("item_id").agg(F.min("distance").alias("_m"))
    mr = spark.createDataFrame([(r,) for r in MATCH_RATIOS], "match_ratio double")
    matches = (
        dist.join(mins, "item_id").crossJoin(F.broadcast(mr))
        .where(F.col("distance") <= F.col("match_ratio") * F.col("_m") + F.lit(tol))
        .select("match_ratio", "item_id", F.col("cluster_id").alias("content_cluster"))
    )
    jac = jaccard_distances(model.content_members, model.taste_members)
    best = jac.groupBy("content_cluster").agg(F.min("distance").alias("_m"))
    lr = spark.createDataFrame([(r,) for r in LINK_RATIOS], "link_ratio double")
    links = (
        jac.join(best, "content_cluster").crossJoin(F.broadcast(lr))
        .where(F.col("distance") <= F.col("link_ratio") * F.col("_m") + F.lit(tol))
        .select("link_ratio", "content_cluster", "taste_cluster")
    )
    reach = materialize(
        matches.join(links, "content_cluster").select("match_ratio", "link_ratio", "item_id", "taste_cluster").distinct()
    )
    sets = materialize(reach_sets(reach, ["match_ratio", "link_ratio", "item_id"]))
    member = sets.select("set_id", F.explode("members").alias("m")).select("set_id", "m.*")
    audiences = taste_audiences(model.taste_centroids, inputs.user_vectors(), params, min(MIN_SCORES))
    liked = liked_pairs(inputs.ratings(), CV)
    n_liked = liked.agg(F.count(F.lit(1)).alias("liked"))
    above = [F.count_if(F.col("best") > F.lit(t) + F.lit(tol)) for t in MIN_SCORES]
    # Many ratios give an item the same taste clusters: users are counted once per distinct set of clusters.
    reached = best_per_reach_set(audiences, sets, params).groupBy("set_id").agg(*(c.alias(f"u{i}") for i, c in enumerate(above)))
    recommended = member.join(reached, "set_id").groupBy("match_ratio", "link_ratio").agg(
        *(F.sum(f"u{i}").alias(f"r{i}") for i in range(len(MIN_SCORES))))
    likers = audiences.join(liked.select("user_id").distinct(), "user_id", "left_semi")
    hits = (
        fanout_join(best_per_reach_set(likers, sets, params).join(liked, "user_id"), member, ["set_id", "item_id"], "user_id", params)
        .groupBy("match_ratio", "link_ratio")
        .agg(*(c.alias(f"h{i}") for i, c in enumerate(above)))
    )
    per_ratio = recommended.join(hits, ["match_ratio", "link_ratio"], "left")
    grid = (
        mr.crossJoin(lr).join(per_ratio, ["match_ratio", "link_ratio"], "left")
        .select("match_ratio", "link_ratio", F.explode(F.array(*[
            F.struct(F.lit(t).alias("min_score"), F.coalesce(F.col(f"r{i}"), F.lit(0)).alias("recommended"),
                     F.coalesce(F.col(f"h{i}"), F.lit(0)).alias("hits"))
            for i, t in enumerate(MIN_SCORES)
        ])).alias("_g"))
        .select("match_ratio", "link_ratio", "_g.*")
        .crossJoin(n_liked)
    )
    scored = _with_scores(grid)
    order = Window.orderBy(
        F.col("f1").desc_nulls_last(), F.col("match_ratio"), F.col("link_ratio"), F.col("min_score").desc()
    )
    # The window spans the 80 grid rows only.
    return scored.withColumn("best", F.row_number().over(order) == 1).select(
        "match_ratio", "link_ratio", "min_score", "precision", "recall", "f1", "best"
    )
