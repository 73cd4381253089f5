"""Commands over raw text folders.

    python -m coldstart recommend TRAIN NEW OUT    train, score the new items and write the recommendation text
    python -m coldstart evaluate TRAIN NEW OUT     train, score, and measure against NEW/ratings; writes a table

TRAIN holds the folders features, V and U; NEW holds features and, to evaluate, ratings. With spark-submit, pass this
file and the package; without a cluster, it runs on this machine with its work folders under OUT.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from coldstart.plans.evaluation import evaluate_from_folders
from coldstart.plans.training import recommend_from_folders
from coldstart.session import local_session
from coldstart.sources.sinks import replace_table


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coldstart", description="Decide which users should be offered each new item.")
    parser.add_argument("command", choices=("recommend", "evaluate"))
    parser.add_argument("train", help="folder with features, V and U")
    parser.add_argument("new", help="folder with the features (and ratings) of new items")
    parser.add_argument("out", help="folder for the result")
    given = parser.parse_args(arguments)
    cluster = os.environ.get("SPARK_ENV_LOADED") or SparkSession.getActiveSession()  # set by spark-submit
    spark = SparkSession.builder.getOrCreate() if cluster else local_session(checkpoint_dir=f"{given.out.rstrip('/')}/_work")
    if given.command == "recommend":
        print(f"{recommend_from_folders(spark, given.train, given.new, given.out).count()} items written to {given.out}")
    else:
        replace_table(evaluate_from_folders(spark, given.train, given.new), given.out).orderBy("item_id").show(1000, truncate=False)


if __name__ == "__main__":
    main()
