"""Session helpers: where shared output goes, and a session builder for local runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.coldstart.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Written tables that cut lineage, resumable training rounds and job outputs all live under it, so every
    executor and a restarted application can read them. There is deliberately no fallback to a local
    temporary folder: on a cluster that would lose data with the machine.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
        if value:
            value = value.rsplit("/", 1)[0]
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root of the tables jobs write: ``spark.coldstart.outputDir`` if set, else ``<checkpoint dir>/coldstart``."""
    value = spark.conf.get(OUTPUT_CONF, None)
    return value.rstrip("/") if value else shared_dir(spark) + "/coldstart"


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable folder of one job's outputs for the given inputs and parameters.

    A restarted application finds there what it left; the same job on other inputs has another folder.
    """
    key = hashlib.sha256("\n".join(map(str, inputs)).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}"



def local_session(app: str = "coldstart", cores: str = "*", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests; clusters should be configured by their own launcher."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
