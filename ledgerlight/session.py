"""Session helpers: the shared work folder and a session factory for the CLI."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables, saved models, stream checkpoints and analysis stores go
    below it, so they survive the loss of any executor.  The configured folder
    is preferred over the context's checkpoint folder (a random subfolder per
    application), so saved models and stores are found again by later runs.
    """
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ledgerlight/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read from there, so later passes read only the columns that they use."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(app: str = "ledgerlight", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at runtime and splits
    skewed join partitions; sessions run in UTC because all timestamps are
    UTC wall-clock values without a zone.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
