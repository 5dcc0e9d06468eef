"""Where jobs keep what they write: checkpoints, stores and staged tables.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared by all executors (HDFS, S3, a network volume). Each run
takes a fresh sub-folder, so nothing is ever cleared or overwritten by
accident.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at a folder every executor "
            "can reach before running jobs that write tables or checkpoints"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/wordloom/{name}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a frame as a new Parquet table under the shared checkpoint
    folder and return the written table, read back with its schema."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reread = spark.read.schema(df.schema).parquet(path)
    return reread.select(*df.columns)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute a frame once and cut its lineage, for frames read by several
    branches of a plan.

    The rows are written as a Parquet table under the shared checkpoint
    folder, one job, and read back with their known schema; every branch
    then scans that copy instead of recomputing the frame, and a lost
    executor costs a re-read rather than a recompute.
    """
    return save_table(df, f"stages/{name}")
