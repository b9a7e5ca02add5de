"""Shared storage for checkpoints and the output of jobs with no explicit output directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridmart.sources.filesystem import literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridmart-"))
    return sc.getCheckpointDir()


def resolve_job_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique path under the shared root."""
    return (
        folder.rstrip("/")
        if folder
        else f"{get_shared_root(spark)}/gridmart-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def materialize(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Slower to write than ``checkpoint``, but supports pruning on read and has a known size.
    A checkpoint keeps its plan's size estimate, which grows without bound over iterative joins.
    """
    spark = df.sparkSession
    scratch_dir = (
        f"{get_shared_root(spark)}/gridmart-scratch/{spark.sparkContext.applicationId}"
    )
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(literal(path))
