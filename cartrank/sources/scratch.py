"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartrank.sources import files

_checkpoint_folder_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartrank-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    return files.join(get_checkpoint_folder(spark), "cartrank", name)


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    return scratch_path(spark, f"{prefix}-{uuid4().hex}")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits, and return its path."""
    path = unique_scratch_path(spark, prefix)
    files.make_session_folder(spark, path)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    Unlike a cache, the copy survives executor loss, has no lineage and gives the optimiser accurate size statistics.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "table")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint iterative state. Like ``materialise``, but the result keeps its partitions and is read in full."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_folder(df.sparkSession)
    with _checkpoint_folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
