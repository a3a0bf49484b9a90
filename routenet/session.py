"""Session helpers: the shared checkpoint folder and lineage cutting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder is read from the session: the SparkContext's checkpoint directory if one
    is set, otherwise ``spark.checkpoint.dir``.  When the setting exists only in the conf
    it is applied to the context so that ``DataFrame.checkpoint`` can use it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a reader of it.

    Used where a result must be computed exactly once (numbering, iterative graph
    jobs) or where a long lineage would otherwise be recomputed by every consumer.  The
    files live on the cluster's shared storage, so they survive the loss of the
    executors that wrote them; unlike ``DataFrame.checkpoint`` the input is computed
    once, later scans read only the columns they need, and the planner sees real sizes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/routenet-{label}-{uuid.uuid4().hex}"
