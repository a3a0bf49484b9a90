"""All-or-nothing publishing of a set of Parquet tables.

Parquet has no multi-table transaction.  Each publication writes every table into a new
version folder ``<dest>/v-<id>/<name>``.  Only when all of them are written (and, in the
build job, checked) is one row ``(published_at_ns, version)`` appended to the pointer
table ``<dest>/pointers``; Spark's output commit makes that row appear whole or not at
all.  Readers follow the newest pointer row, so they see either the previous set or the
new one, never a mix.  A version that is never committed stays unreferenced, and
nothing is ever overwritten, so a rerun after a stop or failure is safe.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "pointers"
POINTER_COLUMNS = "published_at_ns long, version string"


def _base(dest: str) -> str:
    return dest.rstrip("/")


def current_version(spark: SparkSession, dest: str) -> str | None:
    """The version folder name currently published under ``dest``, if any."""
    try:
        pointers = spark.read.schema(POINTER_COLUMNS).parquet(f"{_base(dest)}/{POINTERS}")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = pointers.orderBy(F.desc("published_at_ns"), F.desc("version")).select("version").first()
    return row.version if row else None


def published_path(spark: SparkSession, dest: str, name: str) -> str:
    version = current_version(spark, dest)
    if version is None:
        raise FileNotFoundError(f"nothing published under {dest}")
    return f"{_base(dest)}/{version}/{name}"


def read_published(spark: SparkSession, dest: str, name: str) -> DataFrame:
    return spark.read.parquet(published_path(spark, dest, name))


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> str:
    """Write every table into a fresh version folder under ``dest``; readers cannot see it yet."""
    version = f"v-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{_base(dest)}/{version}/{name}")
    return version


def read_staged(spark: SparkSession, dest: str, version: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{_base(dest)}/{version}/{name}")


def commit_version(spark: SparkSession, dest: str, version: str) -> None:
    """Make a staged version the published one by appending its pointer row."""
    row = spark.createDataFrame([(time.time_ns(), version)], POINTER_COLUMNS)
    row.coalesce(1).write.mode("append").parquet(f"{_base(dest)}/{POINTERS}")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> str:
    """Stage every table, then publish them together."""
    version = stage_tables(spark, tables, dest)
    commit_version(spark, dest, version)
    return version
