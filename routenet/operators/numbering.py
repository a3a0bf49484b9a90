"""Gap-free surrogate keys 1..n in the order of a column, without a single-partition window.

A global ``row_number()`` would pull every row into one task.  Instead the rows are
range-partitioned on the order column and sorted within each partition; each row's
position inside its partition comes from ``monotonically_increasing_id`` (partition index
in the high bits, position in the low bits).  The result is materialised once so that
the per-partition counts and the rows themselves come from the same partitioning.  The
running offsets are one row per partition, so broadcasting them is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routenet.session import materialize


def assign_surrogate_key(
    df: DataFrame,
    order: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... n following ascending ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        df.repartitionByRange(n, F.col(order))
        .sortWithinPartitions(order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_first", "_offset")
