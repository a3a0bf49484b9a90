"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_rows(id_col: str, parts: int, held_out: int):
    """Condition: the row's CRC-32 of its id as text leaves another remainder than ``held_out``."""
    return ~held_out_rows(id_col, parts, held_out)


def held_out_rows(id_col: str, parts: int, held_out: int):
    """Condition: the row belongs to the held-out part.  A NULL id is never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == held_out, F.lit(False))


def sample_per_label(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer, chosen by a hash of the id.

    Call it on narrow rows (id and label) and join the texts afterwards.  Only the labels'
    counts are gathered, so a hot label needs no task of its own.
    """
    counts = rows.groupBy(F.col(label_col).alias("_label")).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / F.lit(1 << 30)
    return (
        rows.join(counts, rows[label_col] == counts["_label"])
        .where(place * F.col("_rows") < per_label).select(*rows.columns)
    )
