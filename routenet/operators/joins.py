"""Join building blocks: bounded broadcasts, lookups and reference splits."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.session import materialize

#: Largest row count a dimension may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides keep a shuffle join.

    Meant for dimensions that are usually tiny (countries, aircraft types, start sets);
    everything else is left to adaptive execution, which also checks sizes at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


#: Rows that a task can sort and group in a few hundred MB.
PARTITION_ROWS = 1 << 20


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many partitions as ``rows`` rows need, if the session's usual number is too small.

    What follows and needs the same keys together works in these partitions, so a task's memory doesn't
    grow with the table.  Both sides of a join must be spread for the same ``rows``.
    """
    needed = math.ceil(rows / PARTITION_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *keys) if needed > usual else df


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle into as many partitions as ``rows`` rows need, if the session's usual number is too small.

    Unlike :func:`spread` it leaves equal rows to be combined before the shuffle.  It acts on what is run inside.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, max(int(usual), math.ceil(rows / PARTITION_ROWS)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def lookup_table(dim: DataFrame, dim_name: str, dim_code: str, out: str, dim_order: str | None = None) -> DataFrame:
    """One code per name (the first by ``dim_order``), size-checked for broadcasting."""
    if dim_order is not None:
        one = dim.groupBy(dim_name).agg(F.min_by(F.col(dim_code), F.col(dim_order)).alias(out))
    else:
        one = dim.groupBy(dim_name).agg(F.min(F.col(dim_code)).alias(out))
    return broadcast_if_small(one.withColumnRenamed(dim_name, "_lookup_name"))


def lookup_code(
    df: DataFrame,
    dim: DataFrame,
    name: str,
    dim_name: str,
    dim_code: str,
    out: str,
    dim_order: str | None = None,
    table: DataFrame | None = None,
) -> DataFrame:
    """Left lookup of a code by exact name; misses keep a NULL code and stay.

    The dimension is first reduced to one code per name (the first by ``dim_order``), so
    the lookup can never multiply rows.  A prepared ``table`` from :func:`lookup_table`
    can be passed to reuse one lookup for several inputs.
    """
    one = table if table is not None else lookup_table(dim, dim_name, dim_code, out, dim_order)
    joined = df.join(one, df[name] == one["_lookup_name"], "left")
    return joined.drop("_lookup_name")


#: Number of partitions over which rows with a NULL reference are spread.
NULL_KEY_SPREAD = 4096


def id_blocks(parent: DataFrame, col: str) -> DataFrame:
    """The distinct non-NULL whole numbers in ``col``, as one row of 64 bits per block of 64 numbers.

    Ids are mostly given out one after the other, so this is up to 64 times shorter than a
    list of them.  It is written out, so that the planner sees how small it is before it
    decides to shuffle the rows that are checked against it.  Scattered ids take a row each.
    """
    ids = parent.select(F.col(col).cast("bigint").alias("id")).where(F.col("id").isNotNull())
    return materialize(ids.groupBy(F.shiftright("id", 6).alias("_ref_block")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(id & 63 AS int))")).alias("_ref_bits")), "known-ids")


def reference_flag(
    df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str, salt: str | None = None
) -> DataFrame:
    """Add boolean ``flag``: the whole number ``col`` is not NULL and exists in ``parent``.

    ``parent`` is a table or its prepared :func:`id_blocks`, which hold each block once, so
    the join never fans out.  Rows with a NULL key can never match, but as one join key they
    would all meet in a single task; they are spread instead.  The join key is (block,
    is-NULL): a NULL block is replaced by a salt from column ``salt`` (hashed into
    ``NULL_KEY_SPREAD`` values), and the parent side always has is-NULL false, so salted rows
    find no parent.  With no salt column the comparison is null-safe.  Neither form lets the
    optimizer infer an ``IS NOT NULL`` filter to push into the child's parsing.
    """
    blocks = parent if "_ref_block" in parent.columns else id_blocks(parent, parent_col)
    keys = blocks.withColumn("_ref_null", F.lit(False))
    keyed = df.withColumn("_ref_value", F.shiftright(F.col(col).cast("bigint"), 6))
    if salt is None:
        joined = keyed.join(keys, keyed["_ref_value"].eqNullSafe(keys["_ref_block"]), "left")
    else:
        spread = F.pmod(F.xxhash64(F.col(salt)), F.lit(NULL_KEY_SPREAD))
        salted = keyed.withColumn("_ref_value", F.coalesce("_ref_value", spread)).withColumn(
            "_ref_isnull", F.col(col).isNull())
        joined = salted.join(
            keys, (salted["_ref_value"] == keys["_ref_block"]) & (salted["_ref_isnull"] == keys["_ref_null"]), "left"
        ).drop("_ref_isnull")
    hit = F.expr(f"shiftrightunsigned(_ref_bits, cast(`{col}` & 63 AS int)) & 1") == 1
    return joined.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("_ref_value", "_ref_block", "_ref_bits", "_ref_null")


def split_by_references(
    df: DataFrame, refs: Sequence[tuple[str, DataFrame, str]], flag: str = "_valid", salt: str | None = None
) -> DataFrame:
    """Flag rows whose every reference ``(col, parent, parent_col)`` exists.

    Returns ``df`` plus ``flag``; ``where(flag)`` and ``where(~flag)`` are the valid and
    rejected sides, and each row lands on exactly one of them.
    """
    names = []
    out = df
    for i, (col, parent, parent_col) in enumerate(refs):
        name = f"_ref{i}"
        out = reference_flag(out, col, parent, parent_col, name, salt)
        names.append(name)
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n)
    return out.withColumn(flag, cond).drop(*names)
