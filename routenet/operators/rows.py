"""Row shaping: required keys, first-in-order dedup, token explosion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.functions.text import split_tokens, upper_code


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(subset=list(cols))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order``; NULL keys compare equal.

    Written as an aggregation of ``min(struct(order, ...))`` rather than a
    ``row_number`` window: the aggregate combines map-side, so a key that holds a large
    share of the rows is reduced before the shuffle instead of landing whole in one task.
    ``order`` must be unique so the winning row is well defined.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    winner = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]]).select(
        *df.columns
    )


def explode_tokens(df: DataFrame, col: str, out: str, keep: Sequence[str]) -> DataFrame:
    """One row per distinct upper-cased white-space token of ``col``, with ``keep`` columns.

    Repeats within one value are removed inside the row (``array_distinct``), so no
    shuffle is needed to make (keep..., token) distinct when ``keep`` identifies the row.
    """
    tokens = F.array_distinct(F.transform(split_tokens(col), lambda t: upper_code(t)))
    return df.select(*keep, F.explode(tokens).alias(out))
