"""A small filter in front of a large join.

It holds one bit for each of 2^26 remainders of a 64-bit key: 8 MB whatever the data's size.
Rows whose key can't have a partner are mostly dropped where they are read, before any
shuffle; none that has a partner is.  An exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26
_BUCKET_BITS = 15  # Spark's bitmap aggregate makes bitmaps of 2^15 bits


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """The broadcast filter of the non-NULL values of a long column."""
    place = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    marked = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(place, _BUCKET_BITS).alias("bucket"))
        .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _BUCKET_BITS) - 1))).alias("bits"))
    )
    bits = np.zeros((1 << BITS - _BUCKET_BITS, 1 << _BUCKET_BITS - 3), np.uint8)
    for bucket, own in marked.collect():
        bits[bucket] = np.frombuffer(own, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def may_match(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit key whether the filter lets it through."""
    place = (keys.view(np.uint64) & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
