"""Raw feed readers.

A feed arrives either as a Parquet table (``feed_row`` plus one text column per field)
or as a headerless CSV file (``countries.dat``, ``planes.dat``, ``airports.dat``,
``airlines.dat``, ``routes.dat``).  Both readers declare the text schema instead of inferring
it and turn the null tokens into NULL, leaving every other value byte for byte as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routenet.functions.text import DEFAULT_NULL_TOKENS, null_tokens_to_null
from routenet.schema import FEED_COLUMNS, ORDER_COLUMN, feed_schema


#: File names of the feeds when they arrive as headerless CSV (``.dat``) files.
DAT_FILES = {
    "country_feed": "countries.dat",
    "plane_feed": "planes.dat",
    "airport_feed": "airports.dat",
    "airline_feed": "airlines.dat",
    "route_feed": "routes.dat",
}


def feed_path(feed_dir: str, feed: str) -> str:
    return f"{feed_dir.rstrip('/')}/{feed}.parquet"


def dat_path(feed_dir: str, feed: str) -> str:
    return f"{feed_dir.rstrip('/')}/{DAT_FILES[feed]}"


def has_parquet_feed(spark: SparkSession, feed_dir: str, feed: str) -> bool:
    """True when ``feed_dir`` holds the feed as a Parquet table (else its ``.dat`` file is used)."""
    try:
        spark.read.parquet(feed_path(feed_dir, feed))
        return True
    except AnalysisException:
        return False


def apply_null_tokens(df: DataFrame, columns: Sequence[str], tokens: Iterable[str]) -> DataFrame:
    tokens = tuple(tokens)
    return df.select(
        *[
            null_tokens_to_null(F.col(c), tokens).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    feed: str,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read one Parquet feed under its fixed text schema, null tokens turned into NULL.

    Columns are selected by name and cast to text, so the scan reads only these
    columns and an upstream type drift cannot change a value silently.
    """
    schema = feed_schema(feed)
    raw = spark.read.parquet(feed_path(feed_dir, feed))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{feed}: missing columns {missing}")
    typed = raw.select(
        F.col(ORDER_COLUMN).cast(T.LongType()).alias(ORDER_COLUMN),
        *[F.col(c).cast(T.StringType()).alias(c) for c in FEED_COLUMNS[feed]],
    )
    return apply_null_tokens(typed, FEED_COLUMNS[feed], null_tokens)


def read_dat(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read a headerless, double-quoted UTF-8 CSV feed with columns named by position.

    Backslashes are ordinary data, so the quote character doubles as the escape.  No
    value is trimmed here.  The feed order is captured at the scan as ``feed_row``: a
    long built from the file, the split offset and the row's position within the split,
    which sorts the rows back into file order at any partition count.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    ordered = df.select(
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("_ord"),
        *columns,
    )
    # Dense positions in file order; the ranking itself is the gap-free numbering operator.
    from routenet.operators.numbering import assign_surrogate_key

    numbered = assign_surrogate_key(ordered, "_ord", ORDER_COLUMN)
    return apply_null_tokens(numbered.select(ORDER_COLUMN, *columns), columns, null_tokens)


def read_any_feed(
    spark: SparkSession,
    feed_dir: str,
    feed: str,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """One feed of ``feed_dir``: its Parquet table if present, else its ``.dat`` file."""
    if has_parquet_feed(spark, feed_dir, feed):
        return read_feed(spark, feed_dir, feed, null_tokens)
    return read_dat(spark, dat_path(feed_dir, feed), FEED_COLUMNS[feed], null_tokens)


def feed_version(spark: SparkSession, feed_dir: str) -> tuple:
    """Path, size and modification time of every file of the five feeds; contents aren't read."""
    paths = [
        f"{feed_dir.rstrip('/')}/{feed}.parquet" if has_parquet_feed(spark, feed_dir, feed) else dat_path(feed_dir, feed)
        for feed in FEED_COLUMNS
    ]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(sorted(map(tuple, files.select("path", "length", "modificationTime").collect())))
