"""Headed CSV export and typed CSV load of curated tables.

The dialect: a header line, comma separators, double quotes for quoting and escaping
(backslashes are ordinary data), UTF-8, and an empty field for NULL.  Values are never
trimmed on either side, and a malformed line fails the load instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of part files with a header; NULL becomes an empty field.

    Empty strings are written quoted (``""``) so that they stay distinguishable from
    NULL; the curated tables hold no empty strings, as cleaning turns them into NULL.
    """
    (
        df.write.mode(mode).options(**_DIALECT)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV by position under ``schema``; any malformed line raises."""
    return (
        spark.read.schema(schema).options(**_DIALECT)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")  # values may hold line breaks
        .csv(path)
    )


def export_tables(tables: dict[str, DataFrame], dest: str, mode: str = "errorifexists") -> dict[str, str]:
    """Export each table (or report) to ``dest/<name>``; returns the folders written."""
    out = {}
    for name, df in tables.items():
        path = f"{dest.rstrip('/')}/{name}"
        export_csv(df, path, mode)
        out[name] = path
    return out
