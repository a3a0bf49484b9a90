"""A new delivery of the feeds replaces the published network, and every difference is listed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.functions.text import concat_key
from routenet.plans.build import deliver, staged_tables
from routenet.plans.network import build_from_feeds
from routenet.schema import TABLES
from routenet.sources.publish import current_version

#: What makes a row's record, where that isn't the table's key: routes are numbered anew each time.
RECORD_KEYS = {"route": ("airline_id", "source_airport_id", "destination_airport_id")}
COMPARED = ["country", "plane", "airport", "airline", "route"]


def refresh_network(
    spark: SparkSession, feeds: dict[str, DataFrame], dest: str, since: str | None = None
) -> DataFrame:
    """Clean, check and publish a delivery under ``dest``, and return what it changed.

    It is compared with the set published there before, or with the version ``since``; without either
    every record is new.  A delivery that fails a check is compared too, but the set published before
    stays the current one.  The result reads written files, so later deliveries don't alter it.
    """
    before = since or current_version(spark, dest)
    after = deliver(spark, build_from_feeds(feeds), dest).version
    tables = staged_tables(spark, dest, after)
    return changed_records(staged_tables(spark, dest, before) if before else {n: t.limit(0) for n, t in tables.items()}, tables)


def changed_records(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``table_name, record_key, change`` of every record that differs between two sets of tables.

    A record is all rows with the same key, compared as a multiset in which NULLs are equal.
    """
    return reduce(DataFrame.unionByName, [_changes(name, before[name], after[name]) for name in COMPARED])


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    spec = TABLES[name]
    key = RECORD_KEYS.get(name, spec.key)
    values = [c for c in spec.column_names if c not in key and c not in (spec.key if name in RECORD_KEYS else ())]
    rows = before.select(*key, *values, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select(*key, *values, F.lit(0).alias("old"), F.lit(1).alias("new")))
    # Equal rows are counted first, so a route that fills the feed is one row per task from here on.
    counted = rows.groupBy(*key, *values).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    records = counted.groupBy(*key).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("changed")
    return records.where("differs").select(F.lit(name).alias("table_name"), concat_key(*key).alias("record_key"), change.alias("change"))
