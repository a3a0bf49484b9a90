"""Integrity checks run before publishing, and reconciliation reports.

Parquet tables cannot enforce keys, NOT NULL, widths or references, so each constraint
of the table specs is a Spark job that returns its violation count; the publishing gate
refuses to write anything unless every count is zero.  Each check scans a table once:
per-column counts are one aggregate and an ``unpivot``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routenet.functions.text import contains_literal
from routenet.plans.network import Network
from routenet.schema import TABLE_ORDER, TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Per key and unique constraint: distinct non-null key values held by several rows."""
    frames = []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        for keys in (spec.key, *spec.unique):
            df = tables[name]
            cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
            repeated = df.where(cond).groupBy(*keys).count().where(F.col("count") > 1)
            frames.append(repeated.agg(F.count(F.lit(1)).alias("repeated_keys")).select(
                F.lit(f"{name}.{'+'.join(keys)}").alias("constraint_name"), "repeated_keys"))
    return _union(frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Per required column: the number of NULL values."""
    frames = []
    for name in TABLE_ORDER:
        cols = [c.name for c in TABLES[name].columns if not c.nullable]
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "null_count")
            .select(F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))
        )
    return _union(frames)


def _range_rule(c: F.Column, dtype: T.DataType) -> F.Column:
    """True for a non-null value that does not fit ``dtype``."""
    return c.isNotNull() & c.try_cast(dtype).isNull()


def check_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Per length rule and range rule: non-null values breaking it.

    Lengths are counted in characters (code points); ranges are checked by casting to
    the published type, so a wider input column is caught as well.
    """
    frames = []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        rules: list[tuple[str, F.Column]] = []
        for c in spec.columns:
            if c.max_length is not None:
                rules.append((c.name, F.count_if(F.col(c.name).isNotNull() & (F.length(c.name) > c.max_length))))
            elif isinstance(c.dtype, (T.DecimalType, T.IntegerType)):
                rules.append((c.name, F.count_if(_range_rule(F.col(c.name), c.dtype))))
        if not rules:
            continue
        counts = tables[name].agg(*[r.alias(n) for n, r in rules])
        frames.append(
            counts.unpivot([], [n for n, _ in rules], "column_name", "violations")
            .select(F.lit(name).alias("table_name"), "column_name", F.col("violations").cast("bigint"))
        )
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows with a non-null key absent from the parent.

    Equal keys of the child are counted before the join, so that an airport or airline with
    many routes is one row per task from there on.
    """
    frames = []
    for name in TABLE_ORDER:
        for ref in TABLES[name].references:
            child = tables[name]
            parent_keys = tables[ref.parent].select(
                *[F.col(p).alias(c) for c, p in zip(ref.columns, ref.parent_columns)]).distinct()
            cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.columns])
            used = child.where(cond).groupBy(*ref.columns).agg(F.count(F.lit(1)).alias("n"))
            orphans = used.join(parent_keys, list(ref.columns), "left_anti")
            frames.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows")).select(
                F.lit(ref.name(name)).alias("constraint_name"), "orphan_rows"))
    return _union(frames)


#: Labels of the reference report, with (child table, child column, parent table, parent column).
FOREIGN_KEY_REPORT = [
    ("routes.airline_id -> airlines.airline_id", "route", "airline_id", "airline", "airline_id"),
    ("routes.source_airport_id -> airports.airport_id", "route", "source_airport_id", "airport", "airport_id"),
    ("routes.destination_airport_id -> airports.airport_id", "route", "destination_airport_id", "airport",
     "airport_id"),
    ("route_equipment.plane_iata_code -> planes.plane_iata_code", "route_equipment", "plane_iata_code", "plane",
     "plane_iata_code"),
    ("airports.iso_code -> countries.iso_code", "airport", "iso_code", "country", "iso_code"),
    ("airlines.iso_code -> countries.iso_code", "airline", "iso_code", "country", "iso_code"),
]


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per relationship: distinct non-NULL child keys missing from the parent."""
    frames = []
    for label, child, col, parent, pcol in FOREIGN_KEY_REPORT:
        keys = tables[child].select(F.col(col).alias("k")).where(F.col("k").isNotNull()).distinct()
        missing = keys.subtract(tables[parent].select(F.col(pcol).alias("k")))
        frames.append(missing.agg(F.count(F.lit(1)).alias("missing_references")).select(
            F.lit(label).alias("relationship"), "missing_references"))
    return _union(frames)


def row_counts(named: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count")
        for n, df in named.items()
    ])


def table_row_counts(net: Network) -> DataFrame:
    """Rows of the five raw feeds, six curated tables and four reject reports."""
    named = {**net.feeds, **net.tables(), **net.reports()}
    return row_counts(named)


def multi_equipment_example(net: Network) -> DataFrame:
    """Bridge rows of the lowest-numbered route whose equipment text holds a space."""
    first = (
        net.routes_numbered.where(contains_literal("equipment", " "))
        .agg(F.min("route_id").alias("route_id"))
        .where(F.col("route_id").isNotNull())
    )
    return net.route_equipment.join(first, "route_id", "left_semi")


class IntegrityError(RuntimeError):
    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        lines = ", ".join(f"{k}={v}" for k, v in sorted(violations.items()))
        super().__init__(f"integrity checks failed: {lines}")


def violations(tables: dict[str, DataFrame]) -> dict[str, int]:
    """All non-zero violation counts of the four pre-publish checks, in one small collect."""
    rows = _union([
        check_unique(tables).select(F.concat(F.lit("unique "), "constraint_name").alias("check"),
                                    F.col("repeated_keys").alias("n")),
        check_not_null(tables).select(F.concat_ws("", F.lit("not null "), "table_name", F.lit("."), "column_name")
                                      .alias("check"), F.col("null_count").alias("n")),
        check_types(tables).select(F.concat_ws("", F.lit("type "), "table_name", F.lit("."), "column_name")
                                   .alias("check"), F.col("violations").alias("n")),
        check_foreign_keys(tables).select(F.concat(F.lit("reference "), "constraint_name").alias("check"),
                                          F.col("orphan_rows").alias("n")),
    ])
    return {r.check: r.n for r in rows.where(F.col("n") > 0).collect()}
