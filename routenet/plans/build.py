"""The whole cleaning and load job: feeds in, six checked tables and four reports out,
published together or not at all."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.plans.integrity import IntegrityError, row_counts, violations
from routenet.plans.network import Network
from routenet.schema import REPORT_ORDER, REPORTS, TABLE_ORDER, TABLES
from routenet.sources.csv_io import export_csv, export_tables, load_csv
from routenet.sources.publish import commit_version, read_staged, stage_tables


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the spec's columns in order, cast to the spec's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def curated_outputs(net: Network) -> dict[str, DataFrame]:
    """The ten outputs in publication order, conformed to their published schemas."""
    tables = {n: conform(df, TABLES[n].schema) for n, df in net.tables().items()}
    reports = {n: conform(df, REPORTS[n]) for n, df in net.reports().items()}
    return {**{n: tables[n] for n in TABLE_ORDER}, **{n: reports[n] for n in REPORT_ORDER}}


@dataclass(frozen=True)
class Delivery:
    """A staged version of the ten outputs; it is published if no check counted a violation."""

    version: str
    violations: dict[str, int]


def deliver(spark: SparkSession, net: Network, dest: str) -> Delivery:
    """Stage all ten outputs under ``dest``, check the staged tables, then publish them at once.

    The checks read the staged files, so no table is computed twice.  When a key,
    not-null, width/range or reference check counts a violation, the staged version is
    never committed: nothing is published and any earlier set stays current.
    """
    version = stage_tables(spark, curated_outputs(net), dest)
    found = violations(staged_tables(spark, dest, version))
    if not found:
        commit_version(spark, dest, version)
    return Delivery(version, found)


def staged_tables(spark: SparkSession, dest: str, version: str) -> dict[str, DataFrame]:
    """The six tables of a version, published or not."""
    return {n: read_staged(spark, dest, version, n) for n in TABLE_ORDER}


def build_network(spark: SparkSession, net: Network, dest: str) -> DataFrame:
    """Publish the network under ``dest``; one row per output with its row count, from the files.

    ``IntegrityError`` carries the counts if a check refuses the tables.
    """
    delivery = deliver(spark, net, dest)
    if delivery.violations:
        raise IntegrityError(delivery.violations)
    return row_counts({n: read_staged(spark, dest, delivery.version, n) for n in [*TABLE_ORDER, *REPORT_ORDER]}, label="name")


def csv_round_trip(spark: SparkSession, df: DataFrame, schema, folder: str) -> DataFrame:
    """Export ``df`` as headed CSV under ``folder`` and load it back under ``schema``."""
    export_csv(conform(df, schema), folder)
    return load_csv(spark, folder, schema)


def export_network_csv(spark: SparkSession, net: Network, dest: str) -> DataFrame:
    """Write the six tables and four reject reports as headed CSV folders under ``dest``.

    Returns one row per output with its row count, counted on the CSV read back under
    the output's typed schema, so a malformed file fails here rather than downstream.
    """
    outputs = curated_outputs(net)
    paths = export_tables(outputs, dest)
    back = {n: load_csv(spark, paths[n], outputs[n].schema) for n in outputs}
    return row_counts(back, label="name")
