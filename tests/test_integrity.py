"""Planted violations must be counted, and must stop publishing."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feeds import six_airport_feeds
from routenet.plans import integrity as V
from routenet.plans.build import build_network, curated_outputs
from routenet.plans.network import build_from_feeds
from routenet.sources.publish import current_version, read_published
from routenet.schema import TABLES


@pytest.fixture(scope="module")
def net(spark):
    return build_from_feeds(six_airport_feeds(spark))


def as_dict(df, key_cols, value_col):
    def key(r):
        return r[key_cols[0]] if len(key_cols) == 1 else tuple(r[c] for c in key_cols)

    return {key(r): r[value_col] for r in df.collect()}


def test_clean_tables_have_no_violations(net):
    assert V.violations(net.tables()) == {}


def planted(spark, net):
    t = dict(net.tables())
    t["country"] = t["country"].unionByName(spark.createDataFrame(
        [("AA", "Alpha again"), ("TOOLONG", None)], TABLES["country"].schema))
    t["route"] = t["route"].unionByName(spark.createDataFrame(
        [(1, 10, 1, 77, 0)], TABLES["route"].schema))
    return t


def test_planted_violations_are_counted(spark, net):
    t = planted(spark, net)
    uniq = as_dict(V.check_unique(t), ["constraint_name"], "repeated_keys")
    assert uniq["country.iso_code"] == 1 and uniq["route.route_id"] == 1 and uniq["airport.airport_id"] == 0
    nn = as_dict(V.check_not_null(t), ["table_name", "column_name"], "null_count")
    assert nn[("country", "country_name")] == 1 and len(nn) == 11
    ty = as_dict(V.check_types(t), ["table_name", "column_name"], "violations")
    assert ty[("country", "iso_code")] == 1 and len(ty) == 25
    fk = as_dict(V.check_foreign_keys(t), ["constraint_name"], "orphan_rows")
    assert fk["route.destination_airport_id->airport"] == 1 and len(fk) == 7
    report = as_dict(V.foreign_key_report(t), ["relationship"], "missing_references")
    assert report["routes.destination_airport_id -> airports.airport_id"] == 1


def test_gate_blocks_publishing_and_keeps_earlier_set(spark, net):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.name: r.row_count for r in build_network(spark, net, dest).collect()}
    assert counts["route"] == 8 and counts["country"] == 4 and len(counts) == 10
    first = current_version(spark, dest)
    bad = planted(spark, net)
    broken = replace(net, country=bad["country"], route=bad["route"])
    with pytest.raises(V.IntegrityError):
        build_network(spark, broken, dest)
    assert current_version(spark, dest) == first
    assert spark.read.parquet(os.path.join(dest, "pointers")).count() == 1
    assert read_published(spark, dest, "route").count() == 8


def test_rebuild_publishes_identical_outputs(spark, net):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_network(spark, net, dest).collect()
    one = {n: sorted(tuple(r) for r in read_published(spark, dest, n).collect()) for n in curated_outputs(net)}
    again = build_from_feeds(six_airport_feeds(spark))
    build_network(spark, again, dest).collect()
    two = {n: sorted(tuple(r) for r in read_published(spark, dest, n).collect()) for n in curated_outputs(net)}
    assert one == two


def test_multi_equipment_example(net):
    got = {tuple(r) for r in V.multi_equipment_example(net).collect()}
    assert got == {(2, "JT1"), (2, "JT2")}


def test_table_row_counts_laws(net):
    counts = {r.table_name: r.row_count for r in V.table_row_counts(net).collect()}
    valid = net.routes_flagged.where(F.col("valid")).count()
    assert counts["route_feed"] == counts["rejected_routes"] + valid
    assert counts["route"] <= valid
    assert len(counts) == 15
