"""Checks of ids against a table: exact for every whole number, and short for ids given out in order."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from routenet import jobs
from routenet.operators.joins import id_blocks, reference_flag
from routenet.plans import integrity as V
from routenet.plans.network import build_from_feeds
from test_plans_and_accuracy import plan_text
from test_rules_network import small_feeds

EDGES = [-2**63, -65, -64, -63, -1, 0, 1, 63, 64, 2**31, 2**63 - 1]


@pytest.mark.parametrize("salt", [None, "row"])
def test_only_known_ids_are_found(spark, salt):
    known = spark.createDataFrame([(i,) for i in [*EDGES, *EDGES, None]], "id long")
    asked = sorted({i + d for i in EDGES for d in (-1, 0, 1) if -2**63 <= i + d < 2**63})
    rows = spark.createDataFrame([(n, i) for n, i in enumerate([*asked, None, None])], "row long, ref long")
    got = [(r.ref, r.ok) for r in reference_flag(rows, "ref", known, "id", "ok", salt).orderBy("row").collect()]
    assert got == [(i, i in EDGES) for i in [*asked, None, None]]


def test_ids_in_order_take_a_row_per_64(spark):
    assert id_blocks(spark.range(64, 64 * 101), "id").count() == 100


def test_repeated_keys_need_no_routes(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("country_feed", "plane_feed", "airport_feed", "airline_feed"):
        shutil.copy(f"{sf0001}/{name}.parquet", folder)
    got = {tuple(r) for r in jobs.repeated_feed_keys(spark, folder).collect()}
    assert got == {tuple(r) for r in jobs.repeated_feed_keys(spark, sf0001).collect()}


def test_orphans_are_counted_by_key_before_the_join(spark):
    # Invented routes: three from an airport that isn't there, one without a start.
    tables = build_from_feeds(small_feeds(spark, [])).tables()
    tables["route"] = spark.createDataFrame(
        [(1, 10, 9, 1, 0), (2, 10, 9, 2, 0), (3, 10, 9, 2, 0), (4, 10, None, 2, 0)], tables["route"].schema)
    found = V.check_foreign_keys(tables).where(F.col("orphan_rows") > 0)
    assert [tuple(r) for r in found.collect()] == [("route.source_airport_id->airport", 3)]
    assert "partial_sum(n" in plan_text(found)
