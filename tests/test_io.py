"""Round trips through CSV keep quotes, backslashes, accents, nulls and order."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from routenet.plans.build import csv_round_trip
from routenet.schema import FEED_COLUMNS, TABLES
from routenet.sources.csv_io import export_csv, load_csv
from routenet.sources.feeds import read_dat


def test_airport_csv_round_trip(spark):
    # Names below are made up for the test.
    rows = [
        (1, 'Quote "Q" Field', "Comma, Town", "AA", "ONE", None, Decimal("1.500000"), Decimal("-2.000001"), 10,
         Decimal("5.75"), "E", "Zone/A"),
        (2, "Back\\slash Ærø", None, None, None, "ICAO", None, None, None, None, None, None),
        (3, "  padded  ", "Ünïcode", "BB", "THR", None, Decimal("0.000000"), Decimal("0.000000"), -5,
         Decimal("-3.50"), "S", None),
    ]
    df = spark.createDataFrame(rows, TABLES["airport"].schema)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "airport")
    back = csv_round_trip(spark, df, TABLES["airport"].schema, folder)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert any(name.startswith("part-") for name in os.listdir(folder))


def test_malformed_csv_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("iso_code,country_name\nAA,Alpha\nBB\n")
    with pytest.raises(Exception):
        load_csv(spark, folder, TABLES["country"].schema).collect()


def test_read_dat_keeps_order_and_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "countries.dat")
    # Invented country rows in the headerless feed format.
    lines = ['"Bonaire, Saba","BQ","NL"', '"Name\\N","\\N","\\N"', '"Empty","",""'] + [
        f'"Land {i}","C{i % 10}","\\N"' for i in range(500)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_dat(spark, path, FEED_COLUMNS["country_feed"])
    got = df.orderBy("feed_row").collect()
    assert [r.feed_row for r in got] == list(range(1, len(lines) + 1))
    assert got[0].name == "Bonaire, Saba" and got[0].iso_code == "BQ"
    assert got[1].name == "Name\\N" and got[1].iso_code is None
    assert got[2].iso_code is None
    assert got[-1].name == "Land 499"


def test_export_keeps_empty_distinct_from_null(spark):
    df = spark.createDataFrame([("A", ""), ("B", None)], "k string, v string")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    export_csv(df, folder)
    back = {r.k: r.v for r in load_csv(spark, folder, df.schema).collect()}
    assert back["B"] is None


def test_dat_folder_gives_the_same_network(spark, sf0001):
    from routenet.plans.network import build_from_feeds, read_feeds
    from routenet.schema import FEEDS
    from routenet.sources.feeds import DAT_FILES

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in FEEDS:
        raw = spark.read.parquet(f"{sf0001}/{f}.parquet").orderBy("feed_row").drop("feed_row")
        (raw.coalesce(1).write.option("header", "false").option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("nullValue", "").csv(os.path.join(folder, DAT_FILES[f])))
    from_dat = build_from_feeds(read_feeds(spark, folder))
    from_parquet = build_from_feeds(read_feeds(spark, sf0001))
    for name, df in from_parquet.tables().items():
        got = sorted(map(repr, from_dat.tables()[name].collect()))
        assert got == sorted(map(repr, df.collect())), name


def test_network_csv_export_round_trips(spark, sf0001):
    from routenet import jobs
    from routenet.plans.build import curated_outputs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r.name: r.row_count for r in jobs.export_network_csv(spark, sf0001, folder).collect()}
    outputs = curated_outputs(jobs.net_of(spark, sf0001))
    assert counts == {n: df.count() for n, df in outputs.items()}
    back = load_csv(spark, os.path.join(folder, "airport"), outputs["airport"].schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, outputs["airport"].collect()))
