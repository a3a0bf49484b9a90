"""Odd numbers, start codes and line breaks, and feeds that change or come as folders."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import FEEDS, as_multiset
from routenet import jobs
from routenet.functions.numeric import parse_whole
from routenet.sources.csv_io import export_csv, load_csv


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_whole_numbers(spark, ansi):
    cases = {"0.0": 0, "-0": 0, "12.0": 12, " 7e3 ": 7000, "1e-19": None, "12.5": None, "\x0112": None, "120e-1": 12,
             "5.0000000000000000001": None, "9223372036854775807": 2**63 - 1, "": None, "12d": None, "12.": 12, ".5": None, ".5e1": 5, ".": None}
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_whole("t").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert {r.t: r.n for r in rows} == cases


def test_csv_keeps_line_breaks(spark):
    rows = [("a\nb", 1), ("c\rd", 2), ("e\r\nf", 3), ('say "x", y', 4), ("back\\slash", 5), (None, 6)]
    df = spark.createDataFrame(rows, "name string, n int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    export_csv(df, path)
    assert as_multiset(load_csv(spark, path, df.schema).collect()) == as_multiset(rows)


def test_start_codes(spark, sf0001):
    code = jobs.default_start_code(jobs.net_of(spark, sf0001))
    plain = jobs.one_stop_destinations(spark, sf0001, code).collect()
    assert plain
    assert jobs.one_stop_destinations(spark, sf0001, "\t" + code.lower()).collect() == plain
    assert jobs.one_stop_destinations_sql(spark, sf0001, "\t" + code.lower()).collect() == plain
    assert [r[1:] for r in jobs.one_stop_destinations_batch(spark, sf0001, ["\t" + code]).collect()] == [tuple(r) for r in plain]
    for job in (jobs.one_stop_destinations, jobs.one_stop_destinations_sql, jobs.one_stop_destinations_multi,
                jobs.reachable_within_k_stops):
        assert job(spark, sf0001, "").isEmpty()


def test_rebuild_reads_changed_feeds(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in FEEDS:
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
    first = {r[0]: r[1] for r in jobs.build_network(spark, folder).collect()}
    # The same feed, now shorter and as a folder of part files.
    spark.read.parquet(f"{sf0001}/route_feed.parquet").where(F.col("feed_row") < 100).repartition(3).write.mode("overwrite").parquet(
        f"{folder}/route_feed.parquet")
    second = {r[0]: r[1] for r in jobs.build_network(spark, folder).collect()}
    assert 0 < second["route"] < first["route"]
    assert jobs.clean_routes(spark, folder).count() == second["route"]
    assert jobs.stream_clean_routes(spark, folder).count() == second["route"]
    assert jobs.stream_route_quarantine(spark, folder).count() == second["rejected_routes"]
