"""The streaming cleaner must end with the batch results, whatever the batch sizes,
arrival order or restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import as_multiset
from routenet import jobs
from routenet.plans import rankings as Q
from routenet.plans.network import load_network
from routenet.schema import FEED_COLUMNS
from routenet.streaming.routes import (
    RouteStreamCleaner, StreamTables, read_clean_routes, read_quarantine, read_traffic, run_to_completion,
)


def split_feed(spark, feed_dir: str, parts: int) -> str:
    """Copy the route feed into ``parts`` files, in shuffled row order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{feed_dir}/route_feed.parquet")
    chunks = raw.withColumn("_part", F.abs(F.xxhash64("feed_row")) % parts)
    for p in range(parts):
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
        for name in os.listdir(f"{folder}/part{p}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part{p}/{name}", f"{folder}/chunk-{p:03d}.parquet")
    return folder


def test_stream_matches_batch_with_restart(spark, sf0001):
    net = load_network(spark, sf0001)
    source = split_feed(spark, sf0001, 6)
    tables = StreamTables(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # First run stops after two files; the second resumes from the checkpoint.
    first = RouteStreamCleaner(net.airline, net.airport, tables)
    query = first.start(spark, source, "chunk-*.parquet", max_files_per_trigger=1, available_now=False)
    while query.lastProgress is None or query.lastProgress.get("batchId", -1) < 1:
        query.awaitTermination(1)
    query.stop()
    run_to_completion(RouteStreamCleaner(net.airline, net.airport, tables), spark, source,
                      "chunk-*.parquet", max_files_per_trigger=1)

    routes = read_clean_routes(spark, tables)
    want = net.routes_numbered.select("first_feed_row", "airline_id", "source_airport_id",
                                      "destination_airport_id", "stops", "equipment")
    assert as_multiset(routes.collect()) == as_multiset(want.collect())

    numbered = routes.orderBy("first_feed_row").collect()
    clean = net.route.orderBy("route_id").collect()
    assert [(i + 1, r.airline_id, r.source_airport_id) for i, r in enumerate(numbered)] == [
        (r.route_id, r.airline_id, r.source_airport_id) for r in clean]

    quarantine = read_quarantine(spark, tables)
    assert quarantine.count() == quarantine.select("feed_row").distinct().count()
    rejected = net.reports()["rejected_routes"]
    assert as_multiset(quarantine.drop("feed_row").collect()) == as_multiset(rejected.collect())

    traffic = {r.airport_id: (r.outgoing_routes, r.incoming_routes) for r in read_traffic(spark, tables).collect()}
    ends = Q.endpoint_counts(net).collect()
    assert traffic == {r.airport_id: (r.outgoing_routes, r.incoming_routes) for r in ends}
    assert set(FEED_COLUMNS["route_feed"]) - set(quarantine.columns) == set()


def test_stream_jobs_build_no_routes_of_their_own(spark, sf0001, monkeypatch):
    want = {(r.airport_id, r.outgoing_routes, r.incoming_routes) for r in Q.endpoint_counts(load_network(spark, sf0001)).collect()}

    def refuse(*_):
        raise AssertionError("the whole network was asked for")

    monkeypatch.setattr(jobs, "net_of", refuse)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert {tuple(r) for r in jobs.stream_airport_traffic(spark, sf0001, root).collect()} == want
