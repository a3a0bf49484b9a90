"""Plan properties of every job, and the accuracy of the approximate reach."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from feeds import six_airport_feeds
from routenet import jobs
from routenet.operators import joins
from routenet.plans.network import build_from_feeds


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

#: Jobs that run their own loops or streams before returning a plan of stored results.
STAGED = {"build_network", "csv_round_trip", "stream_clean_routes", "stream_route_quarantine",
          "stream_airport_traffic", "airport_components", "strongly_connected_airports", "airport_rank",
          "reachable_within_k_stops"}


def job_names():
    """Jobs callable with just (spark, feed_dir)."""
    from routenet.__main__ import query_names

    return query_names()


@pytest.mark.parametrize("name", [n for n in job_names() if n not in STAGED])
def test_plan_has_no_python_or_cartesian_steps(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = plan_text(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_scan_prunes_columns(spark, sf0001):
    df = jobs.read_route_feed(spark, sf0001).select("feed_row", "stops")
    plan = plan_text(df)
    assert "ReadSchema: struct<feed_row:bigint,stops:string>" in plan


@pytest.mark.parametrize("name", ["country_pair_matrix", "country_pair_routes", "airline_reach_by_id", "traffic_rollup"])
def test_distinct_values_are_counted_in_steps(spark, sf0001, name):
    """Spark copies each row once per kind of distinct value, marked by a ``gid``, when it counts several at once."""
    assert "gid" not in plan_text(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["country_pair_matrix", "country_pair_routes", "airline_reach_by_id"])
def test_more_routes_get_more_partitions(spark, sf001, monkeypatch, name):
    """The counts stay the same when the routes fill more partitions than the session usually makes."""
    few = getattr(jobs, name)(spark, sf001)
    monkeypatch.setattr(joins, "PARTITION_ROWS", 2000)
    many = getattr(jobs, name)(spark, sf001)
    assert "REPARTITION_BY_NUM" in plan_text(many) and "REPARTITION_BY_NUM" not in plan_text(few)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))


def test_batch_counts_stopovers_by_id(spark, sf0001):
    """Paths are many more than destinations, so they are counted before names are joined to them."""
    plan = plan_text(jobs.one_stop_destinations_batch(spark, sf0001, ["AAA"]))
    assert not re.search(r"Aggregate\(keys=\[start_iata#\d+, [^]]*airport_name", plan)


def test_shared_tables_are_built_in_enough_partitions(spark, monkeypatch):
    """The setting holds while a table is built, and the session has its usual one afterwards."""
    net, setting, seen = build_from_feeds(six_airport_feeds(spark)), "spark.sql.shuffle.partitions", []
    usual, routes = spark.conf.get(setting), net.route.count()
    monkeypatch.setattr(joins, "PARTITION_ROWS", 0.5)
    net.shared("probe", lambda n: seen.append(spark.conf.get(setting)) or n.route)
    assert seen == [str(2 * routes)] and 2 * routes > int(usual) == int(spark.conf.get(setting))


def test_approximate_reach_bounds(spark, sf001):
    exact = {r.airport_id: (r.direct_destinations, r.one_stop_destinations)
             for r in jobs.one_stop_reach_all(spark, sf001).collect()}
    rows = jobs.approx_one_stop_reach_all(spark, sf001).collect()
    approx = {r.airport_id: (r.direct_destinations, r.one_stop_estimate) for r in rows}
    assert set(approx) == set(exact)
    within5 = 0
    for a, (direct, n) in exact.items():
        d2, est = approx[a]
        assert d2 == direct and est >= 0
        if n < 20:
            assert abs(est - n) <= 1
        else:
            rel = abs(est - n) / n
            assert rel <= 0.15
            within5 += rel <= 0.05
        within5 += n < 20
    assert within5 >= 0.99 * len(exact)
