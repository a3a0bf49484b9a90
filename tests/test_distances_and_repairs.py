"""Distances, journeys, hub dependence, repairs and profiles on hand-made and random networks."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from decimal import Decimal

import pytest

from feeds import airline, airport, feed, route, six_airport_feeds
from routenet.plans import profiling as P
from routenet.plans.network import build_from_feeds
from routenet.plans.repairs import repair_rejected_routes


def placed(i, code, lat, lon, offset="0", zone="Zone/Here", icao="\\N"):
    row = list(airport(i, code, "Alpha"))
    row[5:8], row[9], row[11] = [icao, lat, lon], offset, zone
    return tuple(row)


@pytest.fixture(scope="module")
def quarter(spark):
    """Airports a quarter of the equator apart, one at the pole, one without and one with a wrong position."""
    feeds = six_airport_feeds(spark)
    feeds["airport_feed"] = feed(spark, "airport_feed", [
        placed(1, "ONE", "0", "0", "1"), placed(2, "TWO", "0", "90", "1.00", icao="TWOO"), placed(3, "THR", "0", "180", "2"),
        placed(4, "FOU", "90", "0", "5", "Zone/Tie"), placed(5, "FIV", "\\N", "0", "6", "Zone/Tie"),
        placed(6, "SIX", "91", "0", "\\N"), placed(7, "SIX", "0", "-180", "3", "zone/here"),
    ])
    feeds["airline_feed"] = feed(spark, "airline_feed", [
        airline(10, "Red", "Alpha", iata="RR"), airline(20, "Blue", "Beta"), airline(30, "Green", "Beta")])
    def code(a, ac, s, sc, d, dc):
        return (ac, a, sc, s, dc, d, "", "0", "")

    feeds["route_feed"] = feed(spark, "route_feed", [
        route(10, 1, 2), route(10, 2, 3), route(10, 1, 1), route(20, 1, 3), route(20, 1, 5), route(30, 5, 6), route(10, 3, 7),
        code("\\N", " rr ", "1", "ONE", "99", "twoo"), code("10", "??", "1", "ONE", "\\N", "SIX"),
        code("10", "RR", "\\N", "\\N", "2", "TWO"), code("77", "RR", "88", "one", "\\N", "THR"),
    ])
    return build_from_feeds(feeds)


def test_recovered_routes(quarter):
    rows = {r.feed_row: r for r in repair_rejected_routes(quarter).collect()}
    ids = {k: (r.airline_id, r.source_airport_id, r.destination_airport_id, r.filled_ids, r.recovered) for k, r in rows.items()}
    assert ids == {
        8: (10, 1, 2, 2, True), 9: (10, 1, None, 0, False),  # two airports bear SIX
        10: (10, None, 2, 0, False), 11: (10, 1, 3, 3, True)}


def test_timezone_check(quarter):
    got = sorted(tuple(r) for r in P.airport_timezone_check(quarter).collect())
    assert got == [
        (3, "Zone/Here", Decimal("2.00"), Decimal("1.00"), 3, 1),
        (4, "Zone/Tie", Decimal("5.00"), None, 2, 1), (5, "Zone/Tie", Decimal("6.00"), None, 2, 1)]


def test_profile_feeds(spark):
    feeds = {"plane_feed": feed(spark, "plane_feed", [("b", "X", "\\N"), ("a", "X", ""), (" a", "NA", "\\N")]),
             "country_feed": feed(spark, "country_feed", [])}
    got = {(r.feed, r.column_name): tuple(r)[2:] for r in P.profile_feeds(feeds, preview=2).collect()}
    assert len(got) == 6
    assert got["plane_feed", "name"] == (3, 0, 3, " a", 1, ["b", "a"])
    assert got["plane_feed", "iata_code"] == (3, 0, 2, "X", 2, ["X", "X"])
    assert got["plane_feed", "icao_code"] == (3, 3, 0, None, 0, [None, None])
    assert got["country_feed", "name"] == (0, 0, 0, None, 0, [])
