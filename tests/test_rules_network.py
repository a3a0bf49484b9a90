"""Unit tests of the lookup, route identity and airline grouping rules on hand-made feeds.

All names, codes and ids are invented for the tests.
"""

from __future__ import annotations

from feeds import airline, airport, feed, route
from routenet.plans import rankings as Q
from routenet.plans.network import build_from_feeds


def small_feeds(spark, routes, airports=None, airlines=None):
    return {
        "country_feed": feed(spark, "country_feed", [("Alpha", "AA", "\\N"), ("Beta", "BB", "\\N")]),
        "plane_feed": feed(spark, "plane_feed", [("Jet A", "744", "\\N"), ("Jet B", "777", "\\N")]),
        "airport_feed": feed(spark, "airport_feed", airports or [
            airport(1, "ONE", "Alpha"), airport(2, "TWO", "Beta"), airport(3, "THR", "alpha"),
        ]),
        "airline_feed": feed(spark, "airline_feed", airlines or [airline(10, "Red", "Alpha")]),
        "route_feed": feed(spark, "route_feed", routes),
    }


def test_country_lookup_is_exact_and_reported(spark):
    net = build_from_feeds(small_feeds(spark, [route(10, 1, 2)]))
    codes = {r.airport_id: r.iso_code for r in net.airport.collect()}
    assert codes == {1: "AA", 2: "BB", 3: None}
    reported = [tuple(r) for r in net.reports()["unmatched_airport_countries"].collect()]
    assert reported == [(3, "Airport 3", "Town", "alpha")]


def test_route_identity(spark):
    routes = [
        route(10, 1, 2, "744 777"), route(10, 1, 2, "777 744"),         # two routes: order matters
        route(10, 1, 2, "744 777", codeshare="Y"),                      # codeshare ignored: a repeat
        route(10, 1, 2, " 744 777\t"),                                  # stripped: a repeat
        route(10, 1, 2, "744  744"), route(10, 1, 2, "", stops="1"),    # repeated code; no equipment
        route(10, 2, 2, "744"),                                         # self-loop stays
    ]
    net = build_from_feeds(small_feeds(spark, routes))
    got = sorted((r.route_id, r.source_airport_id, r.destination_airport_id, r.stops) for r in net.route.collect())
    assert got == [(1, 1, 2, 0), (2, 1, 2, 0), (3, 1, 2, 0), (4, 1, 2, 1), (5, 2, 2, 0)]
    bridge = sorted(tuple(r) for r in net.route_equipment.collect())
    assert bridge == [(1, "744"), (1, "777"), (2, "744"), (2, "777"), (3, "744"), (5, "744")]


def test_airline_reach_merges_equal_airlines(spark):
    airlines = [airline(10, "Twin", "Alpha", iata="TW"), airline(11, "Twin", "Alpha", iata="TW"),
                airline(12, "Solo", "Beta")]
    routes = [route(10, 1, 2), route(11, 2, 1), route(12, 1, 1)]
    net = build_from_feeds(small_feeds(spark, routes, airlines=airlines))
    got = [(r.airline_name, r.iata_code, r.countries_served, r.total_routes)
           for r in Q.airline_country_reach(net).collect()]
    assert got == [("Twin", "TW", 4, 1), ("Solo", None, 1, 1)]


def test_reject_reports(spark):
    routes = [
        route(None, 1, 99),                 # NULL airline and unknown airport: one reject row
        route(10, 1, 99), route(10, 1, 99), # repeated invalid rows are all kept
        route(10, 1, 2, "744 ZZ9 zz9"),     # unknown code (twice, in two cases): one report row
    ]
    net = build_from_feeds(small_feeds(spark, routes))
    rejected = net.reports()["rejected_routes"].collect()
    assert len(rejected) == 3
    assert sorted((r.airline_id or 0, r.destination_airport_id) for r in rejected) == [(0, 99), (10, 99), (10, 99)]
    assert [tuple(r) for r in net.reports()["unmatched_equipment_codes"].collect()] == [(1, "ZZ9")]
    assert [tuple(r) for r in net.route_equipment.collect()] == [(1, "744")]
    assert net.route.count() == 1
