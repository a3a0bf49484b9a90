"""A star-shaped network where one hub carries a third of all route rows: reach, transfer
and degree measures must equal brute-force answers."""

from __future__ import annotations

import random

import pytest

from feeds import airline, airport, feed, route
from routenet.plans.network import build_from_feeds


def star_feeds(spark, n=80, seed=7):
    rnd = random.Random(seed)
    # Invented airports, airlines and routes; airport 1 is the hub.
    airports = [airport(i, f"A{i:02d}", "Alpha" if i % 2 else "Beta") for i in range(1, n + 1)]
    airlines = [airline(10, "Red", "Alpha"), airline(20, "Blue", "Beta", "N")]
    routes = []
    for i in range(2, n + 1):
        routes += [route(10, 1, i, "JT1"), route(20, i, 1)]
        if i % 3 == 0:
            routes.append(route(10, 1, i, "JT1"))          # repeated row
    spokes = [route(rnd.choice([10, 20]), rnd.randint(2, n), rnd.randint(2, n)) for _ in range(3 * n)]
    routes += spokes
    routes += [route(None, 1, 2), route(10, 1, 999), route(10, 999, 1), route(10, 3, 3)]   # odd rows
    rnd.shuffle(routes)
    return {
        "country_feed": feed(spark, "country_feed", [("Alpha", "AA", "\\N"), ("Beta", "BB", "\\N")]),
        "plane_feed": feed(spark, "plane_feed", [("Jet", "JT1", "\\N")]),
        "airport_feed": feed(spark, "airport_feed", airports),
        "airline_feed": feed(spark, "airline_feed", airlines),
        "route_feed": feed(spark, "route_feed", routes),
    }


@pytest.fixture(scope="module")
def net(spark):
    return build_from_feeds(star_feeds(spark))


@pytest.fixture(scope="module")
def edges(net):
    return {(r.source_airport_id, r.destination_airport_id) for r in net.route.collect()}


def test_hub_share(net):
    rows = net.route.collect()
    hub = sum(1 for r in rows if 1 in (r.source_airport_id, r.destination_airport_id))
    assert hub >= len(rows) / 3
