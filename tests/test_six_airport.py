"""Exact answers on a six-airport network small enough to check by hand."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from feeds import airport, feed, route, six_airport_feeds
from routenet.plans import rankings as Q
from routenet.plans.network import build_from_feeds


@pytest.fixture(scope="module")
def net(spark):
    return build_from_feeds(six_airport_feeds(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_country_ranking(net):
    want = [("Alpha", 2, 1), ("Beta", 2, 0), ("Gamma", 1, 0), ("Delta", 0, 0)]
    assert rows(Q.country_aviation_ranking(net)) == want
    assert rows(Q.country_aviation_ranking_joined(net)) == want


def test_busiest_airports(net):
    got = [(r.iata_code, r.outgoing_routes, r.incoming_routes, r.total_routes) for r in Q.busiest_airports(net).collect()]
    assert got == [("THR", 3, 3, 6), ("ONE", 3, 1, 4), ("TWO", 2, 1, 3), ("FOU", 0, 2, 2), ("FIV", 0, 1, 1),
                   ("SIX", 0, 0, 0)]


def test_international_share(net):
    assert rows(Q.international_route_share(net)) == [
        ("Alpha", 5, 1, 4, Decimal("80.00")), ("Beta", 2, 0, 2, Decimal("100.00"))]


def test_country_pairs(net):
    want = [("Alpha", "Beta", 3, 2, 2), ("Alpha", "Gamma", 1, 1, 1), ("Beta", "Alpha", 1, 1, 1),
            ("Beta", "Gamma", 1, 1, 1)]
    assert rows(Q.country_pair_routes(net)) == want
    assert rows(Q.country_pair_routes_staged(net)) == want


def test_airline_reach(net):
    got = [(r.airline_name, r.countries_served, r.total_routes) for r in Q.airline_country_reach(net).collect()]
    assert got == [("Blue", 3, 4), ("Red", 3, 4)]
