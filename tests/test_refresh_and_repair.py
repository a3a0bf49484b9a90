"""New deliveries, repairs, country name suggestions, nearest alternates, clustering and the traffic rollup.

All names, codes and ids are invented for the tests.
"""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from feeds import airline, airport, feed, route, six_airport_feeds
from routenet.operators.graph import triangle_counts
from routenet.plans import profiling as P
from routenet.plans import rankings as Q
from routenet.plans.build import deliver
from routenet.plans.country_names import closest_names
from routenet.plans.network import build_from_feeds
from routenet.plans.refresh import refresh_network
from routenet.plans.repairs import repaired_network
from routenet.sources.publish import current_version, read_published


def records(changes):
    return {(r.table_name, r.record_key): r.change for r in changes.collect()}


def test_refresh_lists_every_difference(spark, tmp_path):
    old, new, dest = six_airport_feeds(spark), six_airport_feeds(spark, [route(20, 6, 1), route(10, 1, 3, "JT2")]), str(tmp_path)
    assert all(change == "added" for change in records(refresh_network(spark, old, dest)).values())
    first = current_version(spark, dest)
    assert not records(refresh_network(spark, old, dest))
    new["airport_feed"] = feed(spark, "airport_feed", [
        airport(1, "ONE", "Alpha"), airport(2, "TWO", "Alpha", city="\\N"), airport(3, "THR", "Beta"), airport(4, "FOU", "Gamma"),
        airport(6, "SIX", "Beta"), airport(7, "SEV", "Beta")])
    expected = {
        ("airport", "2"): "changed", ("airport", "5"): "removed", ("airport", "7"): "added",
        ("route", "20-3-5"): "removed", ("route", "20-6-1"): "added",
        ("route", "10-1-3"): "changed",  # one more route row with the same ids
    }
    changes = refresh_network(spark, new, dest)
    assert records(changes) == expected
    assert {r.airport_id for r in read_published(spark, dest, "airport").collect()} == {1, 2, 3, 4, 6, 7}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert records(refresh_network(spark, old, dest)) == {k: swap[v] for k, v in expected.items()}
    assert records(changes) == expected and first != current_version(spark, dest)


def test_refresh_refuses_a_delivery_that_fails_a_check(spark, tmp_path):
    good, bad, dest = six_airport_feeds(spark), six_airport_feeds(spark), str(tmp_path)
    version = deliver(spark, build_from_feeds(good), dest).version
    bad["airline_feed"] = feed(spark, "airline_feed", [
        airline(10, "Red", "Alpha"), airline(20, "Blue", "Beta", "N"), airline(30, "G" * 151, "")])
    assert records(refresh_network(spark, bad, dest)) == {("airline", "30"): "changed"}
    assert current_version(spark, dest) == version


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def word_runs(text):
    words = text.split()
    return [" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    syllables = ["nor", "land", "ka", "Ri", "é", "st", " ", " ", "-"]
    made = {"".join(rng.choice(syllables) for _ in range(rng.randint(2, 9))).strip() or "x" for _ in range(150)}
    places = [(n, n[:2].upper() if k % 3 else None) for k, n in enumerate(sorted(made))] + [("Norland", "NL"), ("East Norland", "EN")]
    names = ["NORLAND", "Kingdom  of Norland", "Norlund", "zzz", "Q", " ".join(["ka"] * 60), *sorted(made)[:20]]
    got = closest_names(spark.createDataFrame([(n,) for n in names], "country_name string"),
                        spark.createDataFrame(places, "name string, code string"))
    expected = set()
    for name in names:
        a = " ".join(name.lower().split())
        found = []
        for place, code in places:
            b = " ".join(place.lower().split())
            found.append((min([edits(a, r) for r in word_runs(b)] + [edits(b, r) for r in word_runs(a)]), edits(a, b), place, code))
        expected |= {(name, p, c, e) for e, w, p, c in found if (e, w) == min(f[:2] for f in found)}
    rows = {tuple(r) for r in got.collect()}
    assert rows == expected and {r for r in rows if r[0] in ("NORLAND", "Kingdom  of Norland", "Norlund")} == {
        ("NORLAND", "Norland", "NL", 0), ("Kingdom  of Norland", "Norland", "NL", 0), ("Norlund", "Norland", "NL", 1)}


def test_repairs_fill_what_is_beyond_doubt(spark):
    feeds = six_airport_feeds(spark, [("XX", "77", "ONE", "1", "FOU", "\\N", "", "0", ""), ("XX", "10", "ONE", "1", "FOU", "\\N", "", "0", "")])
    feeds["airport_feed"] = feed(spark, "airport_feed", [
        airport(1, "ONE", "ALPHA"), airport(2, "TWO", "Alpha"), airport(3, "THR", "Betta"), airport(4, "FOU", "Gamma"),
        airport(5, "FIV", "Nowhere"), airport(6, "SIX", "Republic of  beta")])
    net = build_from_feeds(feeds)
    repaired, filled = repaired_network(net)
    assert {r.airport_id: r.iso_code for r in repaired.airport.collect()} == {1: "AA", 2: "AA", 3: None, 4: "CC", 5: None, 6: "BB"}
    assert repaired.route.count() == net.route.count() + 1 and repaired.reports()["rejected_routes"].count() == 1
    assert repaired.reports()["unmatched_airport_countries"].count() == 2
    assert {tuple(r) for r in filled.collect()} == {
        ("airport_feed", 1, "iso_code", None, "AA"), ("airport_feed", 6, "iso_code", None, "BB"),
        ("route_feed", 10, "destination_airport_id", None, "4")}


def test_triangles_equal_a_list_of_all(spark):
    rng = random.Random(2)
    edges = [(rng.randint(1, 40), rng.randint(1, 40)) for _ in range(250)] + [(1, i) for i in range(2, 400)]
    links = {frozenset(e) for e in edges if e[0] != e[1]}
    vertices = {v for e in links for v in e}
    triangles = [t for t in combinations([v for v in vertices if v <= 40], 3) if all(frozenset(p) in links for p in combinations(t, 2))]
    got = {r.id: (r.neighbours, r.triangles) for r in triangle_counts(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {v: (sum(v in e for e in links), sum(v in t for t in triangles)) for v in vertices}


def test_route_listing_and_blank_numbers(spark):
    feeds = six_airport_feeds(spark)
    listing = Q.route_listing(build_from_feeds(feeds), 5).collect()
    assert [tuple(r)[:3] for r in listing] == [
        ("Blue", "ONE", "THR"), ("Blue", "THR", "FOU"), ("Blue", "THR", "FIV"), ("Blue", "THR", "ONE"), ("Red", "ONE", "TWO")]
    feeds["airline_feed"] = feed(spark, "airline_feed", [airline(10, "Red", "Alpha"), airline("  ", "Blank", ""), airline("\\N", "None", "")])
    counts = {(r.feed, r.column_name): (r.present_values, r.failed_values) for r in P.coercion_failures(build_from_feeds(feeds)).collect()}
    assert counts["airline_feed", "airline_id"] == (2, 1)
