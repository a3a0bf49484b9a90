"""Results must not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from routenet.plans.network import build_from_feeds, read_feeds


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_numbering_and_bridge_independent_of_partitions(spark, sf0001, partitions):
    base = build_from_feeds(read_feeds(spark, sf0001))
    want_routes = sorted(tuple(r) for r in base.route.collect())
    want_bridge = sorted(tuple(r) for r in base.route_equipment.collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = build_from_feeds(read_feeds(spark, sf0001))
        assert sorted(tuple(r) for r in other.route.collect()) == want_routes
        assert sorted(tuple(r) for r in other.route_equipment.collect()) == want_bridge
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ids = sorted(r[0] for r in want_routes)
    assert ids == list(range(1, len(ids) + 1))
