"""The curated network: six tables and four reject reports built from the five feeds.

``load_network`` runs the cleaning jobs in dependency order and materialises the results
that many queries share (the dimensions and the numbered routes), so every analytic
reads short, stable lineage.  Networks are remembered per session and feed folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.functions.text import DEFAULT_NULL_TOKENS
from routenet.operators.joins import broadcast_if_small, partitions_for
from routenet.plans import cleaning as C
from routenet.schema import FEEDS
from routenet.session import materialize
from routenet.sources.feeds import feed_version, read_any_feed


@dataclass
class Network:
    feeds: dict[str, DataFrame]
    country: DataFrame
    airport: DataFrame
    airline: DataFrame
    plane: DataFrame
    route: DataFrame
    route_equipment: DataFrame
    #: Numbered routes with their equipment text and first feed row.
    routes_numbered: DataFrame
    #: Parsed route feed rows with the ``valid`` flag (repeats kept).
    routes_flagged: DataFrame
    airports_parsed: DataFrame
    airlines_parsed: DataFrame
    #: Country table with ``feed_row`` kept, for ordered lookups.
    country_ordered: DataFrame
    #: The country table, hinted for broadcast after its size was checked.
    country_dim: DataFrame
    #: Derived tables built on first use and then shared (see :meth:`shared`).
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def shared(self, name: str, build) -> DataFrame:
        """Materialise ``build(self)`` once under ``name`` and reuse it afterwards."""
        if name not in self._shared:
            with partitions_for(self.route.sparkSession, self.route.count()):
                self._shared[name] = materialize(build(self), name)
        return self._shared[name]

    def edges(self) -> DataFrame:
        """Distinct directed (src, dst) airport pairs of the routes, materialised once."""
        return self.shared("edges", lambda n: n.route.select(
            F.col("source_airport_id").alias("src"), F.col("destination_airport_id").alias("dst")).distinct())

    def tables(self) -> dict[str, DataFrame]:
        return {
            "country": self.country,
            "airport": self.airport,
            "airline": self.airline,
            "plane": self.plane,
            "route": self.route,
            "route_equipment": self.route_equipment,
        }

    def reports(self) -> dict[str, DataFrame]:
        return {
            "unmatched_airport_countries": C.unmatched_airport_countries(self.airports_parsed),
            "unmatched_airline_countries": C.unmatched_airline_countries(self.airlines_parsed),
            "rejected_routes": C.rejected_routes(self.routes_flagged),
            "unmatched_equipment_codes": C.unmatched_equipment_codes(self.routes_numbered, self.plane),
        }

    def register_views(self, prefix: str = "") -> None:
        """Expose the six tables as temporary views (for SQL and SQL functions)."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")


def read_feeds(
    spark: SparkSession, feed_dir: str, null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS
) -> dict[str, DataFrame]:
    """The five feeds of ``feed_dir``: Parquet feed tables if present, else ``.dat`` files."""
    tokens = tuple(null_tokens)
    return {f: read_any_feed(spark, feed_dir, f, tokens) for f in FEEDS}


@dataclass(frozen=True)
class ParsedFeeds:
    """The feeds with every airport and airline row parsed; the routes aren't touched."""

    feeds: dict[str, DataFrame]
    country_ordered: DataFrame
    airports_parsed: DataFrame
    airlines_parsed: DataFrame


def parse_feeds(feeds: dict[str, DataFrame]) -> ParsedFeeds:
    """Clean the countries and parse the airport and airline feeds with their country codes."""
    country_ordered = materialize(C.clean_countries(feeds["country_feed"], keep_order=True))
    lookup = C.country_lookup(country_ordered)
    return ParsedFeeds(feeds, country_ordered, C.parse_airports(feeds["airport_feed"], lookup),
                       C.parse_airlines(feeds["airline_feed"], lookup))


def reference_tables(parsed: ParsedFeeds) -> tuple[DataFrame, DataFrame]:
    """The clean airports and airlines, which routes are checked against."""
    return materialize(C.clean_airports(parsed.airports_parsed)), materialize(C.clean_airlines(parsed.airlines_parsed))


def build_from_feeds(feeds: dict[str, DataFrame]) -> Network:
    """Run every cleaning job; materialise the dimensions and the numbered routes."""
    parsed = parse_feeds(feeds)
    country_ordered, airports_parsed, airlines_parsed = parsed.country_ordered, parsed.airports_parsed, parsed.airlines_parsed
    airport, airline = reference_tables(parsed)
    # The parsed, validated feed is the common input of the routes, the reject report and
    # the codeshare profile, so it is parsed once and kept as typed columns.
    flagged = materialize(C.flag_routes(C.parse_routes(feeds["route_feed"]), airline, airport), "parsed-routes")
    return with_routes(
        flagged, feeds=feeds, country_ordered=country_ordered, plane=materialize(C.clean_planes(feeds["plane_feed"])),
        airport=airport, airline=airline, airports_parsed=airports_parsed, airlines_parsed=airlines_parsed)


def with_routes(flagged: DataFrame, *, country_ordered: DataFrame, plane: DataFrame, **tables) -> Network:
    """The network of the given tables and the valid rows of a parsed route feed."""
    # Range partitioning samples its input in a job of its own, so the distinct routes are
    # written once first rather than aggregated twice.
    with partitions_for(flagged.sparkSession, flagged.count()):
        distinct = materialize(C.distinct_routes(flagged), "distinct-routes")
        numbered = materialize(C.number_routes(distinct), "routes")
    country = country_ordered.drop("feed_row")
    return Network(
        country=country, country_ordered=country_ordered, country_dim=broadcast_if_small(country), plane=plane,
        route=C.route_table(numbered), route_equipment=C.build_route_equipment(numbered, plane),
        routes_numbered=numbered, routes_flagged=flagged, **tables)


_CACHE: dict[tuple, Network] = {}


def load_network(
    spark: SparkSession, feed_dir: str, null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS, fresh: bool = False
) -> Network:
    """The network of ``feed_dir``; built again when its files have changed, or if ``fresh``."""
    tokens = tuple(null_tokens)
    key = (spark.sparkContext.applicationId, feed_version(spark, feed_dir), tokens)
    net = None if fresh else _CACHE.get(key)
    if net is None:
        net = build_from_feeds(read_feeds(spark, feed_dir, tokens))
        _CACHE[key] = net
    return net


def airport_names(net: Network) -> DataFrame:
    """Airports with their country's name (NULL when the code has no country)."""
    return net.airport.join(net.country_dim, "iso_code", "left")
