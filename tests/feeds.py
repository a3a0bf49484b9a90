"""Builders of small, hand-made feed tables for unit tests.

All names, codes and ids below are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routenet.functions.text import DEFAULT_NULL_TOKENS
from routenet.schema import FEED_COLUMNS, feed_schema
from routenet.sources.feeds import apply_null_tokens


def feed(spark: SparkSession, name: str, rows: list[tuple], tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """A feed table from rows of field values (``feed_row`` is added in list order)."""
    width = len(FEED_COLUMNS[name])
    full = [(i + 1, *r, *([None] * (width - len(r)))) for i, r in enumerate(rows)]
    df = spark.createDataFrame(full, feed_schema(name))
    return apply_null_tokens(df, FEED_COLUMNS[name], tokens)


def route(airline, src, dst, equipment="", stops="0", codeshare=""):
    return ("XX", str(airline) if airline is not None else "\\N", "AAA", str(src) if src is not None else "\\N",
            "BBB", str(dst) if dst is not None else "\\N", codeshare, stops, equipment)


def airport(i, code, country, name=None, city="Town"):
    return (str(i), name or f"Airport {i}", city, country, code, "\\N", "1.0", "2.0", "10", "0", "E", "Zone/Here",
            "airport", "survey")


def airline(i, name, country, active="Y", iata="\\N"):
    return (str(i), name, "\\N", iata, "\\N", "\\N", country, active)


def six_airport_feeds(spark: SparkSession, extra_routes: list[tuple] = ()) -> dict[str, DataFrame]:
    """The six-airport network: four countries, three airlines, eight routes."""
    countries = [("Alpha", "AA", "\\N"), ("Beta", "BB", "\\N"), ("Gamma", "CC", "\\N"), ("Delta", "DD", "\\N")]
    airports = [
        airport(1, "ONE", "Alpha"), airport(2, "TWO", "Alpha"), airport(3, "THR", "Beta"),
        airport(4, "FOU", "Gamma"), airport(5, "FIV", "Nowhere"), airport(6, "SIX", "Beta"),
    ]
    airlines = [airline(10, "Red", "Alpha", "Y"), airline(20, "Blue", "Beta", "N"), airline(30, "Green", "", "Y")]
    planes = [("Jet One", "JT1", "JET1"), ("Jet Two", "JT2", "\\N")]
    routes = [
        route(10, 1, 2, "JT1"), route(10, 1, 3, "JT1 JT2"), route(10, 2, 4), route(10, 2, 3),
        route(20, 1, 3), route(20, 3, 4), route(20, 3, 5), route(20, 3, 1),
        *extra_routes,
    ]
    return {
        "country_feed": feed(spark, "country_feed", countries),
        "plane_feed": feed(spark, "plane_feed", planes),
        "airport_feed": feed(spark, "airport_feed", airports),
        "airline_feed": feed(spark, "airline_feed", airlines),
        "route_feed": feed(spark, "route_feed", routes),
    }
