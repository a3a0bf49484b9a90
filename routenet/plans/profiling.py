"""Data-quality profiles of the raw feeds: value frequencies, parse failures, repeated
keys and country names that match no country."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.functions.text import clean_text
from routenet.operators.fields import clean_fields
from routenet.plans import cleaning as C
from routenet.plans.network import Network, ParsedFeeds
from routenet.schema import FEED_COLUMNS


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value (NULL is one group), most frequent first, then by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc_nulls_first(col))


def airport_type_profile(net: Network) -> DataFrame:
    """Raw airport ``type`` values (null tokens as NULL, otherwise untouched)."""
    return value_counts(net.feeds["airport_feed"].select("type"), "type")


#: Numeric columns of each feed, with the cleaning rule each follows.
NUMERIC_FIELDS = {
    "airport_feed": [f for f in C.AIRPORT_FIELDS if f.kind in ("bigint", "int", "decimal")],
    "airline_feed": [f for f in C.AIRLINE_FIELDS if f.kind in ("bigint", "int", "decimal")],
    "route_feed": [f for f in C.ROUTE_FIELDS if f.kind in ("bigint", "int", "decimal")],
}


def coercion_failures(net: Network) -> DataFrame:
    """Per numeric feed column: present values, and those that failed to parse.

    One scan and one aggregate per feed; the columns are then stacked.
    """
    frames = []
    for feed, fields in NUMERIC_FIELDS.items():
        parsed = clean_fields(net.feeds[feed], fields, present=True)
        aggs = []
        for f in fields:
            present = F.col(f"{f.out}__present")
            aggs += [F.count_if(present).alias(f"{f.out}__p"),
                     F.count_if(present & F.col(f.out).isNull()).alias(f"{f.out}__f")]
        counts = parsed.agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(f.source).alias("column_name"), F.col(f"{f.out}__p").alias("present_values"),
                     F.col(f"{f.out}__f").alias("failed_values"))
            for f in fields
        ])).alias("r")).select("r.*")
        frames.append(stacked.select(F.lit(feed).alias("feed"), "column_name", "present_values", "failed_values"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _repeats(df: DataFrame, feed: str, key: F.Column, others: list[str]) -> DataFrame:
    """Keys on two or more rows, the kept (first) row, and whether the copies differ."""
    rows = df.select(key.alias("key_value"), "feed_row", F.struct(*others).alias("v")).where(
        F.col("key_value").isNotNull())
    agg = rows.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("feed_row").alias("kept_feed_row"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).where(F.col("row_count") >= 2)
    return agg.select(
        F.lit(feed).alias("feed"), "key_value", "row_count", "kept_feed_row",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"),
    )


def repeated_feed_keys(net: Network | ParsedFeeds) -> DataFrame:
    """Review list of feed keys occurring on several rows (after cleaning the keys).

    The parsed feeds are enough; no route is read.
    """
    country = net.feeds["country_feed"].select(
        "feed_row", F.upper(clean_text("iso_code")).alias("iso_code"), clean_text("name").alias("country_name"))
    plane = net.feeds["plane_feed"].select(
        "feed_row", F.upper(clean_text("iata_code")).alias("iata_code"), clean_text("name").alias("plane_name"),
        F.upper(clean_text("icao_code")).alias("plane_icao_code"))
    airport = net.airports_parsed
    airline = net.airlines_parsed
    airport_cols = [c for c in airport.columns if c not in ("feed_row", "airport_id")]
    airline_cols = [c for c in airline.columns if c not in ("feed_row", "airline_id")]
    return reduce(lambda a, b: a.unionByName(b), [
        _repeats(country, "country_feed", F.col("iso_code"), ["country_name"]),
        _repeats(plane, "plane_feed", F.col("iata_code"), ["plane_name", "plane_icao_code"]),
        _repeats(airport, "airport_feed", F.col("airport_id").cast("string"), airport_cols),
        _repeats(airline, "airline_feed", F.col("airline_id").cast("string"), airline_cols),
    ])


def unmatched_country_names(net: Network) -> DataFrame:
    """Stripped country names matching no clean country, with airport and airline row counts."""
    names = net.country.select("country_name")
    airports = net.feeds["airport_feed"].select(clean_text("country_name").alias("country_name"),
                                                F.lit(1).alias("a"), F.lit(0).alias("l"))
    airlines = net.feeds["airline_feed"].select(clean_text("country_name").alias("country_name"),
                                                F.lit(0).alias("a"), F.lit(1).alias("l"))
    used = airports.unionByName(airlines).where(F.col("country_name").isNotNull())
    counts = used.groupBy("country_name").agg(
        F.sum("a").cast("bigint").alias("airport_rows"), F.sum("l").cast("bigint").alias("airline_rows"))
    return counts.join(names, "country_name", "left_anti")


def clean_countries_pandas_preset(country_feed_with_preset_tokens: DataFrame) -> DataFrame:
    """The country table from a feed read with the pandas-compatible null tokens."""
    return C.clean_countries(country_feed_with_preset_tokens)


def _profile_columns(df: DataFrame, feed: str, preview: int) -> DataFrame:
    names = FEED_COLUMNS[feed]

    def fields(rows: DataFrame) -> DataFrame:
        return rows.select("feed_row", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("f")
        ).select("feed_row", "f.*")

    values = (
        fields(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing_values"),
            F.count("value").alias("distinct_values"),
            F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    )
    first = fields(df.orderBy("feed_row").limit(preview)).groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("feed_row", "value"))).alias("first"))
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    none = F.lit(0).cast("bigint")
    return total.join(values, "column_name", "left").join(first, "column_name", "left").select(
        F.lit(feed).alias("feed"), "column_name", "total_rows",
        F.coalesce("missing_values", none).alias("missing_values"),
        F.coalesce("distinct_values", none).alias("distinct_values"),
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), none).alias("top_count"),
        F.coalesce(F.col("first.value"), F.array().cast("array<string>")).alias("first_values"))


def profile_feeds(feeds: dict[str, DataFrame], preview: int = 5) -> DataFrame:
    """One row per column of each feed: how full and varied it is, its commonest value (ties
    to the first in binary order) and its values on the first ``preview`` rows in feed order."""
    return reduce(lambda a, b: a.unionByName(b), [_profile_columns(df, feed, preview) for feed, df in feeds.items()])


def airport_timezone_check(net: Network) -> DataFrame:
    """Airports whose UTC offset isn't the one that most airports of their time zone have.

    ``zone_offset`` is NULL, and all airports of the zone are listed, if several offsets tie.
    """
    zone, offset = "tz_database_time_zone", "timezone_offset"
    airports = net.airport.where(F.col(zone).isNotNull() & F.col(offset).isNotNull()).select("airport_id", zone, offset)
    offsets = airports.groupBy(zone, offset).agg(F.count(F.lit(1)).alias("airports_with_offset"))
    # The largest and the smallest of the commonest offsets are the same if there is only one.
    zones = offsets.groupBy(zone).agg(
        F.sum("airports_with_offset").alias("airports_in_zone"),
        F.max(F.struct("airports_with_offset", F.col(offset).alias("o"))).alias("high"),
        F.max(F.struct("airports_with_offset", (-F.col(offset)).alias("o"))).alias("low"),
    ).select(zone, "airports_in_zone", F.when(F.col("high.o") == -F.col("low.o"), F.col("high.o")).alias("zone_offset"))
    odd = offsets.join(zones, zone).where(F.col("zone_offset").isNull() | (F.col(offset) != F.col("zone_offset")))
    return airports.join(odd, [zone, offset]).select(
        "airport_id", zone, offset, "zone_offset", "airports_in_zone", "airports_with_offset")
