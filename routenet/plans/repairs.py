"""Repairs of what the reject reports hold back, where the feeds leave no doubt.

Missing or unknown ids of routes are looked up by the codes beside them, and country names that
differ from one country's only by letter case or extra words take its code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.operators.joins import reference_flag
from routenet.plans import cleaning as C
from routenet.plans.country_names import suggest_country_names
from routenet.plans.network import Network, with_routes
from routenet.session import materialize

#: Each id of a route with the code beside it.
REFERENCES = [
    ("airline_id", "airline_code"),
    ("source_airport_id", "source_airport_code"),
    ("destination_airport_id", "destination_airport_code"),
]


def ids_by_code(table: DataFrame, key: str) -> DataFrame:
    """``code, found_id`` for each IATA or ICAO code that exactly one row of the table bears."""
    codes = table.select(F.col(key).alias("found_id"), F.explode(F.array("iata_code", "icao_code")).alias("code"))
    return (
        codes.where(F.col("code").isNotNull()).groupBy("code")
        .agg(F.min("found_id").alias("found_id"), F.max("found_id").alias("last"))
        .where(F.col("found_id") == F.col("last")).drop("last")
    )


def repair_rejected_routes(net: Network) -> DataFrame:
    """Every rejected feed row with its ids after the repair.

    ``filled_ids`` counts the ids that were found by code, ``recovered`` says whether all
    three are known now.  An id that stays unknown keeps its old value.
    """
    rows = net.routes_flagged.where(~F.col("valid")).drop("valid").withColumn("filled_ids", F.lit(0))
    recovered = F.lit(True)
    for column, code in REFERENCES:
        parent, key = (net.airline, "airline_id") if column == "airline_id" else (net.airport, "airport_id")
        rows = reference_flag(rows, column, parent, key, "_known", salt="feed_row")
        # Rows that need no code, or have none, get keys of their own that no code can equal.
        asked = F.when(~F.col("_known") & F.col(code).isNotNull(), F.col(code)).otherwise(
            F.concat(F.lit(" "), F.col("feed_row").cast("string")))
        rows = (
            rows.withColumn("_asked", asked)
            .join(ids_by_code(parent, key).withColumnRenamed("code", "_asked"), "_asked", "left")
            .withColumn(column, F.coalesce("found_id", column))
            .withColumn("filled_ids", F.col("filled_ids") + F.col("found_id").isNotNull().cast("int"))
            .withColumn(f"_{column}_known", F.col("_known") | F.col("found_id").isNotNull())
            .drop("_known", "_asked", "found_id")
        )
        recovered = recovered & F.col(f"_{column}_known")
    return rows.withColumn("recovered", recovered).drop(*[f"_{c}_known" for c, _ in REFERENCES])


def clear_country_codes(net: Network) -> DataFrame:
    """``country_name, found_code`` of the unmatched names with one suggestion only, a code and no edits."""
    return suggest_country_names(net).groupBy("country_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("suggested_iso_code").alias("found_code"), F.min("edits").alias("edits"),
    ).where("n = 1 AND edits = 0 AND found_code IS NOT NULL").select("country_name", "found_code")


def repaired_network(net: Network) -> tuple[Network, DataFrame]:
    """The network with both repairs, and ``feed, feed_row, column_name, old_value, new_value`` of each filled value."""
    codes = materialize(clear_country_codes(net), "country-codes")

    def with_codes(parsed: DataFrame) -> DataFrame:
        return parsed.join(codes, "country_name", "left").withColumn("old_code", F.col("iso_code")).withColumn(
            "iso_code", F.coalesce("iso_code", "found_code"))

    airports, airlines = with_codes(net.airports_parsed), with_codes(net.airlines_parsed)
    recovered = materialize(repair_rejected_routes(net).where("recovered").drop("recovered"), "recovered-routes")
    rejected = net.routes_flagged.where("NOT valid")
    columns = net.routes_flagged.columns
    flagged = reduce(DataFrame.unionByName, [
        net.routes_flagged.where("valid"), recovered.withColumn("valid", F.lit(True)).select(*columns),
        rejected.join(recovered, "feed_row", "left_anti").select(*columns)])

    def filled(feed: str, rows: DataFrame, column: str, old: str, new: str) -> DataFrame:
        return rows.where(~F.col(old).eqNullSafe(F.col(new))).select(
            F.lit(feed).alias("feed"), "feed_row", F.lit(column).alias("column_name"),
            F.col(old).cast("string").alias("old_value"), F.col(new).cast("string").alias("new_value"))

    ids = [column for column, _ in REFERENCES]
    routes = recovered.select("feed_row", *ids).join(
        rejected.select("feed_row", *[F.col(c).alias(f"old_{c}") for c in ids]), "feed_row")
    values = reduce(DataFrame.unionByName, [
        filled("airport_feed", airports, "iso_code", "old_code", "iso_code"),
        filled("airline_feed", airlines, "iso_code", "old_code", "iso_code"),
        *[filled("route_feed", routes, c, f"old_{c}", c) for c in ids]])
    repaired = with_routes(
        flagged, feeds=net.feeds, country_ordered=net.country_ordered, plane=net.plane,
        airport=materialize(C.clean_airports(airports)), airline=materialize(C.clean_airlines(airlines)),
        airports_parsed=airports, airlines_parsed=airlines)
    return repaired, values
