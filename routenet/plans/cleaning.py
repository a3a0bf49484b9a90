"""Cleaning jobs: raw feeds -> typed tables and reject reports.

Every job takes feeds whose null tokens are already NULL (see ``sources.feeds``).  Text
is stripped of outer white space, codes are upper-cased, numbers are parsed exactly, and
"first" always means the smallest ``feed_row``.  Country codes are looked up by exact,
case-sensitive country name; a miss keeps the row with a NULL code and is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.operators.fields import Field, clean_fields
from routenet.operators.joins import broadcast_if_small, id_blocks, lookup_code, lookup_table, split_by_references
from routenet.operators.numbering import assign_surrogate_key
from routenet.operators.rows import dedup_keep_first, explode_tokens, require_keys
from routenet.schema import ORDER_COLUMN, TABLES

#: Columns that make two valid route rows the same route (NULLs equal; codeshare ignored).
ROUTE_IDENTITY = ["airline_id", "source_airport_id", "destination_airport_id", "stops", "equipment"]

FR = ORDER_COLUMN

#: How each cleaned column is made from its feed column.
COUNTRY_FIELDS = [Field("iso_code", "iso_code", "code"), Field("country_name", "name")]
PLANE_FIELDS = [
    Field("plane_iata_code", "iata_code", "code"),
    Field("plane_name", "name"),
    Field("plane_icao_code", "icao_code", "code"),
]
AIRPORT_FIELDS = [
    Field("airport_id", "airport_id", "bigint"),
    Field("airport_name", "name"),
    Field("city", "city"),
    Field("country_name", "country_name"),
    Field("iata_code", "iata_code", "code"),
    Field("icao_code", "icao_code", "code"),
    Field("latitude", "latitude", "decimal", 9, 6),
    Field("longitude", "longitude", "decimal", 9, 6),
    Field("altitude", "altitude", "int"),
    Field("timezone_offset", "timezone_offset", "decimal", 4, 2),
    Field("dst", "dst", "code"),
    Field("tz_database_time_zone", "tz_database_timezone"),
]
AIRLINE_FIELDS = [
    Field("airline_id", "airline_id", "bigint"),
    Field("airline_name", "name"),
    Field("alias", "alias"),
    Field("iata_code", "iata_code", "code"),
    Field("icao_code", "icao_code", "code"),
    Field("callsign", "callsign"),
    Field("country_name", "country_name"),
    Field("active", "active", "code"),
]
ROUTE_FIELDS = [
    Field("airline_code", "airline_code", "code"),
    Field("airline_id", "airline_id", "bigint"),
    Field("source_airport_code", "source_airport_code", "code"),
    Field("source_airport_id", "source_airport_id", "bigint"),
    Field("destination_airport_code", "destination_airport_code", "code"),
    Field("destination_airport_id", "destination_airport_id", "bigint"),
    Field("codeshare", "codeshare", "raw"),
    Field("stops", "stops", "int"),
    Field("equipment", "equipment"),
]


def _spec(df: DataFrame, table: str, keep_order: bool) -> DataFrame:
    cols = TABLES[table].column_names
    return df.select(*([FR] if keep_order else []), *cols)


# ---------------------------------------------------------------- countries

def clean_countries(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per upper-cased ISO code; the first row in feed order wins."""
    parsed = clean_fields(raw, COUNTRY_FIELDS, keep=[FR])
    out = dedup_keep_first(require_keys(parsed, ["iso_code"]), ["iso_code"], FR)
    return _spec(out, "country", keep_order)


def country_lookup(country: DataFrame) -> DataFrame:
    """Country name -> ISO code, one code per name (``country`` must carry ``feed_row``)."""
    return lookup_table(country, "country_name", "iso_code", "iso_code", dim_order=FR)


def _with_country_code(parsed: DataFrame, country: DataFrame) -> DataFrame:
    """Attach ``iso_code`` by exact country name.

    ``country`` is either the country table with ``feed_row`` or a prepared
    :func:`country_lookup`.
    """
    table = country if "_lookup_name" in country.columns else country_lookup(country)
    return lookup_code(parsed, country, "country_name", "country_name", "iso_code", "iso_code", table=table)


# ---------------------------------------------------------------- airports

def parse_airports(raw: DataFrame, country: DataFrame) -> DataFrame:
    """Every airport feed row typed and stripped, with its looked-up ISO code."""
    parsed = clean_fields(raw, AIRPORT_FIELDS, keep=[FR])
    return _with_country_code(parsed, country)


def clean_airports(parsed: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per airport id; NULL ids dropped; first row in feed order wins."""
    out = dedup_keep_first(require_keys(parsed, ["airport_id"]), ["airport_id"], FR)
    return _spec(out, "airport", keep_order)


def unmatched_airport_countries(parsed: DataFrame) -> DataFrame:
    """Distinct airport rows whose country name found no code, before id checks."""
    return (
        parsed.where(F.col("iso_code").isNull())
        .select("airport_id", "airport_name", "city", "country_name")
        .distinct()
    )


# ---------------------------------------------------------------- airlines

def parse_airlines(raw: DataFrame, country: DataFrame) -> DataFrame:
    parsed = clean_fields(raw, AIRLINE_FIELDS, keep=[FR])
    return _with_country_code(parsed, country)


def clean_airlines(parsed: DataFrame, keep_order: bool = False) -> DataFrame:
    out = dedup_keep_first(require_keys(parsed, ["airline_id"]), ["airline_id"], FR)
    return _spec(out, "airline", keep_order)


def unmatched_airline_countries(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(F.col("iso_code").isNull())
        .select("airline_id", "airline_name", "country_name")
        .distinct()
    )


# ---------------------------------------------------------------- planes

def clean_planes(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per upper-cased IATA type code (kept as text); first row wins."""
    parsed = clean_fields(raw, PLANE_FIELDS, keep=[FR])
    out = dedup_keep_first(require_keys(parsed, ["plane_iata_code"]), ["plane_iata_code"], FR)
    return _spec(out, "plane", keep_order)


# ---------------------------------------------------------------- routes

def parse_routes(raw: DataFrame) -> DataFrame:
    """Every route feed row typed and stripped; codeshare kept as read."""
    return clean_fields(raw, ROUTE_FIELDS, keep=[FR])


def known_ids(table: DataFrame, key: str) -> DataFrame:
    """The ids of a table in the short form that routes are checked against."""
    return table if key not in table.columns else id_blocks(table, key)


def flag_routes(parsed: DataFrame, airline: DataFrame, airport: DataFrame) -> DataFrame:
    """Add ``valid``: the airline and both airports exist (a NULL id is invalid).

    ``airline`` and ``airport`` are the tables or their prepared :func:`known_ids`.
    """
    airline, airport = known_ids(airline, "airline_id"), known_ids(airport, "airport_id")
    return split_by_references(
        parsed,
        [
            ("airline_id", airline, "airline_id"),
            ("source_airport_id", airport, "airport_id"),
            ("destination_airport_id", airport, "airport_id"),
        ],
        flag="valid",
        salt=FR,
    )


REJECTED_COLUMNS = [
    "airline_code", "airline_id", "source_airport_code", "source_airport_id",
    "destination_airport_code", "destination_airport_id", "codeshare", "stops", "equipment",
]


def rejected_routes(flagged: DataFrame, keep_order: bool = False) -> DataFrame:
    """Every invalid feed row, repeats kept."""
    return flagged.where(~F.col("valid")).select(*([FR] if keep_order else []), *REJECTED_COLUMNS)


def distinct_routes(flagged: DataFrame) -> DataFrame:
    """One row per route identity among valid rows, with its first feed row.

    A plain grouped ``min``: it combines map-side, so a route repeated throughout the
    feed is reduced before the shuffle.
    """
    return (
        flagged.where(F.col("valid"))
        .groupBy(*ROUTE_IDENTITY)
        .agg(F.min(FR).alias("first_feed_row"))
    )


def number_routes(distinct: DataFrame) -> DataFrame:
    """Routes numbered 1..n in first-feed-row order (materialised once)."""
    return assign_surrogate_key(distinct, "first_feed_row", "route_id")


def route_table(numbered: DataFrame) -> DataFrame:
    return numbered.select(*TABLES["route"].column_names)


def _route_tokens(numbered: DataFrame) -> DataFrame:
    return explode_tokens(numbered, "equipment", "plane_iata_code", keep=["route_id"])


def build_route_equipment(numbered: DataFrame, plane: DataFrame) -> DataFrame:
    """(route_id, known plane code) pairs; narrow, apart from the bounded plane broadcast."""
    codes = broadcast_if_small(plane.select("plane_iata_code"))
    return _route_tokens(numbered).join(codes, "plane_iata_code", "left_semi").select(
        "route_id", "plane_iata_code"
    )


def unmatched_equipment_codes(numbered: DataFrame, plane: DataFrame) -> DataFrame:
    codes = broadcast_if_small(plane.select("plane_iata_code"))
    return _route_tokens(numbered).join(codes, "plane_iata_code", "left_anti").select(
        "route_id", "plane_iata_code"
    )
