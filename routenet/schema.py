"""Feed layouts and the published table specifications.

Feeds are read with every field as text; the curated tables have fixed types, maximum
text widths, keys and references.  The specs here drive conforming, the integrity checks
and the typed CSV load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column names of the five raw feeds, in file order (headerless CSV position order).
FEED_COLUMNS: dict[str, list[str]] = {
    "country_feed": ["name", "iso_code", "dafif_code"],
    "plane_feed": ["name", "iata_code", "icao_code"],
    "airport_feed": [
        "airport_id", "name", "city", "country_name", "iata_code", "icao_code",
        "latitude", "longitude", "altitude", "timezone_offset", "dst",
        "tz_database_timezone", "type", "source",
    ],
    "airline_feed": [
        "airline_id", "name", "alias", "iata_code", "icao_code", "callsign",
        "country_name", "active",
    ],
    "route_feed": [
        "airline_code", "airline_id", "source_airport_code", "source_airport_id",
        "destination_airport_code", "destination_airport_id", "codeshare", "stops",
        "equipment",
    ],
}

FEEDS = list(FEED_COLUMNS)

#: Position of a row in its feed; "first" always means the smallest value.
ORDER_COLUMN = "feed_row"


def feed_schema(feed: str) -> T.StructType:
    """The fixed text schema of a feed table: ``feed_row`` then every field as string."""
    return T.StructType(
        [T.StructField(ORDER_COLUMN, T.LongType(), False)]
        + [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]]
    )


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``columns`` of the child must exist as ``parent_columns``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def name(self, child: str) -> str:
        return f"{child}.{'+'.join(self.columns)}->{self.parent}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


S = T.StringType()
L = T.LongType()
I = T.IntegerType()

TABLES: dict[str, TableSpec] = {
    "country": TableSpec(
        "country",
        (Column("iso_code", S, False, 2), Column("country_name", S, False, 100)),
        key=("iso_code",),
        unique=(("country_name",),),
    ),
    "plane": TableSpec(
        "plane",
        (
            Column("plane_iata_code", S, False, 3),
            Column("plane_name", S, False, 100),
            Column("plane_icao_code", S, True, 4),
        ),
        key=("plane_iata_code",),
    ),
    "airport": TableSpec(
        "airport",
        (
            Column("airport_id", L, False),
            Column("airport_name", S, False, 150),
            Column("city", S, True, 100),
            Column("iso_code", S, True, 2),
            Column("iata_code", S, True, 3),
            Column("icao_code", S, True, 4),
            Column("latitude", T.DecimalType(9, 6)),
            Column("longitude", T.DecimalType(9, 6)),
            Column("altitude", I),
            Column("timezone_offset", T.DecimalType(4, 2)),
            Column("dst", S, True, 1),
            Column("tz_database_time_zone", S, True, 50),
        ),
        key=("airport_id",),
        references=(Reference(("iso_code",), "country", ("iso_code",)),),
    ),
    "airline": TableSpec(
        "airline",
        (
            Column("airline_id", L, False),
            Column("airline_name", S, False, 150),
            Column("alias", S, True, 100),
            Column("iata_code", S, True, 3),
            Column("icao_code", S, True, 5),
            Column("callsign", S, True, 100),
            Column("iso_code", S, True, 2),
            Column("active", S, True, 1),
        ),
        key=("airline_id",),
        references=(Reference(("iso_code",), "country", ("iso_code",)),),
    ),
    "route": TableSpec(
        "route",
        (
            Column("route_id", L, False),
            Column("airline_id", L),
            Column("source_airport_id", L),
            Column("destination_airport_id", L),
            Column("stops", I),
        ),
        key=("route_id",),
        references=(
            Reference(("airline_id",), "airline", ("airline_id",)),
            Reference(("source_airport_id",), "airport", ("airport_id",)),
            Reference(("destination_airport_id",), "airport", ("airport_id",)),
        ),
    ),
    "route_equipment": TableSpec(
        "route_equipment",
        (Column("route_id", L, False), Column("plane_iata_code", S, False, 3)),
        key=("route_id", "plane_iata_code"),
        references=(
            Reference(("route_id",), "route", ("route_id",)),
            Reference(("plane_iata_code",), "plane", ("plane_iata_code",)),
        ),
    ),
}

#: Publication order: parents before children.
TABLE_ORDER = ["country", "airport", "airline", "plane", "route", "route_equipment"]

REPORTS: dict[str, T.StructType] = {
    "unmatched_airport_countries": T.StructType([
        T.StructField("airport_id", L), T.StructField("airport_name", S),
        T.StructField("city", S), T.StructField("country_name", S),
    ]),
    "unmatched_airline_countries": T.StructType([
        T.StructField("airline_id", L), T.StructField("airline_name", S),
        T.StructField("country_name", S),
    ]),
    "rejected_routes": T.StructType([
        T.StructField("airline_code", S), T.StructField("airline_id", L),
        T.StructField("source_airport_code", S), T.StructField("source_airport_id", L),
        T.StructField("destination_airport_code", S),
        T.StructField("destination_airport_id", L), T.StructField("codeshare", S),
        T.StructField("stops", I), T.StructField("equipment", S),
    ]),
    "unmatched_equipment_codes": T.StructType([
        T.StructField("route_id", L), T.StructField("plane_iata_code", S),
    ]),
}

REPORT_ORDER = list(REPORTS)
