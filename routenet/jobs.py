"""One entry point per query: ``job(spark, feed_dir)`` returns a DataFrame.

``feed_dir`` holds the five feeds, as Parquet tables (``country_feed.parquet`` ...
``route_feed.parquet``) or as headerless CSV files (``countries.dat`` ... ``routes.dat``).
The curated network of a folder is built once per Spark application and shared by all
jobs (see :func:`routenet.plans.network.load_network`).  Parameters that the questions
need have defaults where one is natural (k, and the start code, which defaults to the
code of airport 1); the batch job takes its list of start codes from the caller.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routenet.functions.text import PANDAS_NULL_TOKENS
from routenet.plans import build as B
from routenet.plans import cleaning as C
from routenet.plans import distances as D
from routenet.plans import graphs as G
from routenet.plans import integrity as V
from routenet.plans import profiling as P
from routenet.plans import rankings as Q
from routenet.plans import reachability as R
from routenet.plans import country_names, refresh, repairs
from routenet.plans import traffic as T
from routenet.plans.network import Network, load_network, parse_feeds, read_feeds, reference_tables
from routenet.schema import FEED_COLUMNS, TABLES
from routenet.session import checkpoint_dir, materialize, scratch_path
from routenet.sources.feeds import feed_version, has_parquet_feed, read_any_feed
from routenet.streaming.routes import (
    RouteStreamCleaner, StreamTables, read_clean_routes, read_quarantine, read_traffic, run_to_completion,
)


def net_of(spark: SparkSession, feed_dir: str) -> Network:
    """The curated network of ``feed_dir`` (built once per Spark application)."""
    return load_network(spark, feed_dir)


def default_start_code(net: Network) -> str | None:
    """The IATA code of airport 1 (a small lookup on the clean airport table), if it has one."""
    row = net.airport.where(F.col("airport_id") == 1).select("iata_code").first()
    return row.iata_code if row else None


def _start_code(net: Network, start_iata: str | None) -> str | None:
    """The given code, also if it is empty; airport 1's if none was given."""
    return default_start_code(net) if start_iata is None else start_iata


# ---------------------------------------------------------------- cleaning and load

def build_network(spark: SparkSession, feed_dir: str, dest: str | None = None) -> DataFrame:
    """Whole cleaning and load job: clean the five feeds, check the six tables, publish all ten
    outputs together under ``dest`` or nothing; one row per output with its row count.
    The feeds are always read afresh.  ``dest`` defaults to a folder in the checkpoint area
    that is the same for every build of this feed folder."""
    return B.build_network(spark, load_network(spark, feed_dir, fresh=True), dest or _published(spark, feed_dir))


def _published(spark: SparkSession, feed_dir: str) -> str:
    """Where the network of a feed folder is published if the caller names no place."""
    place = hashlib.sha256(feed_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/routenet-published-{place}"


def refresh_network(spark: SparkSession, feed_dir: str, dest: str | None = None) -> DataFrame:
    """Take in a new delivery of the feeds: it replaces the set published under ``dest`` (by default
    where ``build_network`` publishes this folder) if it passes all checks.  One row per record that was
    added, removed or changed."""
    return refresh.refresh_network(spark, read_feeds(spark, feed_dir), dest or _published(spark, feed_dir))


def repair_network(spark: SparkSession, feed_dir: str, dest: str | None = None, review: str | None = None) -> DataFrame:
    """Fill in country codes and route ids where the feeds leave no doubt, and publish the network anew.
    One row per output with its rows before and after.  Every filled value is written as Parquet to
    ``review``, by default a fresh folder in the checkpoint area; ``dest`` is as for ``build_network``."""
    net = net_of(spark, feed_dir)
    repaired, filled = repairs.repaired_network(net)
    filled.write.mode("errorifexists").parquet(review or scratch_path(spark, "filled-values"))
    before = V.row_counts({**net.tables(), **net.reports()}, label="name").withColumnRenamed("row_count", "rows_before")
    after = B.build_network(spark, repaired, dest or _published(spark, feed_dir)).withColumnRenamed("row_count", "rows_after")
    return before.join(after, "name")


def export_network_csv(spark: SparkSession, feed_dir: str, dest: str | None = None) -> DataFrame:
    """Export the six tables and four reject reports as headed CSV (blank NULLs) under
    ``dest``; one row per output with the row count read back from the CSV.
    ``dest`` defaults to a fresh folder in the checkpoint area."""
    return B.export_network_csv(spark, net_of(spark, feed_dir), dest or scratch_path(spark, "csv-export"))


def clean_countries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Country table: one row per upper-cased ISO code, the first feed row winning; code NA is kept."""
    return net_of(spark, feed_dir).country


def clean_airports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Airport table: typed, stripped rows, ISO code looked up by exact country name, one row per id."""
    return net_of(spark, feed_dir).airport


def clean_airlines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Airline table: typed, stripped rows, ISO code looked up by exact country name, one row per id."""
    return net_of(spark, feed_dir).airline


def clean_planes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aircraft type table: one row per upper-cased IATA type code (kept as text), first row winning."""
    return net_of(spark, feed_dir).plane


def clean_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Route table: valid routes deduplicated on their identity and numbered 1..n in feed order."""
    return net_of(spark, feed_dir).route


def build_route_equipment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bridge table: each numbered route with every known aircraft type in its equipment text."""
    return net_of(spark, feed_dir).route_equipment


def unmatched_airport_countries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reject report: distinct airport rows whose country name matched no country."""
    return net_of(spark, feed_dir).reports()["unmatched_airport_countries"]


def unmatched_airline_countries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reject report: distinct airline rows whose country name matched no country."""
    return net_of(spark, feed_dir).reports()["unmatched_airline_countries"]


def rejected_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reject report: every route feed row with a missing or unknown airline or airport."""
    return net_of(spark, feed_dir).reports()["rejected_routes"]


def unmatched_equipment_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reject report: equipment codes of numbered routes that name no known aircraft type."""
    return net_of(spark, feed_dir).reports()["unmatched_equipment_codes"]


def read_route_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The raw route feed under its text schema, null tokens as NULL, nothing else changed."""
    return read_any_feed(spark, feed_dir, "route_feed").select("feed_row", *FEED_COLUMNS["route_feed"])


def clean_countries_pandas_preset(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Country table read with the pandas-compatible null tokens, so words such as NA are missing."""
    return C.clean_countries(read_any_feed(spark, feed_dir, "country_feed", PANDAS_NULL_TOKENS))


def csv_round_trip(spark: SparkSession, feed_dir: str, folder: str | None = None) -> DataFrame:
    """Export clean airports as CSV and load them back under the typed schema."""
    net = net_of(spark, feed_dir)
    return B.csv_round_trip(spark, net.airport, TABLES["airport"].schema,
                            folder or scratch_path(spark, "airport-csv"))


# ---------------------------------------------------------------- checks and profiles

def _tables(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The six curated tables by name."""
    return net_of(spark, feed_dir).tables()


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pre-publish check: repeated values of each key and unique constraint (seven rows)."""
    return V.check_unique(_tables(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pre-publish check: NULLs in each required column (eleven rows)."""
    return V.check_not_null(_tables(spark, feed_dir))


def check_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pre-publish check: values too long or out of range for the published schema (25 rules)."""
    return V.check_types(_tables(spark, feed_dir))


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pre-publish check: child rows whose non-NULL key has no parent (seven references)."""
    return V.check_foreign_keys(_tables(spark, feed_dir))


def foreign_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconciliation: distinct missing keys for six relationships of the clean tables."""
    return V.foreign_key_report(_tables(spark, feed_dir))


def table_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconciliation: row counts of the five feeds, six tables and four reject reports."""
    return V.table_row_counts(net_of(spark, feed_dir))


def multi_equipment_example(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Spot check: bridge rows of the first numbered route whose equipment text holds a space."""
    return V.multi_equipment_example(net_of(spark, feed_dir))


def airport_type_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile: raw airport type values with their frequencies, NULL included, most frequent first."""
    return P.airport_type_profile(net_of(spark, feed_dir))


def coercion_failures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile: per numeric feed column, values present and values that failed to parse."""
    return P.coercion_failures(net_of(spark, feed_dir))


def repeated_feed_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Review list: feed keys on several rows, the row cleaning keeps, and whether copies differ."""
    feeds = {f: read_any_feed(spark, feed_dir, f) for f in FEED_COLUMNS if f != "route_feed"}
    return P.repeated_feed_keys(parse_feeds(feeds))


def unmatched_country_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Curation list: country names matching no country, with airport and airline row counts."""
    return P.unmatched_country_names(net_of(spark, feed_dir))


def suggest_country_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For each country name that matches no country, the countries that it most likely means."""
    return country_names.suggest_country_names(net_of(spark, feed_dir))


def profile_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First look at the raw feeds: per column, missing and distinct values, the commonest and the first five."""
    return P.profile_feeds({f: read_any_feed(spark, feed_dir, f) for f in FEED_COLUMNS})


def airport_timezone_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Airports whose UTC offset disagrees with that of most airports in the same time zone."""
    return P.airport_timezone_check(net_of(spark, feed_dir))


def recover_rejected_routes(spark: SparkSession, feed_dir: str, report: str | None = None) -> DataFrame:
    """Rejected routes that become valid when missing or unknown ids are looked up by their codes.
    The rows that stay rejected are written as Parquet to ``report``, by default a fresh
    folder in the checkpoint area."""
    rows = materialize(repairs.repair_rejected_routes(net_of(spark, feed_dir)), "repaired-routes")
    rows.where("NOT recovered").drop("recovered").write.mode("errorifexists").parquet(
        report or scratch_path(spark, "unrecovered-routes"))
    return rows.where("recovered").select(
        "feed_row", "airline_id", "source_airport_id", "destination_airport_id", "stops", "equipment", "filled_ids")


# ---------------------------------------------------------------- network questions

def country_aviation_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top 20 countries by airports, then active airlines; countries with none are kept."""
    return Q.country_aviation_ranking(net_of(spark, feed_dir))


def country_aviation_ranking_joined(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The country ranking by the join-first formulation; equal to country_aviation_ranking."""
    return Q.country_aviation_ranking_joined(net_of(spark, feed_dir))


def busiest_airports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top 20 airports by departures plus arrivals, with codes, city and country."""
    return Q.busiest_airports(net_of(spark, feed_dir))


def international_route_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top 20 source countries by international departures, with domestic counts and the share."""
    return Q.international_route_share(net_of(spark, feed_dir))


def country_pair_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top 30 directed pairs of different countries by routes, with airlines and airport pairs."""
    return Q.country_pair_routes(net_of(spark, feed_dir))


def country_pair_routes_staged(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The country-pair ranking aggregated on codes first and named last; equal to country_pair_routes."""
    return Q.country_pair_routes_staged(net_of(spark, feed_dir))


def airline_country_reach(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top 20 airlines by countries touched at either route end, grouped by name, code, flag and total."""
    return Q.airline_country_reach(net_of(spark, feed_dir))


def route_listing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sample listing: first 10 routes by airline name with both ends' codes and cities."""
    return Q.route_listing(net_of(spark, feed_dir))


def one_stop_destinations(spark: SparkSession, feed_dir: str, start_iata: str | None = None) -> DataFrame:
    """Top 50 airports reachable with exactly one connection but not directly from one start
    code (default: airport 1's code), with the number of possible stopovers."""
    net = net_of(spark, feed_dir)
    return R.one_stop_destinations(net, _start_code(net, start_iata))


def one_stop_destinations_sql(spark: SparkSession, feed_dir: str, start_iata: str | None = None) -> DataFrame:
    """The same question through the registered SQL table function."""
    net = net_of(spark, feed_dir)
    name = R.register_one_stop_function(spark, net, view_prefix="routenet_")
    return spark.sql(f"SELECT * FROM {name}(:code)", args={"code": _start_code(net, start_iata) or ""})


def one_stop_destinations_multi(spark: SparkSession, feed_dir: str, start_iata: str | None = None) -> DataFrame:
    """One-stop destinations from every airport bearing the code, direct sets pooled; NULL-safe."""
    net = net_of(spark, feed_dir)
    return R.one_stop_destinations_multi(net, _start_code(net, start_iata))


def one_stop_destinations_batch(spark: SparkSession, feed_dir: str, codes) -> DataFrame:
    """One-stop destinations for many start codes (a list, or a one-column DataFrame) in
    one job, top 50 per start, prefixed by the normalised code."""
    return R.one_stop_destinations_batch(net_of(spark, feed_dir), codes)


def reachable_within_k_stops(spark: SparkSession, feed_dir: str, start_iata: str | None = None,
                             max_legs: int = 3) -> DataFrame:
    """Every airport reachable from the start code within ``max_legs`` legs, with the fewest legs."""
    net = net_of(spark, feed_dir)
    return R.reachable_within_k_stops(net, _start_code(net, start_iata), max_legs)


def one_stop_reach_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per departing airport: distinct direct destinations and exact one-connection reach."""
    return R.one_stop_reach_all(net_of(spark, feed_dir))


def approx_one_stop_reach_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per departing airport: direct destinations and a sketch-based estimate of one-connection reach."""
    return R.approx_one_stop_reach_all(net_of(spark, feed_dir))


def transfer_connectivity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airport: inbound and outbound neighbours and the origin-destination pairs it connects."""
    return R.transfer_connectivity(net_of(spark, feed_dir))


def airport_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each airport's weakly connected component, named by its smallest airport id."""
    return G.airport_components(net_of(spark, feed_dir))


def strongly_connected_airports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each airport's strongly connected component, named by its smallest airport id."""
    return G.strongly_connected_airports(net_of(spark, feed_dir))


def airport_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Random-surfer rank (damping 0.85) of every airport over routes weighted by their row counts."""
    return G.airport_rank(net_of(spark, feed_dir))


def airport_clustering(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airport: its neighbours, and how many pairs of them are linked directly."""
    return G.airport_clustering(net_of(spark, feed_dir))


def hub_dependence(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per departing airport: the share of its one-stop reach with a single stopover, and its main hub."""
    return R.hub_dependence(net_of(spark, feed_dir))


def route_lengths(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Great-circle length of every route, with the total of its airline."""
    return D.route_lengths(net_of(spark, feed_dir))


def nearest_alternate_airport(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For every airport with a position, the nearest other airport that routes serve, and how far it is."""
    return D.nearest_alternates(net_of(spark, feed_dir))


def shortest_journeys(spark: SparkSession, feed_dir: str, start_iata: str | None = None) -> DataFrame:
    """Shortest journey in kilometres, with its stopovers, from the start code to every airport in reach."""
    net = net_of(spark, feed_dir)
    return D.shortest_journeys(net, _start_code(net, start_iata))


# ---------------------------------------------------------------- full traffic tables

def airport_degrees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airport, zeros kept: departures, arrivals, total and distinct neighbours in each direction."""
    return T.airport_degrees(net_of(spark, feed_dir))


def traffic_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Departures, destinations and countries reached, with subtotals by country, airport and airline."""
    return T.traffic_rollup(net_of(spark, feed_dir))


def country_pair_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every ordered pair of ISO codes with routes, domestic included: routes, airlines, airport pairs."""
    return Q.country_pair_matrix(net_of(spark, feed_dir))


def airline_reach_by_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airline id with routes: route rows, distinct countries and distinct airports served."""
    return T.airline_reach_by_id(net_of(spark, feed_dir))


def top_airports_per_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Within each country, the five airports with the most routes (zero-route airports included)."""
    return T.top_airports_per_country(net_of(spark, feed_dir))


def airline_hub_airports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airline: the departure airport it uses most (ties to the smaller id) and its share."""
    return T.airline_hub_airports(net_of(spark, feed_dir))


def route_competition(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per served directed airport pair: distinct airlines and route rows."""
    return T.route_competition(net_of(spark, feed_dir))


def one_way_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Directed airport pairs served one way only, with their route rows."""
    return T.one_way_routes(net_of(spark, feed_dir))


def equipment_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per aircraft type, zeros kept: routes and airlines that list it as equipment."""
    return T.equipment_usage(net_of(spark, feed_dir))


def airline_fleet_diversity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airline: distinct known aircraft types used, and routes with no known type."""
    return T.airline_fleet_diversity(net_of(spark, feed_dir))


def isolated_airports(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean airports that no clean route touches at either end."""
    return T.isolated_airports(net_of(spark, feed_dir))


def inactive_airlines_with_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Airlines not flagged active (N, NULL or other) that still have routes, with counts."""
    return T.inactive_airlines_with_routes(net_of(spark, feed_dir))


def codeshare_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per airline: share of its valid feed rows (before dedup) marked as codeshare."""
    return T.codeshare_share(net_of(spark, feed_dir))


def country_connectivity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per country, zeros kept: domestic routes, international departures, countries and airports."""
    return T.country_connectivity(net_of(spark, feed_dir))


def self_loop_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Data-quality list: clean routes that start and end at the same airport."""
    return T.self_loop_routes(net_of(spark, feed_dir))


def shared_airport_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """IATA codes held by two or more clean airports, with their smallest and largest ids."""
    return T.shared_airport_codes(net_of(spark, feed_dir))


# ---------------------------------------------------------------- streaming

_STREAM_RUNS: dict[tuple, StreamTables] = {}


def _stream_tables(spark: SparkSession, feed_dir: str, root: str | None = None) -> StreamTables:
    """Run the streaming route cleaner over the folder's route feed.

    ``root`` holds the outputs and the query's checkpoint; a later run with the same one reads
    only files that are new.  Without it, a run is reused while the feed files are unchanged.
    """
    if not has_parquet_feed(spark, feed_dir, "route_feed"):
        raise ValueError(
            "streaming route cleaning reads Parquet route feed files, whose feed_row gives the "
            f"feed order; {feed_dir} has none")
    key = (spark.sparkContext.applicationId, root or feed_version(spark, feed_dir))
    if root or key not in _STREAM_RUNS:
        # Routes are checked against the airlines and airports alone; those of the feed come in by the stream.
        airport, airline = reference_tables(parse_feeds(read_feeds(spark, feed_dir)))
        tables = StreamTables(root or scratch_path(spark, "route-stream"))
        # The feed is one Parquet file, or a folder of part files.
        feed = f"{feed_dir.rstrip('/')}/route_feed.parquet"
        single = all(f.endswith("/route_feed.parquet") for f in spark.read.parquet(feed).inputFiles())
        source, glob = (feed_dir.rstrip("/"), "route_feed.parquet") if single else (feed, "*.parquet")
        cleaner = RouteStreamCleaner(airline, airport, tables)
        _STREAM_RUNS[key] = run_to_completion(cleaner, spark, source, glob)
    return _STREAM_RUNS[key]


def stream_clean_routes(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Streaming route cleaning, run over the feed: one row per route identity with its first feed row."""
    return read_clean_routes(spark, _stream_tables(spark, feed_dir, root))


def stream_route_quarantine(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Streaming side output: every rejected route feed row, by feed row."""
    return read_quarantine(spark, _stream_tables(spark, feed_dir, root))


def stream_airport_traffic(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Streaming running counts: departures and arrivals per airport over the deduplicated stream."""
    return read_traffic(spark, _stream_tables(spark, feed_dir, root))
