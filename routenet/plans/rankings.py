"""The network questions: country rankings, busiest airports, international share,
country pairs, airline reach and a route listing.

Each function takes a ``Network`` and returns a DataFrame.  Route rows are counted as
rows (routes that differ only in route_id each count).  Top-k cuts use total orders: the
ranking columns, then the stated tie-breakers, so results never depend on partitioning.
Where the reference wrote a second formulation of the same question, it is kept as its
own function; the two must agree and the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routenet.functions.numeric import coalesce_add, percentage
from routenet.operators.joins import spread
from routenet.plans.network import Network, airport_names


def _count0(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- shared route shapes

def route_pairs(net: Network) -> DataFrame:
    """Route rows pre-aggregated to (source, destination, airline) -> number of rows.

    Every analytic that joins routes to airports starts here: pairs served by several
    rows collapse map-side before the join shuffles them.
    """
    pair = ["source_airport_id", "destination_airport_id"]
    routes = spread(net.route.select(*pair, "airline_id"), net.route.count(), *pair)
    return routes.groupBy(*pair, "airline_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def with_countries(net: Network, pairs: DataFrame) -> DataFrame:
    """Rows with a source and a destination airport, with the ISO code of both (NULL when an end has none)."""
    rows = net.route.count()
    for end, iso in (("source_airport_id", "src_iso"), ("destination_airport_id", "dst_iso")):
        codes = net.airport.select(F.col("airport_id").alias(end), F.col("iso_code").alias(iso))
        pairs = spread(pairs, rows, end).join(spread(codes, rows, end), end)
    return pairs


def pairs_with_countries(net: Network) -> DataFrame:
    """Route pairs with the ISO code of both ends (NULL when an end has none)."""
    return with_countries(net, route_pairs(net))


def country_names(net: Network, code: str, name: str) -> DataFrame:
    return net.country_dim.select(F.col("iso_code").alias(code), F.col("country_name").alias(name))


# ---------------------------------------------------------------- countries

def country_aviation_ranking(net: Network, k: int = 20) -> DataFrame:
    """Airports and active airlines per country, zeros kept; aggregated before joining."""
    airports = (
        net.airport.where(F.col("iso_code").isNotNull())
        .groupBy("iso_code").agg(F.count(F.lit(1)).alias("number_of_airports"))
    )
    airlines = (
        net.airline.where(F.col("iso_code").isNotNull() & (F.col("active") == "Y"))
        .groupBy("iso_code").agg(F.count(F.lit(1)).alias("active_airlines"))
    )
    out = (
        net.country.join(airports, "iso_code", "left").join(airlines, "iso_code", "left")
        .select("country_name", _count0("number_of_airports").alias("number_of_airports"),
                _count0("active_airlines").alias("active_airlines"))
    )
    return out.orderBy(F.desc("number_of_airports"), F.desc("active_airlines"), F.asc("country_name")).limit(k)


def country_aviation_ranking_joined(net: Network, k: int = 20) -> DataFrame:
    """The join-first formulation: join every country to its airports and airlines, then
    count distinct ids per country name.

    The two joins are stacked (``unionByName``) instead of chained, so the rows are
    airports plus airlines per country rather than their product; distinct counts make
    both shapes give the same numbers.
    """
    countries = net.country.select("iso_code", "country_name")
    with_airports = countries.join(
        net.airport.select("iso_code", "airport_id"), "iso_code", "left"
    ).select("country_name", "airport_id", F.lit(None).cast("bigint").alias("airline_id"),
             F.lit(None).cast("string").alias("active"))
    with_airlines = countries.join(
        net.airline.select("iso_code", "airline_id", "active"), "iso_code", "left"
    ).select("country_name", F.lit(None).cast("bigint").alias("airport_id"), "airline_id", "active")
    out = with_airports.unionByName(with_airlines).groupBy("country_name").agg(
        F.count_distinct("airport_id").alias("number_of_airports"),
        F.count_distinct(F.when(F.col("active") == "Y", F.col("airline_id"))).alias("active_airlines"),
    )
    return out.orderBy(F.desc("number_of_airports"), F.desc("active_airlines"), F.asc("country_name")).limit(k)


# ---------------------------------------------------------------- airports

def endpoint_counts(net: Network) -> DataFrame:
    """Per airport id: route rows leaving it and arriving at it (self-loops in both)."""
    ends = net.route.select(
        F.explode(F.array(
            F.struct(F.col("source_airport_id").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("destination_airport_id").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )).alias("e")
    ).select("e.*")
    return ends.groupBy("airport_id").agg(
        F.sum("o").cast("bigint").alias("outgoing_routes"),
        F.sum("i").cast("bigint").alias("incoming_routes"),
    )


def busiest_airports(net: Network, k: int = 20) -> DataFrame:
    counts = endpoint_counts(net)
    out = airport_names(net).join(counts, "airport_id", "left").select(
        "airport_id", "airport_name", "iata_code", "city", "country_name",
        _count0("outgoing_routes").alias("outgoing_routes"),
        _count0("incoming_routes").alias("incoming_routes"),
    ).withColumn("total_routes", coalesce_add("outgoing_routes", "incoming_routes"))
    return out.orderBy(F.desc("total_routes"), F.asc("airport_id")).limit(k).drop("airport_id")


# ---------------------------------------------------------------- international share

def international_route_share(net: Network, k: int = 20) -> DataFrame:
    p = pairs_with_countries(net).where(F.col("src_iso").isNotNull() & F.col("dst_iso").isNotNull())
    dom = F.col("src_iso") == F.col("dst_iso")
    agg = p.groupBy("src_iso").agg(
        F.sum("n").alias("total_outgoing_routes"),
        F.sum(F.when(dom, F.col("n")).otherwise(0)).alias("domestic_routes"),
        F.sum(F.when(~dom, F.col("n")).otherwise(0)).alias("international_routes"),
    )
    out = agg.join(country_names(net, "src_iso", "country_name"), "src_iso").select(
        "country_name",
        F.col("total_outgoing_routes").cast("bigint").alias("total_outgoing_routes"),
        F.col("domestic_routes").cast("bigint").alias("domestic_routes"),
        F.col("international_routes").cast("bigint").alias("international_routes"),
        percentage("international_routes", "total_outgoing_routes").alias("international_route_percentage"),
    )
    return out.orderBy(F.desc("international_routes"), F.asc("country_name")).limit(k)


# ---------------------------------------------------------------- country pairs

def country_pair_counts(net: Network, domestic: bool = True) -> DataFrame:
    """Per ordered (source, destination) ISO pair: route rows, airlines, airport pairs.

    Airport pairs are counted on the network's distinct pairs, and routes are summed per airline first,
    so no task has to tell apart all airlines and airport pairs of its countries.
    """
    key = [F.col("src_iso").alias("source_iso_code"), F.col("dst_iso").alias("destination_iso_code")]
    wanted = F.col("src_iso").isNotNull() & F.col("dst_iso").isNotNull()
    if not domestic:
        wanted = wanted & (F.col("src_iso") != F.col("dst_iso"))
    flown = spread(pairs_with_countries(net).where(wanted), net.route.count(), "src_iso", "dst_iso", "airline_id")
    routes = flown.groupBy(*key, "airline_id").agg(F.sum("n").alias("n")).groupBy(
        "source_iso_code", "destination_iso_code").agg(
        F.sum("n").cast("bigint").alias("route_count"), F.count("airline_id").alias("number_of_airlines"))
    served = net.edges().withColumnsRenamed({"src": "source_airport_id", "dst": "destination_airport_id"})
    pairs = with_countries(net, served).where(wanted).groupBy(*key).agg(F.count(F.lit(1)).alias("airport_pairs"))
    return routes.join(pairs, ["source_iso_code", "destination_iso_code"])


def _name_pairs(net: Network, counts: DataFrame) -> DataFrame:
    return (
        counts.join(country_names(net, "source_iso_code", "source_country"), "source_iso_code")
        .join(country_names(net, "destination_iso_code", "destination_country"), "destination_iso_code")
        .select("source_country", "destination_country", "route_count", "number_of_airlines", "airport_pairs")
    )


def country_pair_routes(net: Network, k: int = 30) -> DataFrame:
    out = _name_pairs(net, country_pair_counts(net, domestic=False))
    return out.orderBy(F.desc("route_count"), F.asc("source_country"), F.asc("destination_country")).limit(k)


def country_pair_routes_staged(net: Network, k: int = 30) -> DataFrame:
    """Staged formulation: two aggregates on ISO codes joined on the code pair, names last."""
    p = pairs_with_countries(net).where(
        F.col("src_iso").isNotNull() & F.col("dst_iso").isNotNull() & (F.col("src_iso") != F.col("dst_iso"))
    )
    key = [F.col("src_iso").alias("source_iso_code"), F.col("dst_iso").alias("destination_iso_code")]
    routes = p.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("route_count"),
        F.count_distinct("airline_id").alias("number_of_airlines"),
    )
    pairs = (
        p.select(*key, "source_airport_id", "destination_airport_id").distinct()
        .groupBy("source_iso_code", "destination_iso_code").agg(F.count(F.lit(1)).alias("airport_pairs"))
    )
    joined = routes.join(pairs, ["source_iso_code", "destination_iso_code"], "inner")
    out = _name_pairs(net, joined)
    return out.orderBy(F.desc("route_count"), F.asc("source_country"), F.asc("destination_country")).limit(k)


def country_pair_matrix(net: Network) -> DataFrame:
    """Every ordered country pair with routes, domestic pairs included."""
    return country_pair_counts(net, domestic=True)


# ---------------------------------------------------------------- airlines

def airline_touches(net: Network) -> DataFrame:
    """Distinct (airline_id, iso_code) over both route ends, NULL codes excluded."""
    p = pairs_with_countries(net)
    src = p.select("airline_id", F.col("src_iso").alias("iso_code"))
    dst = p.select("airline_id", F.col("dst_iso").alias("iso_code"))
    return src.unionByName(dst).where(F.col("iso_code").isNotNull()).distinct()


def airline_country_reach(net: Network, k: int = 20) -> DataFrame:
    """Countries touched per airline, grouped by name, code, flag and route total."""
    totals = net.route.groupBy("airline_id").agg(F.count(F.lit(1)).alias("total_routes"))
    rows = (
        airline_touches(net)
        .join(net.airline.select("airline_id", "airline_name", "iata_code", "active"), "airline_id")
        .join(totals, "airline_id")
    )
    out = rows.groupBy("airline_name", "iata_code", "active", "total_routes").agg(
        F.count(F.lit(1)).alias("countries_served")
    ).select("airline_name", "iata_code", "active", "countries_served", "total_routes")
    return out.orderBy(
        F.desc("countries_served"), F.desc("total_routes"),
        F.asc_nulls_first("airline_name"), F.asc_nulls_first("iata_code"), F.asc_nulls_first("active"),
    ).limit(k)


# ---------------------------------------------------------------- listing

def route_listing(net: Network, k: int = 10) -> DataFrame:
    """Routes with airline name and both ends' codes and cities, first k by airline name.

    Only references are checked before the cut; codes and cities are added to the k routes left.
    """
    ids = net.airport.select("airport_id")
    first = (
        net.route.join(net.airline.select("airline_id", F.col("airline_name").alias("airline")), "airline_id")
        .join(ids.withColumnRenamed("airport_id", "source_airport_id"), "source_airport_id", "left_semi")
        .join(ids.withColumnRenamed("airport_id", "destination_airport_id"), "destination_airport_id", "left_semi")
        .select("airline", "route_id", "source_airport_id", "destination_airport_id")
        .orderBy(F.asc("airline"), F.asc("route_id")).limit(k)
    )
    for end, side in (("source_airport_id", "from"), ("destination_airport_id", "to")):
        texts = net.airport.select(F.col("airport_id").alias(end), F.col("iata_code").alias(f"{side}_iata"), F.col("city").alias(f"{side}_city"))
        first = first.join(texts, end)
    return first.orderBy(F.asc("airline"), F.asc("route_id")).select("airline", "from_iata", "to_iata", "from_city", "to_city")
