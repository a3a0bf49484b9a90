"""Country names that match no country, with the countries that they most likely mean.

The number of edits between two names is the fewest single characters to insert, delete or replace
that turn one whole name, either one, into the other or into consecutive whole words of the other.
Letter case is ignored and white space between words counts as one blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routenet.functions.text import clean_code, clean_text, split_tokens
from routenet.plans.network import Network
from routenet.plans.profiling import unmatched_country_names
from routenet.session import materialize

#: Candidates that one row holds; names meet all countries in blocks of this size.
BLOCK = 64


def _words(name: str) -> Column:
    return split_tokens(F.lower(F.col(name)))


def _runs(words: Column, most: Column | int) -> Column:
    """All texts of one to ``most`` consecutive words."""
    size = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(
        F.sequence(i, F.least(size, i + most - 1)), lambda j: F.array_join(F.slice(words, i, j - i + 1), " "))))


def _fewest(text: Column, others: Column) -> Column:
    return F.array_min(F.transform(others, lambda other: F.levenshtein(text, other)))


def candidates(country_feed: DataFrame) -> DataFrame:
    """``name, code`` of every place in the country feed, with those whose code is missing or repeated."""
    return country_feed.select(clean_text("name").alias("name"), clean_code("iso_code").alias("code")).where("name IS NOT NULL").distinct()


def closest_names(names: DataFrame, places: DataFrame) -> DataFrame:
    """``country_name, suggested_name, suggested_iso_code, edits`` for each name of ``names``.

    The places with the fewest edits, and of these the ones whose whole names are the fewest edits apart.
    """
    one = F.lit(1)
    numbered = places.withColumn("words", _words("name")).select(
        F.pmod(F.xxhash64("name", "code"), F.lit(1 << 20)).alias("h"),
        F.struct("name", "code", F.array_join("words", " ").alias("text"), _runs(F.col("words"), F.size("words")).alias("runs")).alias("place"))
    blocks = max(1, -(-numbered.count() // BLOCK))
    held = materialize(numbered.groupBy((F.col("h") % blocks).alias("block")).agg(F.collect_list("place").alias("places")), "countries")
    asked = names.select("country_name", _words("country_name").alias("words")).select(
        "country_name", "words", F.array_join("words", " ").alias("text"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    # A run of n words is at least 2n - 1 characters long, and more than twice the other name never pays.
    longest = F.array_max(F.transform("places", lambda p: F.length(p["text"])))
    scored = asked.join(held, "block").withColumn("runs", _runs(F.col("words"), F.greatest(one, longest + 1))).select(
        "country_name", F.explode(F.transform("places", lambda p: F.struct(
            F.least(_fewest(F.col("text"), p["runs"]), _fewest(p["text"], F.col("runs"))).alias("edits"),
            F.levenshtein(F.col("text"), p["text"]).alias("apart"), p["name"].alias("name"), p["code"].alias("code")))).alias("s"))
    rank = F.struct("s.edits", "s.apart")
    return scored.withColumn("best", F.min(rank).over(Window.partitionBy("country_name"))).where(rank == F.col("best")).select(
        "country_name", F.col("s.name").alias("suggested_name"), F.col("s.code").alias("suggested_iso_code"), "s.edits")


def suggest_country_names(net: Network) -> DataFrame:
    """Suggestions for every country name of the airport and airline feeds that matches no country."""
    return net.shared("country_suggestions", lambda n: closest_names(
        unmatched_country_names(n).select("country_name"), candidates(n.feeds["country_feed"])))
