"""Unit tests of the text, number and dedup rules on hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from feeds import feed
from routenet.functions.numeric import parse_decimal, parse_whole, percentage
from routenet.functions.text import PANDAS_NULL_TOKENS, clean_text, concat_key, split_tokens
from routenet.operators.numbering import assign_surrogate_key
from routenet.operators.rows import dedup_keep_first
from routenet.plans import cleaning as C


def one_col(spark, values, col="s"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def test_whole_numbers(spark):
    vals = [" 12 ", "1.0", "1e3", "1.5", "1d", "approx 300", "1200ft", "N/A", "-1", "9000186528", "7e3", None, "1e-7"]
    got = [r[0] for r in one_col(spark, vals).select(parse_whole("s")).collect()]
    assert got == [12, 1, 1000, None, None, None, None, None, -1, 9000186528, 7000, None, None]


def test_int_range_and_decimals(spark):
    got = one_col(spark, ["2147483648", "450.0", "12.3456785", "-3.5", "5.75", "1000"]).select(
        parse_whole("s", "int").alias("i"), parse_decimal("s", 9, 6).alias("d"), parse_decimal("s", 4, 2).alias("t")
    ).collect()
    assert [r.i for r in got] == [None, 450, None, None, None, 1000]
    assert got[2].d == Decimal("12.345679")
    assert got[3].t == Decimal("-3.50") and got[4].t == Decimal("5.75")
    assert got[5].t is None


def test_stripping_and_blank(spark):
    vals = [" Name\t", "  ", "", "a b", None]
    got = [r[0] for r in one_col(spark, vals).select(clean_text("s")).collect()]
    assert got == ["Name", None, None, "a b", None]


def test_tokens(spark):
    got = one_col(spark, ["744  777\t747", "", None, "a b"]).select(split_tokens("s")).collect()
    assert [r[0] for r in got] == [["744", "777", "747"], [], [], ["a", "b"]]


def test_concat_key_reads_null_as_empty(spark):
    df = spark.createDataFrame([(1, None)], "a long, b long")
    assert df.select(concat_key("a", "b")).first()[0] == "1-"


def test_percentage_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3)], "p long, w long")
    assert [r[0] for r in df.select(percentage("p", "w")).collect()] == [
        Decimal("1.01"), Decimal("33.33"), Decimal("66.67")]


def test_countries_keep_na_and_first_row(spark):
    rows = [("Namland", "NA", "\\N"), ("First", " aa ", "\\N"), ("Second", "AA", "\\N"), ("None", "\\N", "\\N"),
            ("Empty", "", "\\N")]
    out = {tuple(r) for r in C.clean_countries(feed(spark, "country_feed", rows)).collect()}
    assert out == {("NA", "Namland"), ("AA", "First")}
    preset = C.clean_countries(feed(spark, "country_feed", rows, PANDAS_NULL_TOKENS))
    assert {tuple(r) for r in preset.collect()} == {("AA", "First")}


def test_planes_first_in_feed_order_at_any_partitioning(spark):
    rows = [(f"Plane {i}", "cn1" if i % 3 == 0 else f"{i:03d}", "\\N") for i in range(60)]
    raw = feed(spark, "plane_feed", rows)
    for parts in (1, 7):
        out = C.clean_planes(raw.repartition(parts))
        got = {r.plane_iata_code: r.plane_name for r in out.collect()}
        assert got["CN1"] == "Plane 0"
        assert got["001"] == "Plane 1"


def test_dedup_keep_first_nulls_equal(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), (1, 3, "c")], "k long, feed_row long, v string")
    got = sorted((r.k or 0, r.v) for r in dedup_keep_first(df, ["k"], "feed_row").collect())
    assert got == [(0, "a"), (1, "c")]


def test_surrogate_keys_gap_free_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("o")).repartition(13)
    out = assign_surrogate_key(df, "o", "rid", partitions=5).collect()
    pairs = sorted((r.o, r.rid) for r in out)
    assert [rid for _, rid in pairs] == list(range(1, 5001))
