"""Exact conversions of text numbers, checked against Python integers."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feeledger.functions.numbers import (
    hex_word_to_bigint,
    hex_word_to_decimal,
    integer_or_null,
    scale_to_double,
)

EDGE_VALUES = [0, 1, 2**32 - 1, 2**32, 2**63 - 1, 2**63, 2**64, 10**38, 2**256 - 1,
               0x1158e460913d00000, 100000000000000]


def _check_words(spark, values):
    rows = [(format(v, "064x"), v) for v in values]
    df = spark.createDataFrame([(w, str(v)) for w, v in rows], "w string, v string")
    got = df.select("v", hex_word_to_decimal(F.col("w")).alias("d"),
                    hex_word_to_bigint(F.col("w")).alias("b")).collect()
    for r in got:
        assert r.d == r.v
        expect_b = int(r.v) if int(r.v) <= 2**63 - 1 else None
        assert r.b == expect_b


def test_hex_edges(spark):
    _check_words(spark, EDGE_VALUES)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=50, max_size=200))
def test_hex_random(spark, values):
    _check_words(spark, values)


def test_null_word(spark):
    df = spark.createDataFrame([(None,)], "w string")
    assert df.select(hex_word_to_decimal(F.col("w"))).first()[0] is None


def test_integer_text(spark):
    cases = [("007", 7), ("12a", None), ("0x1f", None), ("1.0", None), (" 5", None),
             ("-3", -3), ("2147483648", None), (None, None), ("", None)]
    df = spark.createDataFrame(cases, "t string, e int")
    for r in df.select("e", integer_or_null(F.col("t")).alias("g")).collect():
        assert r.g == r.e


def test_scale_rounds_once(spark):
    # (raw, decimals) -> expected double, compared exactly.
    cases = [("100000000000000", 18, 0.0001), ("20000000000000000000", 18, 20.0),
             ("1500000", 6, 1.5), ("123", 0, 123.0), ("0", 18, 0.0), ("5", -1, None),
             (str(2**256 - 1), 18, float(2**256 - 1) / 1e18)]
    df = spark.createDataFrame(cases, "a string, d int, e double")
    for r in df.select("e", scale_to_double(F.col("a"), F.col("d")).alias("g")).collect():
        assert r.g == r.e
