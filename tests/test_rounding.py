"""Exact half-up rounding of ratios equals rounding the exact fraction."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.functions.ratios import rounded_ratio


def exact(num, den, digits, scale):
    """floor(scale·num/den·10^d + 1/2) / 10^d, computed with exact fractions."""
    if den == 0:
        return None
    k = 10**digits
    return (Fraction(num * scale * k, den) + Fraction(1, 2)).__floor__() / k


PAIRS = st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**9)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(PAIRS, st.sampled_from([(1, 1), (1, 100), (2, 100), (2, 1)]))
def test_matches_fraction(spark, pairs, rule):
    digits, scale = rule
    # Half-way cases: 1/8 -> 12.5 at one decimal of percent, 23/40 -> 0.575 at two decimals.
    pairs = pairs + [(1, 8), (23, 40), (5, 2), (0, 3), (7, 0)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(rounded_ratio("num", "den", digits, scale)).collect()]
    assert got == [exact(num, den, digits, scale) for num, den in pairs]


def test_decimal_numerator(spark):
    df = spark.createDataFrame([(30.5, 2), (0.25, 1), (2.05, 1)], "g double, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("g").cast("decimal(24,6)"), "n", 1)).collect()]
    assert got == [15.3, 0.3, 2.1]
