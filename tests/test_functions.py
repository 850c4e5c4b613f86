"""Scalar expressions: exact rounding, calendar keys and category labels."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions import category_label, date_key, month_label_of_key, round_ratio, weekday_name


def exact_round(n: int, d: int, places: int):
    if d == 0:
        return None
    q = Fraction(n, d)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 10**places
    whole = scaled.numerator // scaled.denominator
    rest = scaled - whole
    if rest >= Fraction(1, 2):
        whole += 1
    return sign * whole / 10**places if whole else 0.0


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9), st.sampled_from([0, 2, 4])),
        min_size=50,
        max_size=200,
    )
)
def test_round_ratio_is_exact_half_away_from_zero(spark, cases):
    df = spark.createDataFrame(cases, "n long, d long, p int")
    got = {}
    for places in (0, 2, 4):
        part = df.where(F.col("p") == places).select("n", "d", round_ratio(F.col("n"), F.col("d"), places).alias("r"))
        for r in part.collect():
            got[(r["n"], r["d"], places)] = r["r"]
    for n, d, p in cases:
        expected = exact_round(n, d, p)
        value = got[(n, d, p)]
        if expected is None:
            assert value is None
        else:
            assert value == float(expected), (n, d, p, value, expected)


def test_round_ratio_ties_and_small_cases(spark):
    rows = [(1, 8, 2), (57, 800, 4), (-1, 8, 2), (5, 10, 0), (-5, 10, 0), (0, 3, 2), (3, 0, 2)]
    df = spark.createDataFrame(rows, "n long, d long, p int")
    got = [
        r[0]
        for r in df.select(
            F.when(F.col("p") == 0, round_ratio(F.col("n"), F.col("d"), 0))
            .when(F.col("p") == 2, round_ratio(F.col("n"), F.col("d"), 2))
            .otherwise(round_ratio(F.col("n"), F.col("d"), 4))
        ).collect()
    ]
    assert got == [0.13, 0.0713, -0.13, 1.0, -1.0, 0.0, None]
    assert float(Decimal("0.125").quantize(Decimal("0.01"), ROUND_HALF_UP)) == 0.13


def test_calendar_expressions(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 31, 23, 59, 59),), (dt.datetime(2024, 12, 1, 0, 0, 0),)], "t timestamp_ntz")
    rows = df.select(
        date_key(F.col("t")).alias("k"), weekday_name(F.col("t")).alias("w")
    ).select("k", "w", month_label_of_key(F.col("k")).alias("m")).collect()
    assert [tuple(r) for r in rows] == [(20250131, "Friday", "2025-01"), (20241201, "Sunday", "2024-12")]


def test_category_labels_match_exactly(spark):
    codes = ["cat_1", "cat_6", "CAT_2", " cat_4", "cat_6 ", "Home", "cat_9", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(category_label(F.col("c"))).collect()]
    assert got == ["Apparel", "Other", "CAT_2", " cat_4", "cat_6 ", "Home", "cat_9", None]
