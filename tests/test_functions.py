"""Scalar expressions: rounding, academic years, feed dates and presence rules."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from rollbook.functions import academic_year, academic_year_of, lenient_date, rounded_percent
from rollbook.functions.presence import state_presence


def _half_up(k: int, n: int) -> float:
    tenths = Fraction(1000 * k, n)
    return float(int(tenths + Fraction(1, 2))) / 10


def test_rounded_percent_is_exact_half_up(spark):
    pairs = [(k, n) for n in range(1, 161) for k in range(0, n + 1)]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = df.select("k", "n", rounded_percent("k", "n").alias("a"),
                    rounded_percent(F.col("k"), F.col("n")).alias("b")).collect()
    for r in got:
        assert r.a == r.b == _half_up(r.k, r.n), (r.k, r.n)
    fixed = spark.createDataFrame([(23, 80), (1, 16), (0, 0)], "k long, n long")
    assert [r.p for r in fixed.select(rounded_percent("k", "n").alias("p")).collect()] == [
        28.8, 6.3, None]


def test_academic_year_rolls_over_on_first_of_july(spark):
    days = [dt.date(2024, 6, 30), dt.date(2024, 7, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.y for r in df.select(academic_year("d").alias("y")).collect()]
    assert got == [2024, 2025, 2025, 2025] == [academic_year_of(d) for d in days]


def test_lenient_date_accepts_two_layouts_only(spark):
    texts = ["2024-11-18", "2024-11-18 00:00:00", "2024-11-18 13:45:10", "n/a", "",
             "11/18/2024", " 2024-11-18", "2024-11-18 ", "2024-02-30", "2024-11-18T00:00:00",
             "2024-11-18\n", None, "free text about attendance"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(lenient_date("t").alias("d")).collect()]
    day = dt.date(2024, 11, 18)
    assert got == [day, day, day] + [None] * 10


def test_state_presence_rules(spark):
    rows = [("CA", 0.0), ("CA", 0.1), ("CA", None), ("WA", 0.49), ("WA", 0.5), ("WA", None),
            ("OR", 1.0)]
    df = spark.createDataFrame(rows, "state string, value double")
    got = [r.p for r in df.select(state_presence().alias("p")).collect()]
    assert got == [False, True, None, False, True, None, None]


def test_sql_function_matches_the_column_expression(spark):
    from rollbook.functions.dates import register_sql_functions
    register_sql_functions(spark)
    got = spark.sql("SELECT get_academic_year(DATE '2024-06-30') AS a, "
                    "get_academic_year(DATE '2024-07-01') AS b").first()
    assert (got.a, got.b) == (2024, 2025)


def test_window_helpers(spark):
    from rollbook.functions.windows import (
        window_conditional_count, window_non_null_count, window_row_count, window_share)
    df = spark.createDataFrame([(1, True), (1, False), (1, None), (2, True)], "k long, p boolean")
    rows = df.select("k", window_row_count(["k"]).alias("n"),
                     window_non_null_count("p", ["k"]).alias("nn"),
                     window_conditional_count(F.col("p"), ["k"]).alias("c"),
                     window_share(F.col("p"), ["k"]).alias("s")).distinct().collect()
    assert sorted(tuple(r) for r in rows) == [(1, 3, 2, 1, 33.3), (2, 1, 1, 1, 100.0)]
