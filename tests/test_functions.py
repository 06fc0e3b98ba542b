import pytest
from pyspark.sql import functions as F

from shoplens.functions.dates import month_index, parse_iso_date
from shoplens.functions.numbers import (
    first_number, lenient_number, price_band, round_half_away_cents, round_half_even, strict_number,
)
from shoplens.functions.text import matches_ci, strip_ws, title_case
from shoplens.operators.listings import PRICE_EDGES, PRICE_LABELS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_removes_unicode_whitespace(spark):
    rows = one_col(spark, [" a ", "\tb\n", " c ", "d", None, "  "]).select(strip_ws(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["a", "b", "c", "d", None, ""]


def test_title_case_restarts_after_non_letters(spark):
    values = ["north-east", "men's wear", "4k tv", "SOUTH", "north west", "toys & games", "ÉLAN-ÖST", "", None]
    got = [r[0] for r in one_col(spark, values).select(title_case(F.col("v"))).collect()]
    assert got == ["North-East", "Men'S Wear", "4K Tv", "South", "North West", "Toys & Games", "Élan-Öst", "", None]


def test_round_half_even_on_scaled_double(spark):
    got = [r[0] for r in one_col(spark, [0.125, 1.015, 0.545, -0.125, None], "double")
           .select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.12, 1.01, 0.55, -0.12, None]


def test_round_half_away_mean_in_cents(spark):
    df = spark.createDataFrame([(345.0, 8), (447.0, 9), (-0.25, 2), (0.25, 2)], "total double, n long")
    got = [r[0] for r in df.select(round_half_away_cents(F.col("total").cast("decimal(18,2)"), F.col("n"))).collect()]
    assert got == [43.13, 49.67, -0.13, 0.13]


def test_strict_number_fails_on_text(spark):
    ok = one_col(spark, [" 12.5 ", "9.999", "12", None]).select(strict_number(F.col("v"), "price")).collect()
    assert [r[0] for r in ok] == [12.5, 9.999, 12.0, None]
    with pytest.raises(Exception):
        one_col(spark, ["twelve"]).select(strict_number(F.col("v"), "price")).collect()


def test_lenient_number(spark):
    got = [r[0] for r in one_col(spark, ["12999", " 15 ", "sold out", "12,999", "", None, "1e5", "4.5"])
           .select(lenient_number(F.col("v"))).collect()]
    assert got == [12999.0, 15.0, None, None, None, None, None, 4.5]


def test_parse_iso_date(spark):
    got = one_col(spark, ["2024-01-02", "2024-01-02 13:04:05", None]).select(parse_iso_date(F.col("v"))).collect()
    assert [str(r[0]) if r[0] else None for r in got] == ["2024-01-02", "2024-01-02", None]
    with pytest.raises(Exception):
        one_col(spark, ["02/01/2024"]).select(parse_iso_date(F.col("v"))).collect()


def test_number_extraction_ignores_units(spark):
    df = one_col(spark, ["1 TB", "1.5 GB", "Expandable", "512 MB", "Expandable Upto 256 GB", "1.2.3 GB", None])
    got = df.select(first_number(F.col("v"), r"[0-9]+"), first_number(F.col("v"), r"[0-9.]+")).collect()
    assert [r[0] for r in got] == [1.0, 1.0, None, 512.0, 256.0, 1.0, None]
    assert [r[1] for r in got] == [1.0, 1.5, None, 512.0, 256.0, None, None]


def test_price_bands_are_right_closed(spark):
    df = one_col(spark, [0.0, 10000.0, 10001.0, 100000.0, 100001.0, -5.0], "double")
    got = [r[0] for r in df.select(price_band(F.col("v"), PRICE_EDGES, PRICE_LABELS)).collect()]
    assert got == [None, "Under ₹10K", "₹10K-20K", "₹50K-1L", "Above ₹1L", None]


def test_regex_search_ignores_case_and_nulls(spark):
    df = one_col(spark, ["Galaxy S211", "galaxy s21", None])
    got = [r[0] for r in df.select(matches_ci(F.col("v"), "s21+")).collect()]
    assert got == [True, True, False]


def test_month_index_counts_calendar_months(spark):
    df = spark.createDataFrame([("2023-01-31", "2023-02-01")], "a string, b string")
    got = df.select(month_index(F.to_date("b")) - month_index(F.to_date("a"))).collect()[0][0]
    assert got == 1
