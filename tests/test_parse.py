"""Parsers of raw catalog and listing text, on awkward values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.functions.exact import HALF_EVEN, HALF_UP, mean_tenths, round_ratio
from marquee.functions.parse import (
    decade_of,
    parse_genre_list,
    parse_list_literal,
    parse_rating,
    parse_run_length,
    parse_whole_number,
    parse_year,
)


def _one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(fn(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw, year", [
    ("1994", 1994), (" 1994 ", 1994), ("1994.0", 1994), ("1994.9", 1994),
    ("I", None), ("II", None), ("2019–", None), ("(2005)", None), ("", None), (None, None),
])
def test_year(spark, raw, year):
    assert _one(spark, raw, parse_year) == year


@pytest.mark.parametrize("raw, rating", [
    ("8", 8.0), ("8.0", 8.0), ("8.25", 8.3), ("8.24", 8.2), (" 7.5 ", 7.5), ("n/a", None), (None, None),
])
def test_rating_rounds_half_up(spark, raw, rating):
    assert _one(spark, raw, parse_rating) == rating


@pytest.mark.parametrize("raw, number", [
    ("12345", 12345), (" 0 ", 0), ("12,345", None), ("12.0", None), ("", None), ("-3", -3),
])
def test_whole_number(spark, raw, number):
    assert _one(spark, raw, parse_whole_number) == number


@pytest.mark.parametrize("raw, items", [
    ("['Drama', 'Crime']", ["Drama", "Crime"]),
    ("[\"Dara O'Venn\", 'Bo']", ["Dara O'Venn", "Bo"]),
    ("['Smith, Jr.']", ["Smith, Jr."]),
    ("[' padded ']", [" padded "]),
    ("[]", []),
    ("['Zoë', 'Ñu']", ["Zoë", "Ñu"]),
    ("Drama", None),
    (None, None),
])
def test_list_literal(spark, raw, items):
    assert _one(spark, raw, parse_list_literal) == items


@pytest.mark.parametrize("raw, pooled, per_source", [
    ("2h 32min", 152, 152), ("2h", 120, None), ("50min", 50, None), ("1h 5min", 65, 65),
    ("", None, None), (None, None, None), ("long", None, None),
])
def test_run_length(spark, raw, pooled, per_source):
    assert _one(spark, raw, lambda c: parse_run_length(c)) == pooled
    assert _one(spark, raw, lambda c: parse_run_length(c, require_both=True)) == per_source


@pytest.mark.parametrize("raw, genres", [
    ("Action; Crime; Drama; ", ["Action", "Crime", "Drama"]),
    ("Action;Sci-Fi;", ["Action", "Sci-Fi"]),
    ("Drama; Film-Noir ;", ["Drama", "Film-Noir"]),
    ("", []),
    (None, None),
])
def test_genre_list(spark, raw, genres):
    assert _one(spark, raw, parse_genre_list) == genres


@pytest.mark.parametrize("year, decade", [(1994, 1990), (2000, 2000), (1909, 1900), (-5, -10)])
def test_decade(spark, year, decade):
    assert _one(spark, year, decade_of, "int") == decade


@pytest.mark.parametrize("total, count, up, even", [
    (165, 2, 8.3, 8.2),      # 8.25: a tie
    (167, 2, 8.4, 8.4),      # 8.35: a tie, the even neighbour is up
    (244, 3, 8.1, 8.1),      # 8.1333..
    (0, 0, None, None),      # no ratings
])
def test_exact_means(spark, total, count, up, even):
    df = spark.createDataFrame([(total, count)], "s long, n long")
    row = df.select(mean_tenths(F.col("s"), F.col("n"), HALF_UP).alias("up"),
                    mean_tenths(F.col("s"), F.col("n"), HALF_EVEN).alias("even")).first()
    assert (row["up"], row["even"]) == (up, even)


def test_round_ratio_negative(spark):
    df = spark.createDataFrame([(-5, 2)], "s long, n long")
    row = df.select(round_ratio(F.col("s"), F.col("n"), HALF_UP).alias("up"),
                    round_ratio(F.col("s"), F.col("n"), HALF_EVEN).alias("even")).first()
    assert (row["up"], row["even"]) == (-3, -2)
