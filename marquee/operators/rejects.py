"""Raw cells that the loads can't read, and raw rows that they drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import parse_double, parse_rating, parse_run_length, parse_whole_number, parse_year

# The raw columns that hold numbers, each with the parser its load uses.
PARSERS = {
    "catalog": {
        "year": parse_year,
        "rating": parse_rating,
        "metascore": parse_double,
        "votes": parse_whole_number,
        "gross": parse_double,
    },
    "listing": {
        "year": parse_year,
        "run_length": parse_run_length,
        "rating": parse_rating,
        "num_raters": parse_whole_number,
        "num_reviews": parse_whole_number,
    },
}


def unreadable_cells(raw: DataFrame, source: str) -> DataFrame:
    """(source, column_name, value, row_count) of each distinct text that has no value once parsed.

    A NULL cell lacks a text and is not reported.
    """
    cells = F.array(*[
        F.when(F.col(name).isNotNull() & parse(F.col(name)).isNull(),
               F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
        for name, parse in PARSERS[source].items()
    ])
    return (raw.select(F.inline(F.filter(cells, lambda c: c.isNotNull())))
               .groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(source).alias("source"), "column_name", "value", "row_count"))


def dropped_rows(raw: DataFrame, source: str) -> DataFrame:
    """The raw rows, unchanged, that a load drops for lack of a title or a readable year."""
    title = "title" if source == "catalog" else "name"
    lost = F.col(title).isNull() | parse_year(F.col("year")).isNull()
    return raw.where(lost).withColumn("source", F.lit(source))
