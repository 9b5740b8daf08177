"""Films that the two sources write differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schemas import FILM_KEY


def bare_title(title: Column) -> Column:
    """The lower-cased title without any Unicode white space, no-break spaces included."""
    return F.regexp_replace(F.lower(title), r"\p{IsWhite_Space}+", "")


def near_title_matches(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Listing films that the catalog lacks, with its films of that year whose bare title is the same.

    Both tables may repeat films.  One row per pair of films, titles as written.
    """
    known = catalog.select(*FILM_KEY).distinct()
    missing = listing.select(*FILM_KEY).distinct().join(known, FILM_KEY, "left_anti")
    left = missing.select(F.col("title").alias("listing_title"), "year", bare_title(F.col("title")).alias("bare"))
    right = known.select(F.col("title").alias("catalog_title"), "year", bare_title(F.col("title")).alias("bare"))
    return left.join(right, ["year", "bare"]).select("listing_title", "catalog_title", "year")
