"""Genre statistics: film counts, mean ratings and mean run lengths per genre.

Genres are few and a popular one holds a large share of all rows, so every
statistic is an algebraic aggregate that Spark combines map-side before the
shuffle by genre.  Means of per-film means are exact: the inner means are
held as decimal(38,18) and the outer mean is rounded with a tie rule
(see ``marquee.functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exact import (
    HALF_EVEN,
    HALF_UP,
    mean_of_means_tenths,
    mean_tenths,
    tenths,
)
from marquee.functions.parse import decade_of
from marquee.schemas import FILM_KEY


def _film_genres(rows: DataFrame, *extra) -> DataFrame:
    """One row per row and distinct genre of its array."""
    return rows.select(*FILM_KEY, F.explode(F.array_distinct("genre")).alias("genre"), *extra)


def films_per_genre(pooled_rows: DataFrame) -> DataFrame:
    """Distinct films per genre, a film's genres taken from all its rows."""
    pairs = pooled_rows.select(*FILM_KEY, F.explode("genre").alias("genre")).distinct()
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("film_count"))


def films_per_decade_genre(rows: DataFrame) -> DataFrame:
    """Distinct films per (decade, genre), a film's genres taken from all its rows.

    Repeated rows do not matter: the film-genre pairs are made distinct first,
    partly on every map task.
    """
    pairs = rows.select(*FILM_KEY, F.explode("genre").alias("genre")).distinct()
    return (pairs.groupBy(decade_of(F.col("year")).alias("decade"), "genre")
                 .agg(F.count(F.lit(1)).alias("film_count")))


def films_per_genre_pair(rows: DataFrame) -> DataFrame:
    """Distinct films per unordered pair of genres, ``genre_a`` the smaller by code point.

    A film's genres are taken from all its rows.  They are gathered into one
    set per film, partly on every map task; it holds no more than there are genres.
    """
    sets = (rows.select(*FILM_KEY, F.explode("genre").alias("genre")).where(F.col("genre").isNotNull())
                .groupBy(*FILM_KEY).agg(F.collect_set("genre").alias("genres")))
    pairs = (sets.select(F.explode("genres").alias("genre_a"), "genres")
                 .select("genre_a", F.explode("genres").alias("genre_b"))
                 .where(F.col("genre_a") < F.col("genre_b")))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("film_count"))


def films_per_genre_per_source(
    catalog: DataFrame, listing: DataFrame, catalog_films: DataFrame
) -> DataFrame:
    """Catalog rows plus listing-only rows holding each genre the catalog knows.

    Rows, not films: each row counts once per distinct genre of its array.
    ``listing`` rows are counted per (film, genre) before they meet
    ``catalog_films`` (the catalog's film keys) in an anti join, so a film
    with very many snapshots reaches the join as one row per genre.
    """
    cat = (catalog.select(F.explode(F.array_distinct("genre")).alias("genre"))
                  .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))
    per_film = (listing.select(*FILM_KEY, F.explode(F.array_distinct("genre")).alias("genre"))
                       .groupBy(*FILM_KEY, "genre").agg(F.count(F.lit(1)).alias("n")))
    lst = (per_film.join(catalog_films, FILM_KEY, "left_anti")
                   .groupBy("genre").agg(F.sum("n").alias("n")))
    counts = (cat.unionByName(lst).groupBy("genre")
                 .agg(F.sum("n").cast("bigint").alias("film_count")))
    known = catalog.select(F.explode("genre").alias("genre")).distinct()
    return counts.join(known, "genre", "left_semi")


def genre_mean_rating(pooled_rows: DataFrame) -> DataFrame:
    """Per genre, the mean of per-film mean ratings over rows listing the genre.

    Rounded half-even; NULL when none of the genre's films is rated.
    """
    t = tenths(F.col("rating"))
    per_film = (_film_genres(pooled_rows, t.alias("t"))
                .groupBy(*FILM_KEY, "genre")
                .agg(F.sum("t").alias("s"), F.count("t").alias("n")))
    inner, finish = mean_of_means_tenths(F.col("s"), F.col("n"), HALF_EVEN)
    per_genre = per_film.groupBy("genre").agg(
        F.sum(F.when(F.col("n") > 0, inner)).alias("ms"),
        F.count(F.when(F.col("n") > 0, F.lit(1))).alias("mn"),
    )
    return per_genre.select("genre", finish(F.col("ms"), F.col("mn")).alias("rating"))


def genre_mean_rating_per_source(
    catalog: DataFrame, listing: DataFrame, catalog_films: DataFrame
) -> DataFrame:
    """Mean rating and occurrence count per genre over catalog and listing-only rows.

    Each element of a row's genre array is one occurrence with the row's
    rating; the mean skips NULL ratings and is rounded half-up, the count
    includes unrated occurrences.  Listing occurrences are summed per
    (film, genre) before the anti join with ``catalog_films``.
    """
    def occurrences(rows: DataFrame, *key: str) -> DataFrame:
        occ = rows.select(*key, F.explode("genre").alias("genre"), tenths(F.col("rating")).alias("t"))
        return occ.groupBy(*key, "genre").agg(
            F.sum("t").alias("s"), F.count("t").alias("n"), F.count(F.lit(1)).alias("c"))

    listed = occurrences(listing, *FILM_KEY).join(catalog_films, FILM_KEY, "left_anti")
    both = occurrences(catalog).unionByName(listed.drop(*FILM_KEY))
    agg = both.groupBy("genre").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("c").cast("bigint").alias("film_count"))
    return agg.select(
        "genre", mean_tenths(F.col("s"), F.col("n"), HALF_UP).alias("rating"), "film_count"
    )


def mean_runtime(listing: DataFrame, rule: str) -> DataFrame:
    """Mean run length over all listing rows, rounded to one decimal by ``rule``."""
    agg = listing.agg(F.sum("run_length").alias("s"), F.count("run_length").alias("n"))
    return agg.select(mean_tenths(F.col("s") * 10, F.col("n"), rule).alias("run_length"))


def genre_mean_runtime(listing: DataFrame) -> DataFrame:
    """Per genre, the mean of per-film mean run lengths, longest genre first."""
    per_film = (_film_genres(listing, F.col("run_length"))
                .groupBy(*FILM_KEY, "genre")
                .agg(F.sum("run_length").alias("s"), F.count("run_length").alias("n")))
    inner, finish = mean_of_means_tenths(F.col("s") * 10, F.col("n"), HALF_EVEN)
    per_genre = per_film.groupBy("genre").agg(
        F.sum(F.when(F.col("n") > 0, inner)).alias("ms"),
        F.count(F.when(F.col("n") > 0, F.lit(1))).alias("mn"),
    )
    out = per_genre.select("genre", finish(F.col("ms"), F.col("mn")).alias("run_length"))
    return out.orderBy(F.col("run_length").desc_nulls_last(), F.col("genre").asc())


def genre_mean_runtime_per_source(listing: DataFrame) -> DataFrame:
    """Mean run length per genre over occurrences, sorted by the unrounded mean."""
    occ = listing.select(F.explode("genre").alias("genre"), "run_length")
    agg = occ.groupBy("genre").agg(F.sum("run_length").alias("s"), F.count("run_length").alias("n"))
    unrounded = F.when(F.col("n") > 0, F.col("s") / F.col("n").cast("double"))
    return (agg.select("genre",
                       mean_tenths(F.col("s") * 10, F.col("n"), HALF_UP).alias("run_length"),
                       unrounded.alias("_mean"))
               .orderBy(F.col("_mean").desc_nulls_last(), F.col("genre").asc())
               .drop("_mean"))
