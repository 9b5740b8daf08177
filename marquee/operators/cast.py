"""Cast statistics: films per actor, the casts of the best films, director-actor pairs.

A few actors appear in very many films.  Counting per actor is an algebraic
aggregate, so those hot names are combined map-side before the shuffle.
Where only the actors of a handful of top rows matter, those rows are
picked first (a bounded top-k) and broadcast, and only the matching cast
occurrences are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exact import HALF_EVEN, mean_tenths, tenths
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.schemas import FILM_KEY


def actor_film_counts(catalog: DataFrame) -> DataFrame:
    """Number of catalog rows each actor appears in (each stars element is one occurrence)."""
    return (catalog.select(F.explode("stars").alias("actor"))
                   .groupBy("actor").agg(F.count(F.lit(1)).alias("film_count")))


def _counts_for(catalog: DataFrame, actors: DataFrame) -> DataFrame:
    """``actor_film_counts`` restricted to a bounded set of actors.

    The set is broadcast into the scan of all cast occurrences, so only the
    occurrences of those actors reach the shuffle.
    """
    occurrences = catalog.select(F.explode("stars").alias("actor"))
    return (occurrences.join(F.broadcast(actors.select("actor").distinct()), "actor")
                       .groupBy("actor").agg(F.count(F.lit(1)).alias("film_count")))


def top_actors(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors with the most catalog rows; ties by actor."""
    return top_k(actor_film_counts(catalog), k,
                 [F.col("film_count").desc(), F.col("actor").asc()])


def director_actor_pairs(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs of a row's first director with one of its stars.

    A director paired with themselves is dropped; rows without a director
    or stars give no pair.
    """
    pairs = (catalog.where(F.size("director") > 0)
                    .select(F.get(F.col("director"), 0).alias("director"),
                            F.explode("stars").alias("actor"))
                    .where(F.col("actor") != F.col("director")))
    counts = pairs.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("film_count"))
    return top_k(counts, k, [F.col("film_count").desc(), F.col("director").asc(),
                             F.col("actor").asc()])


def top_film_actors(catalog: DataFrame, k: int = 10, best_rows: int = 10) -> DataFrame:
    """The most prolific actors in the casts of the best-rated catalog rows.

    Best rows: the ``best_rows`` rated rows with a cast, by rating, then
    title, year and the joined cast.  Each actor of those casts gets their
    best such row (rating, then title and year) and their catalog count.
    """
    best = top_k(
        catalog.where(F.col("rating").isNotNull() & (F.size("stars") > 0)),
        best_rows,
        [F.col("rating").desc(), F.col("title").asc(), F.col("year").asc(),
         F.array_join("stars", ", ").asc()],
    )
    cast = best.select("title", "year", "rating", F.explode("stars").alias("actor"))
    per_actor = top_k_per_group(
        cast, ["actor"], [F.col("rating").desc(), F.col("title").asc(), F.col("year").asc()], 1
    )
    with_counts = per_actor.join(_counts_for(catalog, per_actor), "actor")
    return top_k(
        with_counts.select("title", "actor", "rating", "film_count"), k,
        [F.col("film_count").desc(), F.col("title").asc(), F.col("actor").asc(),
         F.col("rating").asc()],
    )


def top_film_actors_per_source(
    catalog: DataFrame, top_entries: DataFrame, k: int = 10
) -> DataFrame:
    """Every top entry combined with each cast member of the film's catalog rows.

    ``top_entries`` is a bounded ranking (title, year, rating); it is
    broadcast into the catalog scan.  Films only in the listing have no cast.
    """
    cast = (catalog.select(*FILM_KEY, "stars")
                   .join(F.broadcast(top_entries.select(*FILM_KEY, "rating")), FILM_KEY)
                   .select("title", "rating", F.explode("stars").alias("actor")))
    with_counts = cast.join(_counts_for(catalog, cast), "actor")
    return top_k(
        with_counts.select("title", "actor", "rating", "film_count"), k,
        [F.col("film_count").desc(), F.col("title").asc(), F.col("actor").asc(),
         F.col("rating").asc()],
    )


def director_film_stats(director_films: DataFrame, film_stats: DataFrame) -> DataFrame:
    """Per first-listed director: films, mean pooled film rating and total votes.

    ``director_films`` holds catalog rows (title, year, director);
    ``film_stats`` one row per film with ``rating`` (rounded) and ``votes``.
    The rating is the exact mean of the directors' rated films' ratings,
    rounded half-even; votes skip films without a count.
    """
    pairs = (director_films.where(F.size("director") > 0)
             .select(F.get(F.col("director"), 0).alias("director"), *FILM_KEY)
             .distinct())
    joined = pairs.join(film_stats.select(*FILM_KEY, "rating", "votes"), FILM_KEY)
    t = tenths(F.col("rating"))
    agg = joined.groupBy("director").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum(t).alias("s"), F.count(t).alias("n"),
        F.sum("votes").alias("votes"),
    )
    return agg.select("director", "films",
                      mean_tenths(F.col("s"), F.col("n"), HALF_EVEN).alias("rating"), "votes")
