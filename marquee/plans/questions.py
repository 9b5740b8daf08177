"""The nineteen dashboard questions, each in the pooled and the per-source reading.

Every function takes ``FilmTables`` and returns a lazy DataFrame with the
question's output columns.  ``mode="pooled"`` reduces all rows of a film
across both sources at once and rounds half-even; ``mode="per_source"``
reduces each source on its own, pairs the results per film (so a film can
hold several entries) and rounds half-up.  Rankings leave out missing
measures and break ties by title, then year, in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exact import HALF_EVEN, HALF_UP, mean_tenths, tenths, weighted_by_log10
from marquee.functions.parse import decade_of
from marquee.functions.text import ANY_WHITE_SPACE, SINGLE_SPACE
from marquee.operators import cast, films, genres, reviews
from marquee.operators.cleaning import PER_SOURCE, POOLED, check_mode
from marquee.operators.ranking import rows_at_max, top_k, top_k_per_group
from marquee.plans.tables import FilmTables
from marquee.schemas import FILM_KEY

def _by_film():
    """Tie-breaking keys of film rankings: title, then year, ascending."""
    return [F.col("title").asc(), F.col("year").asc()]


# Shared per-film tables ------------------------------------------------------

def film_ratings(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    if f"film_ratings_{mode}" in t.stored:
        return t.stored[f"film_ratings_{mode}"]
    if mode == POOLED:
        return films.film_ratings(t.pooled_view("title", "year", "rating"))
    return films.film_ratings_per_source(t.catalog_view("title", "year", "rating"),
                                         t.listing_view("title", "year", "rating"))


def film_votes(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    if f"film_votes_{mode}" in t.stored:
        return t.stored[f"film_votes_{mode}"]
    if mode == POOLED:
        # A per-film maximum ignores repeated rows.
        rows = t.catalog_with_repeats("title", "year", "votes").unionByName(
            t.listing_with_repeats("title", "year", "num_raters"), allowMissingColumns=True)
        return films.film_votes(rows)
    return films.film_votes_per_source(t.catalog_view("title", "year", "votes"),
                                       t.listing_view("title", "year", "num_raters"))


def _catalog_films(t: FilmTables) -> DataFrame:
    """The catalog's distinct film keys."""
    return t.catalog_with_repeats(*FILM_KEY).distinct()


def _rated(t: FilmTables, mode: str) -> DataFrame:
    return film_ratings(t, mode).where(F.col("rating").isNotNull()).select(*FILM_KEY, "rating")


# films of both sources, of either source ----------------------------

def common_films(t: FilmTables) -> DataFrame:
    # Presence ignores repeated rows, so no deduplication is needed first.
    return films.common_films(t.catalog_with_repeats(*FILM_KEY), t.listing_with_repeats(*FILM_KEY))


def all_films(t: FilmTables) -> DataFrame:
    return films.all_films(t.catalog_with_repeats(*FILM_KEY), t.listing_with_repeats(*FILM_KEY))


# best and worst rated -----------------------------------------------

def top_rated(t: FilmTables, mode: str = POOLED, k: int = 10) -> DataFrame:
    return top_k(_rated(t, mode), k, [F.col("rating").desc(), *_by_film()])


def bottom_rated(t: FilmTables, mode: str = POOLED, k: int = 10) -> DataFrame:
    return top_k(_rated(t, mode), k, [F.col("rating").asc(), *_by_film()])


# most voted --------------------------------------------------------------

def most_voted(t: FilmTables, mode: str = POOLED, with_ties: bool = False) -> DataFrame:
    voted = film_votes(t, mode).where(F.col("votes").isNotNull())
    if with_ties:
        return rows_at_max(voted, "votes")
    return top_k(voted, 1, [F.col("votes").desc(), *_by_film()])


# most reviewed (the same in both readings) -------------------------------

def most_reviewed(t: FilmTables) -> DataFrame:
    per_film = t.listing_view(*FILM_KEY, "num_reviews").groupBy(*FILM_KEY).agg(F.avg("num_reviews").alias("num_reviews"))
    return top_k(per_film.where(F.col("num_reviews").isNotNull()), 1,
                 [F.col("num_reviews").desc(), *_by_film()])


# films and mean rating per genre ------------------------------------

def films_per_genre(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    if mode == POOLED:
        # Distinct (film, genre) pairs ignore repeated rows.
        return genres.films_per_genre(t.rows_with_repeats("title", "year", "genre"))
    return genres.films_per_genre_per_source(
        t.catalog_view("genre"), t.listing_view("title", "year", "genre"), _catalog_films(t))


def genre_mean_rating(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    if mode == POOLED:
        return genres.genre_mean_rating(t.pooled_view("title", "year", "genre", "rating"))
    return genres.genre_mean_rating_per_source(
        t.catalog_view("genre", "rating"), t.listing_view("title", "year", "genre", "rating"),
        _catalog_films(t))


# run length ---------------------------------------------------------

def mean_runtime(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    rule = HALF_EVEN if mode == POOLED else HALF_UP
    return genres.mean_runtime(t.listing_view("run_length", mode=mode), rule)


def genre_mean_runtime(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    if mode == POOLED:
        return genres.genre_mean_runtime(t.listing_view("title", "year", "genre", "run_length"))
    return genres.genre_mean_runtime_per_source(
        t.listing_view("genre", "run_length", mode=PER_SOURCE))


# rating weighted by log10 of votes -------------------------------------

def weighted_rating(t: FilmTables, mode: str = POOLED, k: int = 10) -> DataFrame:
    check_mode(mode)
    if mode == POOLED:
        rows = t.pooled_view("title", "year", "rating", "votes", "num_raters")
        scored = (films.film_rating_and_votes(rows)
                   .select(*FILM_KEY, F.col("rating_mean").alias("rating"), "votes", "tenths", "ratings")
                   .where(F.col("rating").isNotNull() & (F.col("votes") > 0))
                   .withColumn("weighted_rating", weighted_by_log10(
                       F.col("tenths"), F.col("ratings"), F.col("votes"), HALF_EVEN)))
        order = [F.col("weighted_rating").desc(), F.col("rating").desc(), *_by_film()]
    else:
        r = film_ratings(t, PER_SOURCE)
        v = film_votes(t, PER_SOURCE)
        # All pairs of a film's rating entries and vote entries: a handful per film.
        scored = (r.join(v, FILM_KEY)
                   .where(F.col("rating").isNotNull() & (F.col("votes") > 0))
                   .withColumn("weighted_rating", weighted_by_log10(
                       tenths(F.col("rating")), F.lit(1), F.col("votes"), HALF_UP)))
        order = [F.col("weighted_rating").desc(), *_by_film(), F.col("rating").asc(),
                 F.col("votes").asc()]
    out = scored.select("title", "year", "weighted_rating", "rating", "votes")
    return top_k(out, k, order)


# decades ------------------------------------------------------------

def _with_decade(df: DataFrame) -> DataFrame:
    return df.withColumn("decade", decade_of(F.col("year")))


def top_per_decade(
    t: FilmTables, mode: str = POOLED, k: int = 5, years: tuple[int, int] | None = None
) -> DataFrame:
    """Top ``k`` per decade; ``years=(lo, hi)`` keeps only lo <= year < hi."""
    rated = _rated(t, mode)
    if years is not None:
        lo, hi = years
        rated = rated.where((F.col("year") >= lo) & (F.col("year") < hi))
    best = top_k_per_group(_with_decade(rated), ["decade"], [F.col("rating").desc(), *_by_film()], k)
    out = best.select("decade", "title", "year", "rating")
    if mode == POOLED:
        out = out.orderBy(F.col("decade").asc(), F.col("rating").desc(), *_by_film())
    return out


def _decade_stat(t: FilmTables, mode: str, stat) -> DataFrame:
    entries = _with_decade(film_ratings(t, mode))
    out = entries.groupBy("decade").agg(stat.alias("rating"))
    if mode == POOLED:
        return out.orderBy("decade")
    return out.orderBy(F.col("rating").desc_nulls_last(), F.col("decade").asc())


def decade_max_rating(t: FilmTables, mode: str = POOLED) -> DataFrame:
    check_mode(mode)
    return _decade_stat(t, mode, F.max("rating"))


def decade_mean_rating(t: FilmTables, mode: str = POOLED) -> DataFrame:
    """Mean of the already rounded ratings per decade, each entry weighing one."""
    check_mode(mode)
    rule = HALF_EVEN if mode == POOLED else HALF_UP
    entries = _with_decade(film_ratings(t, mode)).withColumn("t", tenths(F.col("rating")))
    out = (entries.groupBy("decade")
                  .agg(F.sum("t").alias("s"), F.count("t").alias("n"))
                  .select("decade", mean_tenths(F.col("s"), F.col("n"), rule).alias("rating")))
    if mode == POOLED:
        return out.orderBy("decade")
    return out.orderBy(F.col("rating").desc_nulls_last(), F.col("decade").asc())


# cast ---------------------------------------------------------------

def top_actors(t: FilmTables, k: int = 10) -> DataFrame:
    return cast.top_actors(t.catalog_view("stars"), k)


def top_film_actors(t: FilmTables, mode: str = POOLED, k: int = 10) -> DataFrame:
    check_mode(mode)
    if mode == POOLED:
        return cast.top_film_actors(t.catalog_view("title", "year", "rating", "stars"), k)
    return cast.top_film_actors_per_source(t.catalog_view("title", "year", "stars"),
                                           top_rated(t, PER_SOURCE), k)


def director_actor_pairs(t: FilmTables, k: int = 10) -> DataFrame:
    return cast.director_actor_pairs(t.catalog_view("director", "stars"), k)


# review words of the best and worst listing films -----------------

def _pick_keys():
    return [F.col("title").asc(), F.col("year").asc(), F.col("review_url").asc()]


# Best and worst rated films whose review texts the stored corpus holds, each.
CORPUS_PICKS = 10


def review_corpus(t: FilmTables, k: int = CORPUS_PICKS) -> DataFrame:
    # The picks are distinct (title, year, rating, review_url): repeats do not matter.
    rows = t.listing_with_repeats("title", "year", "rating", "review_url")
    return reviews.review_corpus(rows, t.pages, k)


def _review_words(t: FilmTables, mode: str, best: bool, k: int) -> DataFrame:
    check_mode(mode)
    direction = F.col("rating").desc() if best else F.col("rating").asc()
    rows = t.listing_with_repeats("title", "year", "rating", "review_url")
    picks = reviews.rated_picks(rows, best, k)
    if "reviews" in t.stored and k <= CORPUS_PICKS:
        picks = picks.join(t.stored["reviews"], ["title", "year", "rating", "review_url"], "left")
    else:
        picks = reviews.pick_texts(picks, t.pages)
    split = SINGLE_SPACE if mode == POOLED else ANY_WHITE_SPACE
    words = reviews.words_per_pick(picks, split, as_map=(mode == PER_SOURCE))
    return words.orderBy(direction, *_pick_keys())


def top_review_words(t: FilmTables, mode: str = POOLED, k: int = 10) -> DataFrame:
    return _review_words(t, mode, True, k)


def bottom_review_words(t: FilmTables, mode: str = POOLED, k: int = 10) -> DataFrame:
    return _review_words(t, mode, False, k)


QUESTIONS = {
    "common_films": common_films,
    "all_films": all_films,
    "top_rated": top_rated,
    "bottom_rated": bottom_rated,
    "most_voted": most_voted,
    "most_reviewed": most_reviewed,
    "films_per_genre": films_per_genre,
    "genre_mean_rating": genre_mean_rating,
    "mean_runtime": mean_runtime,
    "genre_mean_runtime": genre_mean_runtime,
    "weighted_rating": weighted_rating,
    "top_per_decade": top_per_decade,
    "decade_max_rating": decade_max_rating,
    "decade_mean_rating": decade_mean_rating,
    "top_actors": top_actors,
    "top_film_actors": top_film_actors,
    "director_actor_pairs": director_actor_pairs,
    "top_review_words": top_review_words,
    "bottom_review_words": bottom_review_words,
}

# Questions whose answer is the same in both readings take no mode.
MODELESS = {"common_films", "all_films", "most_reviewed", "top_actors", "director_actor_pairs"}


def answer(name: str, t: FilmTables, mode: str = POOLED) -> DataFrame:
    """The answer to one dashboard question in the given reading."""
    fn = QUESTIONS[name]
    return fn(t) if name in MODELESS else fn(t, mode)
