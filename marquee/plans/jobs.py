"""Runnable jobs: one function per question or load, taking (spark, input folder).

The input folder holds the raw tables as ``film_catalog.parquet``,
``genre_listing.parquet`` and ``review_pages.parquet``.  Question jobs return
lazy DataFrames, over stored texts where they read page bodies; load jobs write stored tables below the session's
``spark.checkpoint.dir`` and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shared import rows_per_batch, stored
from marquee.operators import cleaning, films, reviews, sketches
from marquee.operators.cast import actor_film_counts as _actor_film_counts
from marquee.operators.cast import director_film_stats as _director_film_stats
from marquee.operators.cleaning import PER_SOURCE, POOLED
from marquee.operators.genres import films_per_decade_genre, films_per_genre_pair
from marquee.operators.history import rating_history
from marquee.operators.history import trending_films as _trending_films
from marquee.operators.matching import near_title_matches as _near_title_matches
from marquee.operators.refetch import refetch_queue
from marquee.operators.separation import actor_separation as _actor_separation
from marquee.plans import daily_merge, loads, questions
from marquee.plans.tables import FilmTables
from marquee.schemas import CATALOG_COLUMNS, LISTING_COLUMNS
from marquee.sources.store import TableStore
from marquee.sources.tables import read_raw, table_path
from marquee.streaming import jobs as streams

PAGES_PER_BATCH = 500


def _t(spark: SparkSession, root: str) -> FilmTables:
    return FilmTables.from_dir(spark, root)


# Loads -----------------------------------------------------------------------

def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_catalog(spark, root, TableStore.for_inputs(spark, root))


def listing_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_listing(spark, root, TableStore.for_inputs(spark, root), POOLED)


def listing_load_per_source(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_listing(spark, root, TableStore.for_inputs(spark, root), PER_SOURCE)


def pooled_load(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_inputs(spark, root)
    loads.load_catalog(spark, root, store)
    loads.load_listing(spark, root, store, POOLED)
    return loads.load_pooled(store)


def review_corpus_load(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_reviews(spark, root, TableStore.for_inputs(spark, root))


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    return loads.full_reload(spark, root, TableStore.for_inputs(spark, root))


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_rejects(spark, root, TableStore.for_inputs(spark, root))


def listing_daily_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the listing's snapshots into the stored merged listing and report what each day brought."""
    store = TableStore.for_inputs(spark, root)
    daily_merge.merge_listing(_t(spark, root).raw_listing, store)
    return daily_merge.merge_report(store)


def film_rating_history(spark: SparkSession, root: str) -> DataFrame:
    return rating_history(_t(spark, root).raw_listing)


def trending_films(spark: SparkSession, root: str) -> DataFrame:
    """The ten films that gained the most raters in each week of scraping."""
    return _trending_films(_t(spark, root).raw_listing)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return loads.row_counts([
        ("film_catalog", t.raw_catalog),
        ("catalog", t.catalog_view()),
        ("genre_listing", t.raw_listing),
        ("listing", t.listing_view()),
        ("pooled", t.pooled_view("source")),
        ("review_pages", t.raw_pages),
        ("reviews", questions.review_corpus(t)),
    ])


def catalog_csv_export(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_inputs(spark, root)
    path = store.new_folder("catalog_csv")
    loads.export_catalog_csv(_t(spark, root).catalog, path)
    return loads.read_catalog_csv(spark, path)


def catalog_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.catalog_rows(read_raw(spark, root, "film_catalog"))
    return cleaning.duplicate_groups(rows, CATALOG_COLUMNS)


def listing_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    rows = cleaning.listing_rows(read_raw(spark, root, "genre_listing"), POOLED)
    return cleaning.duplicate_groups(rows, LISTING_COLUMNS)


def dashboard_refresh(spark: SparkSession, root: str, mode: str = POOLED) -> DataFrame:
    """Reload every table, answer all nineteen questions and store each answer.

    Returns one row per question with the stored answer's row count.
    """
    store = TableStore.for_inputs(spark, root)
    loads.full_reload(spark, root, store)
    t = loads.stored_tables(store, spark, root)
    # The reload has just parsed the pages that the word questions ask for.
    t.stored["reviews"] = loads.stored_reviews(store)
    # Per-film ratings and votes feed several answers: store them once.
    for name, build in (("film_ratings", questions.film_ratings), ("film_votes", questions.film_votes)):
        key = f"{name}_{mode}"
        t.stored[key] = store.overwrite(build(t, mode), key)
    counted = []
    for name in questions.QUESTIONS:
        answer = store.overwrite(questions.answer(name, t, mode), f"answers_{mode}/{name}")
        counted.append((name, answer))
    counts = loads.row_counts(counted).withColumnRenamed("stage", "question")
    return counts.select("question", F.lit(mode).alias("mode"), "row_count")


# Shared per-film tables ------------------------------------------------------

def film_ratings(spark: SparkSession, root: str) -> DataFrame:
    return questions.film_ratings(_t(spark, root), POOLED)


def film_ratings_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.film_ratings(_t(spark, root), PER_SOURCE)


def film_votes(spark: SparkSession, root: str) -> DataFrame:
    return questions.film_votes(_t(spark, root), POOLED)


def film_votes_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.film_votes(_t(spark, root), PER_SOURCE)


def actor_film_counts(spark: SparkSession, root: str) -> DataFrame:
    return _actor_film_counts(_t(spark, root).catalog_view("stars"))


def listing_only_films(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root).listing_only


def film_summary(spark: SparkSession, root: str) -> DataFrame:
    cols = ["title", "year", "source", "rating", "votes", "num_raters", "run_length", "genre"]
    return films.film_summary(_t(spark, root).pooled_view(*cols))


def listing_snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["title", "year", "num_raters", "genre", "num_reviews", "rating"]
    return films.snapshot_conflicts(_t(spark, root).listing_view(*cols))


def near_title_matches(spark: SparkSession, root: str) -> DataFrame:
    """Listing films that miss their catalog film by the title's case or white space alone."""
    t = _t(spark, root)
    return _near_title_matches(t.catalog_with_repeats("title", "year"), t.listing_with_repeats("title", "year"))


def actor_separation(spark: SparkSession, root: str) -> DataFrame:
    """Links of shared films between each actor and the most prolific one."""
    return _actor_separation(_t(spark, root).catalog_view("stars"), TableStore.for_inputs(spark, root))


# The dashboard questions -----------------------------------------------------

def common_films(spark: SparkSession, root: str) -> DataFrame:
    return questions.common_films(_t(spark, root))


def all_films(spark: SparkSession, root: str) -> DataFrame:
    return questions.all_films(_t(spark, root))


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_rated(_t(spark, root), POOLED)


def top_rated_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_rated(_t(spark, root), PER_SOURCE)


def bottom_rated(spark: SparkSession, root: str) -> DataFrame:
    return questions.bottom_rated(_t(spark, root), POOLED)


def bottom_rated_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.bottom_rated(_t(spark, root), PER_SOURCE)


def most_voted(spark: SparkSession, root: str) -> DataFrame:
    return questions.most_voted(_t(spark, root), POOLED)


def most_voted_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.most_voted(_t(spark, root), PER_SOURCE)


def most_voted_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return questions.most_voted(_t(spark, root), PER_SOURCE, with_ties=True)


def most_reviewed(spark: SparkSession, root: str) -> DataFrame:
    return questions.most_reviewed(_t(spark, root))


def films_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return questions.films_per_genre(_t(spark, root), POOLED)


def films_per_genre_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.films_per_genre(_t(spark, root), PER_SOURCE)


def genre_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return questions.genre_mean_rating(_t(spark, root), POOLED)


def genre_mean_rating_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.genre_mean_rating(_t(spark, root), PER_SOURCE)


def mean_runtime(spark: SparkSession, root: str) -> DataFrame:
    return questions.mean_runtime(_t(spark, root), POOLED)


def mean_runtime_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.mean_runtime(_t(spark, root), PER_SOURCE)


def genre_mean_runtime(spark: SparkSession, root: str) -> DataFrame:
    return questions.genre_mean_runtime(_t(spark, root), POOLED)


def genre_mean_runtime_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.genre_mean_runtime(_t(spark, root), PER_SOURCE)


def weighted_rating(spark: SparkSession, root: str) -> DataFrame:
    return questions.weighted_rating(_t(spark, root), POOLED)


def weighted_rating_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.weighted_rating(_t(spark, root), PER_SOURCE)


def top_per_decade(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_per_decade(_t(spark, root), POOLED)


def top_per_decade_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_per_decade(_t(spark, root), PER_SOURCE)


def top_per_decade_range(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_per_decade(_t(spark, root), PER_SOURCE, years=(1910, 2030))


def decade_max_rating(spark: SparkSession, root: str) -> DataFrame:
    return questions.decade_max_rating(_t(spark, root), POOLED)


def decade_max_rating_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.decade_max_rating(_t(spark, root), PER_SOURCE)


def decade_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return questions.decade_mean_rating(_t(spark, root), POOLED)


def decade_mean_rating_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.decade_mean_rating(_t(spark, root), PER_SOURCE)


def top_actors(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_actors(_t(spark, root))


def top_film_actors(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_film_actors(_t(spark, root), POOLED)


def top_film_actors_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_film_actors(_t(spark, root), PER_SOURCE)


def director_actor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return questions.director_actor_pairs(_t(spark, root))


def top_review_words(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_review_words(_t(spark, root), POOLED)


def top_review_words_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.top_review_words(_t(spark, root), PER_SOURCE)


def bottom_review_words(spark: SparkSession, root: str) -> DataFrame:
    return questions.bottom_review_words(_t(spark, root), POOLED)


def bottom_review_words_per_source(spark: SparkSession, root: str) -> DataFrame:
    return questions.bottom_review_words(_t(spark, root), PER_SOURCE)


def genre_decade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films of both sources per decade and genre."""
    return films_per_decade_genre(_t(spark, root).rows_with_repeats("title", "year", "genre"))


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films of both sources that carry both genres of a pair."""
    return films_per_genre_pair(_t(spark, root).rows_with_repeats("title", "year", "genre"))


def director_film_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per first-listed catalog director: films, mean pooled rating, total votes."""
    t = _t(spark, root)
    stats = films.film_rating_and_votes(t.pooled_view("title", "year", "rating", "votes", "num_raters"))
    return _director_film_stats(t.catalog_view("title", "year", "director"), stats)


# Review pages ----------------------------------------------------------------

def review_page_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reviews.page_lookup(t.listing_with_repeats("review_url"), t.pages)


def review_refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Review pages due for a fetch: never fetched with success, or with new reviews since."""
    t = _t(spark, root)
    return refetch_queue(t.raw_listing, t.pages)


def review_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts per day and status of the review page log."""
    return reviews.fetch_health(read_raw(spark, root, "review_pages"))


def _read_pages(texts: DataFrame) -> DataFrame:
    """Store texts read from page bodies.

    Pages go to Python a few hundred at a time, so that a worker needs the same memory for
    any number of pages; that setting only holds for jobs that end here.
    """
    with rows_per_batch(texts.sparkSession, PAGES_PER_BATCH):
        return stored(texts)


def review_text_extract(spark: SparkSession, root: str) -> DataFrame:
    return _read_pages(reviews.extract_texts(read_raw(spark, root, "review_pages")))


def _listing_texts(t: FilmTables) -> DataFrame:
    """Normalized text of the chosen page of every listing review URL."""
    urls = t.listing_with_repeats("review_url").select(F.col("review_url").alias("url")).distinct()
    return _read_pages(reviews.chosen_texts(t.pages, urls).withColumnRenamed("url", "review_url"))


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.word_counts(_listing_texts(_t(spark, root)), ["review_url"])


def user_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every single review of the chosen pages with score, author, date and text, stored."""
    t = _t(spark, root)
    urls = t.listing_with_repeats("review_url").select(F.col("review_url").alias("url")).distinct()
    return TableStore.for_inputs(spark, root).overwrite(reviews.user_reviews(t.pages, urls), "user_reviews")


def word_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean listing rating of the films whose review pages use each word."""
    t = _t(spark, root)
    return reviews.word_ratings(reviews.word_counts(_listing_texts(t), ["review_url"]), t.listing_view("review_url", "rating"))


def film_top_words_all(spark: SparkSession, root: str) -> DataFrame:
    return reviews.top_words(_listing_texts(_t(spark, root)), ["review_url"])


def corpus_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    counts = reviews.word_counts(_listing_texts(_t(spark, root)), ["review_url"])
    return counts.groupBy("word").agg(
        F.sum("word_count").alias("word_count"), F.count(F.lit(1)).alias("url_count"))


# Estimates -------------------------------------------------------------------

def approx_films_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return sketches.films_per_genre_estimate(_t(spark, root).rows_with_repeats("title", "year", "genre"))


def approx_all_films_count(spark: SparkSession, root: str) -> DataFrame:
    return sketches.film_count_estimate(_t(spark, root).rows_with_repeats("title", "year"))


def approx_corpus_top_words(spark: SparkSession, root: str) -> DataFrame:
    texts = _listing_texts(_t(spark, root))
    return sketches.frequent_words(texts, k=100, error=0.001)


# Streams -----------------------------------------------------------------------

def listing_stream_load(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_inputs(spark, root)
    streams.load_listing_stream(spark, table_path(root, "genre_listing"), store)
    return streams.read_listing_table(store)


def review_pages_stream_text(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_inputs(spark, root)
    streams.load_review_text_stream(spark, table_path(root, "review_pages"), store)
    return streams.read_review_text_table(store)


def films_per_genre_stream(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore.for_inputs(spark, root)
    catalog = _t(spark, root).catalog_view("title", "year", "genre")
    streams.update_genre_counts_stream(spark, table_path(root, "genre_listing"), catalog, store)
    return streams.genre_counts(catalog, store)
