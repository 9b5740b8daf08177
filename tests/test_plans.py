"""Physical plan checks: no all-pairs joins, no single-task windows, Python only for HTML."""

from __future__ import annotations

import re

import pytest

from marquee.plans import jobs

QUESTIONS = [
    "common_films", "all_films", "listing_only_films", "film_summary", "listing_snapshot_conflicts",
    "film_ratings", "film_ratings_per_source", "film_votes", "film_votes_per_source",
    "actor_film_counts", "top_rated", "top_rated_per_source", "bottom_rated",
    "bottom_rated_per_source", "most_voted", "most_voted_per_source", "most_voted_with_ties",
    "most_reviewed", "films_per_genre", "films_per_genre_per_source", "genre_mean_rating",
    "genre_mean_rating_per_source", "mean_runtime", "mean_runtime_per_source",
    "genre_mean_runtime", "genre_mean_runtime_per_source", "weighted_rating",
    "weighted_rating_per_source", "top_per_decade", "top_per_decade_per_source",
    "top_per_decade_range", "decade_max_rating", "decade_max_rating_per_source",
    "decade_mean_rating", "decade_mean_rating_per_source", "top_actors", "top_film_actors",
    "top_film_actors_per_source", "director_actor_pairs", "review_page_lookup",
    "catalog_duplicate_groups", "listing_duplicate_groups", "approx_films_per_genre",
    "approx_all_films_count", "load_row_counts",
]
TEXT_JOBS = [
    "review_text_extract", "review_word_counts", "film_top_words_all", "corpus_word_frequency",
    "top_review_words", "bottom_review_words_per_source", "approx_corpus_top_words",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUESTIONS + TEXT_JOBS)
def test_no_all_pairs_join_and_no_row_udf(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", QUESTIONS)
def test_questions_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", QUESTIONS + TEXT_JOBS)
def test_windows_are_partitioned(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for window in re.findall(r"Window \[.*", plan):
        # A window node prints its expressions, then its partition keys.
        assert not re.search(r"\], \[\], \[", window), window


def test_shuffles_carry_only_needed_columns(spark, small_dir):
    """Duplicates are defined over whole rows, so scans read every column;
    the deduplication shuffle carries only a question's columns and a digest."""
    plan = _plan(jobs.top_rated(spark, small_dir))
    aggregates = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert aggregates
    for line in aggregates:
        assert "description" not in line and "stars" not in line and "review_url" not in line
