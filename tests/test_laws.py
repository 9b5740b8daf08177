"""Laws the answers obey: repeated raw rows change nothing, and counts add up."""

from __future__ import annotations

import tempfile

import pytest

from marquee.plans import jobs
from marquee.sources.tables import read_raw
from tests.compare import assert_same_rows, spark_rows

# Jobs whose answer must not change when every raw catalog and listing row
# arrives twice.
UNCHANGED = [
    "catalog_load", "listing_load", "common_films", "all_films", "film_ratings",
    "film_ratings_per_source", "film_votes", "film_votes_per_source", "film_summary",
    "films_per_genre", "films_per_genre_per_source", "genre_mean_rating",
    "genre_mean_rating_per_source", "mean_runtime", "mean_runtime_per_source",
    "genre_mean_runtime", "weighted_rating", "weighted_rating_per_source",
    "top_per_decade_per_source", "decade_mean_rating", "top_actors", "director_actor_pairs",
    "top_review_words", "review_page_lookup", "listing_snapshot_conflicts",
]


@pytest.fixture(scope="module")
def doubled_dir(spark, small_dir):
    root = tempfile.mkdtemp(prefix="marquee-doubled-")
    for name in ("film_catalog", "genre_listing"):
        raw = read_raw(spark, small_dir, name)
        raw.unionByName(raw).write.parquet(f"{root}/{name}.parquet")
    read_raw(spark, small_dir, "review_pages").write.parquet(f"{root}/review_pages.parquet")
    return root


@pytest.mark.parametrize("name", UNCHANGED)
def test_repeated_raw_rows_change_nothing(spark, small_dir, doubled_dir, name):
    once = getattr(jobs, name)(spark, small_dir)
    twice = getattr(jobs, name)(spark, doubled_dir)
    assert_same_rows(spark_rows(twice), spark_rows(once))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_common_and_all_films_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    catalog_films = jobs.catalog_load(spark, root).select("title", "year").distinct().count()
    listing_films = jobs.listing_load(spark, root).select("title", "year").distinct().count()
    common = jobs.common_films(spark, root).count()
    every = jobs.all_films(spark, root).count()
    assert common + every == catalog_films + listing_films


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decade_max_never_below_mean(spark, request, folder):
    root = request.getfixturevalue(folder)
    for top, mean in [(jobs.decade_max_rating, jobs.decade_mean_rating),
                      (jobs.decade_max_rating_per_source, jobs.decade_mean_rating_per_source)]:
        highs = dict(map(tuple, top(spark, root).collect()))
        means = dict(map(tuple, mean(spark, root).collect()))
        assert highs.keys() == means.keys()
        for decade, value in means.items():
            if value is not None:
                assert highs[decade] >= value


def test_duplicate_groups_account_for_removed_rows(spark, odd_dir):
    from marquee.operators.cleaning import catalog_rows

    cleaned = catalog_rows(read_raw(spark, odd_dir, "film_catalog")).count()
    extra = sum(r["copies"] - 1 for r in jobs.catalog_duplicate_groups(spark, odd_dir).collect())
    assert jobs.catalog_load(spark, odd_dir).count() == cleaned - extra
