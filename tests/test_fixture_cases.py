"""Hand-worked cases on a few made-up rows where the two readings disagree."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import jobs, questions
from marquee.plans.tables import FilmTables
from tests.fixtures import URL, write_tables


@pytest.fixture(scope="module")
def root(spark):
    return write_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_title(df, value_col):
    return {(r["title"], r["year"]): r[value_col] for r in df.collect()}


def test_loads_drop_copies_and_bad_years(spark, root):
    assert jobs.catalog_load(spark, root).count() == 3
    assert jobs.listing_load(spark, root).count() == 4
    assert jobs.pooled_load(spark, root).count() == 7


def test_list_cells_keep_quotes_inside_names(spark, root):
    beta = jobs.catalog_load(spark, root).where("title = 'Beta, Inc.'").first()
    assert beta["stars"] == ["Bob", "Di O'Neil"]
    assert beta["director"] == ["Ann", "Cy"]


def test_run_length_readings(spark, root):
    pooled = {r["title"]: r["run_length"] for r in jobs.listing_load(spark, root).collect()}
    per_source = {r["title"]: r["run_length"] for r in jobs.listing_load_per_source(spark, root).collect()}
    assert pooled["Beta, Inc."] == 120
    assert per_source["Beta, Inc."] is None
    assert pooled["Delta"] == per_source["Delta"] == 90


def test_common_and_all_films(spark, root):
    assert sorted(rows(jobs.common_films(spark, root))) == [("Alpha", 1994), ("Beta, Inc.", 1999)]
    assert sorted(rows(jobs.all_films(spark, root))) == [
        ("Alpha", 1994), ("Beta, Inc.", 1999), ("Delta", 2005), ("Gamma", 2001)]


def test_top_and_bottom_rated(spark, root):
    assert rows(jobs.top_rated(spark, root)) == [
        ("Alpha", 1994, 8.4), ("Beta, Inc.", 1999, 8.2), ("Delta", 2005, 6.0)]
    assert rows(jobs.top_rated_per_source(spark, root)) == [
        ("Alpha", 1994, 8.3), ("Beta, Inc.", 1999, 8.3), ("Delta", 2005, 6.0)]
    assert [r[0] for r in rows(jobs.bottom_rated(spark, root))] == ["Delta", "Beta, Inc.", "Alpha"]
    assert [r[0] for r in rows(jobs.bottom_rated_per_source(spark, root))] == ["Delta", "Alpha", "Beta, Inc."]


def test_votes(spark, root):
    assert by_title(jobs.film_votes(spark, root), "votes") == {
        ("Alpha", 1994): 2003, ("Beta, Inc.", 1999): 100, ("Delta", 2005): 10000, ("Gamma", 2001): 0}
    assert by_title(jobs.film_votes_per_source(spark, root), "votes")[("Alpha", 1994)] == 2001
    assert rows(jobs.most_voted(spark, root)) == [("Delta", 2005, 10000)]
    assert rows(jobs.most_voted_per_source(spark, root)) == [("Delta", 2005, 10000)]


def test_most_reviewed(spark, root):
    assert rows(jobs.most_reviewed(spark, root)) == [("Alpha", 1994, 11.5)]


def test_genre_counts(spark, root):
    assert dict(rows(jobs.films_per_genre(spark, root))) == {"Crime": 2, "Drama": 3, "Western": 1}
    assert dict(rows(jobs.films_per_genre_per_source(spark, root))) == {"Crime": 2, "Drama": 3}


def test_genre_mean_rating(spark, root):
    assert dict(rows(jobs.genre_mean_rating(spark, root))) == {"Crime": 8.3, "Drama": 7.6, "Western": 6.0}
    per_source = {r[0]: (r[1], r[2]) for r in rows(jobs.genre_mean_rating_per_source(spark, root))}
    assert per_source == {"Crime": (8.0, 2), "Drama": (7.4, 3), "Western": (6.0, 1)}


def test_run_length_means(spark, root):
    assert rows(jobs.mean_runtime(spark, root)) == [(117.5,)]
    assert rows(jobs.mean_runtime_per_source(spark, root)) == [(116.7,)]
    assert rows(jobs.genre_mean_runtime(spark, root)) == [("Crime", 130.0), ("Drama", 113.3), ("Western", 90.0)]
    assert rows(jobs.genre_mean_runtime_per_source(spark, root)) == [
        ("Crime", 130.0), ("Drama", 116.7), ("Western", 90.0)]


def test_weighted_rating(spark, root):
    pooled = [(r[0], r[2]) for r in rows(jobs.weighted_rating(spark, root))]
    assert pooled == [("Alpha", 27.7), ("Delta", 24.0), ("Beta, Inc.", 16.5)]
    per_source = [(r[0], r[2]) for r in rows(jobs.weighted_rating_per_source(spark, root))]
    assert per_source == [("Alpha", 27.4), ("Delta", 24.0), ("Beta, Inc.", 16.6)]


def test_listing_only_films_keep_distinct_snapshots(spark, root):
    assert rows(jobs.listing_only_films(spark, root)) == [
        ("Delta", 2005, "Null", 90, ["Western", "Drama"], "June 2005 (UK)", 6.0, 10000, 5, URL.format("delta"))]


def test_genres_per_decade_and_in_pairs(spark, root):
    assert sorted(rows(jobs.genre_decade_counts(spark, root))) == [
        (1990, "Crime", 1), (1990, "Drama", 2), (2000, "Crime", 1), (2000, "Drama", 1), (2000, "Western", 1)]
    assert sorted(rows(jobs.genre_pair_counts(spark, root))) == [("Crime", "Drama", 1), ("Drama", "Western", 1)]


def test_first_directors(spark, root):
    """Ann's films are rated 8.4 and 8.25, which rounds to 8.2; Cy's only one is unrated and has no votes."""
    assert sorted(rows(jobs.director_film_stats(spark, root))) == [("Ann", 2, 8.3, 2103), ("Cy", 1, None, 0)]


def test_fetches_per_day_and_status(spark, root):
    day = dt.date(2026, 2, 1)
    assert set(rows(jobs.review_fetch_health(spark, root))) == {(day, 503, 1), (day, 200, 1), (day, 404, 1), (day, None, 1)}


def test_decades(spark, root):
    assert rows(jobs.decade_max_rating(spark, root)) == [(1990, 8.4), (2000, 6.0)]
    assert rows(jobs.decade_max_rating_per_source(spark, root)) == [(1990, 8.3), (2000, 6.0)]
    assert rows(jobs.decade_mean_rating(spark, root)) == [(1990, 8.3), (2000, 6.0)]
    assert rows(jobs.decade_mean_rating_per_source(spark, root)) == [(1990, 8.3), (2000, 6.0)]
    assert rows(jobs.top_per_decade(spark, root)) == [
        (1990, "Alpha", 1994, 8.4), (1990, "Beta, Inc.", 1999, 8.2), (2000, "Delta", 2005, 6.0)]


def test_cast(spark, root):
    assert rows(jobs.top_actors(spark, root)) == [("Bob", 3), ("Ann", 1), ("Di O'Neil", 1)]
    assert rows(jobs.top_film_actors(spark, root)) == [
        ("Beta, Inc.", "Bob", 8.2, 3), ("Alpha", "Ann", 8.0, 1), ("Beta, Inc.", "Di O'Neil", 8.2, 1)]
    assert rows(jobs.top_film_actors_per_source(spark, root)) == [
        ("Alpha", "Bob", 8.3, 3), ("Beta, Inc.", "Bob", 8.3, 3),
        ("Alpha", "Ann", 8.3, 1), ("Beta, Inc.", "Di O'Neil", 8.3, 1)]
    assert rows(jobs.director_actor_pairs(spark, root)) == [
        ("Ann", "Bob", 2), ("Ann", "Di O'Neil", 1), ("Cy", "Bob", 1)]


def test_review_words_by_reading(spark, root):
    alpha = URL.format("alpha")
    pooled = {r["review_url"]: r["words"] for r in jobs.top_review_words(spark, root).collect()}
    assert pooled[alpha] == ["plot = 2", "great = 2", "cast\ngreatend = 1", "r&b = 1"]
    assert pooled[URL.format("beta")] == []
    per_source = {r["review_url"]: r["words"] for r in jobs.top_review_words_per_source(spark, root).collect()}
    assert per_source[alpha] == {"plot": 2, "great": 2, "cast": 1, "greatend": 1, "r&b": 1}
    assert per_source[URL.format("delta")] == {}


def test_review_page_lookup(spark, root):
    got = {r["review_url"]: (r["fetch_ok"], r["fetch_id"], r["attempts"])
           for r in jobs.review_page_lookup(spark, root).collect()}
    assert got == {URL.format("alpha"): (True, 2, 2), URL.format("beta"): (False, None, 1),
                   URL.format("delta"): (False, None, 1)}


def test_review_corpus_keeps_failed_pages(spark, root):
    corpus = {r["title"]: r["review_text"] for r in jobs.review_corpus_load(spark, root).collect()}
    assert corpus["Alpha"] == "the plot the plot great cast\ngreatend it's r&b - great"
    assert corpus["Beta, Inc."] is None
    # A rerun appends nothing: every pick is stored once.
    assert jobs.review_corpus_load(spark, root).count() == len(corpus)


def test_duplicate_groups(spark, root):
    groups = rows(jobs.catalog_duplicate_groups(spark, root).select("title", "copies"))
    assert groups == [("Alpha", 2)]
    groups = rows(jobs.listing_duplicate_groups(spark, root).select("title", "copies"))
    assert groups == [("Delta", 2)]


def test_film_summary(spark, root):
    got = {r["title"]: r for r in jobs.film_summary(spark, root).collect()}
    assert got["Alpha"]["listing_rows"] == 2 and got["Alpha"]["run_length"] == 130.0
    assert got["Alpha"]["genres"] == ["Crime", "Drama"]
    assert got["Gamma"]["in_listing"] is False and got["Gamma"]["listing_rows"] == 0
    assert got["Delta"]["in_catalog"] is False and got["Delta"]["rating"] == 6.0


def test_snapshot_conflicts(spark, root):
    assert rows(jobs.listing_snapshot_conflicts(spark, root)) == [("Alpha", 1994, 2, 2, 2, 2, 1)]


def test_csv_round_trip_keeps_text(spark, root):
    back = {r["title"]: r for r in jobs.catalog_csv_export(spark, root).collect()}
    assert back["Beta, Inc."]["stars"] == "Bob,Di O'Neil"
    assert back["Gamma"]["certificate"] is None and back["Gamma"]["rating"] is None
    assert back["Alpha"]["genre"] == "Drama,Crime"


def test_load_row_counts(spark, root):
    assert dict(rows(jobs.load_row_counts(spark, root))) == {
        "film_catalog": 5, "catalog": 3, "genre_listing": 5, "listing": 4, "pooled": 7,
        "review_pages": 4, "reviews": 3}


def test_full_reload_is_repeatable(spark, root):
    first = dict(rows(jobs.full_reload(spark, root)))
    # Partly stale state: an extra append, then a reload must discard it.
    jobs.review_corpus_load(spark, root)
    second = dict(rows(jobs.full_reload(spark, root)))
    assert first == second == dict(rows(jobs.load_row_counts(spark, root)))


def test_dashboard_refresh_answers_every_question(spark, root):
    for mode in ("pooled", "per_source"):
        got = {r["question"]: r["row_count"] for r in jobs.dashboard_refresh(spark, root, mode).collect()}
        assert len(got) == 19
        assert got["top_rated"] == 3 and got["all_films"] == 4


def test_mean_of_means_rounds_exact_ties(spark):
    """Per-film means 8.133.. and 8.166.. average to exactly 8.15, which rounds
    half-even to 8.2; summing binary floats would give 8.1499.. and 8.1."""
    from marquee.plans.reference_sql import GENRE_MEAN_RATING_SQL
    from tests.compare import run_duckdb
    from tests.fixtures import START

    # Made-up rows: two films of one genre, three ratings each.
    catalog = [
        ("A", "2000", None, "['G']", "8.1", None, None, "[]", "[]", "1", None),
        ("B", "2000", None, "['G']", "8.2", None, None, "[]", "[]", "1", None),
    ]
    listing = [
        ("A", "2000", None, "1h", "G; ", None, "8.1", "1", "1", URL.format("a"), "genres/G.csv", START),
        ("A", "2000", None, "1h", "G; ", None, "8.2", "2", "1", URL.format("a"), "genres/G.csv", START),
        ("B", "2000", None, "1h", "G; ", None, "8.2", "1", "1", URL.format("b"), "genres/G.csv", START),
        ("B", "2000", None, "1h", "G; ", None, "8.1", "2", "1", URL.format("b"), "genres/G.csv", START),
    ]
    tie_root = write_tables(spark, catalog=catalog, listing=listing, pages=[])
    assert rows(jobs.genre_mean_rating(spark, tie_root)) == [("G", 8.2)]
    assert run_duckdb(GENRE_MEAN_RATING_SQL, tie_root)[1] == [("G", 8.2)]


def test_dashboard_answers_equal_the_jobs(spark, root):
    from marquee.sources.store import TableStore

    jobs.dashboard_refresh(spark, root, "per_source")
    store = TableStore.for_inputs(spark, root)
    for name in ("top_rated", "decade_mean_rating", "weighted_rating", "genre_mean_rating"):
        direct = getattr(jobs, f"{name}_per_source")(spark, root)
        stored = store.read(f"answers_per_source/{name}")
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))


def test_review_words_from_stored_texts_equal_those_from_pages(spark):
    root = write_tables(spark)
    stored = FilmTables.from_dir(spark, root)
    stored.stored["reviews"] = questions.review_corpus(stored)
    for ask in (questions.top_review_words, questions.bottom_review_words):
        for mode in ("pooled", "per_source"):
            fresh = ask(FilmTables.from_dir(spark, root), mode).collect()
            assert ask(stored, mode).collect() == fresh


def test_bottom_review_words_values(spark):
    t = FilmTables.from_dir(spark, write_tables(spark))
    got = [(r.title, r.rating, r.words) for r in questions.bottom_review_words(t).collect()]
    # Only Alpha's page was fetched.
    assert [g[:2] for g in got] == [("Delta", 6.0), ("Beta, Inc.", 8.3), ("Alpha", 8.6)]
    assert got[0][2] == got[1][2] == []
    assert got[2][2][0] == "plot = 2"
    maps = {r.title: r.words for r in questions.bottom_review_words(t, "per_source").collect()}
    assert maps["Delta"] == {} and maps["Alpha"]["plot"] == 2


def test_votes_tied_at_the_maximum_all_appear(spark):
    tied = [(t, "1990", None, "['Drama']", "7.0", None, "d", "['Ann']", "['Bob']", v, None)
            for t, v in (("One", "500"), ("Two", "500"), ("Three", "499"))]
    got = jobs.most_voted_with_ties(spark, write_tables(spark, catalog=tied, listing=[])).collect()
    assert {r.title for r in got} == {"One", "Two"}


def test_decade_range_includes_its_first_and_last_year(spark):
    films = [(f"Y{y}", str(y), None, "['Drama']", "7.0", None, "d", "['Ann']", "['Bob']", "5", None)
             for y in (1909, 1910, 2029, 2030)]
    got = jobs.top_per_decade_range(spark, write_tables(spark, catalog=films, listing=[])).collect()
    assert {r.title for r in got} == {"Y1910", "Y2029"}
