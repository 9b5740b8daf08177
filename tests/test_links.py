"""Actor chains, near title matches and the refetch queue on made-up rows, and actor chains against a plain search."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from marquee.plans import jobs
from tests.fixtures import CATALOG, LISTING, START, URL, write_tables


def _film(title, stars, year="1994"):
    literal = "[" + ", ".join(f"'{s}'" for s in stars) + "]" if stars is not None else None
    return (title, year, None, "['Drama']", "8.0", None, None, "['Dora']", literal, "1", None)


def test_chains_of_any_length_separate_groups_and_sole_stars(spark):
    chain = [_film(f"link {n}", [f"c{n}", f"c{n + 1}"]) for n in range(9)]
    films = [
        *(_film(f"hub {n}", ["Hub"]) for n in range(4)),        # alone in each film, but in the most
        _film("big", ["Hub", "c0", "Ann"]), _film("big", ["Ann", "Hub", "c0"]), _film("big", ["Hub", "c0", "Ann"]),
        *chain, _film("apart", ["x", "y"]), _film("sole", ["lonely"]), _film("same", ["twin", "twin"]),
        _film("case", ["hub", "z"]), _film("none", []), _film("null", None), _film("no year", ["Hub", "lost"], "I"),
    ]
    root = write_tables(spark, catalog=films)
    got = {r.actor: r.degrees for r in jobs.actor_separation(spark, root).collect()}
    far = {f"c{n}": n + 1 for n in range(10)}
    assert got == {"Hub": 0, "Ann": 1, **far, **dict.fromkeys(["x", "y", "lonely", "twin", "hub", "z"])}


def test_no_casts_give_no_rows(spark):
    assert jobs.actor_separation(spark, write_tables(spark, catalog=[_film("a", []), _film("b", None)])).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_separation_equals_a_plain_search(spark, request, folder):
    root = request.getfixturevalue(folder)
    casts = [r.stars for r in jobs.catalog_load(spark, root).select("stars").collect() if r.stars]
    counts = Counter(a for cast in casts for a in cast)
    start = min(counts, key=lambda a: (-counts[a], a))
    links = {a: set() for a in counts}
    for cast in casts:
        for a in cast:
            links[a].update(cast)
    degrees, waiting = {start: 0}, [start]
    for actor in waiting:
        for other in links[actor] - degrees.keys():
            degrees[other] = degrees[actor] + 1
            waiting.append(other)
    want = {a: degrees.get(a) for a in counts}
    assert {r.actor: r.degrees for r in jobs.actor_separation(spark, root).collect()} == want


def test_titles_match_without_case_and_white_space(spark):
    listed = ["Nico,Tide ", "NICO, tide", "No\u00a0break", "thin\u2009\u3000space", "Alpha", "Café", "Nico. Tide", "u\u001funit"]
    held = ["Nico, Tide", "nico,  TIDE", "Nobreak", "Thin space", "Alpha", "Café", "uunit"]
    listing = [(t, "1994", *LISTING[0][2:]) for t in listed for _ in range(2)] + [("NOBREAK", "1995", *LISTING[0][2:])]
    root = write_tables(spark, catalog=[_film(t, ["a"]) for t in held], listing=listing)
    got = sorted(map(tuple, jobs.near_title_matches(spark, root).collect()))
    assert got == sorted([
        ("Nico,Tide ", "Nico, Tide", 1994), ("Nico,Tide ", "nico,  TIDE", 1994),
        ("NICO, tide", "Nico, Tide", 1994), ("NICO, tide", "nico,  TIDE", 1994),
        ("No\u00a0break", "Nobreak", 1994), ("thin\u2009\u3000space", "Thin space", 1994),
    ])


def test_refetch_queue_compares_counts_as_of_the_last_fetch(spark):
    def seen(page, day, reviews, name="Film", year="1994"):
        return (name, year, *LISTING[0][2:8], reviews, URL.format(page), "genres/Drama.csv", START + dt.timedelta(days=day))

    def fetch(number, page, day, status=200):
        return (number, URL.format(page), status, START + dt.timedelta(days=day), None)

    listing = [
        seen("grown", 5, "12"), seen("grown", 0, "10"), seen("grown", 1, "9"),          # arrives late
        seen("same", 0, "10"), seen("same", 0, "10"), seen("same", 5, "10"),
        seen("later", 0, None), seen("later", 5, "7"), seen("later", 6, "8"),           # no count by the fetch
        seen("still", 0, None), seen("still", 5, "7"),
        seen("never", 0, None), seen("failed", 0, "3"), seen("exact", 2, "4"),
        seen("unusable", 0, "5", name=None), seen("unusable", 0, "5", year="II"),
    ]
    pages = [fetch(1, "grown", 2), fetch(2, "grown", 1), fetch(3, "grown", 9, 500), fetch(4, "same", 2), fetch(5, "later", 2),
             fetch(6, "still", 2), fetch(7, "failed", 2, 404), fetch(8, "exact", 2), fetch(9, "unlisted", 2)]
    root = write_tables(spark, listing=listing, pages=pages)
    got = {r.review_url: (r.last_fetched_at, r.num_reviews, r.reviews_at_fetch) for r in jobs.review_refetch_queue(spark, root).collect()}
    day2 = START + dt.timedelta(days=2)
    assert got == {URL.format("grown"): (day2, 12, 10), URL.format("later"): (day2, 8, 7),
                   URL.format("never"): (None, None, None), URL.format("failed"): (None, 3, None)}


def test_weighted_ratings_round_exact_ties(spark):
    """A mean of 2.05 and 1,000 votes weigh 6.15: a tie, though 2.05 * 3 is below it in binary."""
    def rated(title, rating, votes):
        return (title, "1994", None, None, rating, None, None, None, None, votes, None)

    films = [rated("even", "2.0", "1000"), rated("even", "2.1", "1000"), rated("odd", "2.2", "1000"), rated("odd", "2.3", "1000"),
             rated("one", "9.0", "1"), rated("plain", "8.0", "5")]
    root = write_tables(spark, catalog=films, listing=LISTING[:0])
    got = {r.title: r.weighted_rating for r in jobs.weighted_rating(spark, root).collect()}
    assert got == {"even": 6.2, "odd": 6.8, "one": 0.0, "plain": 5.6}
