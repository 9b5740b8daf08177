"""Single reviews, word ratings and trending films, on made-up pages and snapshots."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from marquee.functions.html_text import single_reviews
from marquee.plans import jobs
from marquee.schemas import RAW_LISTING
from marquee.operators.history import trending_films
from tests.fixtures import LISTING, START, URL, write_tables

REVIEW = '<div class="lister-item user-review">{}</div>'
SCORE = '<span class="rating-other-user-rating"><span>{}</span>/10</span>'
AUTHOR = '<span class="display-name-link"><a href="/u"> {} </a></span>'
DATE = '<span class="review-date">{}</span>'
TEXT = '<div class="text show-more__control"> {} </div>'


@pytest.mark.parametrize("html, reviews", [
    (None, []), ("", []), (TEXT.format("outside"), []),
    (REVIEW.format(SCORE.format(8) + AUTHOR.format("Ann &amp; Bo") + DATE.format("3 March 2014") + TEXT.format("So <b>good</b>.")),
     [["8/10", "Ann & Bo", "3 March 2014", "So good."]]),
    (REVIEW.format(TEXT.format("first") + TEXT.format("second")) + TEXT.format("outside") + REVIEW.format(""),
     [[None, None, None, "first"], [None, None, None, None]]),
    (f"<script>{REVIEW.format('x')}</script>" + REVIEW.replace('">', ' ad">').format("no"), []),
    (REVIEW.format(AUTHOR.format("outer") + REVIEW.format(AUTHOR.format("inner"))), [[None, "outer", None, None], [None, "inner", None, None]]),
])
def test_parts_belong_to_their_review(html, reviews):
    assert single_reviews(html) == reviews


def test_user_reviews_of_the_chosen_page(spark):
    full = REVIEW.format(SCORE.format(10) + AUTHOR.format("Ann") + DATE.format("28 December 2001") + TEXT.format("Great, GREAT!"))
    odd = REVIEW.format(SCORE.format("ten") + DATE.format("31 Smarch 2001") + TEXT.format(""))
    pages = [(1, URL.format("alpha"), 200, START, REVIEW.format(TEXT.format("old"))),
             (2, URL.format("alpha"), 200, START + dt.timedelta(days=1), full + odd),
             (3, URL.format("unlisted"), 200, START, full), (4, URL.format("beta"), 200, START, None)]
    root = write_tables(spark, pages=pages)
    got = [tuple(r) for r in jobs.user_reviews(spark, root).orderBy("review_no").collect()]
    assert got == [(URL.format("alpha"), 1, 10, "Ann", dt.date(2001, 12, 28), "Great, GREAT!"),
                   (URL.format("alpha"), 2, None, None, None, "")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_single_texts_join_to_the_page_text(spark, request, folder):
    """Every review div of the test pages lies in a review of its own."""
    root = request.getfixturevalue(folder)
    texts = defaultdict(list)
    for row in sorted(jobs.user_reviews(spark, root).collect(), key=lambda r: r.review_no):
        assert row.score is None or 1 <= row.score <= 10
        texts[row.review_url] += [row.review_text] if row.review_text is not None else []
    pages = {r.fetch_id: r.review_text for r in jobs.review_text_extract(spark, root).collect()}
    for page in jobs.review_page_lookup(spark, root).where("fetch_ok").collect():
        assert " ".join(texts[page.review_url]) == pages.get(page.fetch_id, "")


def test_word_ratings_equal_plain_means(spark, small_dir):
    rated = defaultdict(list)
    for row in jobs.listing_load(spark, small_dir).where("rating is not null").select("review_url", "rating").collect():
        rated[row.review_url].append(row.rating)
    words = defaultdict(list)
    for row in jobs.review_word_counts(spark, small_dir).collect():
        if row.review_url in rated:
            words[row.word].append(sum(rated[row.review_url]) / len(rated[row.review_url]))
    got = {r.word: (r.url_count, r.mean_rating) for r in jobs.word_ratings(spark, small_dir).collect()}
    assert got.keys() == words.keys()
    for word, ratings in words.items():
        assert got[word] == (len(ratings), pytest.approx(sum(ratings) / len(ratings)))


def test_gains_count_in_the_week_that_shows_them(spark):
    monday = dt.datetime(2026, 2, 2)

    def seen(title, days, raters):
        return (title, "1994", *LISTING[0][2:7], raters, *LISTING[0][8:-1], monday + dt.timedelta(days=days))

    rows = [seen("a", 15, "130"), seen("a", 0, "100"), seen("a", 6.99, "110"), seen("a", 7, "105"), seen("a", 15, "130"),  # arrives early
            seen("b", 1, "5"), seen("b", 8, "35"), seen("b", 9, None), seen("c", 1, "5"), seen("c", 20, "25"), seen("d", 20, "999")]
    got = [tuple(r) for r in trending_films(spark.createDataFrame(rows, RAW_LISTING)).orderBy("week_start", "week_rank").collect()]
    assert got == [(dt.date(2026, 2, 9), 1, "b", 1994, 30), (dt.date(2026, 2, 16), 1, "a", 1994, 20), (dt.date(2026, 2, 16), 2, "c", 1994, 20)]
