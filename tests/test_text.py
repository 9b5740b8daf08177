"""Review text: HTML extraction, normalization, tokenizing and word counts."""

from __future__ import annotations

import re
import time
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.functions.html_text import extract_pieces, review_text_udf, single_reviews_column
from marquee.functions.text import ANY_WHITE_SPACE, SINGLE_SPACE, STOP_WORDS, normalize, tokens
from marquee.operators.reviews import word_counts
from marquee.plans import jobs
from tests import html_reference

REVIEW = '<div class="text show-more__control">{}</div>'


def test_stop_word_list():
    assert len(STOP_WORDS) == 46
    assert STOP_WORDS[0] == "-"
    assert len(set(STOP_WORDS)) == 46


@pytest.mark.parametrize("html, pieces", [
    (REVIEW.format(" a <b>b</b> "), ["a b"]),
    (REVIEW.format("x<br>y"), ["xy"]),
    (REVIEW.format("R&amp;B &quot;q&quot; &#39;s&#39;&nbsp;z"), ["R&B \"q\" 's' z"]),
    ('<div class="text show-more__control clickable">no</div>', []),
    ('<script>var t = "<div class=\\"text show-more__control\\">no</div>";</script>', []),
    ('<style>.text{}</style>' + REVIEW.format("yes"), ["yes"]),
    (REVIEW.format("outer <div>inner</div> tail"), ["outer inner tail"]),
    ('<!-- ' + REVIEW.format("comment") + ' -->', []),
    (REVIEW.format("") + REVIEW.format("two"), ["", "two"]),
    (REVIEW.format("unclosed <i>tag"), ["unclosed tag"]),
    ("<html><body>no reviews</body></html>", []),
])
def test_extract_pieces(html, pieces):
    assert extract_pieces(html) == pieces


def test_extract_none():
    assert extract_pieces(None) is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_scanner_matches_standard_parser(spark, data_dir, folder):
    """Every page of the test tables gives the same pieces as html.parser."""
    path = data_dir / folder / "review_pages.parquet"
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    pages = [r[0] for r in spark.read.parquet(str(path)).where("html IS NOT NULL").select("html").collect()]
    assert pages
    for page in pages:
        assert extract_pieces(page) == html_reference.extract_pieces(page)


@pytest.mark.parametrize("html", [
    '<DIV CLASS="text show-more__control">Upper</DIV>',
    "<div class='text show-more__control' id=x>single</div>",
    '<div title="a > b" class="text show-more__control">gt in value</div>',
    '<div class="text&#32;show-more__control">encoded</div>',
    '<div class="text show-more__control"/>after',
    '<div class="text show-more__control">a<script>x</script>b<style>y</style>c</div>',
    '<div class="text show-more__control">x</div ><div class="text show-more__control">y',
    '<div class="text show-more__control">1 < 2 &lt; 3 &amp</div>',
    '<div class="text show-more__control"><!-- c -->t<?pi?><!doctype x></div>',
])
def test_scanner_edge_cases_match_standard_parser(html):
    assert extract_pieces(html) == html_reference.extract_pieces(html)


def test_extract_job_counts_pieces(spark, small_dir):
    got = jobs.review_text_extract(spark, small_dir).collect()
    pages = spark.read.parquet(f"{small_dir}/review_pages.parquet").where(
        "status = 200 AND html IS NOT NULL").collect()
    assert len(got) == len(pages)
    by_id = {p["fetch_id"]: p["html"] for p in pages}
    for row in got:
        pieces = extract_pieces(by_id[row["fetch_id"]])
        assert row["pieces"] == len(pieces)
        assert row["review_text"] == " ".join(pieces)


def test_normalize_and_tokens(spark):
    df = spark.createDataFrame([("End.Start, THE (a) b! c\nd  e",)], "review_text string")
    out = df.select(normalize(F.col("review_text")).alias("t")).select(
        "t", tokens(F.col("t"), SINGLE_SPACE).alias("single"), tokens(F.col("t"), ANY_WHITE_SPACE).alias("any"))
    row = out.first()
    assert row["t"] == "endstart the a b c\nd  e"
    assert row["single"] == ["endstart", "b c\nd", "e"]
    assert row["any"] == ["endstart", "b", "c", "d", "e"]


def _brute_force_counts(text: str) -> dict[str, tuple[int, int]]:
    text = re.sub(r"[,;:()!?.]", "", text).lower()
    kept = [t for t in text.split(" ") if t and t not in STOP_WORDS]
    counts = Counter(kept)
    first = {}
    for i, t in enumerate(kept):
        first.setdefault(t, i)
    return {w: (c, first[w]) for w, c in counts.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_word_counts_match_brute_force(spark, request, folder):
    """review_word_counts against a plain Python count of each chosen page."""
    small_dir = request.getfixturevalue(folder)
    got = {}
    for r in jobs.review_word_counts(spark, small_dir).collect():
        got.setdefault(r["review_url"], {})[r["word"]] = (r["word_count"], r["first_pos"])
    pages = spark.read.parquet(f"{small_dir}/review_pages.parquet").collect()
    listing_urls = {r[0] for r in spark.read.parquet(f"{small_dir}/genre_listing.parquet")
                    .select("review_url").distinct().collect()}
    best = {}
    for p in pages:
        if p["status"] == 200 and p["url"] in listing_urls:
            key = (p["fetched_at"], p["fetch_id"])
            if p["url"] not in best or key > best[p["url"]][0]:
                best[p["url"]] = (key, p["html"])
    expected = {}
    for url, (_, html) in best.items():
        if html is None:
            continue
        counts = _brute_force_counts(" ".join(extract_pieces(html)))
        if counts:
            expected[url] = counts
    assert got == expected


def test_words_are_counted_within_their_text(spark, capsys):
    """Only texts are grouped, so a task's memory doesn't grow with the words it counts."""
    texts = spark.createDataFrame([("u", "b a b"), ("v", ""), ("w", None), ("u", "c b")], "url string, review_text string")
    counts = word_counts(texts, ["url"])
    counts.explain()
    plan = capsys.readouterr().out
    assert " HashAggregate" not in plan and plan.count("Exchange") == 1
    assert sorted(map(tuple, counts.collect())) == [("u", "b", 3, 0), ("u", "c", 1, 0)]


@pytest.mark.parametrize("query", [jobs.review_text_extract, jobs.film_top_words_all])
def test_pages_are_read_in_small_batches(spark, small_dir, monkeypatch, query):
    """Pages are read while the batch size holds, and the session's own setting comes back."""
    key, sizes = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(key)
    store = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda texts: sizes.append(int(spark.conf.get(key))) or store(texts))
    plan = query(spark, small_dir)._jdf.queryExecution().toString()
    assert sizes == [jobs.PAGES_PER_BATCH] and "ArrowEvalPython" not in plan
    assert spark.conf.get(key) == before


def test_top_words_all_are_ranked(spark, small_dir):
    counts = jobs.review_word_counts(spark, small_dir).collect()
    per_url = {}
    for r in counts:
        per_url.setdefault(r["review_url"], []).append((-r["word_count"], r["first_pos"], r["word"]))
    expected = set()
    for url, words in per_url.items():
        for rank, (neg, _, word) in enumerate(sorted(words)[:5], start=1):
            expected.add((url, rank, word, -neg))
    got = {tuple(r) for r in jobs.film_top_words_all(spark, small_dir).collect()}
    assert got == expected


def test_corpus_frequency_sums_counts(spark, small_dir):
    counts = jobs.review_word_counts(spark, small_dir).collect()
    expected: dict[str, list[int]] = {}
    for r in counts:
        e = expected.setdefault(r["word"], [0, 0])
        e[0] += r["word_count"]
        e[1] += 1
    got = {r["word"]: [r["word_count"], r["url_count"]] for r in jobs.corpus_word_frequency(spark, small_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("html, pieces", [
    (REVIEW.format("kept <a href='no end") + REVIEW.format("lost"), ["kept"]),
    (REVIEW.format("kept <!-- no end") + REVIEW.format("lost"), ["kept"]),
    (REVIEW.format("kept <script>no end"), ["kept"]),
    (REVIEW.format("it <b title=it's>is</b> so"), ["it is so"]),
    (REVIEW.format("a<!-->b<!--->c"), ["abc"]),
    ("<script>if (a<b && c=\"x) {}</script>" + REVIEW.format("after"), ["after"]),
    (REVIEW.format("a </> b </3 c> d"), ["a  b  d"]),
    ("<div a=1 class='text show-more__control' class=x>first class counts</div>", ["first class counts"]),
])
def test_malformed_markup_follows_the_html_standard(html, pieces):
    assert extract_pieces(html) == pieces


@pytest.mark.parametrize("part", [
    "<a ", "<!-- ", "<div class='", '<div class="', "<", "</", "<!", "<?", "<a b=", "<a b= ", "<div>", "</div>", "<script>",
    "<div class=x>y", "<a b='c'd=\"", "&", "&#", "<a  ", "=<a =", "<style", "<!--->", "--",
])
def test_a_megabyte_of_broken_markup_takes_under_a_second(part):
    """Made-up malformed pages: one unfinished piece of markup over and over."""
    for before in ("", '<div class="text show-more__control">'):
        page = before + part * (1_000_000 // len(part))
        began = time.perf_counter()
        extract_pieces(page)
        assert time.perf_counter() - began < 1


@pytest.mark.parametrize("column", [single_reviews_column, review_text_udf()])
def test_few_pages_of_a_batch_are_python_objects_at_once(column):
    # Made-up pages of one review each.
    page = '<div class="lister-item user-review"><div class="text show-more__control">' + "good " * 1000 + "</div></div>"
    batch = pa.array([page] * 5000)
    tracemalloc.start()
    try:
        assert len(column.func(batch)) == 5000
        assert tracemalloc.get_traced_memory()[1] < 5_000_000
    finally:
        tracemalloc.stop()
