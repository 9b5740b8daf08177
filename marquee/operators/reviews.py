"""Review pages: choosing each URL's fetch, extracting text, counting words.

The fetch log holds repeated attempts per URL, and one page may be fetched
over and over.  The chosen fetch of a URL is picked from the narrow columns
only (url, status, fetched_at, fetch_id) with a per-URL maximum, which Spark
combines map-side, so a hot URL never sends all its rows through the
shuffle.  The HTML of chosen fetches is then attached by a join on the
unique ``fetch_id``, which has no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.html_text import REVIEW_CLASS, REVIEW_TAG, review_text, single_reviews_column
from marquee.functions.text import SINGLE_SPACE, normalize, tokens
from marquee.operators.ranking import top_k

# The order of fetches of one URL: later ``fetched_at`` wins, then higher
# ``fetch_id``.  Both are packed into one exact decimal so that the per-URL
# maximum is a fixed-width aggregate Spark can combine in a hash table.
_ID_SPAN = 10 ** 20           # fetch_id + 2^63 is below this
_ID_OFFSET = 2 ** 63
_TIME_OFFSET = 3 * 10 ** 17   # makes microseconds of years 0001..9999 positive


def _big(value: int) -> Column:
    """An integer literal beyond the bigint range, as decimal(38,0)."""
    return F.lit(str(value)).cast("decimal(38,0)")


def fetch_order(fetched_at: Column, fetch_id: Column) -> Column:
    """decimal(38,0) that orders fetches by (fetched_at, fetch_id)."""
    micros = F.unix_micros(fetched_at).cast("decimal(38,0)") + _big(_TIME_OFFSET)
    ident = fetch_id.cast("decimal(38,0)") + _big(_ID_OFFSET)
    return (micros * _big(_ID_SPAN) + ident).cast("decimal(38,0)")


def fetched_at_of(order: Column) -> Column:
    """The fetched_at packed into a ``fetch_order`` value."""
    micros = F.floor(order / _big(_ID_SPAN)) - _big(_TIME_OFFSET)
    return F.timestamp_micros(micros.cast("bigint"))


def fetch_id_of(order: Column) -> Column:
    """The fetch_id packed into a ``fetch_order`` value."""
    return (F.pmod(order, _big(_ID_SPAN)) - _big(_ID_OFFSET)).cast("bigint")


def chosen_fetches(pages: DataFrame) -> DataFrame:
    """Per URL, the latest successful fetch and the number of attempts.

    Columns: url, fetch_id and fetched_at (NULL when no fetch succeeded), attempts.
    """
    narrow = pages.select("url", "status", "fetched_at", "fetch_id")
    ok = (F.col("status") == 200) & F.col("fetched_at").isNotNull() & F.col("fetch_id").isNotNull()
    agg = narrow.groupBy("url").agg(
        F.max(F.when(ok, fetch_order(F.col("fetched_at"), F.col("fetch_id")))).alias("best"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return agg.select("url", fetch_id_of(F.col("best")).alias("fetch_id"),
                      fetched_at_of(F.col("best")).alias("fetched_at"), "attempts")


def page_lookup(listing: DataFrame, pages: DataFrame) -> DataFrame:
    """For every distinct review URL of the listing: the chosen fetch and attempts."""
    urls = listing.select(F.col("review_url")).distinct()
    chosen = chosen_fetches(pages).withColumnRenamed("url", "review_url")
    joined = urls.join(chosen, "review_url", "left")
    return joined.select(
        "review_url",
        F.col("fetch_id").isNotNull().alias("fetch_ok"),
        "fetch_id",
        "fetched_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def extract_texts(pages: DataFrame, tag: str = REVIEW_TAG, cls: str = REVIEW_CLASS) -> DataFrame:
    """Review text of every successful fetch with a body: fetch_id, url, pieces, review_text."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    parsed = ok.select("fetch_id", "url", review_text(F.col("html"), tag, cls).alias("x"))
    return parsed.select("fetch_id", "url", F.col("x.pieces").alias("pieces"),
                         F.col("x.review_text").alias("review_text"))


def chosen_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Each URL's chosen fetch with its body: url, fetch_id, fetched_at, html.

    With ``urls`` (a ``url`` column) only those URLs are kept; the
    restriction applies to the narrow per-URL choice, so page bodies never
    pass through a shuffle keyed by URL.
    """
    chosen = (chosen_fetches(pages).where(F.col("fetch_id").isNotNull())
              .select("url", "fetch_id", "fetched_at"))
    if urls is not None:
        chosen = chosen.join(urls.select("url"), "url", "left_semi")
    # Bodies are dealt by the join's key, so that parsing runs in as many tasks as the join.
    bodies = pages.where(F.col("status") == 200).select("fetch_id", "html").repartition("fetch_id")
    return chosen.join(bodies, "fetch_id").select("url", "fetch_id", "fetched_at", "html")


def chosen_texts(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Normalized review text of each URL's chosen fetch: url, fetch_id, fetched_at, review_text."""
    text = review_text(F.col("html")).getField("review_text")
    return chosen_pages(pages, urls).select("url", "fetch_id", "fetched_at", normalize(text).alias("review_text"))


def user_reviews(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """One row per review of each URL's chosen page, numbered from 1 in the page's order.

    A part that is missing or can't be read is NULL; the text keeps case and punctuation.
    """
    single = chosen_pages(pages, urls).select(
        F.col("url").alias("review_url"), F.posexplode(single_reviews_column("html")).alias("place", "part"))
    part = F.col("part")
    date = F.when(part[2].rlike(r"^\d{1,2} [A-Za-z]+ \d{4}$"), F.try_to_timestamp(part[2], F.lit("d MMMM yyyy")).cast("date"))
    return single.select(
        "review_url",
        (F.col("place") + 1).alias("review_no"),
        F.regexp_extract(part[0], r"(\d+)\s*/10", 1).try_cast("int").alias("score"),
        part[1].alias("author"),
        date.alias("review_date"),
        part[3].alias("review_text"),
    )


def word_ratings(counts: DataFrame, listing: DataFrame) -> DataFrame:
    """Per word, the number of rated URLs whose page holds it and the mean of those URLs' mean ratings.

    ``counts`` has one row per review_url and word; ``listing`` one per clean listing row.
    """
    rated = listing.groupBy("review_url").agg(F.avg("rating").alias("rating")).where(F.col("rating").isNotNull())
    return (counts.join(rated, "review_url").groupBy("word")
                  .agg(F.count(F.lit(1)).alias("url_count"), F.avg("rating").alias("mean_rating")))


def rated_picks(listing: DataFrame, best: bool, k: int = 10) -> DataFrame:
    """The listing's ``k`` best or worst rated (title, year, rating, review_url) rows."""
    rows = listing.where(F.col("rating").isNotNull()).select(
        "title", "year", "rating", "review_url").distinct()
    rating = F.col("rating").desc() if best else F.col("rating").asc()
    return top_k(rows, k, [rating, F.col("title").asc(), F.col("year").asc(), F.col("review_url").asc()])


def review_corpus(listing: DataFrame, pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best and ``k`` worst rated picks with their texts; a row in both sets appears once."""
    picks = rated_picks(listing, True, k).unionByName(rated_picks(listing, False, k)).distinct()
    return pick_texts(picks, pages)


def pick_texts(picks: DataFrame, pages: DataFrame) -> DataFrame:
    """The picks with the normalized text of their chosen page; NULL text without a page.

    The picks are a few rows and broadcast, so only their pages are parsed.
    """
    urls = F.broadcast(picks.select(F.col("review_url").alias("url")).distinct())
    fetches = pages.join(urls, "url", "left_semi")
    chosen = (chosen_fetches(fetches).where(F.col("fetch_id").isNotNull())
              .select("url", "fetch_id"))
    bodies = fetches.where(F.col("status") == 200).select("fetch_id", "html")
    texts = chosen.join(bodies, "fetch_id").select(
        F.col("url").alias("review_url"),
        normalize(review_text(F.col("html")).getField("review_text")).alias("review_text"))
    return picks.join(texts, "review_url", "left").select(
        "title", "year", "rating", "review_url", "review_text")


def _counted_words(texts: DataFrame, key: list[str], split: str) -> DataFrame:
    """Per ``key`` the array ``words`` of (word, word_count, first_pos), counted within the row.

    A key has one text, or a few copies of it.  Sorting its tokens puts equal words next to each
    other, so a task holds the words of one text at a time, however many texts it reads.
    No array is empty.  Expand them with the outer functions: for the others Spark adds a filter
    that would sort the tokens again for every word.
    """
    whole = texts.groupBy(*key).agg(F.collect_list("review_text").alias("texts"))
    placed = F.transform("texts", lambda text: F.transform(
        tokens(text, split), lambda word, pos: F.struct(word.alias("word"), pos.alias("pos"))))
    found = whole.select(*key, F.sort_array(F.flatten(placed)).alias("found"))
    found = found.where(F.size("found") > 0)
    at = F.col("found")
    starts = F.filter(F.sequence(F.lit(0), F.size(at) - 1), lambda i: (i == 0) | (
        F.get(at, i)["word"] != F.get(at, i - 1)["word"]))
    runs = found.select(*key, "found", starts.alias("starts"))
    words = F.transform("starts", lambda start, nth: F.struct(
        F.get(at, start)["word"].alias("word"),
        (F.coalesce(F.get(F.col("starts"), nth + 1), F.size(at)) - start).cast("bigint").alias("word_count"),
        F.get(at, start)["pos"].alias("first_pos")))
    return runs.select(*key, words.alias("words"))


def word_counts(texts: DataFrame, key: list[str], split: str = SINGLE_SPACE) -> DataFrame:
    """Per ``key`` and word: word_count and first_pos (0-based, among kept tokens)."""
    return _counted_words(texts, key, split).select(*key, F.inline_outer("words"))


def top_words(texts: DataFrame, key: list[str], split: str = SINGLE_SPACE, k: int = 5) -> DataFrame:
    """Per ``key`` the ``k`` most frequent words, ties by earlier first position."""
    order = F.transform("words", lambda w: F.struct(
        (-w["word_count"]).alias("less"), w["first_pos"].alias("first_pos"), w["word"].alias("word")))
    best = _counted_words(texts, key, split).select(
        *key, F.posexplode_outer(F.slice(F.sort_array(order), 1, k)).alias("place", "best"))
    return best.select(*key, (F.col("place") + 1).alias("word_rank"), F.col("best.word").alias("word"),
                       (-F.col("best.less")).alias("word_count"))


def words_per_pick(picks: DataFrame, split: str, as_map: bool, k: int = 5) -> DataFrame:
    """The picks with their ``k`` top words: 'word = n' strings or a word-to-count map.

    Picks are bounded (at most 2 x 10 rows), so gathering five words per pick
    into one value is bounded too.
    """
    key = ["title", "year", "rating", "review_url"]
    best = top_words(picks, key, split, k)
    entry = F.struct(F.col("word_rank"), F.col("word"), F.col("word_count"))
    gathered = best.groupBy(*key).agg(F.sort_array(F.collect_list(entry)).alias("w"))
    if as_map:
        words = F.map_from_entries(F.transform("w", lambda e: F.struct(e["word"], e["word_count"])))
        empty = F.create_map().cast("map<string,bigint>")
    else:
        words = F.transform("w", lambda e: F.concat(e["word"], F.lit(" = "), e["word_count"].cast("string")))
        empty = F.array().cast("array<string>")
    joined = picks.join(gathered.select(*key, words.alias("words")), key, "left")
    # NULL-safe join keys: a pick's rating is never NULL and its URL never NULL.
    return joined.select(*key, F.coalesce(F.col("words"), empty).alias("words"))


def fetch_health(pages: DataFrame) -> DataFrame:
    """Fetch attempts per UTC day and HTTP status (NULL status: the request timed out)."""
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz")))
    return (pages.select(day.alias("day"), "status")
                 .groupBy("day", "status").agg(F.count(F.lit(1)).alias("attempts")))
