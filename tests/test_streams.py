"""Streaming jobs: batches, late and repeated rows, and restarts.

Input files are built by the tests from made-up rows and dropped into a
source folder one after another, as list files arrive.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.operators.genres import films_per_genre
from marquee.schemas import RAW_CATALOG, RAW_LISTING, RAW_REVIEW_PAGES
from marquee.sources.store import TableStore
from marquee.streaming import jobs as streams
from tests.fixtures import CATALOG, LISTING, PAGE, START, URL


def _drop(spark, rows, schema, folder, name):
    """Write rows as one Parquet file and move it into the source folder."""
    staging = tempfile.mkdtemp(prefix="marquee-staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    (part,) = glob.glob(staging + "/out/part-*.parquet")
    os.rename(part, f"{folder}/{name}.parquet")


def _scratch_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="marquee-store-"))


def _rows(df):
    return sorted(tuple(map(repr, r)) for r in df.collect())


def test_listing_stream_equals_batch_load_after_restarts(spark):
    source = tempfile.mkdtemp(prefix="marquee-src-")
    store = _scratch_store(spark)
    late = LISTING[0][:-1] + (START - dt.timedelta(days=20),)   # arrives long after its time
    batches = [LISTING[:2], LISTING[2:] + [LISTING[0]], [late, LISTING[3]]]
    for i, batch in enumerate(batches):
        _drop(spark, batch, RAW_LISTING, source, f"part{i}")
        # Each run stops after what has arrived; the next run resumes.
        streams.load_listing_stream(spark, source, store, max_files=1)
    every = [r for b in batches for r in b]
    expected = cleaning.listing_clean(spark.createDataFrame(every, RAW_LISTING))
    assert _rows(streams.read_listing_table(store)) == _rows(expected)
    # A rerun with nothing new changes nothing.
    streams.load_listing_stream(spark, source, store)
    assert streams.read_listing_table(store).count() == expected.count()


def test_review_text_stream_keeps_latest_success(spark):
    source = tempfile.mkdtemp(prefix="marquee-src-")
    store = _scratch_store(spark)
    a, b = URL.format("a"), URL.format("b")
    first = [(1, a, 200, START, '<div class="text show-more__control">Old.</div>'),
             (2, b, 500, START, "err")]
    second = [(3, a, 200, START + dt.timedelta(days=2), PAGE),
              (4, b, 200, START + dt.timedelta(days=1), '<div class="text show-more__control">B!</div>')]
    # The older success of a arrives after the newer one.
    third = [(5, a, 200, START + dt.timedelta(days=1), '<div class="text show-more__control">Mid</div>'),
             (6, b, 429, START + dt.timedelta(days=3), None)]
    for i, batch in enumerate([first, second, third]):
        _drop(spark, batch, RAW_REVIEW_PAGES, source, f"part{i}")
        streams.load_review_text_stream(spark, source, store, max_files=1)
    got = {r["url"]: (r["fetch_id"], r["review_text"])
           for r in streams.read_review_text_table(store).collect()}
    assert got == {a: (3, "the plot the plot great cast\ngreatend it's r&b - great"), b: (4, "b")}


def test_replayed_review_batch_replaces_only_itself(spark):
    store = _scratch_store(spark)
    write = streams.write_latest_texts(store, "texts")
    a, b = URL.format("a"), URL.format("b")
    first = spark.createDataFrame([(1, a, 200, START, PAGE)], RAW_REVIEW_PAGES)
    second = spark.createDataFrame([(2, b, 200, START, PAGE), (3, b, 503, START, None)], RAW_REVIEW_PAGES)
    write(first, 0)
    write(second, 1)
    before = _rows(streams.read_review_text_table(store, "texts"))
    # A stop after the write but before the progress is kept makes Spark run the batch again.
    write(second, 1)
    write(spark.createDataFrame([(4, a, 500, START, None)], RAW_REVIEW_PAGES), 2)
    assert _rows(streams.read_review_text_table(store, "texts")) == before
    assert {r.url for r in streams.read_review_text_table(store, "texts").collect()} == {a, b}


def test_genre_count_stream_equals_batch_counts(spark):
    source = tempfile.mkdtemp(prefix="marquee-src-")
    store = _scratch_store(spark)
    catalog = cleaning.catalog_clean(spark.createDataFrame(CATALOG, RAW_CATALOG))
    for i, batch in enumerate([LISTING[:2], LISTING[2:], LISTING[1:3]]):
        _drop(spark, batch, RAW_LISTING, source, f"part{i}")
        streams.update_genre_counts_stream(spark, source, catalog, store, max_files=1)
    listing = cleaning.listing_clean(spark.createDataFrame(LISTING, RAW_LISTING))
    expected = films_per_genre(cleaning.pooled(catalog, listing))
    got = streams.genre_counts(catalog, store)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_genre_stream_keeps_each_film_and_genre_of_a_batch_once(spark):
    source, store = tempfile.mkdtemp(prefix="marquee-src-"), _scratch_store(spark)
    catalog = cleaning.catalog_clean(spark.createDataFrame(CATALOG, RAW_CATALOG))
    empty = [tuple(None for _ in LISTING[0])]
    _drop(spark, LISTING * 3 + empty, RAW_LISTING, source, "part0")
    query = streams.update_genre_counts_stream(spark, source, catalog, store)
    # The pairs are in the table alone, not also in a state store.
    assert query.recentProgress and not any(progress.stateOperators for progress in query.recentProgress)
    streams.update_genre_counts_stream(spark, source, catalog, store)  # finds nothing new
    kept = store.read("genre_counts_stream_listing_pairs")
    listing = cleaning.listing_clean(spark.createDataFrame(LISTING, RAW_LISTING))
    assert _rows(kept) == _rows(listing.select("title", "year", F.explode("genre").alias("genre")).distinct())
    expected = films_per_genre(cleaning.pooled(catalog, listing))
    assert _rows(streams.genre_counts(catalog, store)) == _rows(expected)


def test_review_text_stream_equals_batch_choice(spark, odd_dir):
    from marquee.operators.reviews import chosen_texts
    from marquee.sources.tables import read_raw, table_path

    store = _scratch_store(spark)
    streams.load_review_text_stream(spark, table_path(odd_dir, "review_pages"), store)
    got = streams.read_review_text_table(store)
    expected = chosen_texts(read_raw(spark, odd_dir, "review_pages"))
    assert _rows(got) == _rows(expected.select("url", "fetch_id", "fetched_at", "review_text"))
