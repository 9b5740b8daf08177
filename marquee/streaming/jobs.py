"""Structured Streaming jobs: the listing, review pages and genre counts kept current.

Each job reads its source folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder (so a restart resumes where the
last committed micro-batch ended, neither losing nor repeating rows) and
writes a stored table:

* ``load_listing_stream`` cleans snapshots and removes duplicates across
  batches with streaming deduplication on a SHA-256 digest of the cleaned
  row.  Late rows are always taken, so the deduplication state is never
  expired; it holds one digest per distinct row, in the RocksDB state store
  unless the session names another provider.
* ``load_review_text_stream`` appends each micro-batch once, under its own
  number, with the latest successful fetch of each URL; a replayed batch counts
  once.  Reading the table picks each URL's latest text over all batches, and
  the store merges the batches into one version every so often.
* ``update_genre_counts_stream`` appends each micro-batch's distinct films per
  genre once, under its own number.  Reading the counts takes each film and
  genre once over all batches and the fixed catalog.

``trigger_once=True`` (the default) processes what is available and stops,
which is how a scheduled job runs; ``False`` keeps the query running.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import cleaning
from marquee.operators.reviews import chosen_texts, fetch_order
from marquee.schemas import FILM_KEY, LISTING_COLUMNS, RAW_LISTING, RAW_REVIEW_PAGES
from marquee.sources.store import TableStore


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one Parquet file."""
    reader = spark.readStream.schema(schema)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        # A single file: its folder is the base path and a glob that matches
        # just the file is the pattern (a file source lists folders).
        folder, name = os.path.split(source)
        reader = reader.option("basePath", folder or ".")
        source = os.path.join(folder, name[: -len(".parquet")] + "[.]parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer, trigger_once: bool) -> StreamingQuery:
    """Start a query with the RocksDB state store unless the session chose a provider.

    The in-memory default holds all state on the heap; these jobs keep state
    for every distinct row.  A query records its provider in its checkpoint,
    so the session setting is restored right after the start.
    """
    current = spark.conf.get(_PROVIDER_KEY, _DEFAULT_PROVIDER)
    if current == _DEFAULT_PROVIDER:
        spark.conf.set(_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = writer.start()
    finally:
        spark.conf.set(_PROVIDER_KEY, current)
    if trigger_once:
        query.awaitTermination()
    return query


def row_digest(columns) -> F.Column:
    """SHA-256 of a row's values: a compact, collision-free deduplication key."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def load_listing_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    *,
    table: str = "listing_stream",
    trigger_once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Clean listing snapshots as they arrive and append each distinct row once."""
    raw = read_stream(spark, source, RAW_LISTING, max_files)
    rows = cleaning.listing_rows(raw).withColumn("_digest", row_digest(LISTING_COLUMNS))
    distinct = rows.dropDuplicates(["_digest"]).select(*LISTING_COLUMNS)
    query = (distinct.writeStream.format("parquet")
             .outputMode("append")
             .option("checkpointLocation", store.checkpoint_path(table))
             .option("path", store.path(table)))
    query = query.trigger(availableNow=True) if trigger_once else query
    return _start(spark, query, trigger_once)


def read_listing_table(store: TableStore, table: str = "listing_stream") -> DataFrame:
    """The clean listing as loaded so far."""
    return store.spark.read.parquet(store.path(table))


def _fetch_order() -> Column:
    return fetch_order(F.col("fetched_at"), F.col("fetch_id"))


def write_latest_texts(store: TableStore, table: str):
    """foreachBatch function: append a batch's latest text per URL under the batch's number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(chosen_texts(batch), table, ["url"], newest=_fetch_order(), number=batch_id)

    return write


def load_review_text_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    *,
    table: str = "review_text_batches",
    trigger_once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep, per URL, the normalized review text of its latest successful fetch."""
    raw = read_stream(spark, source, RAW_REVIEW_PAGES, max_files)
    query = (raw.writeStream.foreachBatch(write_latest_texts(store, table))
             .option("checkpointLocation", store.checkpoint_path(table)))
    query = query.trigger(availableNow=True) if trigger_once else query
    return _start(spark, query, trigger_once)


def read_review_text_table(store: TableStore, table: str = "review_text_batches") -> DataFrame:
    """The latest text of each URL over all batches: url, fetch_id, fetched_at, review_text."""
    return store.read_latest(table, ["url"], _fetch_order())


def catalog_genre_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (title, year, genre) of the clean catalog."""
    return catalog.select(*FILM_KEY, F.explode("genre").alias("genre")).distinct()


def update_genre_counts_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    store: TableStore,
    *,
    table: str = "genre_counts_stream",
    trigger_once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the distinct (film, genre) pairs of listing snapshots as they arrive; ``genre_counts`` counts them.

    ``catalog`` is the clean catalog, a fixed table; its pairs are stored once per start.
    """
    raw = read_stream(spark, source, RAW_LISTING, max_files)
    pairs = cleaning.listing_rows(raw).select(*FILM_KEY, F.explode("genre").alias("genre"))
    store.overwrite(catalog_genre_pairs(catalog), f"{table}_catalog_pairs")
    streamed = f"{table}_listing_pairs"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Made distinct before the shuffle: most snapshots repeat a film.
        store.append(batch.distinct(), streamed, [*FILM_KEY, "genre"], number=batch_id)

    query = (pairs.writeStream.foreachBatch(write)
             .option("checkpointLocation", store.checkpoint_path(streamed)))
    query = query.trigger(availableNow=True) if trigger_once else query
    return _start(spark, query, trigger_once)


def genre_counts(catalog: DataFrame, store: TableStore, table: str = "genre_counts_stream") -> DataFrame:
    """Distinct films per genre over the catalog and all listing snapshots streamed so far."""
    fixed, streamed = f"{table}_catalog_pairs", f"{table}_listing_pairs"
    pairs = store.read(fixed) if store.exists(fixed) else catalog_genre_pairs(catalog)
    if store.exists(streamed):
        pairs = pairs.unionByName(store.read(streamed)).distinct()
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("film_count"))
