"""Load jobs: clean the raw tables and keep them as stored Parquet tables.

Each load replaces its table in one step, so a rerun, or a run after one that
stopped midway, leaves exactly the rows of one clean run.  The review corpus is
the one table that grows by appends; a pick that comes again replaces its row.  Stored tables also cut the lineage: questions answered over
them start from the Parquet files, not from the raw text.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, rejects, reviews
from marquee.operators.cleaning import PER_SOURCE, POOLED
from marquee.plans.tables import FilmTables
from marquee.schemas import CATALOG_CSV, REVIEWS_COLUMNS
from marquee.sources.store import TableStore
from marquee.sources.tables import (
    BAD_RECORD,
    SOURCE_PATH,
    cell_count,
    read_csv,
    read_listing_csv,
    read_raw,
    write_csv,
)

log = logging.getLogger(__name__)

REVIEW_KEY = ["title", "year", "rating", "review_url"]

LISTING_TABLE = {POOLED: "listing", PER_SOURCE: "listing_per_source"}


def _report(stage: str, df: DataFrame) -> DataFrame:
    log.info("%s: %d rows", stage, df.count())
    return df


def load_catalog(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    raw = read_raw(spark, root, "film_catalog")
    stored = store.overwrite(cleaning.catalog_clean(raw), "catalog")
    _report("film_catalog", raw)
    return _report("catalog", stored)


def load_listing(spark: SparkSession, root: str, store: TableStore, mode: str = POOLED) -> DataFrame:
    raw = read_raw(spark, root, "genre_listing")
    stored = store.overwrite(cleaning.listing_clean(raw, mode), LISTING_TABLE[mode])
    _report("genre_listing", raw)
    return _report(LISTING_TABLE[mode], stored)


def load_listing_csv(paths: str | Sequence[str], store: TableStore) -> DataFrame:
    """Replace the stored clean listing with the good records of delivered CSV files.

    Bad records go to the stored table ``listing_quarantine`` as often as they are
    delivered: source_path, cell_count, name, year (the first two cells) and record
    (the raw text).
    """
    # Stored first: files with line breaks inside cells are slow to parse, and both tables need them.
    records = store.overwrite(read_listing_csv(store.spark, paths), "listing_records")
    bad = records.where(F.col(BAD_RECORD).isNotNull())
    quarantine = bad.select(SOURCE_PATH, cell_count(F.col(BAD_RECORD)).alias("cell_count"), "name", "year",
                            F.col(BAD_RECORD).alias("record"))
    _report("listing_quarantine", store.overwrite(quarantine, "listing_quarantine"))
    good = _report("good records", records.where(F.col(BAD_RECORD).isNull()))
    return _report("listing", store.overwrite(cleaning.listing_clean(good), LISTING_TABLE[POOLED]))


def load_rejects(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Report every unreadable text of the raw tables and store the rows that the loads drop."""
    raw = {"catalog": read_raw(spark, root, "film_catalog"), "listing": read_raw(spark, root, "genre_listing")}
    dropped = [rejects.dropped_rows(df, source) for source, df in raw.items()]
    store.overwrite(dropped[0].unionByName(dropped[1], allowMissingColumns=True), "quarantine")
    unreadable = [rejects.unreadable_cells(df, source) for source, df in raw.items()]
    return unreadable[0].unionByName(unreadable[1])


def load_pooled(store: TableStore) -> DataFrame:
    """The pooled table from the stored clean catalog and listing."""
    pooled = cleaning.pooled(store.read("catalog"), store.read("listing"))
    return _report("pooled", store.overwrite(pooled, "pooled"))


def load_reviews(
    spark: SparkSession, root: str, store: TableStore, *, replace: bool = False, k: int = 10
) -> DataFrame:
    """Append the texts of the current review corpus picks to the stored reviews and return them.

    Picks and pages come from the raw tables, so a changed listing or a later
    fetch shows at once.  A pick that is stored already is replaced by its new
    row, so a rerun stores each pick once; ``stored_reviews`` reads them all.
    ``replace=True`` drops the earlier ones.
    """
    listing = cleaning.listing_clean(read_raw(spark, root, "genre_listing"))
    corpus = reviews.review_corpus(listing, read_raw(spark, root, "review_pages"), k)
    current = store.overwrite(corpus.select(*REVIEWS_COLUMNS), "reviews_current")
    if replace:
        store.overwrite(current, "reviews")
    else:
        store.append(current, "reviews", REVIEW_KEY)
    _report("reviews", stored_reviews(store))
    return current


def stored_reviews(store: TableStore) -> DataFrame:
    """Every pick of all review corpus loads, with its latest text."""
    return store.read_latest("reviews", REVIEW_KEY)


def stored_tables(store: TableStore, spark: SparkSession, root: str) -> FilmTables:
    """``FilmTables`` over the stored clean tables (raw pages for the review questions)."""
    stored = {name: store.read(name)
              for name in ("catalog", "listing", "listing_per_source", "pooled")
              if store.exists(name)}
    return FilmTables(spark=spark, root=root, stored=stored)


def row_counts(pairs: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (stage, table): the table's row count, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
             for stage, df in pairs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_reload(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Rebuild every stored table from the raw inputs and report their row counts."""
    load_catalog(spark, root, store)
    load_listing(spark, root, store, POOLED)
    load_listing(spark, root, store, PER_SOURCE)
    load_pooled(store)
    load_reviews(spark, root, store, replace=True)
    return row_counts([
        ("film_catalog", read_raw(spark, root, "film_catalog")),
        ("catalog", store.read("catalog")),
        ("genre_listing", read_raw(spark, root, "genre_listing")),
        ("listing", store.read("listing")),
        ("pooled", store.read("pooled")),
        ("review_pages", read_raw(spark, root, "review_pages")),
        ("reviews", stored_reviews(store)),
    ])


def export_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write the clean catalog as CSV with a header, list cells joined by ','."""
    flat = catalog.select(
        "title", "year", "certificate", F.array_join("genre", ",").alias("genre"),
        "rating", "metascore", "description",
        F.array_join("director", ",").alias("director"),
        F.array_join("stars", ",").alias("stars"), "votes", "gross",
    )
    write_csv(flat, path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, f"{path}/*.csv", CATALOG_CSV)
