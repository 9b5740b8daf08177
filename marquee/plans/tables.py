"""The cleaned tables every question is built from.

``FilmTables`` holds the raw inputs and derives the cleaned catalog, the
listing in both run-length readings, the pooled table and the listing-only
rows as lazy DataFrames.  Nothing runs until a caller acts on a result; a
caller that answers many questions can store the cleaned tables once
(``marquee.plans.loads``) and build ``FilmTables`` over the stored copies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, films
from marquee.operators.cleaning import PER_SOURCE, POOLED
from marquee.schemas import CATALOG_COLUMNS, FILM_KEY, LISTING_COLUMNS
from marquee.sources.tables import read_raw

_LISTING_TABLE = {POOLED: "listing", PER_SOURCE: "listing_per_source"}


class FilmTables:
    """Raw inputs, given as DataFrames or read on first use from a folder.

    Reading a table lists its files, which is slow for a large table on
    object storage, so a table a question never touches is never read.
    """

    def __init__(
        self,
        raw_catalog: DataFrame | None = None,
        raw_listing: DataFrame | None = None,
        raw_pages: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        root: str | None = None,
        stored: dict[str, DataFrame] | None = None,
    ):
        self._given = {"film_catalog": raw_catalog, "genre_listing": raw_listing,
                       "review_pages": raw_pages}
        self._spark = spark
        self._root = root
        self.stored = dict(stored or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "FilmTables":
        """Raw tables read, when first needed, from the Parquet files in ``root``."""
        return cls(spark=spark, root=root)

    def _raw(self, name: str) -> DataFrame:
        df = self._given[name]
        if df is None:
            if self._root is None:
                raise ValueError(f"no {name} table was given")
            df = read_raw(self._spark, self._root, name)
            self._given[name] = df
        return df

    @property
    def raw_catalog(self) -> DataFrame:
        return self._raw("film_catalog")

    @property
    def raw_listing(self) -> DataFrame:
        return self._raw("genre_listing")

    @property
    def raw_pages(self) -> DataFrame:
        return self._raw("review_pages")

    @cached_property
    def catalog(self) -> DataFrame:
        if "catalog" in self.stored:
            return self.stored["catalog"]
        return cleaning.catalog_clean(self.raw_catalog)

    def listing_for(self, mode: str) -> DataFrame:
        return self.listing if mode == POOLED else self.listing_per_source

    @cached_property
    def listing(self) -> DataFrame:
        if "listing" in self.stored:
            return self.stored["listing"]
        return cleaning.listing_clean(self.raw_listing, POOLED)

    @cached_property
    def listing_per_source(self) -> DataFrame:
        if "listing_per_source" in self.stored:
            return self.stored["listing_per_source"]
        return cleaning.listing_clean(self.raw_listing, PER_SOURCE)

    @cached_property
    def pooled(self) -> DataFrame:
        if "pooled" in self.stored:
            return self.stored["pooled"]
        return cleaning.pooled(self.catalog, self.listing)

    @cached_property
    def listing_only(self) -> DataFrame:
        return films.listing_only(self.listing, self.catalog_with_repeats(*FILM_KEY).distinct())

    # Views: the clean tables restricted to the columns a question reads.
    # Each keeps one row per distinct clean row, so row-weighted aggregates
    # over a view equal those over the full table.

    def catalog_view(self, *cols: str) -> DataFrame:
        if "catalog" in self.stored:
            return self.stored["catalog"].select(*cols)
        return cleaning.distinct_view(cleaning.catalog_rows(self.raw_catalog), cols)

    def listing_view(self, *cols: str, mode: str = POOLED) -> DataFrame:
        name = _LISTING_TABLE[mode]
        if name in self.stored:
            return self.stored[name].select(*cols)
        return cleaning.distinct_view(cleaning.listing_rows(self.raw_listing, mode), cols)

    def pooled_view(self, *cols: str) -> DataFrame:
        """Columns of the pooled table; ``source`` may be among them."""
        if "pooled" in self.stored:
            return self.stored["pooled"].select(*cols)
        own = [c for c in cols if c != "source"]
        cat = self.catalog_view(*[c for c in own if c in CATALOG_COLUMNS]).withColumn(
            "source", F.lit("catalog"))
        lst = self.listing_view(*[c for c in own if c in LISTING_COLUMNS]).withColumn(
            "source", F.lit("listing"))
        return cat.unionByName(lst, allowMissingColumns=True).select(*cols)

    def catalog_with_repeats(self, *cols: str) -> DataFrame:
        """Columns of every clean catalog row, repeated rows kept (or of the stored copy)."""
        if "catalog" in self.stored:
            return self.stored["catalog"].select(*cols)
        return cleaning.catalog_rows(self.raw_catalog).select(*cols)

    def listing_with_repeats(self, *cols: str) -> DataFrame:
        """Columns of every clean listing row, repeated rows kept (or of the stored copy)."""
        if "listing" in self.stored:
            return self.stored["listing"].select(*cols)
        return cleaning.listing_rows(self.raw_listing).select(*cols)

    def rows_with_repeats(self, *cols: str) -> DataFrame:
        """Columns of every clean catalog and listing row, repeated rows kept.

        For set-like results (distinct keys, sketches) where removing
        repeats first would only add a shuffle.
        """
        return self.catalog_with_repeats(*cols).unionByName(self.listing_with_repeats(*cols))

    @property
    def pages(self) -> DataFrame:
        return self.raw_pages
