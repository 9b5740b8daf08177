"""Cleaning of the raw catalog and listing, and the pooled table.

Cleaning is one projection of parse expressions followed by a filter and a
``distinct``.  Duplicates are removed after casting, so '9' and '9.0' rows
fall together.  ``distinct`` runs as a partial aggregation on every map task
before the shuffle, so repeated deliveries of a hot film collapse locally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parse import (
    parse_double,
    parse_genre_list,
    parse_list_literal,
    parse_rating,
    parse_run_length,
    parse_whole_number,
    parse_year,
)
from marquee.schemas import CATALOG_COLUMNS, LISTING_COLUMNS, POOLED_COLUMNS

# Reading of a listing run length: "pooled" counts a lone hours or minutes
# part ('2h' is 120); "per_source" needs both parts.
POOLED = "pooled"
PER_SOURCE = "per_source"
MODES = (POOLED, PER_SOURCE)


def check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def catalog_rows(raw: DataFrame) -> DataFrame:
    """Cleaned catalog rows, duplicates kept; rows with no title or year dropped."""
    c = F.col
    return raw.select(
        c("title"),
        parse_year(c("year")).alias("year"),
        c("certificate"),
        parse_list_literal(c("genre")).alias("genre"),
        parse_rating(c("rating")).alias("rating"),
        parse_double(c("metascore")).alias("metascore"),
        c("description"),
        parse_list_literal(c("director")).alias("director"),
        parse_list_literal(c("stars")).alias("stars"),
        parse_whole_number(c("votes")).alias("votes"),
        parse_double(c("gross")).alias("gross"),
    ).where(c("title").isNotNull() & c("year").isNotNull())


def catalog_clean(raw: DataFrame) -> DataFrame:
    """The clean catalog: one row per distinct cleaned row."""
    return catalog_rows(raw).distinct()


def listing_rows(raw: DataFrame, mode: str = POOLED, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Cleaned listing snapshots, duplicates kept, renamed to the catalog's names.

    ``source_file`` and ``scraped_at`` describe the delivery, not the film,
    and are not part of a cleaned row; ``extra`` adds columns made from them.
    """
    check_mode(mode)
    c = F.col
    return raw.select(
        c("name").alias("title"),
        parse_year(c("year")).alias("year"),
        c("movie_rated"),
        parse_run_length(c("run_length"), require_both=(mode == PER_SOURCE)).alias("run_length"),
        parse_genre_list(c("genres")).alias("genre"),
        c("release_date"),
        parse_rating(c("rating")).alias("rating"),
        parse_whole_number(c("num_raters")).alias("num_raters"),
        parse_whole_number(c("num_reviews")).alias("num_reviews"),
        c("review_url"),
        *(column.alias(name) for name, column in (extra or {}).items()),
    ).where(c("title").isNotNull() & c("year").isNotNull())


def listing_clean(raw: DataFrame, mode: str = POOLED) -> DataFrame:
    """The clean listing: one row per distinct cleaned snapshot."""
    return listing_rows(raw, mode).distinct()


def pooled(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Every clean catalog and listing row, tagged with its ``source``.

    Rows are not deduplicated across sources: a film in both appears once
    per catalog row and once per listing row.
    """
    tagged = catalog.select(*CATALOG_COLUMNS, F.lit("catalog").alias("source")).unionByName(
        listing.select(*LISTING_COLUMNS, F.lit("listing").alias("source")),
        allowMissingColumns=True,
    )
    return tagged.select(*POOLED_COLUMNS)


def row_digest(rows: DataFrame) -> list[Column]:
    """Two independent hashes (96 bits) of every column of a row.

    Hashing skips NULLs and runs array elements together, so the positions
    of NULL columns and the sizes of arrays are hashed as well: rows that
    differ in any column differ in their digest except by chance.
    """
    fields = rows.schema.fields
    nulls = F.array(*[F.col(f.name).isNull() for f in fields])
    sizes = [F.size(f.name) for f in fields if isinstance(f.dataType, T.ArrayType)]
    parts = [*(F.col(f.name) for f in fields), nulls, *sizes]
    return [F.xxhash64(*parts).alias("_row_a"), F.hash(*parts).alias("_row_b")]


def distinct_view(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``rows.distinct().select(*keep)``, with a shuffle only as wide as ``keep``.

    One output row per distinct full row: the deduplication groups by the
    kept columns and a digest of the whole row, so the other columns never
    cross the network.  Catalyst cannot prune columns below a ``distinct``
    of whole rows by itself.
    """
    keyed = rows.select(*keep, *row_digest(rows)).distinct()
    return keyed.drop("_row_a", "_row_b")


def duplicate_groups(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups of rows equal in all ``columns`` that hold two or more rows.

    NULL equals NULL and arrays compare element by element.  ``copies`` is
    the number of rows in the group.
    """
    return (rows.groupBy(*columns)
                .agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(*columns, "copies"))
