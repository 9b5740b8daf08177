"""The clean listing merged from daily deliveries, and what each day brought.

A merge only appends: the delivery's distinct clean rows with their day, and the
days on which each film was seen.  Reading the tables keeps the earliest day of a
row, so a day may be merged twice, late or after a stop without changing anything,
and one merge may hold any number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.schemas import FILM_KEY, LISTING_COLUMNS
from marquee.sources.store import TableStore

_ROWS, _FILMS = "merged_listing", "merged_film_days"
_DAY = "scrape_date"


def _earliest() -> Column:
    return -F.unix_date(_DAY)


def merge_listing(raw_listing: DataFrame, store: TableStore) -> None:
    """Merge delivered snapshots, of one day or many, into the stored listing; those without a scrape time are left out."""
    seen = raw_listing.where(F.col("scraped_at").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86_400).cast("int"))
    rows = cleaning.listing_rows(seen, extra={_DAY: day}).groupBy(*LISTING_COLUMNS).agg(F.min(_DAY).alias(_DAY))
    store.append(rows, _ROWS, LISTING_COLUMNS, newest=_earliest())
    films = cleaning.listing_rows(seen, extra={_DAY: day}).select(*FILM_KEY, _DAY).distinct()
    store.append(films, _FILMS, [*FILM_KEY, _DAY])


def merged_listing(store: TableStore) -> DataFrame:
    """Every distinct clean row merged so far, with the day that first had it."""
    return store.read_latest(_ROWS, LISTING_COLUMNS, _earliest())


def merge_report(store: TableStore) -> DataFrame:
    """One row per day: films new, changed and unchanged that day, and rows that no earlier day had.

    A film is changed if an earlier day had it and the day has a new row for it.
    """
    new = merged_listing(store).groupBy(*FILM_KEY, _DAY).agg(F.count(F.lit(1)).alias("new_rows"))
    first = F.min(_DAY).over(Window.partitionBy(*FILM_KEY))
    films = store.read_latest(_FILMS, [*FILM_KEY, _DAY]).withColumn("first", first).join(new, [*FILM_KEY, _DAY], "left")
    is_new, has_rows = F.col("first") == F.col(_DAY), F.col("new_rows").isNotNull()
    return films.groupBy(_DAY).agg(
        F.count_if(is_new).alias("new_films"),
        F.count_if(~is_new & has_rows).alias("changed_films"),
        F.count_if(~is_new & ~has_rows).alias("unchanged_films"),
        F.coalesce(F.sum("new_rows"), F.lit(0)).alias("new_rows"),
    )
