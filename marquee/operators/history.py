"""How films' ratings and numbers of raters change between listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parse import parse_rating, parse_whole_number, parse_year
from marquee.operators.ranking import top_k_per_group

_DAY_SECONDS = 86_400
_FIRST_MONDAY = 4 * _DAY_SECONDS     # 1970-01-05


def rating_history(raw_listing: DataFrame) -> DataFrame:
    """One row per distinct snapshot of a film, numbered in scrape order.

    ``raters_gained`` compares with the film's snapshot before; it is NULL for the
    first one and where a count is missing.  Snapshots are numbered within a film's
    day, and the days' totals are carried on, so that a film with a large share of
    the listing is not sorted in one task.
    """
    snapshots = raw_listing.select(
        F.col("name").alias("title"),
        parse_year(F.col("year")).alias("year"),
        "scraped_at",
        parse_rating(F.col("rating")).alias("rating"),
        parse_whole_number(F.col("num_raters")).alias("num_raters"),
    ).where("title is not null and year is not null").distinct()
    # A missing scrape time comes before all others.
    day = F.coalesce(F.floor(F.unix_seconds("scraped_at") / _DAY_SECONDS), F.lit(-(2**62)))
    snapshots = snapshots.withColumn("day", day)

    film_day = ["title", "year", "day"]
    latest = F.max(F.struct("scraped_at", "num_raters", "rating")).getField("num_raters")
    days = snapshots.groupBy(*film_day).agg(F.count(F.lit(1)).alias("n"), latest.alias("last_raters"))
    by_day = Window.partitionBy("title", "year").orderBy("day")
    days = days.select(
        *film_day,
        (F.sum("n").over(by_day) - F.col("n")).alias("before"),
        F.lag("last_raters").over(by_day).alias("raters_before"),
    )

    inside = Window.partitionBy(*film_day).orderBy("scraped_at", "num_raters", "rating")
    place = F.row_number().over(inside)
    numbered = snapshots.select("*", place.alias("place"), F.lag("num_raters").over(inside).alias("previous"))
    previous = F.when(F.col("place") == 1, F.col("raters_before")).otherwise(F.col("previous"))
    return numbered.join(days, film_day).select(
        "title", "year", (F.col("before") + F.col("place")).cast("int").alias("snapshot_no"),
        "scraped_at", "rating", "num_raters", (F.col("num_raters") - previous).alias("raters_gained"),
    )


def trending_films(raw_listing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films that gained the most raters in each week of scraping, Monday to Sunday in UTC.

    A film's gain is its largest count by the end of the week less its largest before,
    so it counts in full in the week that first shows it.  Counts are reduced per film
    and week first; what is sorted per film grows with the weeks, not with the snapshots.
    """
    week = F.floor((F.unix_seconds("scraped_at") - _FIRST_MONDAY) / (7 * _DAY_SECONDS))
    weeks = raw_listing.select(
        F.col("name").alias("title"),
        parse_year(F.col("year")).alias("year"),
        week.alias("week"),
        parse_whole_number(F.col("num_raters")).alias("num_raters"),
    ).where("title is not null and year is not null and week is not null and num_raters is not null")
    weeks = weeks.groupBy("title", "year", "week").agg(F.max("num_raters").alias("most"))
    before = Window.partitionBy("title", "year").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    known = F.max("most").over(before)
    gains = weeks.select("title", "year", "week", (F.greatest("most", known) - known).alias("raters_gained"))
    start = F.date_add(F.lit("1970-01-05").cast("date"), (F.col("week") * 7).cast("int"))
    best = top_k_per_group(gains.where("raters_gained > 0"), ["week"], [F.desc("raters_gained"), F.asc("title"), F.asc("year")], k, "week_rank")
    return best.select(start.alias("week_start"), "week_rank", "title", "year", "raters_gained")
