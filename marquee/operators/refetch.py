"""Which review pages the scraper should fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parse import parse_whole_number, parse_year
from marquee.operators.reviews import chosen_fetches

# One film may fill a large share of the listing: its snapshots are dealt over this many groups.
SPREAD = 16


def refetch_queue(raw_listing: DataFrame, pages: DataFrame) -> DataFrame:
    """Review URLs never fetched with success, or with more reviews listed than at their last such fetch.

    ``reviews_at_fetch`` is the largest count in a snapshot taken by then or, if those
    have none, the smallest in a later one.  Snapshots without a usable title and year
    don't count, nor do pages that no snapshot points to.
    """
    snapshots = raw_listing.where(F.col("name").isNotNull() & parse_year(F.col("year")).isNotNull()).select(
        "review_url", "scraped_at", parse_whole_number(F.col("num_reviews")).alias("num_reviews"))
    group = F.pmod(F.xxhash64("scraped_at"), F.lit(SPREAD)).cast("int")
    counts = (snapshots.groupBy("review_url", "scraped_at")
              .agg(F.max("num_reviews").alias("most"), F.min("num_reviews").alias("least"))
              .withColumn("group", group))
    fetched = chosen_fetches(pages).where(F.col("fetched_at").isNotNull()).select(
        F.col("url").alias("review_url"), F.col("fetched_at").alias("last_fetched_at"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("group"))
    by_then = F.coalesce(F.col("scraped_at") <= F.col("last_fetched_at"), F.lit(False))
    known = counts.join(fetched, ["review_url", "group"], "left")
    parts = known.groupBy("review_url", "group").agg(
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("most").alias("most"),
        F.max(F.when(by_then, F.col("most"))).alias("before"),
        F.min(F.when(~by_then, F.col("least"))).alias("after"))
    per_url = parts.groupBy("review_url").agg(
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("most").alias("num_reviews"),
        F.coalesce(F.max("before"), F.min("after")).alias("reviews"))
    at_fetch = F.when(F.col("last_fetched_at").isNotNull(), F.col("reviews"))
    return (per_url.select("review_url", "last_fetched_at", "num_reviews", at_fetch.alias("reviews_at_fetch"))
                   .where(F.col("last_fetched_at").isNull() | (F.col("num_reviews") > F.col("reviews_at_fetch"))))
