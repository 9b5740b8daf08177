"""Per-film reconciliation of the catalog and the listing.

A film is an exact ``(title, year)`` pair.  Film-level aggregates group the
pooled rows once by that key; every aggregate used is algebraic (sum, count,
max), so map-side partial aggregation reduces a film that fills a large
share of the listing to one row per map task before the shuffle.

Two readings exist:

* pooled: one value per film over all its rows of both sources;
* per source: each source is reduced on its own and the results are paired
  per film, so a film with several distinct values has several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.exact import (
    HALF_EVEN,
    HALF_UP,
    from_tenths,
    mean_tenths,
    round_ratio,
    tenths,
)
from marquee.schemas import FILM_KEY


def film_presence(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per film of either source with ``in_catalog`` and ``in_listing``."""
    keys = catalog.select(*FILM_KEY, F.lit(True).alias("c"), F.lit(False).alias("l")).unionByName(
        listing.select(*FILM_KEY, F.lit(False).alias("c"), F.lit(True).alias("l"))
    )
    return keys.groupBy(*FILM_KEY).agg(
        F.max("c").alias("in_catalog"), F.max("l").alias("in_listing")
    )


def all_films(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Every distinct film of either source."""
    return catalog.select(*FILM_KEY).unionByName(listing.select(*FILM_KEY)).distinct()


def common_films(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Films present in both sources."""
    return (film_presence(catalog, listing)
            .where(F.col("in_catalog") & F.col("in_listing"))
            .select(*FILM_KEY))


def listing_only(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listing rows of films the catalog does not hold, all their snapshots kept.

    The anti join shuffles listing rows by film; adaptive execution splits
    the partition of a film that fills a large share of the listing.
    """
    return listing.join(catalog.select(*FILM_KEY), FILM_KEY, "left_anti")


def film_ratings(pooled_rows: DataFrame) -> DataFrame:
    """One rating per film: the mean over all its pooled rows.

    ``rating`` is rounded half-even from the exact mean; ``rating_mean`` is
    the unrounded mean.  Both are NULL when the film has no rating.
    """
    t = tenths(F.col("rating"))
    agg = pooled_rows.groupBy(*FILM_KEY).agg(
        F.sum(t).alias("s"), F.count(t).alias("n")
    )
    return agg.select(
        *FILM_KEY,
        mean_tenths(F.col("s"), F.col("n"), HALF_EVEN).alias("rating"),
        F.when(F.col("n") > 0, F.col("s") / (F.col("n") * 10.0)).alias("rating_mean"),
    )


def film_ratings_per_source(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Every distinct catalog rating of a film paired with every distinct listing rating.

    The pair's mean is rounded half-up; a film in one source only gets one
    row per rating there.  A NULL rating is a value of its own for pairing.
    """
    cat = catalog.select(*FILM_KEY, tenths(F.col("rating")).alias("a")).distinct()
    lst = listing.select(*FILM_KEY, tenths(F.col("rating")).alias("b")).distinct()
    pairs = cat.join(lst, FILM_KEY, "full_outer")
    both = round_ratio(F.col("a") + F.col("b"), F.lit(2), HALF_UP)
    return pairs.select(
        *FILM_KEY, from_tenths(F.coalesce(both, F.col("a"), F.col("b"))).alias("rating")
    )


def film_rating_and_votes(pooled_rows: DataFrame) -> DataFrame:
    """``film_ratings`` and ``film_votes`` from one grouping of the pooled rows.

    ``tenths`` and ``ratings`` are the sum and number of the film's ratings.
    """
    t = tenths(F.col("rating"))
    agg = pooled_rows.groupBy(*FILM_KEY).agg(
        F.sum(t).alias("s"), F.count(t).alias("n"),
        F.max("votes").alias("v"), F.max("num_raters").alias("r"),
    )
    return agg.select(
        *FILM_KEY,
        mean_tenths(F.col("s"), F.col("n"), HALF_EVEN).alias("rating"),
        F.when(F.col("n") > 0, F.col("s") / (F.col("n") * 10.0)).alias("rating_mean"),
        F.greatest("v", "r").alias("votes"),
        F.col("s").alias("tenths"), F.col("n").alias("ratings"),
    )


def film_votes(pooled_rows: DataFrame) -> DataFrame:
    """One vote count per film: the largest catalog votes or listing rater count."""
    agg = pooled_rows.groupBy(*FILM_KEY).agg(
        F.max("votes").alias("v"), F.max("num_raters").alias("r")
    )
    return agg.select(*FILM_KEY, F.greatest("v", "r").alias("votes"))


def film_votes_per_source(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Each distinct catalog vote count of a film against its truncated mean rater count.

    The larger of the two is kept, skipping a missing side.
    """
    cat = catalog.select(*FILM_KEY, F.col("votes").alias("v")).distinct()
    raters = listing.groupBy(*FILM_KEY).agg(
        F.sum("num_raters").alias("s"), F.count("num_raters").alias("n")
    )
    # Mean truncated toward zero: the sign times the floor of |s| / n.
    mean = raters.select(
        *FILM_KEY,
        F.when(
            F.col("n") > 0,
            F.signum("s").cast("bigint")
            * ((F.abs("s") - F.pmod(F.abs("s"), F.col("n"))).cast("decimal(20,0)")
               / F.col("n").cast("decimal(20,0)")).cast("bigint"),
        ).alias("m"),
    )
    pairs = cat.join(mean, FILM_KEY, "full_outer")
    return pairs.select(*FILM_KEY, F.greatest("v", "m").alias("votes"))


def film_summary(pooled_rows: DataFrame) -> DataFrame:
    """One reconciled row per film, computed in a single grouping of the pooled rows.

    Presence in each source, the rounded pooled rating, the largest vote
    count, the number of listing rows, the rounded mean run length and the
    distinct genres in code-point order.
    """
    is_listing = F.col("source") == "listing"
    t = tenths(F.col("rating"))
    agg = pooled_rows.groupBy(*FILM_KEY).agg(
        F.max(F.col("source") == "catalog").alias("in_catalog"),
        F.max(is_listing).alias("in_listing"),
        F.sum(t).alias("rs"),
        F.count(t).alias("rn"),
        F.greatest(F.max("votes"), F.max("num_raters")).alias("votes"),
        F.count(F.when(is_listing, F.lit(1))).alias("listing_rows"),
        F.sum("run_length").alias("ls"),
        F.count("run_length").alias("ln"),
        # A set of whole genre arrays stays small per film, even for a film
        # with many snapshots; it is flattened after the shuffle.
        F.collect_set("genre").alias("genre_sets"),
    )
    return agg.select(
        *FILM_KEY,
        "in_catalog",
        "in_listing",
        mean_tenths(F.col("rs"), F.col("rn"), HALF_EVEN).alias("rating"),
        "votes",
        "listing_rows",
        mean_tenths(F.col("ls") * 10, F.col("ln"), HALF_EVEN).alias("run_length"),
        F.array_sort(F.array_distinct(F.flatten("genre_sets"))).alias("genres"),
    )


def snapshot_conflicts(listing: DataFrame) -> DataFrame:
    """Films with more than one distinct listing snapshot, and how many values each measure takes."""
    agg = listing.groupBy(*FILM_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("num_raters").alias("num_raters_values"),
        F.count_distinct("genre").alias("genre_values"),
        F.count_distinct("num_reviews").alias("num_reviews_values"),
        F.count_distinct("rating").alias("rating_values"),
    )
    return agg.where(F.col("rows") > 1)
