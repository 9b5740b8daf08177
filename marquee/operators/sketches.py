"""Estimates with bounded error that stay cheap on very large inputs.

* Distinct films per genre and across both sources use Theta sketches
  (``theta_sketch_agg``).  A sketch is exact while it holds fewer distinct
  items than its nominal size and otherwise has a relative standard error
  near 1/sqrt(nominal size).  Sketches merge map-side, so each task sends
  one small sketch per genre through the shuffle, however many rows or
  repeated snapshots a genre holds.
* Frequent review words use Spark's frequent-items sketch (``approx_top_k``).
  It never counts too low, and too high by at most a small share of all words.
  Each task sends one sketch of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import SINGLE_SPACE, tokens
from marquee.schemas import FILM_KEY

# Nominal sizes: 2^14 keeps each per-genre count exact up to 16,384 films
# and within 5% (over six standard errors) beyond; 2^16 keeps the total
# film count within 2% (five standard errors).
GENRE_SKETCH_LG = 14
TOTAL_SKETCH_LG = 16


def _film_hash():
    return F.xxhash64(*FILM_KEY)


def films_per_genre_estimate(pooled_rows: DataFrame, lg_nom_entries: int = GENRE_SKETCH_LG) -> DataFrame:
    """Estimated distinct films per genre (exact genres, estimated counts).

    Repeated rows do not change a sketch, so ``pooled_rows`` may keep them.
    """
    occ = pooled_rows.select(_film_hash().alias("film"), F.explode("genre").alias("genre"))
    agg = occ.groupBy("genre").agg(F.theta_sketch_agg("film", lg_nom_entries).alias("sketch"))
    return agg.select("genre", F.theta_sketch_estimate("sketch").cast("bigint").alias("film_count"))


def film_count_estimate(keys: DataFrame, lg_nom_entries: int = TOTAL_SKETCH_LG) -> DataFrame:
    """Estimated number of distinct (title, year) films among ``keys``, as one row.

    Repeated keys do not change a sketch, so rows need no deduplication.
    """
    agg = keys.agg(F.theta_sketch_agg(_film_hash(), lg_nom_entries).alias("sketch"))
    return agg.select(F.theta_sketch_estimate("sketch").cast("bigint").alias("film_count"))


def frequent_words(texts: DataFrame, k: int = 100, error: float = 0.001) -> DataFrame:
    """The ``k`` most frequent words of ``review_text`` with estimated counts.

    Each estimate e(w) satisfies c(w) <= e(w) <= c(w) + error * N, where N
    is the number of counted words; rows are ordered by estimate, then word.

    The sketch tracks far more words than the error asks for: it leaves out words
    that might not be frequent, so where tens of thousands of words are about
    equally frequent there may be fewer than ``k`` rows.
    """
    tracked = min(max(math.ceil(100 / error), 100 * k), 1_000_000)
    words = texts.select(F.explode(tokens(F.col("review_text"), SINGLE_SPACE)).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")).select(F.inline("top"))
    return top.select(F.col("item").alias("word"), F.col("count").alias("word_count")).orderBy(F.desc("word_count"), "word")
