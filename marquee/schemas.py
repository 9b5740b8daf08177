"""Declared schemas of the raw inputs and column orders of the cleaned tables.

Raw tables are read with these schemas instead of inferring types: the
catalog and the listing arrive as text in every cell, exactly as the CSV
exports they come from.
"""

from pyspark.sql import types as T

FILM_KEY = ["title", "year"]

_RAW_CATALOG_COLUMNS = [
    "title", "year", "certificate", "genre", "rating", "metascore",
    "description", "director", "stars", "votes", "gross",
]

RAW_CATALOG = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in _RAW_CATALOG_COLUMNS]
)

_RAW_LISTING_TEXT_COLUMNS = [
    "name", "year", "movie_rated", "run_length", "genres", "release_date",
    "rating", "num_raters", "num_reviews", "review_url", "source_file",
]

RAW_LISTING = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in _RAW_LISTING_TEXT_COLUMNS]
    + [T.StructField("scraped_at", T.TimestampType(), True)]
)

# Per-genre listing files as delivered: without the two columns that describe the delivery.
LISTING_CSV = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in _RAW_LISTING_TEXT_COLUMNS if name != "source_file"]
)

RAW_REVIEW_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("html", T.StringType(), True),
])

RAW_SCHEMAS = {
    "film_catalog": RAW_CATALOG,
    "genre_listing": RAW_LISTING,
    "review_pages": RAW_REVIEW_PAGES,
}

CATALOG_COLUMNS = [
    "title", "year", "certificate", "genre", "rating", "metascore",
    "description", "director", "stars", "votes", "gross",
]

LISTING_COLUMNS = [
    "title", "year", "movie_rated", "run_length", "genre", "release_date",
    "rating", "num_raters", "num_reviews", "review_url",
]

POOLED_COLUMNS = CATALOG_COLUMNS + [
    "movie_rated", "run_length", "release_date", "num_raters", "num_reviews",
    "review_url", "source",
]

REVIEWS_COLUMNS = ["title", "year", "rating", "review_url", "review_text"]

CATALOG_CSV = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("certificate", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("metascore", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("director", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("votes", T.LongType()),
    T.StructField("gross", T.DoubleType()),
])
