"""Small raw tables built by the tests, written as Parquet into a scratch folder.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from marquee.schemas import RAW_CATALOG, RAW_LISTING, RAW_REVIEW_PAGES

URL = "https://reviews.example/{}"
START = dt.datetime(2026, 2, 1, 12, 0, 0)

# Made-up catalog export lines: a repeated row, a title with a comma, an
# apostrophe inside a double-quoted name, an unrated film and a row whose
# year is not a number.
CATALOG = [
    ("Alpha", "1994", "R", "['Drama', 'Crime']", "8.0", "80", "d1", "['Ann']", "['Ann', 'Bob']", "1000", None),
    ("Alpha", "1994", "R", "['Drama', 'Crime']", "8.0", "80", "d1", "['Ann']", "['Ann', 'Bob']", "1000", None),
    ("Beta, Inc.", "1999", "PG", "['Drama']", "8.2", None, "d2", "['Ann', 'Cy']", "['Bob', \"Di O'Neil\"]", "100", "5"),
    ("Gamma", "2001", None, "['Crime']", None, None, "d3", "['Cy']", "['Bob']", "0", None),
    ("Junk", "I", None, "['Drama']", "5.0", None, "d4", "['Cy']", "['Ann']", "10", None),
]

# Made-up listing snapshots: two snapshots of Alpha, a whole-hour length, and
# the same Delta snapshot once as '6' and once as '6.0'.
LISTING = [
    ("Alpha", "1994", "R", "2h 10min", "Drama; Crime; ", "1 May 1994 (USA)", "8.6", "2000", "10", URL.format("alpha"), "genres/Drama.csv", START),
    ("Alpha", "1994", "R", "2h 10min", "Drama; ", "1 May 1994 (USA)", "8.6", "2003", "13", URL.format("alpha"), "genres/Drama.csv", START + dt.timedelta(days=3)),
    ("Beta, Inc.", "1999", "PG", "2h", "Drama; ", "1999 (USA)", "8.3", "90", "11", URL.format("beta"), "genres/Drama.csv", START),
    ("Delta", "2005", "Null", "1h 30min", "Western; Drama; ", "June 2005 (UK)", "6", "10000", "5", URL.format("delta"), "genres/Western.csv", START),
    ("Delta", "2005", "Null", "1h 30min", "Western; Drama; ", "June 2005 (UK)", "6.0", "10000", "5", URL.format("delta"), "genres/Drama.csv", START),
]

# A made-up review page: an ad, two review divs, a line break inside a
# review, bold text, an entity and a <br>.
PAGE = ('<div class="ad">skip</div><div class="text show-more__control"> The plot, the '
        '<b>PLOT</b>! Great cast\ngreat.<br>End </div><div class="text show-more__control">'
        "It's R&amp;B - great</div>")

PAGES = [
    (1, URL.format("alpha"), 503, START, "<html>busy</html>"),
    (2, URL.format("alpha"), 200, START + dt.timedelta(hours=1), PAGE),
    (3, URL.format("beta"), 404, START, "<html>gone</html>"),
    (4, URL.format("delta"), None, START, None),
]


def write_tables(spark, catalog=CATALOG, listing=LISTING, pages=PAGES) -> str:
    """Write the three raw tables into a new scratch folder and return it."""
    root = tempfile.mkdtemp(prefix="marquee-fixture-")
    spark.createDataFrame(catalog, RAW_CATALOG).coalesce(1).write.parquet(f"{root}/film_catalog.parquet")
    spark.createDataFrame(listing, RAW_LISTING).coalesce(1).write.parquet(f"{root}/genre_listing.parquet")
    spark.createDataFrame(pages, RAW_REVIEW_PAGES).coalesce(1).write.parquet(f"{root}/review_pages.parquet")
    return root
