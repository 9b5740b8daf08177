"""marquee: film catalog and review analytics on Spark.

The library cleans a raw film catalog, per-genre film listings and fetched
review pages, reconciles films across the two catalog sources by exact
(title, year), and answers the dashboard questions (rankings, genre and
decade statistics, cast statistics, review word frequencies) as lazy
DataFrames.  Every question exists in two readings: ``pooled`` (all rows of
both sources pooled per film) and ``per_source`` (each source reduced on its
own, then paired per film).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
