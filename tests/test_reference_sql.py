"""Every job with reference SQL returns the same rows as the SQL run in DuckDB.

Run on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from marquee.plans import jobs
from marquee.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, run_duckdb, spark_rows

# Jobs whose rows come back in a promised order.
ORDERED = {
    "top_rated", "top_rated_per_source", "bottom_rated", "bottom_rated_per_source",
    "weighted_rating", "weighted_rating_per_source", "top_per_decade", "top_actors",
    "top_film_actors", "top_film_actors_per_source", "director_actor_pairs",
    "genre_mean_runtime", "genre_mean_runtime_per_source", "decade_max_rating",
    "decade_max_rating_per_source", "decade_mean_rating", "decade_mean_rating_per_source",
}

BATCH = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


@pytest.mark.parametrize("name", BATCH)
def test_small_scale(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(spark_rows(df), run_duckdb(REFERENCE_SQL[name], small_dir),
                     ordered=name in ORDERED)


@pytest.mark.parametrize("name", BATCH)
def test_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), run_duckdb(REFERENCE_SQL[name], odd_dir),
                     ordered=name in ORDERED)
