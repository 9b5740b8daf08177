"""Order-insensitive and ordered comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("film_catalog", "genre_listing", "review_pages")


def run_duckdb(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        # Spark returns naive local times, DuckDB aware ones: compare instants in UTC.
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, duck_result, ordered: bool = False) -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [_norm(r) for r in s_rows]
    d = [_norm(r) for r in d_rows]
    if ordered:
        assert s == d
        return
    sc, dc = Counter(s), Counter(d)
    only_s = list((sc - dc).elements())[:5]
    only_d = list((dc - sc).elements())[:5]
    assert sc == dc, f"{len(s)} vs {len(d)} rows; only in spark: {only_s}; only in duckdb: {only_d}"
