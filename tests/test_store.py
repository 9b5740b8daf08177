"""Stored tables: loads that stop midway, repeated appends, merged versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.sources import store as stores
from marquee.sources.store import TableStore

SCHEMA = "id long, part string, text string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _broken(spark):
    """Rows whose last partition fails, as when a load is stopped after it has written some files."""
    fails = F.when(F.col("id") < 99, "x").otherwise(F.raise_error(F.lit("stopped")).cast("string"))
    return spark.range(0, 100, 1, 4).select("id", F.lit("p").alias("part"), fails.alias("text"))


def test_a_load_that_stops_midway_leaves_the_old_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = [(1, "a", "first"), (2, None, None)]
    store.overwrite(spark.createDataFrame(old, SCHEMA), "films")
    for load in (store.overwrite, lambda df, name: store.append(df, name, ["id"])):
        with pytest.raises(Exception, match="stopped"):
            load(_broken(spark), "films")
        assert _rows(TableStore(spark, str(tmp_path)).read("films")) == old
    assert len(store.superseded("films")) == 2
    new = [(3, "c", "next")]
    reader = store.read("films")
    assert _rows(store.overwrite(spark.createDataFrame(new, SCHEMA), "films")) == new
    assert _rows(reader) == old     # a reader that began before still has its version


def test_the_first_load_stopped_leaves_no_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        store.overwrite(_broken(spark), "films")
    assert not store.exists("films")
    with pytest.raises(LookupError):
        store.read("films")


def test_a_key_appended_again_replaces_its_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    key = ["id", "part"]
    first = [(1, "a", "old"), (2, None, "kept"), (None, "c", "old")]
    again = [(1, "a", "new"), (None, "c", None), (3, "d", "new")]
    for rows in (first, first, again, again):
        store.append(spark.createDataFrame(rows, SCHEMA), "reviews", key)
    assert _rows(store.read_latest("reviews", key)) == sorted([first[1], *again], key=str)


def test_appends_are_merged_and_repeated_numbers_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MOST_PARTS", 3)
    store = TableStore(spark, str(tmp_path))
    for number in range(9):
        rows = [(number % 4, "a", f"{number:02d}"), (100 + number, "b", "once")]
        for _ in range(2):      # each load runs again, as after a stop
            store.append(spark.createDataFrame(rows, SCHEMA), "texts", ["id"], number=number)
        assert len(store.current("texts")) <= 4
    want = [(0, "a", "08"), (1, "a", "05"), (2, "a", "06"), (3, "a", "07"), *((100 + n, "b", "once") for n in range(9))]
    assert _rows(store.read_latest("texts", ["id"])) == sorted(want, key=str)
    # Merged parts that this store wrote are gone but for those of the last merge.
    assert len(os.listdir(tmp_path / "texts")) < 12


def test_the_newest_row_can_be_one_that_came_earlier(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for text in ("2026-02", "2026-03", "2026-01"):
        store.append(spark.createDataFrame([(1, "a", text)], SCHEMA), "pages", ["id"], newest=F.col("text"))
    assert _rows(store.read_latest("pages", ["id"], F.col("text"))) == [(1, "a", "2026-03")]
