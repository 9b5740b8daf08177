"""Delivered listing files in CSV, snapshot history and rejected cells, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators.history import rating_history
from marquee.plans import jobs, loads
from marquee.schemas import LISTING_CSV, RAW_LISTING
from marquee.sources.store import TableStore
from marquee.sources.tables import read_csv, read_listing_csv, write_csv
from tests.fixtures import LISTING, START, write_tables

HEADER = ",".join(LISTING_CSV.names)


def test_quoted_and_unquoted_files_load_as_one_listing(spark, tmp_path):
    # Made-up cells: doubled quotes, commas, backslashes, a line break and outer spaces.
    quoted = '"A ""b"", c\\","1994","","2h 10min","Drama; "," 1 May\n1994 ","8.6","20","1","u"\n'
    bare = '"A ""b"", c\\",1994,,2h 10min,Drama; ," 1 May\n1994 ",8.60,20,1,u\nÉté,1999,PG,,,,,,,\n,1999,PG,,,,,,,\n'
    (tmp_path / "Drama.csv").write_text('"' + HEADER.replace(",", '","') + '"\n' + quoted, encoding="utf-8")
    (tmp_path / "Crime.csv").write_text(HEADER + "\n" + bare, encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "store"))
    got = loads.load_listing_csv([str(tmp_path / "Drama.csv"), str(tmp_path / "Crime.csv")], store)
    assert sorted(map(tuple, got.collect())) == [
        ('A "b", c\\', 1994, None, 130, ["Drama"], " 1 May\n1994 ", 8.6, 20, 1, "u"),
        ("Été", 1999, "PG", None, None, None, None, None, None, None),
    ]
    assert read_listing_csv(spark, str(tmp_path / "Crime.csv")).count() == 3


def test_bad_records_go_to_quarantine_and_the_rest_loads(spark, tmp_path):
    """Made-up records with a cell too few or too many, line breaks and quotes inside cells, one of them delivered twice."""
    good = 'Alpha,1994,R,2h,Drama; ,1 May 1994,8.6,20,1,u'
    short, long = '"Short, ""S""\nfilm",1999', 'Long,1994,R,2h,"Drama; Crime; ",,8,"1,2",u,u,u'
    (tmp_path / "Drama.csv").write_text("\n".join([HEADER, short, good, long, good, long]) + "\n", encoding="utf-8")
    (tmp_path / "Crime.csv").write_text("\n".join([HEADER, ",", good.replace("Alpha", "Beta"), "Lone"]), encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "store"))
    got = loads.load_listing_csv([str(tmp_path / "Drama.csv"), str(tmp_path / "Crime.csv")], store)
    assert sorted(r.title for r in got.collect()) == ["Alpha", "Beta"]
    held = [(r.source_path.rsplit("/", 1)[1], r.cell_count, r.name, r.year, r.record) for r in store.read("listing_quarantine").collect()]
    assert sorted(held, key=str) == sorted([
        ("Drama.csv", 2, 'Short, "S"\nfilm', "1999", short), *[("Drama.csv", 11, "Long", "1994", long)] * 2,
        ("Crime.csv", 2, None, None, ","), ("Crime.csv", 1, "Lone", None, "Lone")], key=str)


def test_any_csv_can_keep_its_bad_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,t\n1,x\nnone,y\n2\n3,z,z\n", encoding="utf-8")
    got = read_csv(spark, str(tmp_path / "a.csv"), "n int, t string", keep_bad=True).select("n", "t", "bad_record")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "x", None), (2, None, "2"), (3, "z", "3,z,z"), (None, "y", "none,y")]
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_csv(spark, str(tmp_path / "a.csv"), "n int, t string").collect()


def test_cells_across_buffer_ends_come_back(spark, tmp_path):
    """Made-up cells; with a small buffer, files this short have as many buffer ends as very large ones."""
    cells = [None, "", 'a "b"', '"', "x\ny", "a\0b", ","]
    rows = [(i, None if i % 3 else i / 2, cells[i % 7], cells[i % 5]) for i in range(400)]
    write_csv(spark.createDataFrame(rows, "n int, d double, t string, u string"), str(tmp_path / "out"))
    key = "spark.sql.csv.parser.inputBufferSize"
    try:
        for size in (150, 151, 333):
            spark.conf.set(key, size)
            got = read_csv(spark, str(tmp_path / "out" / "*.csv"), "n int, d double, t string, u string")
            assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == rows
    finally:
        spark.conf.unset(key)


def test_history_counts_on_over_days(spark):
    def at(hours, raters, rating="8"):
        return LISTING[0][:6] + (rating, raters) + LISTING[0][8:-1] + (hours if hours is None else START + dt.timedelta(hours=hours),)

    rows = [at(0, "10"), at(0, "10"), at(1, "15"), at(30, "12"), at(31, None), at(80, "20"), at(80, "20", "8.1"), at(None, "7")]
    got = rating_history(spark.createDataFrame(rows, RAW_LISTING)).orderBy("snapshot_no").collect()
    assert [(r.snapshot_no, r.num_raters, r.raters_gained) for r in got] == [
        (1, 7, None), (2, 10, 3), (3, 15, 5), (4, 12, -3), (5, None, None), (6, 20, None), (7, 20, 0)]


def test_rejects_and_quarantine(spark):
    bad = ("Omega", "II", None, "soon", None, None, "", "1,200", None, None, "x.csv", START)
    root = write_tables(spark, listing=[*LISTING, bad, bad])
    got = {tuple(r) for r in jobs.load_rejects(spark, root).collect()}
    assert got == {("catalog", "year", "I", 1), ("listing", "year", "II", 2), ("listing", "run_length", "soon", 2),
                   ("listing", "rating", "", 2), ("listing", "num_raters", "1,200", 2)}
    held = TableStore.for_inputs(spark, root).read("quarantine")
    assert sorted((r.source, r.title or r.name, r.year) for r in held.select("source", "title", "name", "year").collect()) == [
        ("catalog", "Junk", "I"), ("listing", "Omega", "II"), ("listing", "Omega", "II")]
