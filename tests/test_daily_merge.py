"""Daily merges in any order, repeated and late, give what one merge of all days gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import cleaning
from marquee.plans import daily_merge
from marquee.schemas import RAW_LISTING
from marquee.sources.store import TableStore
from marquee.sources.tables import read_raw
from tests.fixtures import LISTING


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_hand_worked_days(spark, tmp_path):
    def seen(title, day, hour, raters, rating="8"):
        return (title, "1994", *LISTING[0][2:6], rating, raters, *LISTING[0][8:-1], dt.datetime(2026, 2, day, hour))

    rows = [seen("a", 1, 0, "10"), seen("a", 1, 23, "10"), seen("a", 1, 5, "11"),      # two rows on its first day
            seen("a", 2, 1, "10", "8.0"), seen("b", 2, 1, "5"),                         # a is unchanged, b is new
            seen("a", 4, 1, "12"), seen("b", 4, 1, None), seen("b", 4, 2, None), seen(None, 3, 1, "1")]
    store = TableStore(spark, str(tmp_path))
    daily_merge.merge_listing(spark.createDataFrame(rows, RAW_LISTING), store)
    got = [tuple(r) for r in daily_merge.merge_report(store).orderBy("scrape_date").collect()]
    assert got == [(dt.date(2026, 2, 1), 1, 0, 0, 2), (dt.date(2026, 2, 2), 1, 0, 1, 1), (dt.date(2026, 2, 4), 0, 2, 0, 2)]


def test_order_and_repeats_of_days_change_nothing(spark, tmp_path, small_dir):
    raw = read_raw(spark, small_dir, "genre_listing")
    once, often = TableStore(spark, str(tmp_path / "once")), TableStore(spark, str(tmp_path / "often"))
    daily_merge.merge_listing(raw, once)
    month = F.month("scraped_at")
    for part in (month > 3, month == 1, month == 2, month == 2, month == 3, month == 1):
        daily_merge.merge_listing(raw.where(part), often)
    assert _rows(daily_merge.merge_report(often)) == _rows(daily_merge.merge_report(once))
    assert _rows(daily_merge.merged_listing(often).drop("scrape_date")) == _rows(cleaning.listing_clean(raw))
