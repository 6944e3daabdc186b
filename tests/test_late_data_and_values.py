"""Late arrivals in streams, and values that line-based files or loose patterns would change."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyspark.functions.urls import canonical_page
from tallyspark.functions.users import parse_age
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.visits import jobs as visit_jobs
from tallyspark.plans.weather import jobs as weather_jobs
from tallyspark.streaming import visits as visit_stream
from tallyspark.streaming import weather as weather_stream
from tests.helpers import T0, prose_rows, table, weather_line, write_tables


def _arrive(spark, folder, name, batches, run):
    """Publish one file per batch (made-up rows) and run the stream after each."""
    for rows in batches:
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        result = run()
    return {tuple(r) for r in result.collect()}


def test_weather_files_in_any_order(spark, scratch):
    def record(i, year, temp):
        return (i, "isd/a.txt", weather_line(temp=temp, stamp=f"{year}01011200"), T0 + dt.timedelta(days=i))

    batches = [[record(1, 1990, "+0100")], [record(2, 2999, "+0200")], [record(3, 1950, "+0300")],
               [record(4, 1990, "+0400"), record(5, 1992, "+0500")]]
    got = _arrive(spark, f"{scratch}/many", "weather_records", batches,
                  lambda: weather_stream.weather_stream_daily_max(spark, f"{scratch}/many", f"{scratch}/out"))
    days = {(day.year, most, n) for _, day, most, n in got}
    assert {(1950, 300, 1), (1990, 400, 2), (1992, 500, 1)} <= days
    assert not any(year == 2999 for year, _, _ in days)


def test_late_visits_count(spark, scratch):
    hour = dt.timedelta(hours=1)
    batches = [[(1, "a", "p", T0)], [(2, "a", "p", T0 + 9 * hour)], [(3, "b", "p", T0), (1, "a", "p", T0)]]
    got = _arrive(spark, scratch, "page_visits", batches,
                  lambda: visit_stream.visits_stream_windowed_top_pages(spark, scratch, f"{scratch}/out"))
    assert got == {(T0, T0 + hour, 1, "p", 2)}


def test_pages_and_words_come_back_as_logged(spark, scratch):
    page = "https://a.example/\nsecond line,1"
    write_tables(spark, scratch, page_visits=[(1, "a", page, T0)], prose_lines=prose_rows(["﻿word one\ntwo"]))
    assert [tuple(r) for r in visit_jobs.page_visit_counts(spark, scratch).collect()] == [(page, 1)]
    assert ("﻿word", 1) in {tuple(r) for r in text_jobs.word_count(spark, scratch).collect()}
    assert ("one\ntwo", 1) in {tuple(r) for r in text_jobs.word_count_punct(spark, scratch).collect()}


def test_line_breaks_do_not_end_a_number(spark):
    rows = spark.createDataFrame([("22\n",), ("22",), ("29.0\n",)], "age string")
    assert [r[0] for r in rows.select(parse_age("age")).collect()] == [None, 22, None]


def test_only_whole_tracking_parameters_go(spark):
    pages = ["https://a.example/?q=1&fbclidx=7", "https://a.example/?fbclid=2&q=1", "https://a.example/?q=1&gclid"]
    rows = spark.createDataFrame([(p,) for p in pages], "page string")
    assert [r[0] for r in rows.select(canonical_page("page")).collect()] == [
        "https://a.example/?q=1&fbclidx=7", "https://a.example/?q=1", "https://a.example/?q=1"]


@pytest.mark.parametrize("job", [weather_jobs.load_weather_readings, weather_jobs.yearly_mean_by_era,
                                 weather_stream.weather_stream_load])
def test_only_rejected_records_give_no_rows(spark, scratch, job):
    write_tables(spark, scratch, weather_records=[(1, "isd/a.txt", "too short", T0)])
    assert job(spark, scratch).collect() == []
