"""The reading table under corrections, and estimates of missing temperatures, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tallyspark.plans import job_sql
from tallyspark.plans.weather import corrections
from tallyspark.plans.weather.gaps import fill_missing_temperatures

from .conftest import assert_matches_sql, data_dir
from .helpers import T0, table, weather_line, weather_rows, write_tables

FILE = "isd/1901/010000-99999-1901.txt"


def arriving(*days: list[tuple[int, str]]) -> list[tuple]:
    """Rows of records (record_id, line) that arrive on days in a row."""
    return [(record_id, FILE, line, T0 + dt.timedelta(days=day, minutes=record_id))
            for day, some in enumerate(days) for record_id, line in some]


def test_table_matches_job_sql(spark):
    tables = f"{data_dir()}/sf0.001"
    assert_matches_sql(corrections.apply_weather_corrections(spark, tables), job_sql("weather", "apply_weather_corrections"), tables)


def test_corrections_replace_readings_and_loading_again_changes_nothing(spark, scratch):
    first = [(5, weather_line("+0100")), (6, weather_line("+0300", stamp="195001011200")), (7, weather_line("+9999", stamp="196001011200"))]
    second = [(2, weather_line("-0050")), (3, weather_line("+0100", quality="3")), (8, weather_line("+0020", stamp="190101311200")),
              (9, weather_line("+0020", stamp="190102311200"))]
    tables = write_tables(spark, scratch, weather_records=arriving(first, second))
    store = f"{scratch}/store"

    def state():
        files = {row.file for row in spark.read.parquet(f"{store}/readings").where("year = 1950").selectExpr("input_file_name() file").collect()}
        kept = corrections.current_readings(spark, store).orderBy("observed_at").collect()
        return files, [tuple(r)[2:6] for r in kept], [tuple(r) for r in corrections.yearly_summary(spark, store).orderBy("year").collect()]

    corrections.apply_weather_corrections(spark, tables, store)
    files, kept, summary = state()
    assert kept == [(2, -50, "1", 2), (8, 20, "1", 1), (6, 300, "1", 1)]
    assert summary == [(1901, 2, -1.5, 20), (1950, 1, 30.0, 300)]

    # An old delivery that comes again neither undoes the correction nor touches another year.
    again = spark.createDataFrame([("010000-99999", dt.datetime(1901, 1, 1, 12), T0 + dt.timedelta(minutes=5), 5, 100, "1")],
                                  "station_id string, observed_at timestamp_ntz, received_at timestamp_ntz, record_id long, tenths int, quality string")
    corrections.load_delivery(spark, again, store)
    assert state() == (files, kept, summary)
    corrections.apply_weather_corrections(spark, tables, store)
    assert state()[1:] == (kept, summary)


def test_a_load_adds_only_the_readings_that_it_changes(spark, scratch):
    def load(record_id, hour, tenths):
        row = ("010000-99999", dt.datetime(1901, 1, 1, hour), T0 + dt.timedelta(minutes=record_id), record_id, tenths, "1")
        corrections.load_delivery(spark, spark.createDataFrame([row], "station_id string, observed_at timestamp_ntz, received_at timestamp_ntz, "
                                                               "record_id long, tenths int, quality string"), scratch)
        return {r.file for r in spark.read.parquet(f"{scratch}/readings").selectExpr("input_file_name() file").collect()}
    first = load(1, 6, 100)
    second = load(2, 12, 50)
    assert first < second and load(2, 12, 50) == second
    load(3, 6, 20)
    assert [(r.readings, r.mean_temp, r.max_tenths) for r in corrections.yearly_summary(spark, scratch).collect()] == [(2, 3.5, 50)]


def test_a_load_reads_only_the_files_of_its_day(spark, scratch, monkeypatch):
    read, load = [], corrections.load_delivery

    def noted(session, delivery, store):
        read.append({row.file for row in delivery.selectExpr("input_file_name() file").collect()})
        load(session, delivery, store)
    monkeypatch.setattr(corrections, "load_delivery", noted)
    first, second = [(1, weather_line("+0100"))], [(2, weather_line("+0200")), (3, weather_line("+0050", stamp="196001011200"))]
    # One record comes twice and one has no time of arrival.
    rows = arriving(first, second, second[:1]) + arriving(first) + [(4, FILE, weather_line("+0300", stamp="197001011200"), None)]
    kept = corrections.apply_weather_corrections(spark, write_tables(spark, scratch, weather_records=rows)).orderBy("observed_at").collect()
    assert [(r.record_id, r.tenths, r.versions) for r in kept] == [(2, 200, 2), (3, 50, 1)]
    assert len(read) == 3 and all(read) and len(set.union(*read)) == sum(map(len, read))


def test_no_valid_reading_gives_an_empty_table(spark, scratch):
    tables = write_tables(spark, scratch, weather_records=weather_rows(["short", weather_line("+9999")]))
    assert corrections.apply_weather_corrections(spark, tables).count() == 0


def estimates(spark, lines: list[str]) -> dict[int, float | None]:
    rows = fill_missing_temperatures(table(spark, "weather_records", weather_rows(lines))).collect()
    return {r.record_id: r.estimate for r in rows}


def test_estimates_fall_back_from_time_to_month_to_all(spark):
    # The third July reading stands for a faulty sensor.
    july = [weather_line(t, stamp=f"{year}07011200") for t, year in (("+0200", 1901), ("+0210", 1911), ("+0900", 1921))]
    january = [weather_line("-0100", stamp="190101011200", station="020000")]
    missing = [("190107011200", "010000"), ("193107011200", "010000"), ("193101011200", "010000"), ("193103011200", "030000")]
    unused = [weather_line("+9999", quality="3"), weather_line("+9999", stamp="190113011200"), "short"]
    got = estimates(spark, july + january + [weather_line("+9999", stamp=s, station=who) for s, who in missing] + unused)
    assert got == {5: 20.0, 6: 21.0, 7: -10.0, 8: 20.5}


def test_estimates_follow_warm_and_cold_spells(spark):
    spells = [weather_line(f"{level:+05d}", stamp=f"{year}0701{hour:02d}00")
              for year, level in ((1901, 100), (1902, 150), (1903, 200)) for hour in (0, 6, 18)]
    got = estimates(spark, spells + [weather_line("+9999", stamp=f"{year}07011200") for year in (1901, 1903, 1950)])
    assert got == {10: 10.0, 11: 20.0, 12: 15.0}


def test_estimates_without_any_reading(spark):
    assert estimates(spark, [weather_line("+9999")]) == {1: None}
    assert estimates(spark, []) == {}
