"""Anomalies, cubes, outages, jumps, file reports and exports, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from tallyspark.plans.weather import jobs, reports
from tallyspark.sources.avro import read_avro
from .helpers import weather_line, weather_rows, write_tables


def tables_of(spark, scratch, lines):
    return write_tables(spark, scratch, weather_records=weather_rows(lines))


def test_files_give_readings_quarantine_and_report(spark, scratch):
    good, other = weather_line("+0100"), weather_line("-0050", station="020000")
    broken = [weather_line("+9999"), weather_line(stamp="19x101011200"), "short", ""]
    for name, lines, end in (("a", [good, other, *broken], "\r\n"), ("b", [good, broken[2], good], "\n")):
        with open(f"{scratch}/{name}.txt", "w", newline="") as file:
            file.write("".join(line + end for line in lines))
    report = {r.year: tuple(r)[1:] for r in reports.weather_report_of_files(spark, scratch, f"{scratch}/out/x").collect()}
    assert report == {1901: (2, 1, 2, 2, 2.5, 100), None: (0, 3, 1, 0, None, None)}
    assert spark.read.parquet(f"{scratch}/out/x/readings").count() == 2
    reasons = {r.line: r.reason for r in spark.read.parquet(f"{scratch}/out/x/quarantine").collect()}
    assert reasons == dict(zip(broken, ("missing", "bad_year", "malformed", "malformed")))


def test_export_follows_the_callers_schema(spark, scratch):
    lines = [weather_line("-0057"), weather_line("-0052"), weather_line("+9999"), weather_line("+0100", stamp="19x101011200")]
    schema = {"type": "record", "name": "Degrees", "fields": [
        {"name": "temperature", "type": "int", "order": "descending"}, {"name": "year", "type": "int"}]}
    tables = tables_of(spark, scratch, lines)
    jobs.export_readings_avro(spark, tables, f"{scratch}/out", schema=schema)
    assert [tuple(r) for r in read_avro(spark, f"{scratch}/out").collect()] == [(999, 1901), (-5, 1901)]
    assert jobs.export_readings_avro(spark, tables, schema=schema, keep_missing=False).count() == 1
