"""Building small tables for tests. Every row built here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from tallyspark.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 0, 0)


def weather_line(temp: str = "+0217", quality: str = "1", station: str = "010000", wban: str = "99999",
                 stamp: str = "190101011200", length: int | None = None) -> str:
    """A made-up fixed-width record: 87 characters of header, then temperature and quality."""
    head = "0000" + station + wban + stamp
    head = head + "0" * (87 - len(head))
    line = head + temp + quality + "ADD"
    return line if length is None else line[:length]


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_tables(spark, folder: str, **rows_by_table) -> str:
    for name, rows in rows_by_table.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def weather_rows(lines: list[str]) -> list[tuple]:
    return [(i + 1, "isd/1901/010000-99999-1901.txt", line, T0 + dt.timedelta(minutes=i))
            for i, line in enumerate(lines)]


def prose_rows(lines: list[str], file_name: str = "texts/a.txt") -> list[tuple]:
    return [(i + 1, file_name, i + 1, line) for i, line in enumerate(lines)]
