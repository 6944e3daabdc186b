"""Streams stopped and restarted over a growing folder must equal the batch jobs.

Each table of the odd data set (nulls, repeated rows, repeated keys) is split
into three Parquet files. A stream first sees two of them, one file per
micro-batch; the third is added and the stream restarts from its checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.visits import jobs as visit_jobs
from tallyspark.plans.weather import jobs as weather_jobs
from tallyspark.sources.tables import read_table
from tallyspark.streaming import text as text_stream
from tallyspark.streaming import visits as visit_stream
from tallyspark.streaming import weather as weather_stream

from .conftest import assert_same_rows, data_dir

SPLIT_KEY = {"prose_lines": "line_id", "weather_records": "record_id", "page_visits": "visit_id"}


def _split(spark, table: str, root: str):
    """Write ``table`` as three files under ``root/table.parquet/``; return the part paths."""
    source = read_table(spark, f"{data_dir()}/odd", table)
    key = SPLIT_KEY[table]
    parts = []
    for i in range(3):
        path = f"{root}/parts/{table}/{i}"
        source.where(F.pmod(F.col(key), F.lit(3)) == i).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _publish(parts, table: str, tables: str, upto: int):
    """Move the parquet files of the first ``upto`` parts into the watched table folder."""
    target = f"{tables}/{table}.parquet"
    os.makedirs(target, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                dest = f"{target}/part{i}-{name}"
                if not os.path.exists(dest):
                    os.link(f"{part}/{name}", dest)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _run_twice(spark, scratch, table, start, *extra_tables):
    tables = f"{scratch}/tables"
    parts = _split(spark, table, scratch)
    for t in extra_tables:
        os.makedirs(tables, exist_ok=True)
        read_table(spark, f"{data_dir()}/odd", t).write.parquet(f"{tables}/{t}.parquet")
    out = f"{scratch}/out"
    _publish(parts, table, tables, 2)
    for q in _as_tuple(start(spark, tables, out, available_now=True, max_files_per_trigger=1)):
        q.awaitTermination()
    _publish(parts, table, tables, 3)
    for q in _as_tuple(start(spark, tables, out, available_now=True, max_files_per_trigger=1)):
        q.awaitTermination()
    return tables, out


def _as_tuple(q):
    return q if isinstance(q, tuple) else (q,)


def test_word_count_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "prose_lines", text_stream.start_word_count_stream)
    expected = text_jobs.word_counts(read_table(spark, tables, "prose_lines"))
    assert_same_rows(*_rows(text_stream.word_count_result(spark, out)), *_rows(expected))


def test_yearly_mean_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "weather_records", weather_stream.start_yearly_mean_stream)
    expected = weather_jobs.yearly_means(weather_jobs.readings(spark, tables))
    assert_same_rows(*_rows(weather_stream.yearly_mean_result(spark, out)), *_rows(expected))


def test_yearly_max_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "weather_records", weather_stream.start_yearly_max_stream)
    expected = weather_jobs.yearly_extreme_station(weather_jobs.readings(spark, tables))
    assert_same_rows(*_rows(weather_stream.yearly_max_result(spark, out)), *_rows(expected))


def test_quality_count_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "weather_records", weather_stream.start_quality_count_stream)
    expected = weather_jobs.readings(spark, tables).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    result = spark.read.parquet(f"{out}/counts")
    latest = result.groupBy("status").agg(F.max_by("n", "batch_id").alias("n"))
    assert_same_rows(*_rows(latest), *_rows(expected))


def test_load_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "weather_records", weather_stream.start_load_stream)
    readings = spark.read.parquet(f"{out}/readings")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = read_table(spark, tables, "weather_records").count()
    assert readings.count() + quarantine.count() == total
    assert readings.select("record_id").distinct().count() == readings.count()
    expected = weather_jobs.readings(spark, tables).where(F.col("status") == "valid").select(
        *weather_stream.READING_COLUMNS)
    got = readings.select(*weather_stream.READING_COLUMNS[:-3], F.col("year").cast("int"), "tenths", "quality")
    assert_same_rows(*_rows(got.select(*weather_stream.READING_COLUMNS)), *_rows(expected))


def test_dedupe_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "page_visits", visit_stream.start_dedupe_stream)
    got = spark.read.parquet(f"{out}/visits").select(*visit_stream.VISIT_COLUMNS)
    expected = visit_jobs.unique_visits(read_table(spark, tables, "page_visits"))
    assert_same_rows(*_rows(got), *_rows(expected))


def test_hourly_count_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "page_visits", visit_stream.start_hourly_count_streams)
    v = read_table(spark, tables, "page_visits")
    expected = v.groupBy(F.date_trunc("hour", "visited_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count_distinct("visit_id").alias("views"), F.count_distinct("user_name").alias("visitors"))
    assert_same_rows(*_rows(visit_stream.hourly_counts_result(spark, out)), *_rows(expected))


def test_top_pages_by_age_stream_restart(spark, scratch):
    tables, out = _run_twice(spark, scratch, "page_visits", visit_stream.start_top_pages_by_age_stream,
                             "site_users")
    expected = visit_jobs.top_pages_in_age_range(read_table(spark, tables, "site_users"),
                                                 read_table(spark, tables, "page_visits"))
    assert_same_rows(*_rows(visit_stream.top_pages_by_age_result(spark, out)), *_rows(expected))


@pytest.mark.parametrize("name", ["weather_stream_daily_max", "visits_stream_windowed_top_pages"])
def test_watermarked_streams_run(spark, name):
    module = weather_stream if name.startswith("weather") else visit_stream
    df = getattr(module, name)(spark, f"{data_dir()}/sf0.001")
    assert df.count() > 0


def test_daily_max_stream_equals_closed_days(spark, scratch):
    """One batch holding every record: the days closed by the final watermark, exactly."""
    tables = f"{data_dir()}/odd"
    got = weather_stream.weather_stream_daily_max(spark, tables, output=f"{scratch}/out", delay="7 days")
    from tallyspark.functions.weather import parse_day
    from tallyspark.operators.filters import readings_profile
    valid = readings_profile(weather_jobs.readings(spark, tables), "valid_any_year")
    timed = valid.withColumn("day", parse_day("record")).where(F.col("day").isNotNull() & F.col("observed_at").isNotNull())
    watermark = timed.agg(F.max("observed_at")).first()[0] - __import__("datetime").timedelta(days=7)
    closed = timed.where(F.date_add("day", 1).cast("timestamp_ntz") <= F.lit(watermark))
    expected = closed.groupBy("station_id", "day").agg(F.max("tenths").alias("max_tenths"), F.count(F.lit(1)).alias("n"))
    assert_same_rows(*_rows(got), *_rows(expected))


def test_compaction_between_restarts(spark, scratch):
    """Counts read from a snapshot plus later batches equal counts read from every batch."""
    from tallyspark.streaming import changelog
    tables = f"{scratch}/tables"
    parts = _split(spark, "prose_lines", scratch)
    out = f"{scratch}/out"
    _publish(parts, "prose_lines", tables, 2)
    text_stream.start_word_count_stream(spark, tables, out, True, 1).awaitTermination()
    through = changelog.compact(spark, f"{out}/counts", ["word"], text_stream.COUNTS_SCHEMA)
    assert through == 1
    _publish(parts, "prose_lines", tables, 3)
    text_stream.start_word_count_stream(spark, tables, out, True, 1).awaitTermination()
    expected = text_jobs.word_counts(read_table(spark, tables, "prose_lines"))
    assert_same_rows(*_rows(text_stream.word_count_result(spark, out)), *_rows(expected))
    changelog.compact(spark, f"{out}/counts", ["word"], text_stream.COUNTS_SCHEMA)
    assert_same_rows(*_rows(text_stream.word_count_result(spark, out)), *_rows(expected))


def test_compaction_of_summed_deltas(spark, scratch):
    from tallyspark.streaming import changelog
    tables, out = _run_twice(spark, scratch, "page_visits", visit_stream.start_hourly_count_streams)
    before = _rows(visit_stream.hourly_counts_result(spark, out))
    for name in ("views", "visitors"):
        changelog.compact(spark, f"{out}/{name}", ["window_start"], visit_stream.HOUR_DELTA_SCHEMA, values=["n"])
    assert_same_rows(*_rows(visit_stream.hourly_counts_result(spark, out)), *before)
