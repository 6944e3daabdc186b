"""Weather ingestion and yearly statistics over arriving weather lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.weather import scale_tenths
from tallyspark.operators.filters import readings_profile, with_observation_day
from tallyspark.session import scratch_path
from tallyspark.sources.tables import read_table_stream
from tallyspark.sources.weather import READING_COLUMNS, READING_SCHEMA, scan_weather
from tallyspark.streaming import changelog, runner

SUMS_SCHEMA = "year INT, total BIGINT, n BIGINT"
BEST_SCHEMA = "year INT, neg_tenths INT, station_id STRING"
STATUS_SCHEMA = "status STRING, n BIGINT"
DAILY_PARTS_SCHEMA = "station_id STRING, day DATE, max_tenths INT, n BIGINT, latest TIMESTAMP_NTZ"


def _readings(spark: SparkSession, tables_dir: str, max_files: int | None, keep=()) -> DataFrame:
    return scan_weather(read_table_stream(spark, tables_dir, "weather_records", max_files), keep)


def _run(out: str, *queries: StreamingQuery) -> str:
    runner.run_until_done(*queries)
    return out


def start_yearly_mean_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Per year, the running (sum of tenths, count) of present readings."""
    present = readings_profile(_readings(spark, tables_dir, max_files_per_trigger), "present")
    sums = present.groupBy("year").agg(F.sum("tenths").alias("total"), F.count(F.lit(1)).alias("n"))
    return runner.start(sums, f"{output}/checkpoint", "update",
                        foreach_batch=changelog.batch_writer(f"{output}/sums"), available_now=available_now)


def yearly_mean_result(spark: SparkSession, output: str) -> DataFrame:
    sums = changelog.latest_rows(spark, f"{output}/sums", ["year"], SUMS_SCHEMA)
    return sums.select("year", (F.col("total").cast("double") / (F.col("n") * F.lit(10.0))).alias("mean_temp"))


def weather_stream_yearly_mean(spark: SparkSession, tables_dir: str, output: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Yearly mean temperatures maintained over the weather stream."""
    out = output or scratch_path(spark, "weather_stream_yearly_mean")
    _run(out, start_yearly_mean_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return yearly_mean_result(spark, out)


def start_yearly_max_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Per year, the smallest (-tenths, station): the maximum with ties to the smaller station."""
    valid = readings_profile(_readings(spark, tables_dir, max_files_per_trigger), "valid")
    best = valid.groupBy("year").agg(F.min(F.struct((-F.col("tenths")).alias("neg_tenths"),
                                                    F.col("station_id"))).alias("b"))
    flat = best.select("year", F.col("b.neg_tenths").alias("neg_tenths"), F.col("b.station_id").alias("station_id"))
    return runner.start(flat, f"{output}/checkpoint", "update",
                        foreach_batch=changelog.batch_writer(f"{output}/best"), available_now=available_now)


def yearly_max_result(spark: SparkSession, output: str) -> DataFrame:
    best = changelog.latest_rows(spark, f"{output}/best", ["year"], BEST_SCHEMA)
    return best.select("year", scale_tenths(-F.col("neg_tenths"), "float").alias("maxTemp"),
                       F.col("station_id").alias("stationId"))


def weather_stream_yearly_max(spark: SparkSession, tables_dir: str, output: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each year's highest valid temperature and its station, maintained over the stream."""
    out = output or scratch_path(spark, "weather_stream_yearly_max")
    _run(out, start_yearly_max_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return yearly_max_result(spark, out)


def start_quality_count_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    counts = _readings(spark, tables_dir, max_files_per_trigger).groupBy("status").agg(
        F.count(F.lit(1)).alias("n"))
    return runner.start(counts, f"{output}/checkpoint", "update",
                        foreach_batch=changelog.batch_writer(f"{output}/counts"), available_now=available_now)


def weather_stream_quality_counts(spark: SparkSession, tables_dir: str, output: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running record counts per validation status."""
    out = output or scratch_path(spark, "weather_stream_quality_counts")
    _run(out, start_quality_count_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return changelog.latest_rows(spark, f"{out}/counts", ["status"], STATUS_SCHEMA)


def _load_batch(output: str):
    """Write a batch's valid readings and its quarantine, parsing each line once."""
    def write(parsed: DataFrame, batch_id: int) -> None:
        parsed.persist()
        valid = parsed.where(F.col("status") == "valid").select(*READING_COLUMNS)
        rejected = parsed.where(F.col("status") != "valid").select("record_id", "line", F.col("status").alias("reason"))
        valid.write.mode("overwrite").partitionBy("year").parquet(changelog.batch_folder(f"{output}/readings", batch_id))
        changelog.write_batch(rejected, f"{output}/quarantine", batch_id)
        parsed.unpersist()
    return write


def start_load_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Append arriving valid readings (partitioned by year) to one table, the rest to a quarantine.

    Every batch has a folder of its own in both tables, replaced when the batch is replayed,
    so a restart neither loses nor repeats a row.
    """
    parsed = _readings(spark, tables_dir, max_files_per_trigger, keep=("line",))
    return runner.start(parsed.select(*READING_COLUMNS, "status", "line"), f"{output}/checkpoint", "append",
                        foreach_batch=_load_batch(output), available_now=available_now)


def weather_stream_load(spark: SparkSession, tables_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arriving lines into the reading table and the quarantine; return the readings."""
    out = output or scratch_path(spark, "weather_stream_load")
    _run(out, start_load_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return spark.read.schema(READING_SCHEMA).parquet(f"{out}/readings").select(*READING_COLUMNS)


def _daily_parts(df: DataFrame) -> DataFrame:
    """Per station and day of one batch: highest reading, readings, and the latest time seen.

    A time after the line's arrival cannot be right and moves nothing: it counts as the arrival.
    A reading whose time of day cannot be read counts as taken at the start of its day.
    """
    seen = F.coalesce(F.col("observed_at"), F.col("day").cast("timestamp_ntz"))
    return df.groupBy("station_id", "day").agg(
        F.max("tenths").alias("max_tenths"), F.count(F.lit(1)).alias("n"),
        F.max(F.least(seen, F.col("received_at"))).alias("latest"))


def start_daily_max_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Write each batch's part of every station-day it touches; no reading is ever too late."""
    valid = readings_profile(_readings(spark, tables_dir, max_files_per_trigger, keep=("received_at",)),
                             "valid_any_year")
    return runner.start(with_observation_day(valid).select("station_id", "day", "tenths", "observed_at", "received_at"),
                        f"{output}/checkpoint", "append",
                        foreach_batch=changelog.batch_writer(f"{output}/days", _daily_parts),
                        available_now=available_now)


def daily_max_result(spark: SparkSession, output: str, delay: str = "7 days") -> DataFrame:
    """(station_id, day, max_tenths, n) of closed days: those over for ``delay`` at the latest time seen."""
    parts = changelog.all_rows(spark, f"{output}/days", DAILY_PARTS_SCHEMA)
    seen = parts.agg((F.max("latest") - F.expr(f"INTERVAL '{delay}'")).alias("watermark"))
    days = parts.groupBy("station_id", "day").agg(F.max("max_tenths").alias("max_tenths"), F.sum("n").alias("n"))
    return (days.join(F.broadcast(seen), F.date_add("day", 1).cast("timestamp_ntz") <= F.col("watermark"))
            .drop("watermark"))


def weather_stream_daily_max(spark: SparkSession, tables_dir: str, output: str | None = None,
                             delay: str = "7 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed station-days: (station_id, day, max_tenths, n). A late reading corrects its day."""
    out = output or scratch_path(spark, "weather_stream_daily_max")
    _run(out, start_daily_max_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return daily_max_result(spark, out, delay)
