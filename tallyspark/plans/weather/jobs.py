"""Weather jobs (table ``weather_records``: record_id, source_file, line, received_at).

Every job parses the raw lines once with ``scan_weather`` and narrows them with a
reading profile (``raw``, ``present`` or ``valid``, see
``tallyspark.operators.filters``). Per-year and per-station results aggregate
integer tenths, so partial aggregates are exact and merge in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.weather import MONTH_PATTERN, parse_day, record_text, scale_tenths, slice_field
from tallyspark.operators.aggregate import argmax_by_key, distinct_rows, mean_by_key, mean_truncated
from tallyspark.operators.dedupe import count_distinct_text, keep_first_per_text, repeated_groups
from tallyspark.operators.filters import readings_profile, with_observation_day
from tallyspark.operators.sort import sort_by_schema, sort_secondary, top_k_per_group
from tallyspark.operators.sketches import approx_quantile_by_key
from tallyspark.session import scratch_path
from tallyspark.operators.materialize import temporary_tables, written
from tallyspark.sources import avro, text
from tallyspark.sources.tables import read_table
from tallyspark.sources.weather import PARSED_COLUMNS, READING_COLUMNS, READING_SCHEMA, scan_weather

# Avro record schema of distinct readings: field order and per-field sort order.
WEATHER_RECORD_SCHEMA = {
    "type": "record", "name": "WeatherRecord",
    "fields": [
        {"name": "stationId", "type": "string", "order": "ascending"},
        {"name": "temperature", "type": "int", "order": "descending"},
        {"name": "year", "type": "int"},
    ],
}

# Default Avro record schema of exported readings; a caller may pass another.
STATION_READING_SCHEMA = {
    "type": "record", "name": "StationReading",
    "fields": [
        {"name": "year", "type": ["null", "int"]},
        {"name": "temperature", "type": "float", "order": "descending"},
        {"name": "stationId", "type": "string"},
    ],
}

# Avro record schema of each year's maximum and its station.
YEAR_MAX_TEMP_STATION_SCHEMA = {
    "type": "record", "name": "YearMaxTempStation",
    "fields": [
        {"name": "year", "type": "int"},
        {"name": "maxTemp", "type": "float"},
        {"name": "stationId", "type": "string"},
    ],
}

ERA_BOUND = 1930


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_records")


def readings(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return scan_weather(records(spark, tables_dir), keep)


# ---------------------------------------------------------------- transforms

def parsed_records(weather: DataFrame) -> DataFrame:
    return scan_weather(weather).select(*PARSED_COLUMNS)


def yearly_means(parsed: DataFrame) -> DataFrame:
    """(year, mean_temp) over present readings."""
    return mean_by_key(readings_profile(parsed, "present"), "year")


def yearly_extreme_station(parsed: DataFrame, largest: bool = True) -> DataFrame:
    """(year, maxTemp|minTemp FLOAT, stationId) over valid readings, ties to the smaller station."""
    name = "maxTemp" if largest else "minTemp"
    best = argmax_by_key(readings_profile(parsed, "valid"), "year", "tenths", "station_id",
                         value_name="_tenths", arg_name="stationId", largest=largest)
    return best.select("year", scale_tenths("_tenths", "float").alias(name), "stationId")


def quality_summary(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("station_id", "year", "status").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------- jobs

def parse_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record typed: station, time, year, tenths, quality, sign flag, length."""
    return parsed_records(records(spark, tables_dir))


def classify_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, status) for every record."""
    return readings(spark, tables_dir).select("record_id", "status")


def load_weather_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write valid readings partitioned by year and the rest to a quarantine with a reason.

    ``<output>/readings`` and ``<output>/quarantine`` are replaced on a re-run.
    Returns the reading table as written.
    """
    out = output or scratch_path(spark, "load_weather_readings")
    # Both outputs come from one parsed table, so that each line is read and parsed once.
    with temporary_tables(spark):
        rejected_line = F.when(F.col("status") != "valid", F.col("line")).alias("line")
        parsed = written(readings(spark, tables_dir, keep=("line",)).select(*READING_COLUMNS, "status", rejected_line),
                         "parsed-records")
        # Rebalancing on year lets adaptive execution cut the output into evenly sized
        # files per year (splitting a hot year) instead of one file per year per task.
        (parsed.where(F.col("status") == "valid").select(*READING_COLUMNS).hint("rebalance", "year")
               .write.mode("overwrite").partitionBy("year").parquet(f"{out}/readings"))
        (parsed.where(F.col("status") != "valid").select("record_id", "line", F.col("status").alias("reason"))
               .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return spark.read.schema(READING_SCHEMA).parquet(f"{out}/readings").select(*READING_COLUMNS)


def yearly_mean_truncated(spark: SparkSession, tables_dir: str, output: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Mean of whole degrees per year over readable records, the 9999 marker included.

    Written as ``year<TAB>mean_temp`` lines in two hash-sharded files sorted by year.
    """
    out = output or scratch_path(spark, "yearly_mean_truncated")
    means = mean_truncated(readings_profile(readings(spark, tables_dir), "raw"), "year")
    text.sink_hash_shards(means, "year", text.render("year", "mean_temp", sep="\t"), out, 2, mode)
    return _read_means(spark, out)


def yearly_mean(spark: SparkSession, tables_dir: str, output: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Mean temperature per year over present readings, written sorted by year."""
    return _write_yearly_means(readings(spark, tables_dir), output, mode)


def yearly_mean_of_files(spark: SparkSession, folder: str, output: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """The yearly means of every fixed-width text file under a folder."""
    return _write_yearly_means(scan_weather(text.scan_text(spark, folder)), output, mode)


def _write_yearly_means(parsed: DataFrame, output: str | None, mode: str) -> DataFrame:
    spark = parsed.sparkSession
    out = output or scratch_path(spark, "yearly_mean")
    means = yearly_means(parsed).orderBy("year")
    text.write_lines(means, text.render("year", "mean_temp", sep="\t"), out, mode)
    return _read_means(spark, out)


def yearly_mean_desc(spark: SparkSession, tables_dir: str, output: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """The yearly means written in one total order, latest year first."""
    out = output or scratch_path(spark, "yearly_mean_desc")
    means = yearly_means(readings(spark, tables_dir)).orderBy(F.col("year").desc())
    text.write_lines(means, text.render("year", "mean_temp", sep="\t"), out, mode)
    return _read_means(spark, out)


def yearly_mean_by_era(spark: SparkSession, tables_dir: str, bound: int = ERA_BOUND, n: int = 2,
                       output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Yearly means in ``bucket=N`` folders (0 before ``bound``, else ``1 % n``), latest first."""
    out = output or scratch_path(spark, "yearly_mean_by_era")
    means = yearly_means(readings(spark, tables_dir)).withColumn("bucket", text.range_bucket("year", bound, n))
    means = written(means.select(F.col("bucket").cast("int"), "year", "mean_temp"), "yearly-means")
    text.sink_range_shards(means, "bucket", [F.col("year").desc()],
                           text.render("year", "mean_temp", sep="\t"), out, mode)
    return means


def distinct_readings_avro(spark: SparkSession, tables_dir: str, output: str | None = None,
                           mode: str = "errorifexists", schema: str | dict = WEATHER_RECORD_SCHEMA,
                           keep_missing: bool = False) -> DataFrame:
    """Distinct valid (station, whole degrees, year) as Avro in the schema's sort order.

    ``schema`` is an Avro record schema (JSON text or a dict) over the fields stationId,
    temperature and year, in any order and with any sort orders. ``keep_missing`` also
    keeps readings of good quality whose temperature is the missing marker (as 999).
    """
    out = output or scratch_path(spark, "distinct_readings_avro")
    valid = readings_profile(readings(spark, tables_dir), "valid_or_missing" if keep_missing else "valid")
    rows = distinct_rows(valid.select(F.col("station_id").alias("stationId"),
                                      scale_tenths("tenths", "truncate").alias("temperature"),
                                      "year"))
    avro.sink_avro_records(sort_by_schema(rows, schema), schema, out, mode)
    return avro.read_avro(spark, out)


def export_readings_avro(spark: SparkSession, tables_dir: str, output: str | None = None,
                         mode: str = "errorifexists", schema: str | dict = STATION_READING_SCHEMA,
                         keep_missing: bool = True) -> DataFrame:
    """Distinct station readings as Avro under the caller's ``schema``, in its sort order.

    ``schema`` is an Avro record schema with any of the fields stationId, temperature and
    year. Temperatures are degrees, truncated toward zero for an integer field. A record
    lacking a value that the schema requires is left out. ``keep_missing`` also exports
    records of good quality that hold the missing marker (as 999.9).
    """
    out = output or scratch_path(spark, "export_readings_avro")
    profile = "valid_or_missing_any_year" if keep_missing else "valid_any_year"
    kept = readings_profile(readings(spark, tables_dir), profile).select(
        F.col("station_id").alias("stationId"), scale_tenths("tenths", "double").alias("temperature"), "year")
    rows = distinct_rows(avro.conform_to_schema(kept, schema).dropna(subset=avro.required_fields(schema)))
    avro.sink_avro_records(sort_by_schema(rows, schema), schema, out, mode)
    return avro.read_avro(spark, out)


def yearly_max_station(spark: SparkSession, tables_dir: str, output: str | None = None,
                       mode: str = "errorifexists", schema: str | dict = YEAR_MAX_TEMP_STATION_SCHEMA) -> DataFrame:
    """Each year's highest valid temperature and its station, as Avro sorted by year.

    ``schema`` is an Avro record schema over the fields year, maxTemp and stationId.
    """
    out = output or scratch_path(spark, "yearly_max_station")
    best = yearly_extreme_station(readings(spark, tables_dir), largest=True).orderBy("year")
    avro.sink_avro_records(best, schema, out, mode)
    return avro.read_avro(spark, out)


def yearly_min_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's lowest valid temperature and its station."""
    return yearly_extreme_station(readings(spark, tables_dir), largest=False)


def station_readings_sorted(spark: SparkSession, tables_dir: str, output: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """All readable records by station, hottest first, as ``station tenths year`` lines."""
    out = output or scratch_path(spark, "station_readings_sorted")
    rows = readings_profile(readings(spark, tables_dir), "raw").select("station_id", "tenths", "year")
    text.sink_lines(sort_secondary(rows, "station_id", "tenths", "year"),
                    ["station_id", "tenths", "year"], out, mode)
    lines = spark.read.text(out)
    rest, year = text.split_last("value", " ")
    station, tenths = text.split_last(rest, " ")
    return lines.select(station.alias("station_id"), tenths.cast("int").alias("tenths"),
                        year.cast("int").alias("year"))


def weather_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (station_id, year, status)."""
    return quality_summary(readings(spark, tables_dir))


def station_yearly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station_id, year, max_tenths, n) over valid readings."""
    valid = readings_profile(readings(spark, tables_dir), "valid")
    return valid.groupBy("station_id", "year").agg(F.max("tenths").alias("max_tenths"),
                                                   F.count(F.lit(1)).alias("n"))


def station_yearly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station_id, year, mean_temp, n) over present readings."""
    present = readings_profile(readings(spark, tables_dir), "present")
    return mean_by_key(present, ["station_id", "year"], count_name="n")


def monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, month, mean_temp, n) over present readings with a valid month."""
    present = readings_profile(readings(spark, tables_dir), "present")
    month_text = slice_field("record", 19, 21)
    # Test the month text once, then cast it: filtering on a guarded month column
    # would run the guard twice, since the filter is pushed below the projection.
    with_month = (present.where(month_text.rlike(MONTH_PATTERN))
                         .withColumn("month", month_text.try_cast("int")))
    return mean_by_key(with_month, ["year", "month"], count_name="n")


def distinct_stations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, stations, readings) over valid readings."""
    valid = readings_profile(readings(spark, tables_dir), "valid")
    return valid.groupBy("year").agg(F.count_distinct("station_id").alias("stations"),
                                     F.count(F.lit(1)).alias("readings"))


def repeated_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts held by two or more rows, with copies, first id and arrival span."""
    rows = records(spark, tables_dir).select(record_text("line").alias("line"), "record_id", "received_at")
    return repeated_groups(rows, "line",
                           F.min("record_id").alias("first_record_id"),
                           F.min("received_at").alias("first_received_at"),
                           F.max("received_at").alias("last_received_at"))


def dedupe_weather_records(spark: SparkSession, tables_dir: str, output: str | None = None,
                           mode: str = "errorifexists") -> DataFrame:
    """The raw table with each record text once (the copy with the smallest record_id)."""
    out = output or scratch_path(spark, "dedupe_weather_records")
    rows = records(spark, tables_dir).select("record_id", "source_file", record_text("line").alias("line"),
                                             "received_at")
    columns = ["record_id", "source_file", "line", "received_at"]
    keep_first_per_text(rows, "line", "record_id", columns).write.mode(mode).parquet(out)
    return spark.read.parquet(out).select(*columns)


def hottest_readings_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest valid readings of each year (ties: station, time text, record id)."""
    valid = readings_profile(readings(spark, tables_dir), "valid")
    order = [F.col("tenths").desc(), F.col("station_id").asc(),
             slice_field("record", 15, 27).asc(), F.col("record_id").asc()]
    ranked = top_k_per_group(valid, ["year"], order, k)
    return ranked.select("year", "rnk", "station_id", "tenths", "record_id")


def yearly_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, min_tenths, max_tenths, spread, n) over valid readings."""
    valid = readings_profile(readings(spark, tables_dir), "valid")
    agg = valid.groupBy("year").agg(F.min("tenths").alias("min_tenths"), F.max("tenths").alias("max_tenths"),
                                    F.count(F.lit(1)).alias("n"))
    return agg.select("year", "min_tenths", "max_tenths",
                      (F.col("max_tenths") - F.col("min_tenths")).cast("int").alias("spread"), "n")


def approx_yearly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, median_tenths, n): median from a mergeable quantile sketch, exact count."""
    present = readings_profile(readings(spark, tables_dir), "present")
    medians = approx_quantile_by_key(present, "year", "tenths", 0.5, "median_tenths", "n")
    return medians.withColumn("median_tenths", F.col("median_tenths").cast("int"))


def source_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, distinct record texts, valid rows and arrival span.

    Record texts are shuffled only for possible repeats within a file.
    """
    parsed = readings(spark, tables_dir, keep=("source_file", "received_at"))
    profile = count_distinct_text(
        parsed, "source_file", "record", "distinct_records",
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == "valid", 1)).alias("valid"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return profile.select("source_file", "rows", "distinct_records", "valid", "first_received_at", "last_received_at")


def station_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station_id, day, max_tenths, n) over valid readings with a real date."""
    valid = readings_profile(readings(spark, tables_dir), "valid_any_year")
    daily = with_observation_day(valid)
    return daily.groupBy("station_id", "day").agg(F.max("tenths").alias("max_tenths"),
                                                  F.count(F.lit(1)).alias("n"))


def _read_means(spark: SparkSession, path: str) -> DataFrame:
    return text.read_key_value(spark, path, "year", "mean_temp", "double").select(
        F.col("year").cast("int"), "mean_temp")


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station_id, year, readings, days, first_at, last_at) over valid readings.

    Days counts distinct observation dates with a valid reading; a station whose
    days fall from one year to the next has stopped reporting for part of it.
    """
    valid = readings_profile(readings(spark, tables_dir), "valid").withColumn("day", parse_day("record"))
    return valid.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("day").alias("days"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"))
