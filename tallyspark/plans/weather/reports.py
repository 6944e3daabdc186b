"""Jobs straight from a folder of raw fixed-width weather files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.materialize import written
from tallyspark.session import scratch_path
from tallyspark.sources import text
from tallyspark.sources.weather import scan_weather


def distinct_records(lines: DataFrame) -> DataFrame:
    """Every distinct record of raw ``line`` rows, typed, with its number of ``copies``.

    (station_id, observed_at, year, tenths, quality, reason, rejected_line, copies);
    ``reason`` is NULL for a valid reading. Records are told apart by a 128-bit digest of
    their text, so only rejected lines travel whole and valid ones as a few typed fields.
    """
    no_year = F.when(F.col("year").isNull(), "bad_year")
    reason = F.when(F.col("status") == "valid", no_year).otherwise(F.col("status"))
    typed = scan_weather(lines).withColumn("reason", reason)
    rows = typed.select("station_id", "observed_at", "year", "tenths", "quality", "reason",
                        F.when(F.col("reason").isNotNull(), F.col("record")).alias("rejected_line"),
                        F.unhex(F.md5(F.col("record").cast("binary"))).alias("digest"))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).drop("digest")


def yearly_report(records: DataFrame) -> DataFrame:
    """(year, readings, rejected, repeats, stations, mean_temp, max_tenths) of distinct records."""
    valid = F.col("reason").isNull()
    return records.groupBy("year").agg(
        F.count_if(valid).alias("readings"), F.count_if(~valid).alias("rejected"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.count_distinct(F.when(valid, F.col("station_id"))).alias("stations"),
        (F.sum(F.when(valid, F.col("tenths"))) / F.count_if(valid) / 10).alias("mean_temp"),
        F.max(F.when(valid, F.col("tenths"))).alias("max_tenths"))


def weather_report_of_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load every weather file under ``folder`` and report on it year by year.

    Equal records count once, whichever files hold them. The distinct valid readings are
    written to ``<output>/readings`` (by year) and rejected records with their reason to
    ``<output>/quarantine``; both are replaced on a re-run. The files are read once.
    """
    out = output or scratch_path(spark, "weather_report")
    records = written(distinct_records(text.scan_text(spark, folder)), "distinct-records")
    (records.where(F.col("reason").isNull()).select("station_id", "observed_at", "year", "tenths", "quality", "copies")
     .hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(f"{out}/readings"))
    (records.where(F.col("reason").isNotNull()).select(F.col("rejected_line").alias("line"), "reason", "copies")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return yearly_report(records)
