"""A reading table that daily deliveries keep current, with a yearly summary beside it.

A delivery holds new, repeated and corrected records. What the table keeps of a station's
reading at one time (its latest record, the temperatures ever delivered, the first arrival)
comes out the same in whatever order and however often records are loaded, so a delivery can
be loaded again at any time.

Each load adds the readings that it changes, in a folder of its own, and how many readings
of each temperature every year gained or lost. So a load writes as much as it brings, however
large the table is. A load counts once those numbers are written, which is its last step
but for the summary.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.filters import readings_profile
from tallyspark.operators.materialize import filtered_joins, temporary_tables, written
from tallyspark.plans.weather.jobs import readings
from tallyspark.session import scratch_path

STORE_SCHEMA = ("station_id string, observed_at timestamp_ntz, "
                "latest struct<received_at: timestamp_ntz, record_id: bigint, tenths: int, quality: string>, "
                "all_tenths array<int>, first_received_at timestamp_ntz, year int, tenths_before int, load string")
CHANGES_SCHEMA = "year int, tenths int, added bigint, load string"
SUMMARY_SCHEMA = "readings bigint, mean_temp double, max_tenths int, year int"
_READING = ("year", "station_id", "observed_at")


def _stored(spark: SparkSession, path: str, schema: str, by: str) -> DataFrame:
    """The table at ``path``, which is created empty if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _loaded(spark: SparkSession, store: str) -> DataFrame:
    """The readings of all complete loads: a reading's rows together say what is known of it."""
    # The names of the folders tell which loads are complete; no row is read for that.
    files = _stored(spark, f"{store}/changes", CHANGES_SCHEMA, "load").inputFiles()
    loads = sorted({file.split("/")[-2].removeprefix("load=") for file in files})
    return _stored(spark, f"{store}/readings", STORE_SCHEMA, "load").where(F.col("load").isin(loads))


def load_delivery(spark: SparkSession, delivery: DataFrame, store: str) -> None:
    """Bring the table and the summary in the folder ``store`` up to date with one delivery.

    ``delivery`` holds valid readings: station_id, observed_at, received_at, record_id,
    tenths, quality. Years without a reading in it stay as they are. One delivery is loaded
    at a time.
    """
    load = f"load=at-{uuid.uuid4().hex}"
    key = F.xxhash64("station_id", "observed_at").alias("key")
    incoming = delivery.select(F.year("observed_at").alias("year"), "station_id", "observed_at",
                               F.struct("received_at", "record_id", "tenths", "quality").alias("latest"),
                               "tenths", F.col("received_at").alias("first_received_at"))
    years = [row.year for row in incoming.select("year").distinct().collect()]
    delivered = incoming.where(F.col("year").isin(years)).select(*_READING, key)
    known = (_loaded(spark, store).where(F.col("year").isin(years)).withColumn("key", key)
             .join(delivered, ["key", *_READING], "left_semi")
             .select(*_READING, "latest", F.explode("all_tenths").alias("tenths"), "first_received_at",
                     F.struct("latest", F.size("all_tenths").alias("versions")).alias("before"), F.col("first_received_at").alias("first_before")))
    merged = (incoming.unionByName(known, allowMissingColumns=True).groupBy(*_READING)
              .agg(F.max("latest").alias("latest"), F.sort_array(F.collect_set("tenths")).alias("all_tenths"),
                   F.min("first_received_at").alias("first_received_at"), F.max("before").alias("before"), F.min("first_before").alias("first_before")))
    changed = merged.where(F.col("before").isNull() | (F.struct("latest", F.size("all_tenths").alias("versions")) != F.col("before"))
                           | (F.col("first_received_at") < F.col("first_before")))
    with filtered_joins(spark):
        (changed.select("station_id", "observed_at", "latest", "all_tenths", "first_received_at", "year",
                        F.col("before.latest.tenths").alias("tenths_before")).write.parquet(f"{store}/readings/{load}"))

    one = F.explode(F.array(F.struct(F.col("latest.tenths").alias("tenths"), F.lit(1).alias("added")),
                            F.struct(F.col("tenths_before").alias("tenths"), F.lit(-1).alias("added")))).alias("one")
    (spark.read.schema(STORE_SCHEMA).parquet(f"{store}/readings/{load}").select("year", one).where("one.tenths IS NOT NULL")
     .groupBy("year", "one.tenths").agg(F.sum("one.added").alias("added")).coalesce(1).write.parquet(f"{store}/changes/{load}"))

    counts = (spark.read.schema(CHANGES_SCHEMA).parquet(f"{store}/changes").where(F.col("year").isin(years))
              .groupBy("year", "tenths").agg(F.sum("added").alias("n")).where("n > 0"))
    summary = counts.groupBy("year").agg(F.sum("n").alias("readings"), (F.sum(F.col("n") * F.col("tenths")) / F.sum("n") / 10).alias("mean_temp"),
                                         F.max("tenths").alias("max_tenths"))
    (summary.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(f"{store}/summary"))


def current_readings(spark: SparkSession, store: str) -> DataFrame:
    """(station_id, observed_at, record_id, tenths, quality, versions, first_received_at) as the table stands.

    The record that arrived last counts, of several the one with the greatest record_id;
    ``versions`` is the number of different temperatures ever delivered for that time.
    """
    whole = _loaded(spark, store).groupBy("station_id", "observed_at").agg(
        F.max("latest").alias("latest"), F.max(F.size("all_tenths")).cast("long").alias("versions"), F.min("first_received_at").alias("first_received_at"))
    return whole.select("station_id", "observed_at", "latest.record_id", "latest.tenths", "latest.quality", "versions", "first_received_at")


def yearly_summary(spark: SparkSession, store: str) -> DataFrame:
    """(year, readings, mean_temp, max_tenths) of the table as it stands."""
    return _stored(spark, f"{store}/summary", SUMMARY_SCHEMA, "year").select("year", "readings", "mean_temp", "max_tenths")


def apply_weather_corrections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the raw records day by day of arrival into a reading table; returns the table after the last day.

    Only valid readings with a real observation time count. Records without an arrival time
    belong to no delivery. ``output`` may hold the table of an earlier run, which is carried on.
    """
    store = output or scratch_path(spark, "reading-store")
    valid = readings_profile(readings(spark, tables_dir, keep=("received_at",)), "valid_any_year")
    timed = (valid.where(F.col("observed_at").isNotNull() & F.col("received_at").isNotNull())
             .select("station_id", "observed_at", "received_at", "record_id", "tenths", "quality"))
    with temporary_tables(spark):
        # Each day has files of its own, so a load reads no other day. A day of many readings is split over several tasks.
        arrived = written(timed.withColumn("day", F.to_date("received_at")).hint("rebalance", "day"), "arrived-readings", by="day")
        for (day,) in sorted(arrived.select("day").distinct().collect()):
            load_delivery(spark, arrived.where(F.col("day") == day), store)
    return current_readings(spark, store)
