"""Estimating the temperature of records that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.weather import MONTH_PATTERN, parse_day, slice_field
from tallyspark.operators.filters import readings_profile
from tallyspark.operators.materialize import temporary_tables, written
from tallyspark.sources.weather import scan_weather

# A departure from normal counts for at most this many tenths, so that a faulty sensor does not spread.
_MAX_DEPARTURE = 150


def _departures_nearby(departures: DataFrame) -> DataFrame:
    """(station_id, day, total, n): the station's departures on a day, the day before and the day after."""
    daily = departures.groupBy("station_id", "day").agg(F.sum("departure").alias("total"), F.count(F.lit(1)).alias("n"))
    days = F.explode(F.array(*[F.date_add("day", k) for k in (-1, 0, 1)]))
    return (daily.select("station_id", days.alias("day"), "total", "n")
                 .groupBy("station_id", "day").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def _persistence(departures: DataFrame, nearby: DataFrame) -> float:
    """How much of the mean departure around a reading is found in the reading itself, from 0 to 1."""
    others = (F.col("total") - F.col("departure")) / (F.col("n") - 1)
    pairs = departures.join(nearby.where("n > 1"), ["station_id", "day"]).select("departure", others.alias("others"))
    shared, spread = pairs.agg(F.sum(F.col("departure") * F.col("others")), F.sum(F.col("others") * F.col("others"))).head()
    return round(min(max(shared / spread, 0.0), 1.0), 6) if spread else 0.0


def fill_missing_temperatures(records: DataFrame) -> DataFrame:
    """(record_id, station_id, estimate) in degrees for every record of good quality without a temperature.

    ``records`` holds raw lines (record_id, line); records without a month take no part. If
    the station has another record of the same time, its temperature is the estimate. Else it is
    the station's median in that calendar month, moved by how far the station's readings of
    the days around depart from theirs, as much as such departures last in these data. A
    station without a reading in the month takes the median of all stations, or of all
    readings. Medians keep single faulty readings out. NULL only if there is no reading at all.
    """
    with temporary_tables(records.sparkSession):
        return written(_estimates(records), "estimated-temperatures", outlives=True)


def _estimates(records: DataFrame) -> DataFrame:
    month = slice_field("record", 19, 21)
    used = (readings_profile(scan_weather(records), "valid_or_missing_any_year").where(month.rlike(MONTH_PATTERN))
            .select("record_id", "station_id", month.alias("month"), slice_field("record", 15, 27).alias("stamp"),
                    parse_day("record").alias("day"), "tenths", (F.col("status") == "missing").alias("missing")))
    used = written(used, "used-records")
    median = F.median("tenths")
    # A median counts equal values, and tenths have few, so a busy group stays small.
    times = written(used.where("NOT missing").groupBy("station_id", "month", "day", "stamp").agg(median.alias("tenths")), "observed-times")
    normals = written(times.groupBy("station_id", "month").agg(median.alias("normal")), "station-normals")
    usual = times.groupBy("month").agg(median.alias("usual"))
    overall = times.agg(median).head()[0]

    departure = F.greatest(F.least(F.col("tenths") - F.col("normal"), F.lit(_MAX_DEPARTURE)), F.lit(-_MAX_DEPARTURE))
    departures = (times.where(F.col("day").isNotNull()).join(normals, ["station_id", "month"])
                  .select("station_id", "day", departure.alias("departure")))
    nearby = written(_departures_nearby(departures), "departures-nearby")
    moved = F.coalesce(F.lit(_persistence(departures, nearby)) * F.col("total") / F.col("n"), F.lit(0.0))

    same_time = times.select("station_id", "stamp", F.col("tenths").alias("observed"))
    normal = F.coalesce("normal", "usual", F.lit(overall).cast("double"))
    return (used.where("missing").join(same_time, ["station_id", "stamp"], "left").join(normals, ["station_id", "month"], "left")
            .join(usual, "month", "left").join(nearby, ["station_id", "day"], "left")
            .select("record_id", "station_id", (F.coalesce("observed", normal + moved) / 10).alias("estimate")))
