"""Raw fixed-width weather lines to a typed reading table, dropping no row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import weather as W

PARSED_COLUMNS = ("record_id", "station_id", "observed_at", "year", "tenths",
                  "quality", "has_sign", "line_len")

READING_COLUMNS = ("record_id", "station_id", "observed_at", "year", "tenths", "quality")

# The table of valid readings, as written by the load jobs (partitioned by year).
READING_SCHEMA = "record_id long, station_id string, observed_at timestamp_ntz, tenths int, quality string, year int"


def scan_weather(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every record of ``records`` (columns ``line`` and, where the source has it, ``record_id``).

    Adds, per row: ``station_id`` (``USAF-WBAN``, NULL if shorter than 15),
    ``observed_at`` (TIMESTAMP_NTZ or NULL), ``year`` (NULL unless four digits),
    ``tenths`` (temperature field trimmed, optional sign and digits, else NULL),
    ``quality`` (character 92 or NULL), ``has_sign``, ``line_len`` and ``status``
    (malformed / missing / bad_quality / valid). ``keep`` names extra input
    columns to carry along; ``record`` is the line without a trailing CR.

    It is one projection of built-in expressions, so Catalyst prunes whatever a
    job does not use and pushes the job's filters under it.
    """
    rec = W.record_text(F.col("line"))
    keep = (*(c for c in ("record_id",) if c in records.columns), *keep)
    staged = records.select(*keep, rec.alias("record"))
    r = F.col("record")
    return staged.select(
        *keep, "record",
        W.station_id(r).alias("station_id"),
        W.parse_timestamp(r).alias("observed_at"),
        W.parse_year(r).alias("year"),
        W.parse_tenths(r).alias("tenths"),
        W.quality_code(r).alias("quality"),
        W.has_sign(r).alias("has_sign"),
        F.length(r).alias("line_len"),
        W.reading_status(r).alias("status"),
    )
