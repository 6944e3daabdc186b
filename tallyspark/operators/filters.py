"""Row filters: keywords, ranges and the weather reading profiles.

Weather jobs disagree on which records count, so a parsed reading table (see
``tallyspark.sources.weather.scan_weather``) is narrowed by a named profile:

* ``raw``: at least 92 characters, a four-digit year and a readable
  temperature (optional sign, ASCII digits); the missing marker 9999 is kept
  and the quality code is ignored.
* ``present``: ``raw`` without the missing marker 9999.
* ``valid``: status 'valid' (signed four-digit temperature, not '+9999', good
  quality code) and a four-digit year.
* ``valid_or_missing``: ``valid``, plus records of good quality that hold the
  missing marker 9999.
* ``valid_any_year`` and ``valid_or_missing_any_year``: the same whatever the year
  field holds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import weather as W
from tallyspark.functions.weather import GOOD_QUALITY, MIN_TEMPERATURE_LEN, MISSING_TENTHS


def filter_keywords(df: DataFrame, col: str, keywords: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``keywords``."""
    return df.where(F.col(col).isin(list(keywords)))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; NULL never passes."""
    return df.where(F.col(col).between(lo, hi))


def filter_record_length(df: DataFrame, min_len: int = MIN_TEMPERATURE_LEN) -> DataFrame:
    """Readings whose record has at least ``min_len`` characters."""
    return df.where(F.col("line_len") >= min_len)


def filter_parseable(df: DataFrame) -> DataFrame:
    """Readings with a readable temperature and year."""
    return df.where(F.col("tenths").isNotNull() & F.col("year").isNotNull())


def filter_missing(df: DataFrame, sentinel: int = MISSING_TENTHS) -> DataFrame:
    """Drop readings equal to the missing-value marker."""
    return df.where(F.col("tenths") != sentinel)


def filter_valid(df: DataFrame, codes: Iterable[str] = GOOD_QUALITY) -> DataFrame:
    """Readings that are signed, present and of a good quality code."""
    codes = list(codes)
    if codes == list(GOOD_QUALITY):
        return df.where(F.col("status") == "valid")
    malformed = F.col("status") == "malformed"
    missing = F.col("status") == "missing"
    return df.where(~malformed & ~missing & F.col("quality").isin(codes))


def classify_readings(df: DataFrame) -> DataFrame:
    """The record id and its status; parsing already computed it."""
    return df.select("record_id", "status")


def readings_profile(df: DataFrame, profile: str) -> DataFrame:
    """Narrow parsed readings to the records a profile counts.

    The profile's conditions are tested once on the record text, and the kept
    rows take year and tenths by a plain cast of their (already checked) fields.
    Spark pushes filters below projections by copying expressions, so filtering on
    the guarded ``year``/``tenths`` columns would run their checks again.
    """
    record = F.col("record")
    year_text = W.slice_field(record, 15, 19)
    if profile in ("raw", "present"):
        tenths_text = W.slice_field(record, 87, 92, trim=True)
        kept = df.where(W.has_length(record, MIN_TEMPERATURE_LEN)
                        & tenths_text.rlike(r"^[+-]?[0-9]+\z") & W.digits(year_text, 4))
        kept = kept.withColumn("tenths", tenths_text.try_cast("int")).withColumn("year", year_text.try_cast("int"))
        # A field of more digits than an int holds fails the cast and is dropped, as before.
        kept = kept.where(F.col("tenths").isNotNull())
        return filter_missing(kept) if profile == "present" else kept
    if profile in ("valid", "valid_or_missing", "valid_any_year", "valid_or_missing_any_year"):
        good_missing = (F.col("status") == "missing") & F.col("quality").isin(*GOOD_QUALITY)
        with_missing = profile.startswith("valid_or_missing")
        kept = df.where((F.col("status") == "valid") | good_missing) if with_missing else filter_valid(df)
        kept = kept.withColumn("tenths", W.signed_tenths(record))
        if not profile.endswith("any_year"):
            kept = kept.where(W.digits(year_text, 4)).withColumn("year", year_text.try_cast("int"))
        return kept
    raise ValueError(f"unknown profile {profile!r}")


def with_observation_day(df: DataFrame, name: str = "day") -> DataFrame:
    """Rows whose characters 15-23 are a real date, with that date as ``name``.

    The digit test runs once as a filter; only the date conversion is repeated where
    Spark copies the projection into the pushed-down filter.
    """
    text = W.day_text("record")
    return (df.where(W.digits(text, 8)).withColumn(name, F.try_to_date(text, "yyyyMMdd"))
              .where(F.col(name).isNotNull()))
