"""Fixed-width weather record fields as column expressions.

Offsets follow the record layout: 0-based and end-exclusive, so a field at
``[start, end)`` is ``substr(start + 1, end - start)`` in Spark's 1-based terms.
A record is the raw line without one trailing CR.

Layout used here:
  4-10 USAF station code, 10-15 WBAN code (station id is ``USAF-WBAN``),
  15-27 observation time ``yyyyMMddHHmm`` (year 15-19, month 19-21, day 21-23),
  87-92 air temperature in tenths of a degree (sign and four digits,
  ``+9999`` = missing), 92 quality code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TENTHS = 9999            # the missing-value marker, as a number
MISSING_FIELD = "+9999"          # the missing-value marker, as written
GOOD_QUALITY = ("0", "1", "4", "5", "9")   # quality codes of a usable reading
MIN_TEMPERATURE_LEN = 92         # a record must reach the end of the temperature field
MIN_QUALITY_LEN = 93             # ...and one more character for the quality code
MONTH_PATTERN = "^(0[1-9]|1[0-2])$"   # a month 01-12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_text(line) -> Column:
    """The line without one trailing CR."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def has_length(record, n: int) -> Column:
    """True if the record has at least ``n`` characters.

    Looks only as far as character ``n``, where ``length`` would walk the whole
    record (some carry thousands of characters of additional data).
    """
    return _col(record).substr(n, 1) != ""


def slice_field(record, start: int, end: int, trim: bool = False) -> Column:
    """Characters ``[start, end)`` of the record, optionally trimmed of spaces."""
    field = _col(record).substr(start + 1, end - start)
    return F.trim(field) if trim else field


def station_key(usaf, wban) -> Column:
    """``USAF-WBAN`` with leading zeros kept."""
    return F.concat(_col(usaf), F.lit("-"), _col(wban))


def station_id(record) -> Column:
    """Station id, or NULL when the record is too short to hold both codes."""
    record = _col(record)
    return F.when(has_length(record, 15),
                  station_key(slice_field(record, 4, 10), slice_field(record, 10, 15)))


def digits(text, n: int) -> Column:
    """True if ``text`` is exactly ``n`` ASCII digits."""
    return _col(text).rlike(f"^[0-9]{{{n}}}$")


def parse_year(record) -> Column:
    """Characters 15-19 as an integer when they are four ASCII digits."""
    year = slice_field(_col(record), 15, 19)
    return F.when(digits(year, 4), year.try_cast("int"))


def parse_month(record) -> Column:
    """Characters 19-21 as an integer when they are a month 01-12."""
    month = slice_field(_col(record), 19, 21)
    return F.when(month.rlike(MONTH_PATTERN), month.try_cast("int"))


def parse_timestamp(record) -> Column:
    """Characters 15-27 (``yyyyMMddHHmm``) as TIMESTAMP_NTZ, NULL unless a real time."""
    stamp = slice_field(_col(record), 15, 27)

    def part(a: int, b: int) -> Column:
        return stamp.substr(a + 1, b - a).try_cast("int")

    return F.when(digits(stamp, 12),
                  F.try_make_timestamp_ntz(part(0, 4), part(4, 6), part(6, 8),
                                           part(8, 10), part(10, 12), F.lit(0)))


def day_text(record) -> Column:
    """Characters 15-23, the observation date as ``yyyyMMdd`` text."""
    return slice_field(_col(record), 15, 23)


def parse_day(record) -> Column:
    """Characters 15-23 (``yyyyMMdd``) as a DATE, NULL unless a real date."""
    day = slice_field(_col(record), 15, 23)
    return F.when(digits(day, 8), F.try_to_date(day, "yyyyMMdd"))


def parse_signed_int(text, require_sign: bool = False) -> Column:
    """An integer from an optional (or, with ``require_sign``, mandatory) sign and ASCII digits."""
    pattern = r"^[+-][0-9]+\z" if require_sign else r"^[+-]?[0-9]+\z"
    text = _col(text)
    return F.when(text.rlike(pattern), text.try_cast("int"))


def parse_tenths(record) -> Column:
    """Temperature field 87-92, trimmed of spaces, as an integer; NULL if short or unreadable."""
    record = _col(record)
    return F.when(has_length(record, MIN_TEMPERATURE_LEN),
                  parse_signed_int(slice_field(record, 87, 92, trim=True)))


def has_sign(record) -> Column:
    """True when character 87 is '+' or '-'."""
    return F.coalesce(slice_field(_col(record), 87, 88).isin("+", "-"), F.lit(False))


def quality_code(record) -> Column:
    """Character 92, or NULL when the record is shorter than 93 characters."""
    record = _col(record)
    return F.when(has_length(record, MIN_QUALITY_LEN), slice_field(record, 92, 93))


def reading_status(record) -> Column:
    """The first of 'malformed', 'missing', 'bad_quality', 'valid' that applies."""
    record = _col(record)
    malformed = (~has_length(record, MIN_QUALITY_LEN)
                 | ~slice_field(record, 87, 88).isin("+", "-")
                 | ~digits(slice_field(record, 88, 92), 4))
    missing = slice_field(record, 87, 92) == MISSING_FIELD
    bad_quality = ~slice_field(record, 92, 93).isin(*GOOD_QUALITY)
    return (F.when(malformed, "malformed")
             .when(missing, "missing")
             .when(bad_quality, "bad_quality")
             .otherwise("valid"))


def signed_tenths(record) -> Column:
    """Signed value of field 87-92 for a record whose status is not 'malformed'."""
    return slice_field(_col(record), 87, 92).try_cast("int")


def scale_tenths(tenths, mode: str = "truncate") -> Column:
    """Tenths of a degree to degrees.

    ``truncate``: whole degrees, truncated toward zero (-48 gives -4, 9999 gives 999);
    ``double``: exact tenths as a double; ``float``: the same as a 32-bit float.
    """
    tenths = _col(tenths)
    if mode == "truncate":
        # An integer divided by 10 is correctly rounded, so truncating it is exact.
        return (tenths / F.lit(10)).cast("int")
    if mode == "double":
        return tenths.cast("double") / F.lit(10.0)
    if mode == "float":
        return (tenths.cast("double") / F.lit(10.0)).cast("float")
    raise ValueError(f"unknown mode {mode!r}")


def narrow_to_int(value) -> Column:
    """Store a number in an ``int`` field, truncating toward zero."""
    return _col(value).cast("int")
