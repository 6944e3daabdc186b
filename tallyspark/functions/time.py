"""Wall-clock arithmetic on TIMESTAMP_NTZ values, free of any time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(wall_clock) -> Column:
    """The wall-clock value truncated to its hour, as TIMESTAMP_NTZ, without any time zone."""
    col = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
