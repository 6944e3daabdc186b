"""Gapless numbers within groups, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.materialize import written

_ROWS_PER_PART = 500_000


def numbered(rows: DataFrame, group: str, order: str, name: str, n_rows: int,
             least_parts: int = 64) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``.

    Every group is spread over parts by a hash of ``order``; a row's number is its place
    in its part plus the sizes of the parts before. So a group that holds most rows is
    numbered by many tasks. ``n_rows`` (any estimate) sets the number of parts. ``rows``
    must give the same rows each time it is read.
    """
    parts = max(least_parts, n_rows // _ROWS_PER_PART)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    sizes = written(rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")), "part-sizes")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order))
    return (rows.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_start") + place - 1)
            .drop("_part", "_group", "_p", "_start"))
