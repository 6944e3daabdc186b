"""Aggregations. All are declarative, so Spark splits each into a map-side partial
aggregate and a final merge: a hot key costs one partial row per task, not one
row per input record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key, name: str = "cnt") -> DataFrame:
    """Rows per non-NULL key value (a NULL key counts nothing and gives no row)."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(_all_not_null(keys)).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(name)))


def count_having(df: DataFrame, key: str, min_count: int = 25, name: str = "cnt") -> DataFrame:
    """``count_by_key`` keeping groups counted at least ``min_count`` times."""
    return count_by_key(df, key, name).where(F.col(name) >= min_count)


def count_distinct(df: DataFrame, key: str, name: str = "cnt") -> DataFrame:
    """One row: the exact number of distinct non-NULL ``key`` values (0 for no rows)."""
    return df.agg(F.count_distinct(F.col(key)).alias(name))


def mean_truncated(df: DataFrame, key, value: str = "tenths", name: str = "mean_temp") -> DataFrame:
    """Mean of whole degrees (tenths divided by 10, truncated toward zero) per key."""
    from tallyspark.functions.weather import scale_tenths
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.avg(scale_tenths(F.col(value), "truncate")).alias(name))


def mean_by_key(df: DataFrame, key, value: str = "tenths", name: str = "mean_temp",
                count_name: str | None = None) -> DataFrame:
    """Mean in degrees from integer tenths: sum / (10 * count).

    The sum is an exact integer and the division happens once at the end, so the
    result does not depend on partitioning or row order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [(F.sum(F.col(value)).cast("double") / (F.count(F.col(value)) * F.lit(10.0))).alias(name)]
    if count_name:
        aggs.append(F.count(F.col(value)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def argmax_by_key(df: DataFrame, key: str, value: str, arg: str,
                  value_name: str = "max_value", arg_name: str | None = None,
                  largest: bool = True) -> DataFrame:
    """Per key, the largest (or smallest) ``value`` and the smallest ``arg`` holding it.

    The best value per (key, arg) comes first: a number fits a hash aggregate, so
    tasks sort nothing before the shuffle. Only those few rows are then compared as
    structs ``(+-value, arg)``, where ties on the value go to the smaller ``arg`` in
    byte order.
    """
    extreme = F.max(value) if largest else F.min(value)
    per_arg = (df.where(F.col(value).isNotNull() & F.col(arg).isNotNull())
                 .groupBy(key, F.col(arg).alias("_arg")).agg(extreme.alias("_value")))
    ordered = -F.col("_value") if largest else F.col("_value")
    out = per_arg.groupBy(key).agg(F.min(F.struct(ordered.alias("v"), F.col("_arg").alias("a"))).alias("_best"))
    picked = -F.col("_best.v") if largest else F.col("_best.v")
    return out.select(key, picked.alias(value_name), F.col("_best.a").alias(arg_name or arg))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once."""
    return df.distinct()


def _all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
