"""Approximate aggregates built on Spark's mergeable sketches.

Each sketch is a fixed-size partial aggregate: tasks build one per group, the
shuffle moves sketches instead of rows, and the final stage merges them. Memory
per group is bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL precision (log2 of buckets): 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14
# KLL size: k = 2000 gives a rank error of about 0.2% of n.
KLL_K = 2000
# Frequent-items sketch capacity: errors stay within about 3.5 / capacity of the total.
TOP_K_CAPACITY = 8192
# Groups whose sketches are merged in parallel before the final merge.
TOP_K_GROUPS = 64
# Tasks that share the merging of one key's sketches.
MERGE_SALTS = 64


def _sketch_input(col: str) -> Column:
    # The HLL sketch skips empty strings, yet '' is a value like any other here.
    # Prefixing every string with one fixed character maps values one-to-one and
    # leaves none empty; NULL stays NULL and is not counted.
    return F.concat(F.lit("v"), F.col(col).cast("string"))


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (HLL sketch, duplicates ignored)."""
    return F.hll_sketch_estimate(distinct_sketch(col, lg_k)).cast("double")


def distinct_sketch(col: str, lg_k: int = HLL_LG_K) -> Column:
    """The HLL sketch itself, to store and merge later with ``hll_union_agg``."""
    return F.hll_sketch_agg(_sketch_input(col), lg_k)


def _by_task(df: DataFrame) -> DataFrame:
    """``df`` with ``_salt``, one value for all rows of an input task.

    A task builds one sketch per key, and the sketches of a hot key are first merged
    per salt by many tasks, not all by one.
    """
    return df.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(MERGE_SALTS)))


def distinct_sketch_by_key(df: DataFrame, keys: list[str], col: str, name: str, count: str,
                           lg_k: int = HLL_LG_K) -> DataFrame:
    """(keys, name, count): an HLL sketch of the distinct non-NULL ``col`` values per key, and the rows."""
    parts = _by_task(df).groupBy(*keys, "_salt").agg(distinct_sketch(col, lg_k).alias("_sketch"),
                                                     F.count(F.lit(1)).alias("_n"))
    return parts.groupBy(*keys).agg(F.hll_union_agg("_sketch").alias(name), F.sum("_n").alias(count))


def approx_distinct_by_key(df: DataFrame, key: str, col: str, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """(key, name): estimated number of distinct non-NULL ``col`` values per key."""
    sketches = distinct_sketch_by_key(df, [key], col, "_merged", "_rows", lg_k)
    return sketches.select(key, F.hll_sketch_estimate("_merged").cast("double").alias(name))


def approx_quantile_by_key(df: DataFrame, key: str, col: str, q: float, name: str, count: str,
                           k: int = KLL_K) -> DataFrame:
    """(key, name, count): a value whose rank is within the KLL error of ``q`` times the rows, and the rows."""
    parts = _by_task(df).groupBy(key, "_salt").agg(
        F.kll_sketch_agg_bigint(F.col(col).cast("bigint"), F.lit(k)).alias("_sketch"), F.count(F.lit(1)).alias("_n"))
    merged = F.kll_merge_agg_bigint(F.col("_sketch"), F.lit(k))
    return parts.groupBy(key).agg(F.kll_sketch_get_quantile_bigint(merged, F.lit(q)).alias(name),
                                  F.sum("_n").alias(count))


def approx_top_items(col: str, k: int, capacity: int = TOP_K_CAPACITY) -> Column:
    """Array of (item, count) for the ``k`` most frequent values, from a frequent-items sketch.

    NULL is tracked as an item like any other, so filter NULLs out first when they
    must not count. The empty string is kept.
    """
    return F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(capacity)})")


def approx_top_items_table(df: DataFrame, col: str, k: int, item: str = "item", count: str = "est_cnt",
                           capacity: int = TOP_K_CAPACITY, groups: int = TOP_K_GROUPS) -> DataFrame:
    """(item, est_cnt) for the ``k`` most frequent non-NULL values of ``col``.

    Every input task builds one sketch; sketches are merged in three levels, so no
    task merges one per input split. Memory per sketch is bounded by ``capacity``.
    """
    combined = F.expr(f"approx_top_k_combine(_sketch, {int(capacity)})").alias("_sketch")
    salted = df.where(F.col(col).isNotNull()).withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(groups * groups)))
    merged = (salted.groupBy("_salt").agg(F.expr(f"approx_top_k_accumulate(`{col}`, {int(capacity)})").alias("_sketch"))
                    .groupBy(F.pmod("_salt", F.lit(groups)).alias("_salt")).agg(combined).agg(combined))
    # Over no rows there is no sketch to estimate from.
    merged = merged.where(F.col("_sketch").isNotNull())
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(_sketch, {int(k)})")).alias("_t"))
    return top.select(F.col("_t.item").alias(item), F.col("_t.count").cast("bigint").alias(count))


def approx_distinct_total(df: DataFrame, col: str, name: str = "approx_cnt", lg_k: int = HLL_LG_K,
                          groups: int = TOP_K_GROUPS) -> DataFrame:
    """One row: the estimated number of distinct non-NULL values of ``col`` over ``df``.

    Values are split into ``groups`` disjoint groups by hash; each group's sketch
    is merged by its own task and the group estimates are added, so no single task
    merges one sketch per input split. Independent group errors partly cancel.
    """
    c = F.col(col)
    per_group = (df.where(c.isNotNull())
                   .groupBy(F.pmod(F.xxhash64(c), F.lit(groups)).alias("_group"))
                   .agg(approx_distinct(col, lg_k).alias("_estimate")))
    return per_group.agg(F.coalesce(F.sum("_estimate"), F.lit(0.0)).cast("double").alias(name))
