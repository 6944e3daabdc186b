"""Finding and removing repeated records without shuffling every record's text.

Exact duplicates must be compared on the full text, but most records are
unique. These operators first shuffle only a 64-bit hash per row (with a
map-side partial count), keep the hashes seen more than once, and compare full
texts only for rows carrying one of those hashes. A hash collision only makes a
unique row a candidate; the exact comparison then keeps it apart, so results
stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.materialize import written

TEXT_HASH = "_text_hash"


def with_text_hash(df: DataFrame, text: str) -> DataFrame:
    """``df`` plus a 64-bit hash of ``text`` in column ``TEXT_HASH``."""
    return df.withColumn(TEXT_HASH, F.xxhash64(F.col(text)))


def _repeated_hashes(hashed: DataFrame) -> DataFrame:
    return (hashed.groupBy(TEXT_HASH).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select(TEXT_HASH))


def computed_once(df: DataFrame) -> DataFrame:
    """The hash aggregate as a written table (see ``operators.materialize.written``)."""
    return written(df, "hash-aggregate")


def repeated_groups(df: DataFrame, text: str, *aggs) -> DataFrame:
    """One row per ``text`` value held by two or more rows: ``text``, ``copies`` and ``aggs``."""
    hashed = with_text_hash(df, text)
    candidates = hashed.join(computed_once(_repeated_hashes(hashed)), TEXT_HASH, "left_semi")
    return (candidates.groupBy(text)
                      .agg(F.count(F.lit(1)).alias("copies"), *aggs)
                      .where(F.col("copies") >= 2))


def keep_first_per_text(df: DataFrame, text: str, order: str, columns: list[str]) -> DataFrame:
    """Each distinct ``text`` once: the row with the smallest ``order`` value.

    Returns ``columns`` (which must include ``text`` and ``order``). Rows whose
    hash is unique pass straight through; only candidate duplicates are grouped.
    """
    hashed = with_text_hash(df, text)
    repeated = computed_once(_repeated_hashes(hashed))
    singles = hashed.join(repeated, TEXT_HASH, "left_anti").select(*columns)
    others = [c for c in columns if c not in (text, order)]
    best = F.min(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in others]))
    kept = (hashed.join(repeated, TEXT_HASH, "left_semi")
                  .groupBy(text).agg(best.alias("_best"))
                  .select(F.col(text), *[F.col(f"_best.{c}").alias(c) for c in [order] + others]))
    return singles.unionByName(kept.select(*columns))


def keep_first_per_key(df: DataFrame, key: str, order: list) -> DataFrame:
    """Each ``key`` once: the row that is smallest under the ``order`` columns.

    ``order`` lists column expressions compared left to right; the remaining
    columns are taken from the same row. Only rows of a repeated key are shuffled
    and compared; the others pass straight through.
    """
    rest = [c for c in df.columns if c != key]
    repeated = computed_once(df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                               .where(F.col("_n") > 1).select("_key"))
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in rest])
    kept = (df.join(repeated, same_key, "left_semi").groupBy(key).agg(F.min(ordered).alias("_best"))
              .select(key, *[F.col(f"_best.{c}").alias(c) for c in rest]))
    return df.join(repeated, same_key, "left_anti").select(key, *rest).unionByName(kept)


def count_distinct_text(df: DataFrame, group: str, text: str, name: str = "distinct", *aggs: Column) -> DataFrame:
    """(group, aggs..., name): exact number of distinct ``text`` values per group.

    It is the group's rows less the surplus copies among them. Only (group, hash)
    pairs seen more than once can hold copies; they alone are written, and only
    their texts are compared exactly. ``aggs`` are further aggregates of the group.
    """
    hashed = with_text_hash(df, text)
    repeated = computed_once(hashed.groupBy(F.col(group).alias("_group"), F.col(TEXT_HASH).alias("_hash"))
                                   .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col(TEXT_HASH) == F.col("_hash"))
    surplus = (hashed.join(repeated, same, "left_semi").groupBy(F.col(group).alias("_group"), text)
                     .agg((F.count(F.lit(1)) - 1).alias("_more"))
                     .groupBy("_group").agg(F.sum("_more").alias("_surplus")))
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    counted = (F.col("_rows") - F.coalesce("_surplus", F.lit(0))).cast("bigint").alias(name)
    return (totals.join(surplus, F.col(group).eqNullSafe(F.col("_group")), "left")
                  .select(*[c for c in totals.columns if c != "_rows"], counted))
