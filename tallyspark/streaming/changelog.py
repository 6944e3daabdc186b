"""Idempotent per-batch output folders and the readers that fold them into a result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "through"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes (optionally transformed) batches to ``path``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, path, batch_id)
    return write


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} BIGINT")
    return reader.parquet(path)


def snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _newest_snapshot(spark: SparkSession, path: str, schema: str | None):
    """(snapshot rows, batch id they cover) of the newest compaction, or (None, -1)."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, {SNAPSHOT_COLUMN} BIGINT")
        snapshots = reader.parquet(snapshot_path(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    newest = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    if newest is None:
        return None, -1
    rows = snapshots.where(F.col(SNAPSHOT_COLUMN) == newest).drop(SNAPSHOT_COLUMN)
    return rows, int(newest)


def _fold(spark: SparkSession, path: str, keys: list[str], schema: str | None,
          values: list[str] | None, through: int | None = None) -> DataFrame:
    """Newest row per key (or, with ``values``, summed deltas) over the newest snapshot
    and the batches after it, up to batch ``through`` when given."""
    snapshot, covered = _newest_snapshot(spark, path, schema)
    log = read_changelog(spark, path, schema).where(F.col(BATCH_COLUMN) > covered)
    if through is not None:
        log = log.where(F.col(BATCH_COLUMN) <= through)
    if values:
        log = log.drop(BATCH_COLUMN)
        if snapshot is not None:
            log = log.unionByName(snapshot)
        return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
    if snapshot is not None:
        log = log.unionByName(snapshot.withColumn(BATCH_COLUMN, F.lit(covered).cast("bigint")))
    rest = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(BATCH_COLUMN)).alias("_row")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Per key, the row written by the newest batch (keys are unique within a batch).

    Starts from the newest compaction snapshot, if any, and reads only the batch
    folders written after it.
    """
    return _fold(spark, path, keys, schema, None)


def summed_rows(spark: SparkSession, path: str, keys: list[str], values: list[str],
                schema: str | None = None) -> DataFrame:
    """Per key, the sum of the per-batch deltas (from the newest snapshot on)."""
    return _fold(spark, path, keys, schema, values)


def compact(spark: SparkSession, path: str, keys: list[str], schema: str | None = None,
            values: list[str] | None = None) -> int:
    """Fold everything written so far into a snapshot; return the last batch id it covers.

    With ``values`` the batches hold deltas that are summed, otherwise the newest
    row per key is kept. Batches committed while compacting are left for the next
    snapshot. The snapshot lands in its own ``through=N`` folder, so a repeated
    compaction replaces only its own output; batch folders it covers are no longer
    read and may be removed by whoever owns the storage.
    """
    through = read_changelog(spark, path, schema).agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return -1
    folded = _fold(spark, path, keys, schema, values, int(through))
    folded.write.mode("overwrite").parquet(f"{snapshot_path(path)}/{SNAPSHOT_COLUMN}={int(through)}")
    return int(through)


def all_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row appended by every batch, without the batch column."""
    return read_changelog(spark, path, schema).drop(BATCH_COLUMN)


def ranked(df: DataFrame, group: list[str], order: list, k: int, rank: str = "rnk") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
