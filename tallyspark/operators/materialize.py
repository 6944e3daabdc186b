"""Writing intermediate results as tables, and deleting them when they are no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import scratch_path

# Deletes an action's shuffle files as soon as it has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Let Spark filter the left side of any shuffled join by the keys of the right, with four megabytes at most.
_JOIN_FILTERS = {"applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t", "expectedNumItems": "4000000", "numBits": str(1 << 25)}
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Paths written within each open ``temporary_tables`` block, innermost last.
_blocks: list[list[str]] = []


def written(df: DataFrame, name: str = "intermediate", outlives: bool = False, by: str | None = None) -> DataFrame:
    """Compute ``df`` now as a table in the shared scratch folder and read it back.

    Before a join, the planner knows an aggregate's size only as an estimate, often
    the size of the whole input it came from. Read back from files, the result
    carries its real size, so Spark's own size check broadcasts it when it is small
    and shuffles both sides only when it is not. The table also cuts the lineage,
    so a lost executor does not recompute it, and it is computed once however many
    joins read it. The shuffle files it needed are freed once it is written. The
    result of a ``temporary_tables`` block is written with ``outlives``. With ``by``,
    each value of that column has a folder, and a filter on the column reads no other.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    for block in _blocks[:-1][-1:] if outlives else _blocks[-1:]:
        block.append(path)
    usual = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        (df.write.partitionBy(by) if by else df.write).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, usual)
    # Without rows there are no folders, and so no file that could tell the columns.
    return (spark.read.schema(df.schema) if by else spark.read).parquet(path)


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Joins computed inside the block drop most left rows without a partner before they shuffle.

    For a large left side of which few rows have a partner. Spark does so where the right
    side is a table with a condition on its rows.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    usual = {name: spark.conf.get(prefix + name) for name in _JOIN_FILTERS}
    for name, value in _JOIN_FILTERS.items():
        spark.conf.set(prefix + name, value)
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(prefix + name, value)


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written inside the block pass at most 1,000 rows at a time to Python functions.

    For rows that hold whole texts: Spark and the Python worker each keep several copies of a batch.
    """
    usual = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(min(int(usual), 1000) if int(usual) > 0 else 1000))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, usual)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``written`` makes inside the block when it ends.

    Whatever must outlive the block has to be computed before it ends, as a table written
    with ``outlives``: that belongs to the block around this one, if there is any.
    """
    _blocks.append([])
    try:
        yield
    finally:
        for path in _blocks.pop():
            location = spark._jvm.org.apache.hadoop.fs.Path(path)
            location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(location, True)
