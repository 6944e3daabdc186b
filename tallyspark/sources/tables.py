"""The four raw input tables, read under declared schemas.

A table ``name`` lives at ``<folder>/<name>.parquet``, either one Parquet file or a
folder of Parquet files. Schemas are declared, never inferred, so a renamed or
retyped column fails at read time instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PROSE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SITE_USERS = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("age", T.StringType()),
])

PAGE_VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("visited_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "weather_records": WEATHER_RECORDS,
    "prose_lines": PROSE_LINES,
    "site_users": SITE_USERS,
    "page_visits": PAGE_VISITS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every Parquet file that appears is read once.

    A table stored as a folder is watched as a folder. A table stored as a single
    file is watched through its parent folder, restricted to that file name.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)
