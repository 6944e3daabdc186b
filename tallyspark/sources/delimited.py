"""Headerless delimited files under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Rows of ``sep``-separated fields with no quoting; bad or absent fields become NULL."""
    return (spark.read.schema(schema)
                 .option("sep", sep).option("quote", "").option("escape", "")
                 .option("header", "false").option("mode", "PERMISSIVE")
                 .csv(path))
