"""Joins and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_inner(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on ``key``: duplicates multiply and NULL keys never match.

    No strategy is forced; Spark picks broadcast or sort-merge from measured sizes.
    """
    return left.join(right, key, "inner")


def project_columns(df: DataFrame, **renames: str) -> DataFrame:
    """Select columns under new names: ``project_columns(df, page='v.page')``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in renames.items()])
