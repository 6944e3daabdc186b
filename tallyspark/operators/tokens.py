"""Token explosion: one row per token of a line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens: Column, out: str = "word",
                   keep: tuple[str, ...] = (), position: str | None = None) -> DataFrame:
    """One row per element of ``tokens``; ``keep`` columns are carried along.

    With ``position`` the 1-based index of the token in its line is added under
    that name. A NULL or empty token array gives no row.
    """
    kept = [F.col(c) for c in keep]
    if position is None:
        return df.select(*kept, F.explode(tokens).alias(out))
    exploded = df.select(*kept, F.posexplode(tokens).alias("_pos", out))
    return exploded.select(*kept, (F.col("_pos") + 1).cast("int").alias(position), F.col(out))
