"""The row just before each row of a log, without sorting a busy key's rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_within(rows: DataFrame, keys: Sequence[str], order: Sequence[str], gap: str,
                    carry: Sequence[str], name: str = "previous") -> DataFrame:
    """``rows`` with ``name``: a struct of the columns ``carry`` of the row before it.

    Rows are compared within equal ``keys`` under the columns ``order``, a total order whose
    first column is a time. ``name`` is NULL where no row lies at most ``gap`` (such as
    '30 minutes') earlier. A key's rows are cut into slots of that length, so the row before
    lies in the same slot or is the last of the slot before: a key that holds a large share
    of all rows is spread over as many tasks as it has slots. Keys must not be NULL.
    """
    time, step = order[0], F.expr(f"INTERVAL {gap}")
    slotted = rows.withColumn("_slot", F.window(time, gap).start)
    before = F.struct(F.col(time).alias("_at"), F.struct(*carry).alias("_carried"))
    last = (slotted.groupBy(*keys, "_slot").agg(F.max_by(before, F.struct(*order)).alias("_last"))
            .withColumn("_slot", F.col("_slot") + step))
    window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    found = slotted.withColumn("_before", F.lag(before).over(window)).join(last, [*keys, "_slot"], "left")
    found = found.withColumn("_before", F.coalesce("_before", "_last"))
    near = F.col("_before._at") + step >= F.col(time)
    return found.select(*rows.columns, F.when(near, F.col("_before._carried")).alias(name))
