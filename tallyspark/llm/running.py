"""Running totals within groups, however long one group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORDERS_PER_PART = 1000


def running_totals(rows: DataFrame, group: str, order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with one column per entry of ``totals``: its sum over the group's rows up to this one.

    ``order`` is a total order within the group (NULL first) whose first column is a whole
    number. A group is cut into parts by that number; a row's total is the total within its
    part plus those of the parts before. So a group that holds most rows is the work of many
    tasks. ``rows`` must give the same rows each time it is read.
    """
    part = F.coalesce(F.floor(F.col(order[0]) / _ORDERS_PER_PART), F.lit(-(1 << 62)))
    parts = rows.withColumn("_part", part)
    up_to_here = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_group").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_p")).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()])
    starts = sums.select("_group", "_p", *[F.sum(name).over(before).alias(f"_before_{name}") for name in totals])
    # Only groups of several parts have anything before a part.
    starts = starts.where(F.col(f"_before_{next(iter(totals))}").isNotNull())
    inside = parts.withColumns({f"_inside_{name}": F.sum(value).over(up_to_here) for name, value in totals.items()})
    joined = inside.join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_p")), "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns],
                         *[(F.col(f"_inside_{n}") + F.coalesce(F.col(f"_before_{n}"), F.lit(0))).alias(n) for n in totals])
