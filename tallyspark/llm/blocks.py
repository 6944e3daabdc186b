"""Searching all rows of a vector table for many queries, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_ROWS = 65_536


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def search_blocks(stored: DataFrame, queries: DataFrame, build: Callable[[pa.StructArray], object],
                  search: Callable[[object, pa.StructArray], pa.RecordBatch], schema: str) -> DataFrame:
    """``search(index, queries)`` for every block of ``stored`` rows, with the index that ``build`` makes of it.

    Both tables have a column ``vector``, and ``stored`` a column ``id``. A task first reads
    the rows of its block, builds the index once, and then takes the queries a batch at a
    time; only queries are copied to the blocks. Vectors meet queries of their own length.
    """
    rows = stored.count()
    blocks = max(1, -(-rows // int(min(_MOST_ROWS, 64 * rows**0.5 + 1))))
    length, block = F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    kept = stored.select(length, block, F.struct(*stored.columns).alias("stored"))
    asked = queries.select(length, every_block, F.struct(*queries.columns).alias("asked"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, index = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column("length").to_numpy(), batch.column("block").to_numpy(),
                                    pc.is_valid(batch.column("asked")).to_numpy(zero_copy_only=False)])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if current != tuple(keys[start][:2]):
                    current, parts, index = tuple(keys[start][:2]), [], None
                if not keys[start][2]:
                    parts.append(batch.column("stored").slice(start, end - start))
                elif parts:
                    index = index or build(pa.concat_arrays(parts))
                    yield search(index, batch.column("asked").slice(start, end - start))

    # With more partitions than blocks, few tasks get two of them.
    return (kept.unionByName(asked, allowMissingColumns=True).repartition(4 * blocks, "length", "block")
            .sortWithinPartitions("length", "block", F.col("asked").isNotNull()).mapInArrow(task, schema))
