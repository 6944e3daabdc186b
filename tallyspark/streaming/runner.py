"""Starting streaming queries and waiting for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(df: DataFrame, checkpoint: str, output_mode: str = "update", foreach_batch=None,
          sink_format: str | None = None, path: str | None = None, partition_by: list[str] | None = None,
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` as a streaming query with its progress kept under ``checkpoint``.

    With ``available_now`` the query reads everything present at start and stops;
    otherwise it runs every ``processing_time`` until stopped.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink_format or "parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path) if path else writer.start()


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
