"""Word counts kept current while prose lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyspark.plans.text.jobs import word_counts
from tallyspark.session import scratch_path
from tallyspark.sources.tables import read_table_stream
from tallyspark.streaming import changelog, runner

COUNTS_SCHEMA = "word STRING, cnt BIGINT"


def start_word_count_stream(spark: SparkSession, tables_dir: str, output: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    """Count words of arriving ``prose_lines`` files; changed counts go to ``<output>/counts``.

    The running counts live in the query's state store, partitioned by word;
    each micro-batch emits only the words whose count changed.
    """
    lines = read_table_stream(spark, tables_dir, "prose_lines", max_files_per_trigger)
    return runner.start(word_counts(lines), f"{output}/checkpoint", "update",
                        foreach_batch=changelog.batch_writer(f"{output}/counts"),
                        available_now=available_now)


def word_count_result(spark: SparkSession, output: str) -> DataFrame:
    return changelog.latest_rows(spark, f"{output}/counts", ["word"], COUNTS_SCHEMA)


def word_count_streaming(spark: SparkSession, tables_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the word-count stream over everything available and return the counts."""
    out = output or scratch_path(spark, "word_count_streaming")
    runner.run_until_done(start_word_count_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return word_count_result(spark, out)
