"""Page-visit streams: clean visit table, hourly counts and top pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.time import hour_start
from tallyspark.operators.sort import top_k
from tallyspark.plans.visits.jobs import AGE_LO, AGE_HI, TOP_K, listings, page_visits_by_listing, users
from tallyspark.session import scratch_path
from tallyspark.sources.tables import read_table_stream
from tallyspark.streaming import changelog, runner

PAGE_COUNTS_SCHEMA = "page STRING, cnt BIGINT"
HOUR_DELTA_SCHEMA = "window_start TIMESTAMP_NTZ, n BIGINT"
PAGE_HOURS_SCHEMA = "window_start TIMESTAMP_NTZ, page STRING, views BIGINT, latest TIMESTAMP_NTZ"
VISIT_COLUMNS = ("visit_id", "user_name", "page", "visited_at")


def _visits(spark, tables_dir, max_files):
    return read_table_stream(spark, tables_dir, "page_visits", max_files)


def _run(*queries):
    runner.run_until_done(*queries)


def start_dedupe_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Append each visit_id once to ``<output>/visits``.

    The ids already seen are the query's state, partitioned by visit_id, so copies
    arriving any time apart still give one row; the file sink's commit log keeps a
    replayed batch from appending twice.
    """
    unique = _visits(spark, tables_dir, max_files_per_trigger).dropDuplicates(["visit_id"])
    return runner.start(unique.select(*VISIT_COLUMNS), f"{output}/checkpoint", "append",
                        path=f"{output}/visits", available_now=available_now)


def visits_stream_dedupe(spark: SparkSession, tables_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the visit log into a clean table with one row per visit_id; return that table."""
    out = output or scratch_path(spark, "visits_stream_dedupe")
    _run(start_dedupe_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return spark.read.parquet(f"{out}/visits").select(*VISIT_COLUMNS)


def start_top_pages_by_age_stream(spark, tables_dir, output, lo=AGE_LO, hi=AGE_HI, available_now=True,
                                  max_files_per_trigger=None):
    """Running per-page visit counts of users aged ``lo``..``hi`` (a stream-static join)."""
    listed = listings(users(spark, tables_dir), lo, hi)
    weighted = page_visits_by_listing(_visits(spark, tables_dir, max_files_per_trigger), listed)
    counts = (weighted.where(F.col("page").isNotNull())
                      .groupBy("page").agg(F.sum("listings").cast("bigint").alias("cnt")))
    return runner.start(counts, f"{output}/checkpoint", "update",
                        foreach_batch=changelog.batch_writer(f"{output}/counts"), available_now=available_now)


def top_pages_by_age_result(spark: SparkSession, output: str, k: int = TOP_K) -> DataFrame:
    counts = changelog.latest_rows(spark, f"{output}/counts", ["page"], PAGE_COUNTS_SCHEMA)
    return top_k(counts, [F.col("cnt").desc(), F.col("page").asc()], k).select("rnk", "page", "cnt")


def visits_stream_top_pages_by_age(spark: SparkSession, tables_dir: str, output: str | None = None,
                                   k: int = TOP_K, max_files_per_trigger: int | None = None) -> DataFrame:
    """Top pages of 18-25 year olds, kept current as visits stream in."""
    out = output or scratch_path(spark, "visits_stream_top_pages_by_age")
    _run(start_top_pages_by_age_stream(spark, tables_dir, out, available_now=True,
                                       max_files_per_trigger=max_files_per_trigger))
    return top_pages_by_age_result(spark, out, k)


def _hour(col: str = "visited_at"):
    return hour_start(col).alias("window_start")


def _count_per_hour(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))


def start_hourly_count_streams(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Two queries, each one stateful de-duplication feeding per-batch hourly deltas.

    Views: first sighting of each visit_id, counted in its hour. Visitors: first
    sighting of each (hour, user_name), counted in that hour. Summing the deltas
    gives exact distinct counts however late a row arrives.
    """
    source = _visits(spark, tables_dir, max_files_per_trigger)
    views = source.dropDuplicates(["visit_id"]).select(_hour())
    visitors = (source.where(F.col("user_name").isNotNull())
                      .select(_hour(), "user_name").dropDuplicates(["window_start", "user_name"])
                      .select("window_start"))
    return (runner.start(views, f"{output}/checkpoint/views", "append",
                         foreach_batch=changelog.batch_writer(f"{output}/views", _count_per_hour),
                         available_now=available_now),
            runner.start(visitors, f"{output}/checkpoint/visitors", "append",
                         foreach_batch=changelog.batch_writer(f"{output}/visitors", _count_per_hour),
                         available_now=available_now))


def hourly_counts_result(spark: SparkSession, output: str) -> DataFrame:
    views = changelog.summed_rows(spark, f"{output}/views", ["window_start"], ["n"], HOUR_DELTA_SCHEMA)
    visitors = changelog.summed_rows(spark, f"{output}/visitors", ["window_start"], ["n"], HOUR_DELTA_SCHEMA)
    return (views.withColumnRenamed("n", "views")
                 .join(visitors.withColumnRenamed("n", "visitors"), "window_start", "left")
                 .select("window_start", "views", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors")))


def visits_stream_hourly_counts(spark: SparkSession, tables_dir: str, output: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, views, visitors) per clock hour of visit time, late rows included."""
    out = output or scratch_path(spark, "visits_stream_hourly_counts")
    _run(*start_hourly_count_streams(spark, tables_dir, out, True, max_files_per_trigger))
    return hourly_counts_result(spark, out)


def _pages_per_hour(df: DataFrame) -> DataFrame:
    return df.groupBy("window_start", "page").agg(F.count(F.lit(1)).alias("views"),
                                                  F.max("visited_at").alias("latest"))


def start_windowed_top_pages_stream(spark, tables_dir, output, available_now=True, max_files_per_trigger=None):
    """Write each batch's views per (hour, page), copies of a visit counted once; no visit is ever too late."""
    source = (_visits(spark, tables_dir, max_files_per_trigger).where(F.col("page").isNotNull())
              .dropDuplicates(["visit_id"]).select(_hour(), "page", "visited_at"))
    return runner.start(source, f"{output}/checkpoint", "append",
                        foreach_batch=changelog.batch_writer(f"{output}/views", _pages_per_hour),
                        available_now=available_now)


def windowed_top_pages_result(spark: SparkSession, output: str, k: int = TOP_K, delay: str = "1 hour") -> DataFrame:
    """Top pages of closed hours: those over for ``delay`` at the latest visit seen."""
    parts = changelog.all_rows(spark, f"{output}/views", PAGE_HOURS_SCHEMA)
    seen = parts.agg((F.max("latest") - F.expr(f"INTERVAL '{delay}'")).alias("watermark"))
    end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz")
    hours = parts.groupBy("window_start", "page").agg(F.sum("views").alias("views")).withColumn("window_end", end)
    closed = hours.join(F.broadcast(seen), F.col("window_end") <= F.col("watermark"))
    return (changelog.ranked(closed, ["window_start"], [F.col("views").desc(), F.col("page").asc()], k)
            .select("window_start", "window_end", "rnk", "page", "views"))


def visits_stream_windowed_top_pages(spark: SparkSession, tables_dir: str, output: str | None = None,
                                     k: int = TOP_K, delay: str = "1 hour",
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, window_end, rnk, page, views): top pages of every closed hour. A late visit corrects its hour."""
    out = output or scratch_path(spark, "visits_stream_windowed_top_pages")
    _run(start_windowed_top_pages_stream(spark, tables_dir, out, True, max_files_per_trigger))
    return windowed_top_pages_result(spark, out, k, delay)
