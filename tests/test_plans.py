"""Physical plans: built-in expressions only, partial aggregation, bounded top-k, pruned scans."""

from __future__ import annotations

import pytest

from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.visits import jobs as visit_jobs
from tallyspark.plans.weather import jobs as weather_jobs
from tallyspark.sources.tables import read_table

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return f"{data_dir()}/sf0.001"


@pytest.mark.parametrize("name", ["word_counts", "keyword_counts", "frequent_word_counts", "punct_word_counts",
                                  "text_profile", "distinct_words_per_file"])
def test_text_transforms_stay_in_the_jvm(spark, name):
    df = getattr(text_jobs, name)(text_jobs.prose(spark, _tables()))
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_word_count_aggregates_before_the_shuffle(spark):
    plan = _plan(text_jobs.word_counts(text_jobs.prose(spark, _tables())))
    assert "partial_count" in plan


def test_yearly_mean_shuffles_partial_sums(spark):
    df = weather_jobs.yearly_means(weather_jobs.readings(spark, _tables()))
    plan = _plan(df)
    assert "partial_sum" in plan and "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_weather_scan_reads_only_the_line(spark):
    df = weather_jobs.yearly_means(weather_jobs.readings(spark, _tables()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_top_pages_is_a_bounded_top_k(spark):
    df = visit_jobs.top_pages_in_age_range(read_table(spark, _tables(), "site_users"),
                                           read_table(spark, _tables(), "page_visits"))
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = weather_jobs.hottest_readings_per_year(spark, _tables())
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "WindowGroupLimit" in _plan(df)


def test_small_repeated_hash_sets_are_broadcast(spark):
    from tallyspark.functions.weather import record_text
    from tallyspark.operators.dedupe import keep_first_per_text, repeated_groups
    rows = weather_jobs.records(spark, _tables()).select(
        "record_id", "source_file", record_text("line").alias("line"), "received_at")
    kept = keep_first_per_text(rows, "line", "record_id", ["record_id", "source_file", "line", "received_at"])
    plan = _plan(kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    groups = repeated_groups(rows.select("line", "record_id"), "line")
    assert "SortMergeJoin" not in _plan(groups)


def test_profile_checks_each_field_once(spark):
    df = weather_jobs.yearly_means(weather_jobs.readings(spark, _tables()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all(line.count("RLIKE") <= 2 for line in filters)
