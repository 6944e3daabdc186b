"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.functions.text import fold_case, tokenize_split, tokenize_words
from tallyspark.operators.tokens import explode_tokens
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.visits import jobs as visit_jobs
from tallyspark.plans.weather import jobs as weather_jobs
from tallyspark.operators.filters import readings_profile
from tallyspark.sources.tables import read_table

from .conftest import data_dir

TABLES = ("sf0.01", "odd")


def test_approx_distinct_words(spark):
    for folder in TABLES:
        tables = f"{data_dir()}/{folder}"
        exact = text_jobs.distinct_word_total(text_jobs.prose(spark, tables)).first().cnt
        approx = text_jobs.approx_distinct_words(spark, tables).first().approx_cnt
        assert abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_ignores_repeated_rows(spark):
    tables = f"{data_dir()}/sf0.01"
    lines = text_jobs.prose(spark, tables)
    words = explode_tokens(lines.unionByName(lines), tokenize_split("line"))
    from tallyspark.operators.sketches import approx_distinct
    doubled = words.agg(approx_distinct("word").alias("a")).first().a
    exact = text_jobs.distinct_word_total(lines).first().cnt
    assert abs(doubled - exact) <= 0.05 * exact


def _check_top(rows, exact: dict, k: int):
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c_k = counts[k - 1] if len(counts) >= k else 0
    got = {r[0]: r[1] for r in rows}
    assert len(got) <= k
    for item, est in got.items():
        assert abs(est - exact.get(item, 0)) <= 0.001 * n
        assert exact.get(item, 0) >= c_k - 0.002 * n
    for item, c in exact.items():
        if c > c_k + 0.002 * n:
            assert item in got


def test_approx_top_words(spark):
    for folder in TABLES:
        tables = f"{data_dir()}/{folder}"
        lines = text_jobs.prose(spark, tables)
        exact = {r.word: r.cnt for r in text_jobs.lower_word_counts(lines).collect()}
        _check_top(text_jobs.approx_top_words(spark, tables).collect(), exact, 20)


def test_approx_top_pages(spark):
    for folder in TABLES:
        tables = f"{data_dir()}/{folder}"
        visits = read_table(spark, tables, "page_visits").where(F.col("page").isNotNull())
        exact = {r.page: r["count"] for r in visits.groupBy("page").count().collect()}
        _check_top(visit_jobs.approx_top_pages(spark, tables).collect(), exact, 5)


def test_approx_distinct_visitors(spark):
    for folder in TABLES:
        tables = f"{data_dir()}/{folder}"
        exact = {r.page: r.visitors for r in visit_jobs.distinct_visitors_per_page(spark, tables).collect()}
        approx = {r.page: r.approx_visitors for r in visit_jobs.approx_distinct_visitors_per_page(spark, tables).collect()}
        assert set(approx) == set(exact)
        for page, e in exact.items():
            assert abs(approx[page] - e) <= 0.05 * e


def test_approx_yearly_median(spark):
    for folder in TABLES:
        tables = f"{data_dir()}/{folder}"
        present = readings_profile(weather_jobs.readings(spark, tables), "present")
        values = {}
        for r in present.select("year", "tenths").collect():
            values.setdefault(r.year, []).append(r.tenths)
        for r in weather_jobs.approx_yearly_median(spark, tables).collect():
            vs = sorted(values[r.year])
            n = len(vs)
            assert r.n == n
            ranks = [i + 1 for i, v in enumerate(vs) if v == r.median_tenths]
            assert ranks and min(abs(rank - n / 2) for rank in ranks) <= max(1, 0.01 * n)


def test_lower_words_tokenizer_is_the_frequent_words_one(spark):
    lines = spark.createDataFrame([("Java. JAVA java\x0bx",)], "line string")
    words = [r.word for r in explode_tokens(lines, tokenize_words(fold_case("line"))).collect()]
    assert words == ["java.", "java", "java\x0bx"]


def test_approx_top_items_keep_empty_strings(spark):
    from tallyspark.operators.sketches import approx_top_items
    df = spark.createDataFrame([("",)] * 5 + [("a",)] * 3 + [(None,)] * 9, "page string")
    top = df.where("page IS NOT NULL").agg(approx_top_items("page", 2).alias("t")).first().t
    assert [(r.item, r["count"]) for r in top] == [("", 5), ("a", 3)]


def test_approx_distinct_total_small_and_empty(spark):
    from tallyspark.operators.sketches import approx_distinct_total
    df = spark.createDataFrame([("",), ("a",), ("a",), ("b",), (None,)], "w string")
    assert approx_distinct_total(df, "w").first().approx_cnt == 3.0
    assert approx_distinct_total(df.where("false"), "w").first().approx_cnt == 0.0
