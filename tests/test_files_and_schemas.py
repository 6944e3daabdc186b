"""Jobs over folders of text files, and Avro outputs under a caller's schema. All rows are made up."""

from __future__ import annotations

from tallyspark.operators.aggregate import argmax_by_key
from tallyspark.operators.dedupe import count_distinct_text, keep_first_per_key
from tallyspark.operators.sketches import approx_distinct_by_key, approx_quantile_by_key, approx_top_items_table
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.weather import jobs as weather_jobs

from .helpers import weather_line, weather_rows, write_tables


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def test_words_of_nested_text_files(spark, tmp_path):
    _write(tmp_path / "in/a.txt", ["to be or", "", "not to be"])
    _write(tmp_path / "in/deeper/b.txt", ["Be\tbe"])
    counts = text_jobs.word_count_of_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    # An empty line splits into one empty token.
    assert {r.word: r.cnt for r in counts.collect()} == {"to": 2, "be": 3, "or": 1, "not": 1, "Be": 1, "": 1}


def test_yearly_mean_of_fixed_width_files(spark, tmp_path):
    _write(tmp_path / "in/1901.txt", [weather_line("+0100"), weather_line("-0050"), weather_line("+9999"), "short"])
    _write(tmp_path / "in/1902.txt", [weather_line("+0030", stamp="190201011200")])
    means = weather_jobs.yearly_mean_of_files(spark, str(tmp_path / "in"))
    assert {r.year: r.mean_temp for r in means.collect()} == {1901: 2.5, 1902: 3.0}


def test_distinct_readings_under_a_callers_schema(spark, tmp_path):
    lines = [weather_line("+0217"), weather_line("+0219"), weather_line("+9999"), weather_line("+9999", quality="2")]
    folder = write_tables(spark, str(tmp_path), weather_records=weather_rows(lines))
    schema = {"type": "record", "name": "Reading", "fields": [
        {"name": "year", "type": {"type": "int"}}, {"name": "temperature", "type": ["null", "long"]},
        {"name": "stationId", "type": ["string", "null"], "order": "ignore"}]}
    rows = weather_jobs.distinct_readings_avro(spark, folder, schema=schema, keep_missing=True)
    assert rows.columns == ["year", "temperature", "stationId"]
    assert sorted(r.temperature for r in rows.collect()) == [21, 999]
    assert [r.temperature for r in weather_jobs.distinct_readings_avro(spark, folder).collect()] == [21]


def test_yearly_maximum_sorts_nothing_before_the_shuffle(spark):
    rows = spark.createDataFrame([(1901, 5, "b"), (1901, 5, "a"), (1901, None, "c"), (1902, -3, "b")],
                                 "year int, tenths int, station string")
    best = argmax_by_key(rows, "year", "tenths", "station")
    assert {tuple(r) for r in best.collect()} == {(1901, 5, "a"), (1902, -3, "b")}
    plan = best._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("HashAggregate"):]
    assert "max(tenths" in below and "Sort" not in below


def test_first_row_of_every_key(spark):
    rows = spark.createDataFrame([(1, "b", 2), (1, "a", 2), (1, "z", 1), (2, None, None), (None, "x", 2), (None, "x", 1)],
                                 "k int, v string, o int")
    kept = keep_first_per_key(rows, "k", [rows.o, rows.v]).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "z", 1), (2, None, None), (None, "x", 1)], key=str)


def test_distinct_texts_with_missing_groups_and_texts(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), ("f", None), ("f", None), ("f", "a")], "g string, t string")
    assert {(r.g, r.n) for r in count_distinct_text(rows, "g", "t", "n").collect()} == {(None, 1), ("f", 2)}


def test_sketches_merged_over_many_tasks(spark):
    rows = spark.range(0, 60_000, 1, 100).selectExpr("id % 3 AS k", "id DIV 3 % 1000 AS v",
                                                     "IF(id % 2 = 0, 'hot', CAST(id AS string)) AS w")
    for r in approx_distinct_by_key(rows, "k", "v", "n").collect():
        assert abs(r.n - 1000) <= 50
    for r in approx_quantile_by_key(rows, "k", "v", 0.5, "median", "n").collect():
        assert r.n == 20_000 and abs(r.median - 500) <= 10
    (top,) = approx_top_items_table(rows, "w", 1).collect()
    assert top.item == "hot" and abs(top.est_cnt - 30_000) <= 60
