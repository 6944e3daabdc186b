"""Readers on files the tests write: text with bad bytes and CR endings, delimited rows."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tallyspark.sources.avro import avro_to_json, read_avro, sink_avro_pairs
from tallyspark.sources.delimited import scan_delimited
from tallyspark.sources.text import scan_text


def test_scan_text_keeps_blank_lines_and_replaces_bad_bytes(spark, scratch):
    folder = f"{scratch}/texts/sub"
    os.makedirs(folder)
    # Made-up bytes for the test: an invalid UTF-8 byte, CRLF and a lone CR.
    with open(f"{folder}/a.txt", "wb") as f:
        f.write(b"first\n\nbad \xff byte\r\nlone\rcr\n")
    lines = [r.line for r in scan_text(spark, f"{scratch}/texts").collect()]
    assert lines == ["first", "", "bad � byte", "lone", "cr"]


def test_scan_delimited_declared_schema(spark, scratch):
    path = f"{scratch}/users.csv"
    with open(path, "w") as f:
        f.write('ann,22\n"bob",x\ncid\n,30\ndee, 7\n')
    schema = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("age", T.IntegerType())])
    rows = [tuple(r) for r in scan_delimited(spark, path, schema).collect()]
    assert rows == [("ann", 22), ('"bob"', None), ("cid", None), (None, 30), ("dee", None)]


def test_avro_pairs_round_trip_and_json(spark, scratch):
    df = spark.createDataFrame([("", 2), ("a", 1)], "word string, cnt bigint")
    sink_avro_pairs(df, "word", "cnt", f"{scratch}/pairs")
    back = read_avro(spark, f"{scratch}/pairs")
    assert dict(back.dtypes) == {"key": "string", "value": "int"}
    assert sorted(tuple(r) for r in back.collect()) == [("", 2), ("a", 1)]
    rendered = sorted(r.json for r in avro_to_json(spark, f"{scratch}/pairs").collect())
    assert rendered == ['{"key":"","value":2}', '{"key":"a","value":1}']


def test_cli_finds_jobs_by_name():
    from tallyspark.cli import find_job
    from tallyspark.plans.weather.jobs import yearly_mean
    assert find_job("yearly_mean") is yearly_mean
    for name in ("word_counts", "no_such_job"):  # a transform of DataFrames, and an unknown name
        try:
            find_job(name)
        except SystemExit:
            continue
        raise AssertionError(f"{name} must not be runnable")


def test_cli_runs_a_job(spark, scratch):
    import glob

    from tallyspark.cli import main
    from .conftest import data_dir
    out = f"{scratch}/yearly_mean"
    main(["yearly_mean", f"{data_dir()}/sf0.001", "--output", out, "--mode", "overwrite"])
    lines = [line for f in sorted(glob.glob(f"{out}/part-*")) for line in open(f)]
    years = [int(line.split("\t")[0]) for line in lines]
    assert years and years == sorted(years)
