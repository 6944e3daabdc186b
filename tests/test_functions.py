"""Column functions on hand-written values: tokenizers, weather fields, ages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import clean_whitespace, tokenize_punct, tokenize_split, tokenize_words
from tallyspark.functions.users import parse_age
from tallyspark.sources.weather import scan_weather
from tallyspark.operators.filters import readings_profile

from .helpers import table, weather_line, weather_rows

TOKEN_CASES = [
    ("", [""], [], []),
    ("  ", [], [], []),
    (" a b ", ["", "a", "b"], ["a", "b"], ["a", "b"]),
    ("a\tb", ["a", "b"], ["a", "b"], ["a", "b"]),
    ("a\rb", ["a", "b"], ["a", "b"], ["ab"]),
    ("a\x0bb", ["a", "b"], ["a\x0bb"], ["a\x0bb"]),
    ("f(x),y*z.", ["f(x),y*z."], ["f(x),y*z."], ["f", "x", "y", "z."]),
    ("a b  c", ["a b", "c"], ["a b", "c"], ["a b", "c"]),
]


@pytest.mark.parametrize("line,split,words,punct", TOKEN_CASES)
def test_tokenizers(spark, line, split, words, punct):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(tokenize_split("line").alias("s"), tokenize_words("line").alias("w"),
                    tokenize_punct(clean_whitespace("line")).alias("p")).first()
    assert (row.s, row.w, row.p) == (split, words, punct)


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line string")
    row = df.select(F.size(tokenize_split("line")).alias("n")).first()
    assert row.n in (None, -1)


# Characters 88-93 of a made-up record and the expected tenths per profile and status.
PROFILE_CASES = [
    ("+0217", "1", None, 217, 217, 217, "valid"),
    ("-0048", "1", None, -48, -48, -48, "valid"),
    ("+9999", "9", None, 9999, None, None, "missing"),
    ("-9999", "1", None, -9999, -9999, -9999, "valid"),
    ("+0217", "2", None, 217, 217, None, "bad_quality"),
    ("00123", "1", None, 123, 123, None, "malformed"),
    ("+0x12", "1", None, None, None, None, "malformed"),
    ("+0217", "", 92, 217, 217, None, "malformed"),
    ("+0217", "1", 60, None, None, None, "malformed"),
]


@pytest.mark.parametrize("temp,quality,length,raw,present,valid,status", PROFILE_CASES)
def test_weather_profiles(spark, temp, quality, length, raw, present, valid, status):
    line = weather_line(temp, quality, length=length)
    parsed = scan_weather(table(spark, "weather_records", weather_rows([line])))
    assert parsed.first().status == status
    for profile, expected in (("raw", raw), ("present", present), ("valid", valid)):
        rows = readings_profile(parsed, profile).select("tenths").collect()
        assert [r.tenths for r in rows] == ([] if expected is None else [expected]), profile


def test_trailing_cr_and_fields(spark):
    line = weather_line("-0056", "5", stamp="190102301200") + "\r"
    row = scan_weather(table(spark, "weather_records", weather_rows([line]))).first()
    assert row.station_id == "010000-99999"
    assert row.year == 1901 and row.observed_at is None  # February 30th is not a date
    assert row.tenths == -56 and row.quality == "5" and row.has_sign
    assert row.line_len == len(line) - 1


@pytest.mark.parametrize("text,age", [("22", 22), (" 22", 22), ("29.0", 29), ("-1", -1), ("130", 130),
                                      ("n/a", None), ("2 1", None), ("", None), (None, None),
                                      ("-0.5", 0), ("22.", None), ("99999999999", None)])
def test_parse_age(spark, text, age):
    df = spark.createDataFrame([(text,)], "age string")
    assert df.select(parse_age("age").alias("a")).first().a == age


@pytest.mark.parametrize("url,canonical", [
    ("https://www.a.example/", "https://www.a.example/"),
    ("https://www.a.example", "https://www.a.example/"),
    ("HTTPS://WWW.A.example/Path/", "https://www.a.example/Path"),
    ("http://www.a.example/x", "https://www.a.example/x"),
    ("https://www.a.example/x?utm_source=mail&q=1", "https://www.a.example/x?q=1"),
    ("https://www.a.example/x?q=1&utm_source=mail&utm_medium=m", "https://www.a.example/x?q=1"),
    ("https://www.a.example/x?utm_source=mail#top", "https://www.a.example/x"),
    ("ftp://files.a.example/", "ftp://files.a.example/"),
    ("", ""),
    ("not a url", "not a url"),
])
def test_canonical_page(spark, url, canonical):
    from tallyspark.functions.urls import canonical_page
    df = spark.createDataFrame([(url,)], "page string")
    assert df.select(canonical_page("page").alias("c")).first().c == canonical


def test_parse_month(spark):
    from tallyspark.functions.weather import parse_month
    lines = [weather_line(stamp=stamp) for stamp in ("190101011200", "190112011200", "190113011200", "190100011200")]
    parsed = scan_weather(table(spark, "weather_records", weather_rows(lines)))
    assert [r.m for r in parsed.select(parse_month("record").alias("m")).collect()] == [1, 12, None, None]
