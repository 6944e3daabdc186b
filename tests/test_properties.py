"""Properties: column functions against plain-Python models of their rules, and laws
that relate the jobs' results (totals, sums over files, partitioning)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.text import clean_whitespace, tokenize_punct, tokenize_split, tokenize_words
from tallyspark.functions.users import parse_age
from tallyspark.functions.weather import parse_tenths, parse_year, reading_status, record_text
from tallyspark.operators.tokens import explode_tokens
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.weather import jobs as weather_jobs

from .conftest import data_dir

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up text for the tests: letters, punctuation, every separator and a few non-ASCII characters.
LINE = st.text(alphabet=list("ab Z.,()*\"'\t\n\x0b\x0c\r é") , max_size=12)


def split_model(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def words_model(s: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\x0c]+", s)


def punct_model(s: str) -> list[str]:
    return re.findall(r'[^ ",()*]+', s.replace("\r", "").replace("\t", " "))


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=40))
def test_tokenizers_match_their_rules(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(tokenize_split("line").alias("s"), tokenize_words("line").alias("w"),
                    tokenize_punct(clean_whitespace("line")).alias("p")).collect()
    for line, row in zip(lines, got):
        assert row.s == split_model(line), repr(line)
        assert row.w == words_model(line), repr(line)
        assert row.p == punct_model(line), repr(line)


def age_model(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
    elif re.fullmatch(r"[+-]?[0-9]+\.[0-9]+", t):
        v = int(t.split(".")[0])
    else:
        return None
    return v if -2**31 <= v < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=list(" +-.0123456789a\t"), max_size=8)), min_size=1, max_size=60))
def test_parse_age_matches_its_rule(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    got = [r.a for r in df.select(parse_age("age").alias("a")).collect()]
    assert got == [age_model(a) for a in ages]


def status_model(rec: str) -> str:
    if len(rec) < 93 or rec[87] not in "+-" or not re.fullmatch(r"[0-9]{4}", rec[88:92]):
        return "malformed"
    if rec[87:92] == "+9999":
        return "missing"
    if rec[92] not in "01459":
        return "bad_quality"
    return "valid"


def tenths_model(rec: str):
    if len(rec) < 92:
        return None
    t = rec[87:92].strip(" ")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


# Made-up record tails: the temperature field, the quality code and an optional CR.
FIELD = st.text(alphabet=list("+-0123456789 x"), min_size=0, max_size=5)
QUALITY = st.sampled_from(["", "0", "1", "2", "4", "5", "9", "x"])
HEADER = "0000" + "010000" + "99999" + "190101011200" + "0" * 60


@SETTINGS
@given(st.lists(st.tuples(FIELD, QUALITY, st.booleans(), st.text(alphabet=list("19"), max_size=4)),
                min_size=1, max_size=60))
def test_weather_fields_match_their_rules(spark, cases):
    lines = []
    for field, quality, cr, year in cases:
        head = HEADER[:15] + year.ljust(4, "x")[:4] + HEADER[19:]
        lines.append(head + field + quality + ("\r" if cr else ""))
    df = spark.createDataFrame([(s,) for s in lines], "line string").select(record_text("line").alias("r"))
    got = df.select("r", reading_status("r").alias("s"), parse_tenths("r").alias("t"),
                    parse_year("r").alias("y")).collect()
    for row in got:
        assert row.s == status_model(row.r), repr(row.r)
        assert row.t == tenths_model(row.r), repr(row.r)
        y = row.r[15:19]
        assert row.y == (int(y) if re.fullmatch(r"[0-9]{4}", y) else None)


def test_count_laws(spark):
    lines = text_jobs.prose(spark, f"{data_dir()}/odd")
    counts = text_jobs.word_counts(lines)
    tokens = lines.agg(F.sum(F.size(tokenize_split("line")))).first()[0]
    assert counts.agg(F.sum("cnt")).first()[0] == tokens
    assert text_jobs.distinct_word_total(lines).first().cnt == counts.count()
    by_file = text_jobs.word_counts(lines, by=("file_name",)).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert sorted(map(tuple, by_file.collect())) == sorted(map(tuple, counts.collect()))
    kw_by_file = text_jobs.keyword_counts(lines, by=("file_name",)).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert sorted(map(tuple, kw_by_file.collect())) == sorted(map(tuple, text_jobs.keyword_counts(lines).collect()))
    assert explode_tokens(lines, tokenize_split("line")).count() == tokens


def test_weather_laws(spark):
    tables = f"{data_dir()}/odd"
    parsed = weather_jobs.readings(spark, tables)
    statuses = parsed.groupBy("status").count().agg(F.sum("count")).first()[0]
    assert statuses == weather_jobs.records(spark, tables).count()
    once = sorted(map(tuple, weather_jobs.yearly_means(parsed).collect()))
    spread = weather_jobs.yearly_means(weather_jobs.readings(spark, tables).repartition(7)).collect()
    assert once == sorted(map(tuple, spread))


def test_text_ranking_laws(spark):
    lines = text_jobs.prose(spark, f"{data_dir()}/odd")
    counts = sorted(map(tuple, text_jobs.word_counts(lines).collect()))
    assert counts == sorted(map(tuple, text_jobs.word_counts(lines.repartition(5).orderBy(F.rand(7))).collect()))
    top = text_jobs.top_word_ranking(lines, 20).orderBy("rnk").collect()
    assert [r.rnk for r in top] == list(range(1, len(top) + 1))
    returned = {r.word for r in top}
    others = text_jobs.lower_word_counts(lines).where(~F.col("word").isin(list(returned)))
    assert others.agg(F.max("cnt")).first()[0] <= top[-1].cnt
