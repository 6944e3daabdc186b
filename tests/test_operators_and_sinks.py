"""Operators and sinks on hand-written rows: ties, NULLs, duplicates and file layouts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.aggregate import argmax_by_key, count_distinct, count_having, mean_by_key, mean_truncated
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.visits import jobs as visit_jobs
from tallyspark.plans.weather import jobs as weather_jobs
from tallyspark.sources import text
from tallyspark.sources.weather import scan_weather

from .helpers import prose_rows, table, weather_line, weather_rows, write_tables, T0


def _part_lines(folder):
    files = sorted(f for f in glob.glob(f"{folder}/**/part-*", recursive=True) if not f.endswith(".crc"))
    return [(f, open(f, encoding="utf-8").read().splitlines()) for f in files]


def test_keyword_cleaning(spark):
    lines = table(spark, "prose_lines", prose_rows(["Spark, spark's SP-ARK spark2", "(Hadoop), JA-VA hadoop's"]))
    got = {r.word: r.cnt for r in text_jobs.keyword_counts(lines, ["spark", "hadoop", "java"]).collect()}
    assert got == {"spark": 3, "hadoop": 1, "java": 1}


def test_count_having_threshold(spark):
    rows = [("a",)] * 24 + [("b",)] * 25 + [("c",)] * 26
    got = {r.word: r.cnt for r in count_having(spark.createDataFrame(rows, "word string"), "word", 25).collect()}
    assert got == {"b": 25, "c": 26}


def test_count_distinct_of_nothing(spark):
    assert [tuple(r) for r in count_distinct(spark.createDataFrame([], "word string"), "word").collect()] == [(0,)]


def test_means(spark):
    df = spark.createDataFrame([(1901, 19), (1901, 19), (1901, -19)], "year int, tenths int")
    assert mean_truncated(df, "year").first().mean_temp == pytest.approx(1 / 3)
    assert mean_by_key(df, "year").first().mean_temp == pytest.approx(19 / 30)


def test_argmax_tie_goes_to_smaller_station(spark):
    df = spark.createDataFrame([(1901, 50, "b"), (1901, 50, "a"), (1901, 10, "0")], "year int, tenths int, station string")
    row = argmax_by_key(df, "year", "tenths", "station").first()
    assert (row.max_value, row.station) == (50, "a")


def test_distinct_readings_truncate_then_dedupe(spark, scratch):
    lines = [weather_line(t) for t in ("+0021", "+0029", "-0004", "+0004")]
    tables = write_tables(spark, f"{scratch}/t", weather_records=weather_rows(lines))
    rows = weather_jobs.distinct_readings_avro(spark, tables, output=f"{scratch}/out").collect()
    assert [(r.stationId, r.temperature, r.year) for r in rows] == [("010000-99999", 2, 1901), ("010000-99999", 0, 1901)]
    avro_file = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".avro")][0]
    header = open(f"{scratch}/out/{avro_file}", "rb").read(600)
    assert b'"name":"WeatherRecord"' in header and b'"order":"descending"' in header


def test_station_readings_keep_duplicates_in_order(spark, scratch):
    lines = [weather_line("+0100"), weather_line("+0100"), weather_line("+0300", station="000001"),
             weather_line("-0050", stamp="190201011200")]
    tables = write_tables(spark, f"{scratch}/t", weather_records=weather_rows(lines))
    weather_jobs.station_readings_sorted(spark, tables, output=f"{scratch}/out")
    written = [line for _, ls in _part_lines(f"{scratch}/out") for line in ls]
    assert written == ["000001-99999 300 1901", "010000-99999 100 1901", "010000-99999 100 1901",
                       "010000-99999 -50 1902"]


def test_era_buckets(spark, scratch):
    lines = [weather_line("+0010", stamp="192901011200"), weather_line("+0020", stamp="193001011200"),
             weather_line("+0030", stamp="195001011200")]
    tables = write_tables(spark, f"{scratch}/t", weather_records=weather_rows(lines))
    got = weather_jobs.yearly_mean_by_era(spark, tables, output=f"{scratch}/two").collect()
    assert sorted((r.bucket, r.year) for r in got) == [(0, 1929), (1, 1930), (1, 1950)]
    by_folder = {}
    for f, ls in _part_lines(f"{scratch}/two"):
        by_folder.setdefault(os.path.basename(os.path.dirname(f)), []).extend(ls)
    assert by_folder["bucket=1"] == ["1950\t3.0", "1930\t2.0"]
    one = weather_jobs.yearly_mean_by_era(spark, tables, n=1, output=f"{scratch}/one").collect()
    assert {r.bucket for r in one} == {0}
    assert sorted(d for d in os.listdir(f"{scratch}/one") if d.startswith("bucket=")) == ["bucket=0"]


def test_sharded_word_count_layout(spark, scratch):
    words = [f"w{i} W{i} x" for i in range(40)]
    tables = write_tables(spark, f"{scratch}/t", prose_lines=prose_rows(words))
    counts = text_jobs.word_count_sharded(spark, tables, n=2, output=f"{scratch}/out")
    parts = _part_lines(f"{scratch}/out")
    assert len(parts) == 2
    seen = []
    for _, lines in parts:
        keys = [line.rsplit("\t", 1)[0] for line in lines]
        assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
        seen.extend(keys)
    assert len(seen) == len(set(seen)) == counts.count() == 81


def test_word_count_total_order_and_modes(spark, scratch):
    tables = write_tables(spark, f"{scratch}/t", prose_lines=prose_rows(["b a", "", " B a", "é z"]))
    out = f"{scratch}/out"
    text_jobs.word_count(spark, tables, output=out)
    lines = [line for _, ls in _part_lines(out) for line in ls]
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys, key=lambda s: s.encode("utf-8"))
    assert "\t2" in lines  # the empty token: blank line and leading space, never quoted
    with pytest.raises(Exception):
        text_jobs.word_count(spark, tables, output=out)
    text_jobs.word_count(spark, tables, output=out, mode="overwrite")


def test_key_value_sink_never_quotes(spark, scratch):
    df = spark.createDataFrame([("", 2), ('a"b', 1), (None, 3)], "key string, value bigint")
    text.sink_key_value(df, "key", "value", f"{scratch}/kv")
    lines = sorted(line for _, ls in _part_lines(f"{scratch}/kv") for line in ls)
    assert lines == ["\t2", "\t3", 'a"b\t1']


def test_join_listing_weights_and_null_keys(spark, scratch):
    users = [("ann", "20"), ("ann", "21"), (None, "20"), ("bob", "30")]
    visits = [(1, "ann", "p1", T0), (2, "ann", "p1", T0), (3, "ann", "p2", T0), (4, None, "p1", T0),
              (5, "bob", "p3", T0)]
    tables = write_tables(spark, f"{scratch}/t", site_users=users, page_visits=visits)
    got = {r.page: r.cnt for r in visit_jobs.top_pages_by_age(spark, tables, output=f"{scratch}/o").collect()}
    assert got == {"p1": 4, "p2": 2}
    unmatched = {r.user_name: r.visits for r in visit_jobs.visits_without_user(spark, tables).collect()}
    assert unmatched == {None: 1}


def test_top_k_tie_at_the_boundary(spark, scratch):
    users = [("u", "20")]
    pages = ["a", "b", "c", "d", "f", "e"]
    visits = [(i, "u", p, T0) for i, p in enumerate(pages)]
    tables = write_tables(spark, f"{scratch}/t", site_users=users, page_visits=visits)
    got = visit_jobs.top_pages_by_age(spark, tables, output=f"{scratch}/o").orderBy("rnk").collect()
    assert [(r.rnk, r.page) for r in got] == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    written = [line for _, ls in _part_lines(f"{scratch}/o") for line in ls]
    assert written == ["a,1", "b,1", "c,1", "d,1", "e,1"]


def test_age_filter_bounds(spark):
    users = table(spark, "site_users", [("a", "17"), ("b", "18"), ("c", "25"), ("d", "26"), ("e", None)])
    got = sorted(r.user_name for r in visit_jobs.listings(users, 18, 25).collect())
    assert got == ["b", "c"]


def test_dedupe_keeps_smallest_record_id(spark, scratch):
    lines = [weather_line("+0010"), weather_line("+0020"), weather_line("+0010") + "\r", weather_line("+0010")]
    tables = write_tables(spark, f"{scratch}/t", weather_records=weather_rows(lines))
    kept = weather_jobs.dedupe_weather_records(spark, tables, output=f"{scratch}/o")
    assert sorted(r.record_id for r in kept.collect()) == [1, 2]
    repeated = weather_jobs.repeated_weather_lines(spark, tables).collect()
    assert [(r.copies, r.first_record_id) for r in repeated] == [(3, 1)]


def test_scan_parses_every_row(spark):
    lines = ["", "short", weather_line(), weather_line(length=92)]
    parsed = scan_weather(table(spark, "weather_records", weather_rows(lines)))
    assert parsed.count() == 4
    assert parsed.where(F.col("status") == "malformed").count() == 3


def test_count_distinct_text_per_group(spark):
    from tallyspark.operators.dedupe import count_distinct_text
    rows = [("f1", "a"), ("f1", "a"), ("f1", "b"), ("f2", "a"), ("f2", ""), ("f2", ""), ("f3", "x")]
    df = spark.createDataFrame(rows, "file string, text string")
    got = {r.file: r.n for r in count_distinct_text(df, "file", "text", "n").collect()}
    assert got == {"f1": 2, "f2": 2, "f3": 1}


def test_load_replaces_output_and_splits_every_row(spark, scratch):
    from .conftest import data_dir
    tables = f"{data_dir()}/odd"
    out = f"{scratch}/load"
    first = weather_jobs.load_weather_readings(spark, tables, output=out).count()
    again = weather_jobs.load_weather_readings(spark, tables, output=out).count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = weather_jobs.records(spark, tables).count()
    assert first == again and again + quarantine.count() == total
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"malformed", "missing", "bad_quality"}


def test_user_quarantine_holds_the_rows_that_are_not_ok(spark, scratch):
    from .conftest import data_dir
    checked = visit_jobs.validate_site_users(spark, f"{data_dir()}/odd", output=f"{scratch}/users")
    quarantine = spark.read.parquet(f"{scratch}/users/quarantine")
    assert quarantine.count() == checked.where("status <> 'ok'").count() > 0
    assert {r.status for r in quarantine.select("status").distinct().collect()} <= {"missing_name", "bad_age"}


def test_dedupes_are_idempotent(spark, scratch):
    from .conftest import data_dir
    tables = f"{data_dir()}/odd"
    once = weather_jobs.dedupe_weather_records(spark, tables, output=f"{scratch}/w1")
    write_tables(spark, f"{scratch}/t2", weather_records=[tuple(r) for r in once.collect()])
    twice = weather_jobs.dedupe_weather_records(spark, f"{scratch}/t2", output=f"{scratch}/w2")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    visits_once = visit_jobs.distinct_page_visits(spark, tables, output=f"{scratch}/v1")
    assert sorted(map(tuple, visit_jobs.unique_visits(visits_once).collect())) == sorted(map(tuple, visits_once.collect()))


def test_hot_user_and_hot_page_against_brute_force(spark, scratch):
    import collections
    import random
    rng = random.Random(7)
    users = [(f"u{i}", str(16 + i % 15)) for i in range(40)] + [("hot", "20"), ("hot", "21"), (None, "20")]
    visits = []
    for i in range(3000):
        if i % 3 == 0:
            name, page = "hot", "https://hot.example/"          # a third of all rows on one user and page
        else:
            name = rng.choice([f"u{j}" for j in range(45)] + [None])
            page = rng.choice([f"https://p{j}.example/" for j in range(30)] + [None, ""])
        visits.append((i, name, page, T0))
    tables = write_tables(spark, f"{scratch}/t", site_users=users, page_visits=visits)

    listings = collections.Counter(n for n, a in users if n is not None and 18 <= int(a) <= 25)
    expected = collections.Counter()
    for _, name, page, _ in visits:
        if page is not None and name in listings:
            expected[page] += listings[name]
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = visit_jobs.top_pages_by_age(spark, tables, output=f"{scratch}/o").orderBy("rnk").collect()
    assert [(r.page, r.cnt) for r in got] == top

    per_page = {r.page: (r.visits, r.visitors) for r in visit_jobs.distinct_visitors_per_page(spark, tables).collect()}
    hot = [v for v in visits if v[2] == "https://hot.example/"]
    assert per_page["https://hot.example/"] == (len(hot), 1)
    unmatched = {r.user_name: r.visits for r in visit_jobs.visits_without_user(spark, tables).collect()}
    names = {n for n, _ in users if n is not None}
    assert unmatched == dict(collections.Counter(v[1] for v in visits if v[1] not in names))


def test_hot_station_against_brute_force(spark, scratch):
    import random
    rng = random.Random(11)
    lines = []
    for i in range(2400):
        station = "009457" if i % 3 == 0 else f"{rng.randrange(20):06d}"  # a third of all records on one station
        year = rng.choice(["1901", "1902", "1950"])
        t = rng.randrange(-300, 400)
        temp = ("+" if t >= 0 else "-") + f"{abs(t):04d}"
        lines.append(weather_line(temp, rng.choice("01459"), station=station, stamp=year + "01011200"))
    tables = write_tables(spark, f"{scratch}/t", weather_records=weather_rows(lines))

    by_year = {}
    for rid, line in enumerate(lines, start=1):
        by_year.setdefault(int(line[15:19]), []).append((int(line[87:92]), line[4:10] + "-" + line[10:15], rid))
    best = {y: min((-t, s) for t, s, _ in v) for y, v in by_year.items()}
    got = {r.year: (r.maxTemp, r.stationId) for r in weather_jobs.yearly_extreme_station(weather_jobs.readings(spark, tables)).collect()}
    assert got == {y: (pytest.approx(-b[0] / 10), b[1]) for y, b in best.items()}

    hottest = weather_jobs.hottest_readings_per_year(spark, tables, k=10).collect()
    for y, v in by_year.items():
        expected = [rid for _, _, rid in sorted(v, key=lambda x: (-x[0], x[1], x[2]))[:10]]
        assert [r.record_id for r in sorted((r for r in hottest if r.year == y), key=lambda r: r.rnk)] == expected

    means = {(r.station_id, r.year): r.mean_temp for r in weather_jobs.station_yearly_mean(spark, tables).collect()}
    hot = [t for y, v in by_year.items() for t, s, _ in v if s == "009457-99999" and y == 1901]
    assert means[("009457-99999", 1901)] == pytest.approx(sum(hot) / (10 * len(hot)))
