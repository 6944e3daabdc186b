"""Sessions, next pages, weekly visitors and matched visits, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.previous import previous_within
from tallyspark.plans import job_sql
from tallyspark.plans.visits import jobs, journeys

from .conftest import assert_matches_sql, data_dir
from .helpers import T0, table, write_tables


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
@pytest.mark.parametrize("module, name", [(jobs, "enrich_page_visits"), (journeys, "visit_sessions"), (journeys, "next_pages")])
def test_job_matches_job_sql(spark, module, name, folder):
    tables = f"{data_dir()}/{folder}"
    assert_matches_sql(getattr(module, name)(spark, tables), job_sql("visits", name), tables)


def views(*rows):
    """Made-up views: (visit_id, user, page, minutes after the first)."""
    return [(i, user, page, T0 + dt.timedelta(minutes=m)) for i, user, page, m in rows]


def test_a_busy_session_runs_through_slots_and_midnight(spark, scratch):
    busy = [(i, "u", f"p{i % 7}", 20 * i) for i in range(100)]
    rows = views(*busy, (100, "u", None, 20 * 99 + 30), (101, "u", "late", 20 * 99 + 61), (5, "u", "p5", 100))
    got = journeys.visit_sessions(spark, write_tables(spark, scratch, page_visits=rows)).orderBy("started_at").collect()
    assert [(r.views, r.pages, r.entry_page, r.exit_page) for r in got] == [(101, 7, "p0", None), (1, 1, "late", "late")]
    assert got[0].ended_at == T0 + dt.timedelta(minutes=20 * 99 + 30)


def test_previous_row_lies_in_the_slot_before_at_most(spark):
    minutes = [0, 1, 29, 31, 61, 92, 200, 230]
    rows = table(spark, "page_visits", views(*((m, "u", str(m), m) for m in minutes)))
    found = previous_within(rows, ["user_name"], ["visited_at", "visit_id"], "30 minutes", ["page"])
    expected = {m: str(p) if m - p <= 30 else None for p, m in zip(minutes, minutes[1:])} | {0: None}
    assert {r.visit_id: r.previous and r.previous.page for r in found.collect()} == expected


def test_weeks_count_returning_users_once_and_keep_old_summaries(spark, scratch):
    day = 24 * 60
    rows = views((1, "a", "x", 0), (2, "a", "x", 2 * day), (3, "b", "x", 2 * day), (3, "b", "x", 2 * day),
                 (4, None, "x", 3 * day), (5, "", "y", 4 * day), (6, "c", None, 9 * day))
    tables = write_tables(spark, f"{scratch}/tables", page_visits=rows)
    first = {tuple(r) for r in journeys.rolling_visitors(spark, tables, f"{scratch}/store").collect()}
    expected = set()
    for page in "xy":
        for n in range(10):
            seen = {(i, u) for i, u, p, t in rows if p == page and n - 7 < (t - T0).days <= n}
            if seen:
                expected.add((page, (T0 + dt.timedelta(days=n)).date(), len(seen), len({u for _, u in seen if u is not None})))
    assert {(p, d, n, round(v)) for p, d, n, v in first} == expected
    later = write_tables(spark, f"{scratch}/later", page_visits=[r for r in rows if r[3] >= T0 + dt.timedelta(days=2)])
    again = journeys.rolling_visitors(spark, later, f"{scratch}/store", since=f"{T0 + dt.timedelta(days=2):%Y-%m-%d}")
    assert {tuple(r) for r in again.collect()} == first


def test_weekly_visitors_are_close_to_exact(spark):
    log = spark.range(60_000).select(
        F.col("id").alias("visit_id"), (F.col("id") * 7919 % 20_011).cast("string").alias("user_name"), F.lit("home").alias("page"),
        (F.lit(T0).cast("timestamp_ntz") + F.make_dt_interval((F.col("id") % 7).cast("int"))).alias("visited_at"))
    last = journeys.weekly_visitors(journeys.daily_page_summaries(log)).orderBy(F.desc("day")).first()
    assert last.views == 60_000 and abs(last.visitors - 20_011) < 0.05 * 20_011


def test_names_match_despite_case_and_spaces_and_conflicts_settle_nothing(spark, scratch):
    users = [("Ann ", "20"), ("ann", " 20.0"), ("bob", "30"), ("BOB", "31"), ("cy", "old"), ("", "5"), (None, "5")]
    names = ["ANN", "bob", "cy", "dora", " ", None]
    tables = write_tables(spark, scratch, site_users=users, page_visits=views(*((i, n, "p", i) for i, n in enumerate(names))))
    got = jobs.enrich_page_visits(spark, tables).orderBy("visit_id").collect()
    assert [(r.age, r.match_status) for r in got] == [
        (20, "matched"), (None, "conflicting_age"), (None, "no_age"), (None, "unknown_user"), (None, "no_name"), (None, "no_name")]


def test_empty_log(spark, scratch):
    tables = write_tables(spark, scratch, page_visits=[], site_users=[])
    for job in (journeys.visit_sessions, journeys.next_pages, journeys.rolling_visitors, jobs.enrich_page_visits):
        assert job(spark, tables).count() == 0
