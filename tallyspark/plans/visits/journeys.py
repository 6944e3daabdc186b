"""Jobs that follow users through the visit log: sessions, next pages, weekly visitors.

A view is a distinct ``visit_id``; copies count once. A user's log is never sorted as a
whole: it is cut by time, so one very active user is the work of many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.materialize import written
from tallyspark.operators.previous import previous_within
from tallyspark.operators.sketches import distinct_sketch_by_key
from tallyspark.operators.sort import top_k_per_group
from tallyspark.plans.visits.jobs import unique_visits, visits
from tallyspark.session import scratch_path

GAP = "30 minutes"
WEEK_DAYS = 7


# ---------------------------------------------------------------- transforms

def sessions(views: DataFrame, gap: str = GAP) -> DataFrame:
    """(user_name, started_at, ended_at, views, pages, entry_page, exit_page) of distinct views.

    Views that fall into one slot of length ``gap`` are always of one session, so views are
    first reduced to one row per user, slot and page. Only the slots of a user, whose number
    is bounded by the time they span, are then put in order to see where a session starts.
    """
    moment = F.struct("visited_at", "visit_id")
    pages = written(views.where(F.col("user_name").isNotNull())
                    .groupBy("user_name", F.window("visited_at", gap).start.alias("slot"), "page")
                    .agg(F.count(F.lit(1)).alias("views"), F.min(moment).alias("first"), F.max(moment).alias("last")),
                    "pages-by-slot")
    slots = pages.groupBy("user_name", "slot").agg(F.min("first.visited_at").alias("first_at"),
                                                   F.max("last.visited_at").alias("last_at"))
    in_order = Window.partitionBy("user_name").orderBy("slot")
    before = F.lag("last_at").over(in_order) + F.expr(f"INTERVAL {gap}")
    opens = before.isNull() | (F.col("first_at") > before)
    started = F.max(F.when(F.col("opens"), F.col("first_at"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    slots = slots.withColumn("opens", opens).select("user_name", "slot", started.alias("started_at"))
    return (pages.join(slots, ["user_name", "slot"]).groupBy("user_name", "started_at")
            .agg(F.max("last.visited_at").alias("ended_at"), F.sum("views").alias("views"),
                 F.count_distinct("page").alias("pages"), F.min_by("page", "first").alias("entry_page"),
                 F.max_by("page", "last").alias("exit_page")))


def page_steps(views: DataFrame, gap: str = GAP) -> DataFrame:
    """(page, next_page, cnt): how often a user's next view within ``gap`` showed another page."""
    named = views.where(F.col("user_name").isNotNull() & F.col("page").isNotNull())
    followed = previous_within(named, ["user_name"], ["visited_at", "visit_id"], gap, ["page"])
    return (followed.where(F.col("previous.page") != F.col("page"))
            .groupBy(F.col("previous.page").alias("from_page"), "page").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("from_page").alias("page"), F.col("page").alias("next_page"), "cnt"))


def daily_page_summaries(views: DataFrame) -> DataFrame:
    """(day, page, views, visitors_sketch): one small mergeable summary per page and day.

    Views without a page have a summary too, as they show how far the log reaches.
    """
    days = views.withColumn("day", F.to_date("visited_at"))
    return distinct_sketch_by_key(days, ["day", "page"], "user_name", "visitors_sketch", "views")


def weekly_visitors(summaries: DataFrame) -> DataFrame:
    """(page, day, views, visitors): each page's last seven days, merged from daily summaries."""
    last_day = summaries.agg(F.max("day")).head()[0]
    weeks = F.sequence("day", F.least(F.date_add("day", WEEK_DAYS - 1), F.lit(last_day)))
    return (summaries.where(F.col("page").isNotNull())
            .select("page", F.explode(weeks).alias("week_of"), "views", "visitors_sketch")
            .groupBy("page", F.col("week_of").alias("day"))
            .agg(F.sum("views").alias("views"),
                 F.hll_sketch_estimate(F.hll_union_agg("visitors_sketch")).cast("double").alias("visitors")))


# ---------------------------------------------------------------------- jobs

def visit_sessions(spark: SparkSession, tables_dir: str, gap: str = GAP) -> DataFrame:
    """Each user's views grouped into sessions: a pause longer than ``gap`` starts a new one.

    (user_name, started_at, ended_at, views, pages, entry_page, exit_page); views without a
    user name are left out, and ``pages`` counts distinct non-NULL pages.
    """
    return sessions(unique_visits(visits(spark, tables_dir)), gap)


def next_pages(spark: SparkSession, tables_dir: str, gap: str = GAP, k: int = 5) -> DataFrame:
    """(page, rnk, next_page, cnt, share): the ``k`` pages most often viewed right after each page.

    ``share`` is the part of all steps from the page, those beyond the first ``k`` included.
    """
    steps = written(page_steps(unique_visits(visits(spark, tables_dir)), gap), "page-steps")
    totals = steps.groupBy("page").agg(F.sum("cnt").alias("total"))
    ranked = top_k_per_group(steps, ["page"], [F.col("cnt").desc(), F.col("next_page").asc()], k)
    return ranked.join(totals, "page").select("page", "rnk", "next_page", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


def rolling_visitors(spark: SparkSession, tables_dir: str, summaries: str | None = None,
                     since: str | None = None) -> DataFrame:
    """(page, day, views, visitors): users of each page over the week that ends on each day.

    One summary per page and day is stored under ``summaries`` in ``day=...`` folders, and
    weeks are merged from those. With ``since`` ('yyyy-mm-dd'), only visits from that day on
    are read: their days are replaced, and earlier days keep the summaries they have.
    ``visitors`` is an estimate with an error of about 1%; ``views`` is exact.
    """
    store = summaries or scratch_path(spark, "page_day_summaries")
    log = visits(spark, tables_dir)
    if since:
        log = log.where(F.col("visited_at") >= F.lit(since).cast("timestamp_ntz"))
    (daily_page_summaries(unique_visits(log)).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store))
    stored = spark.read.schema("page string, views long, visitors_sketch binary, day date").parquet(store)
    return weekly_visitors(stored)
