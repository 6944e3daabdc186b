"""Page-visit jobs (tables ``site_users``: user_name, age text; ``page_visits``:
visit_id, user_name, page, visited_at).

Joins of visits to users are plain equi-joins with no strategy forced. Users are
first reduced to one row per name (with how many times it is listed), so a join
never multiplies visit rows and each visit is weighted by its listing count. The
batch jobs write those listings as a small table before joining, so Spark's own
size check sees their real size: they are broadcast when small; otherwise adaptive
execution splits skewed user keys, and a runtime Bloom filter from the listings can
prune the visit scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.urls import canonical_page
from tallyspark.functions.users import parse_age
from tallyspark.operators.aggregate import count_by_key
from tallyspark.operators.dedupe import keep_first_per_key
from tallyspark.operators.filters import filter_range
from tallyspark.operators.join import join_inner
from tallyspark.operators.materialize import written
from tallyspark.operators.sketches import approx_distinct_by_key, approx_top_items_table
from tallyspark.operators.sort import top_k, top_k_per_group
from tallyspark.session import scratch_path
from tallyspark.sources import text
from tallyspark.sources.delimited import scan_delimited
from tallyspark.sources.tables import read_table

AGE_LO, AGE_HI, TOP_K = 18, 25, 5


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_users")


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_visits")


# ---------------------------------------------------------------- transforms

def typed_users(site_users: DataFrame) -> DataFrame:
    """(user_name, age INT): the user list under its declared schema, no row dropped."""
    return site_users.select("user_name", parse_age("age").alias("age"))


def listings(site_users: DataFrame, lo: int | None = None, hi: int | None = None,
             by_age: bool = False) -> DataFrame:
    """(user_name[, age], listings): named users with a readable age, optionally in [lo, hi]."""
    typed = typed_users(site_users).where(F.col("age").isNotNull() & F.col("user_name").isNotNull())
    if lo is not None:
        typed = filter_range(typed, "age", lo, hi)
    keys = ["user_name", "age"] if by_age else ["user_name"]
    return typed.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))


def page_visits_by_listing(page_visits: DataFrame, listed: DataFrame) -> DataFrame:
    """Visit rows joined to user listings; each row carries its listing count."""
    named = page_visits.where(F.col("user_name").isNotNull())
    return join_inner(named, listed, "user_name")


def ranked_pages(weighted: DataFrame, k: int) -> DataFrame:
    """(rnk, page, cnt): top ``k`` pages by summed listing weight, ties by page."""
    counts = (weighted.where(F.col("page").isNotNull())
                      .groupBy("page").agg(F.sum("listings").cast("bigint").alias("cnt")))
    return top_k(counts, [F.col("cnt").desc(), F.col("page").asc()], k).select("rnk", "page", "cnt")


def top_pages_in_age_range(site_users: DataFrame, page_visits: DataFrame,
                           lo: int = AGE_LO, hi: int = AGE_HI, k: int = TOP_K) -> DataFrame:
    return ranked_pages(page_visits_by_listing(page_visits, listings(site_users, lo, hi)), k)


# ---------------------------------------------------------------------- jobs

def top_pages_by_age(spark: SparkSession, tables_dir: str, lo: int = AGE_LO, hi: int = AGE_HI,
                     k: int = TOP_K, output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The ``k`` pages most visited by users aged ``lo``..``hi`` (visits, not visitors).

    Written as ``page,cnt`` lines in rank order.
    """
    out = output or scratch_path(spark, "top_pages_by_age")
    listed = written(listings(users(spark, tables_dir), lo, hi), "user-listings")
    ranked = ranked_pages(page_visits_by_listing(visits(spark, tables_dir), listed), k)
    ranked = written(ranked.select("rnk", "page", "cnt"), "ranked-pages")
    text.sink_delimited(ranked.orderBy("rnk"), ["page", "cnt"], out, ",", mode)
    return ranked


def load_site_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_name, age): every listed user with the age parsed as an integer or NULL."""
    return typed_users(users(spark, tables_dir))


def validate_site_users(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each user row with its status (ok / missing_name / bad_age) and whether the name repeats.

    Rows that are not ok are written to ``<output>/quarantine`` (replaced on re-run).
    Name counts come from an aggregate joined back on the name, and rows without a
    name skip the join, so neither a hot name nor many NULL names lands in one task.
    """
    out = output or scratch_path(spark, "validate_site_users")
    rows = users(spark, tables_dir).select("user_name", F.col("age").alias("age_text"),
                                           parse_age("age").alias("age"))
    names = count_by_key(rows, "user_name", "_n")
    named = rows.where(F.col("user_name").isNotNull()).join(names, "user_name", "left")
    unnamed = rows.where(F.col("user_name").isNull()).withColumn("_n", F.lit(0).cast("bigint"))
    status = (F.when(F.col("user_name").isNull() | (F.trim("user_name") == ""), "missing_name")
               .when(F.col("age").isNull(), "bad_age").otherwise("ok"))
    checked = named.unionByName(unnamed).select(
        "user_name", "age_text", "age", status.alias("status"),
        (F.coalesce(F.col("_n"), F.lit(0)) > 1).alias("listed_twice"))
    checked = written(checked, "checked-users")
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def page_visit_counts(spark: SparkSession, tables_dir: str, output: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Logged views of every non-NULL page, written as ``page,cnt`` lines."""
    out = output or scratch_path(spark, "page_visit_counts")
    counts = written(count_by_key(visits(spark, tables_dir), "page"), "page-counts")
    text.sink_delimited(counts, ["page", "cnt"], out, ",", mode)
    return counts


def top_pages_per_age(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """(age, rnk, page, cnt): for every age, its users' ``k`` most visited pages."""
    listed = written(listings(users(spark, tables_dir), by_age=True), "user-listings")
    weighted = page_visits_by_listing(visits(spark, tables_dir), listed)
    counts = (weighted.where(F.col("page").isNotNull())
                      .groupBy("age", "page").agg(F.sum("listings").cast("bigint").alias("cnt")))
    ranked = top_k_per_group(counts, ["age"], [F.col("cnt").desc(), F.col("page").asc()], k)
    return ranked.select("age", "rnk", "page", "cnt")


def visits_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(age, visits, visitors, pages) over visits joined to users with a readable age."""
    listed = written(listings(users(spark, tables_dir), by_age=True), "user-listings")
    weighted = page_visits_by_listing(visits(spark, tables_dir), listed)
    return weighted.groupBy("age").agg(F.sum("listings").cast("bigint").alias("visits"),
                                       F.count_distinct("user_name").alias("visitors"),
                                       F.count_distinct("page").alias("pages"))


def distinct_visitors_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, visits, visitors) for every non-NULL page."""
    logged = visits(spark, tables_dir).where(F.col("page").isNotNull())
    return logged.groupBy("page").agg(F.count(F.lit(1)).alias("visits"),
                                      F.count_distinct("user_name").alias("visitors"))


def visits_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_name, visits) for visits whose name matches no listed user (NULL included).

    Visits are counted per name before the anti-join, so the join sees one row
    per logged name rather than one per visit.
    """
    per_name = visits(spark, tables_dir).groupBy("user_name").agg(F.count(F.lit(1)).alias("visits"))
    listed = users(spark, tables_dir).where(F.col("user_name").isNotNull()).select("user_name").distinct()
    return per_name.join(listed, "user_name", "left_anti")


def unique_visits(page_visits: DataFrame) -> DataFrame:
    """One row per visit_id: the earliest copy, then smallest page, then user (NULLs last)."""
    order = [F.col("visited_at"), F.col("page").isNull(), F.col("page"),
             F.col("user_name").isNull(), F.col("user_name")]
    return keep_first_per_key(page_visits, "visit_id", order).select(
        "visit_id", "user_name", "page", "visited_at")


def distinct_page_visits(spark: SparkSession, tables_dir: str, output: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Write the visit log with each delivered-twice view kept once."""
    out = output or scratch_path(spark, "distinct_page_visits")
    unique_visits(visits(spark, tables_dir)).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def match_name(name: str) -> Column:
    """A user name without outer spaces and in lower case, as names are matched despite typing."""
    return F.lower(F.trim(name))


def known_ages(site_users: DataFrame) -> DataFrame:
    """(match_name, age, match_status): one row per listed name, whatever its spelling.

    Listings that disagree on a readable age settle nothing: the name keeps no age.
    """
    listed = site_users.select(match_name("user_name").alias("match_name"), parse_age("age").alias("age"))
    ages = (listed.where(F.col("match_name") != "").groupBy("match_name")
                  .agg(F.min("age").alias("lowest"), F.max("age").alias("highest")))
    status = (F.when(F.col("lowest") != F.col("highest"), "conflicting_age")
               .when(F.col("lowest").isNull(), "no_age").otherwise("matched"))
    return ages.select("match_name", F.when(F.col("lowest") == F.col("highest"), F.col("lowest")).alias("age"),
                       status.alias("match_status"))


def enrich_page_visits(spark: SparkSession, tables_dir: str, output: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Write the clean visit table: each view once, with its user's age and how the user was matched.

    ``match_status`` is no_name, unknown_user, conflicting_age, no_age or matched. Every view
    stays, and as a name has one row in the lookup, none is multiplied. Views without a name
    skip the join, so they do not gather in one task.
    """
    out = output or scratch_path(spark, "enrich_page_visits")
    views = unique_visits(visits(spark, tables_dir)).withColumn("match_name", match_name("user_name"))
    lookup = written(known_ages(users(spark, tables_dir)), "known-ages")
    has_name = F.coalesce(F.col("match_name") != "", F.lit(False))
    found = (views.where(has_name).join(lookup, "match_name", "left")
                  .withColumn("match_status", F.coalesce("match_status", F.lit("unknown_user"))))
    nameless = (views.where(~has_name).withColumn("age", F.lit(None).cast("int"))
                     .withColumn("match_status", F.lit("no_name")))
    columns = ["visit_id", "user_name", "page", "visited_at", "age", "match_status"]
    found.select(*columns).unionByName(nameless.select(*columns)).write.mode(mode).parquet(out)
    return spark.read.parquet(out)


def daily_page_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, views, visitors, pages) per calendar day of visit time."""
    logged = visits(spark, tables_dir).withColumn("day", F.to_date("visited_at"))
    return logged.groupBy("day").agg(F.count_distinct("visit_id").alias("views"),
                                     F.count_distinct("user_name").alias("visitors"),
                                     F.count_distinct("page").alias("pages"))


def users_per_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(age, users, names) per parsed age, NULL ages forming one group."""
    typed = typed_users(users(spark, tables_dir))
    return typed.groupBy("age").agg(F.count(F.lit(1)).alias("users"),
                                    F.count_distinct("user_name").alias("names"))


def visits_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_name, views, pages, first_at, last_at) per logged name, NULL included."""
    return visits(spark, tables_dir).groupBy("user_name").agg(
        F.count_distinct("visit_id").alias("views"),
        F.count_distinct("page").alias("pages"),
        F.min("visited_at").alias("first_at"),
        F.max("visited_at").alias("last_at"))


def approx_distinct_visitors_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, approx_visitors) from per-page HLL sketches."""
    logged = visits(spark, tables_dir).where(F.col("page").isNotNull())
    return approx_distinct_by_key(logged, "page", "user_name", "approx_visitors")


def approx_top_pages(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """(page, est_cnt): the most viewed pages from a bounded frequent-items sketch."""
    return approx_top_items_table(visits(spark, tables_dir), "page", k, item="page")


def canonical_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, views, variants): views per canonical page and how many logged spellings fold into it.

    Pages logged with an upper-case scheme or host, http instead of https, a missing
    or extra trailing slash, or tracking parameters are counted as one page.
    """
    logged = visits(spark, tables_dir).where(F.col("page").isNotNull())
    folded = logged.select(canonical_page("page").alias("canonical"), "page")
    return folded.groupBy("canonical").agg(F.count(F.lit(1)).alias("views"),
                                           F.count_distinct("page").alias("variants")
                                           ).withColumnRenamed("canonical", "page")


# Declared schemas of headerless user and visit files.
USER_FILE_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("age", T.IntegerType())])
VISIT_FILE_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("page", T.StringType())])


def top_pages_by_age_from_files(spark: SparkSession, users_path: str, visits_path: str,
                                lo: int = AGE_LO, hi: int = AGE_HI, k: int = TOP_K,
                                users_sep: str = ",", visits_sep: str = "\t",
                                output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The age-band page ranking from headerless delimited files instead of tables.

    Users are ``name<users_sep>age`` lines read under a declared integer age: a field
    that is not an integer, or is absent, is NULL. Visits are ``name<visits_sep>page``
    lines. Fields are not quoted, so they must not contain their separator; an empty
    field reads as NULL. Written as ``page,cnt`` lines in rank order.
    """
    out = output or scratch_path(spark, "top_pages_by_age_from_files")
    site_users = scan_delimited(spark, users_path, USER_FILE_SCHEMA, users_sep)
    listed = (site_users.where(F.col("user_name").isNotNull()).transform(lambda u: filter_range(u, "age", lo, hi))
                        .groupBy("user_name").agg(F.count(F.lit(1)).alias("listings")))
    listed = written(listed, "user-listings")
    page_visits = scan_delimited(spark, visits_path, VISIT_FILE_SCHEMA, visits_sep)
    ranked = ranked_pages(page_visits_by_listing(page_visits, listed), k)
    ranked = written(ranked.select("rnk", "page", "cnt"), "ranked-pages")
    text.sink_delimited(ranked.orderBy("rnk"), ["page", "cnt"], out, ",", mode)
    return ranked
