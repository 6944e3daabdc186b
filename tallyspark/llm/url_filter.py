"""Judging URLs by rules, and where no rule speaks, by the company their host keeps.

Trust spreads from trusted hosts along links; distrust spreads from blocked hosts against
the links, to the hosts that point at them (two personalised PageRanks over host edges).
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.materialize import written

# Absolute link targets in a page: the host after href="scheme://" or href="//".
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """The host of a URL, A-Z lower-cased; empty without one."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL; empty without one."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of a short list of ``host/path`` rules that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fitting.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, weight): links between different hosts; a source's weights sum to 1."""
    links = (pages.select(url_host(F.col(url)).alias("source"),
                          F.explode(F.regexp_extract_all(F.col(html), F.lit(_LINKED_HOST), 1)).alias("target"))
             .withColumn("target", _ascii_lower(F.col("target")))
             .where((F.col("source") != "") & (F.col("source") != F.col("target")))
             .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    out = links.groupBy("source").agg(F.sum("n").alias("total"))
    return links.join(out, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """Personalised PageRank of ``seeds`` (kind, host, seed) over ``links`` (kind, source, target, weight).

    Scores are in units of a seed: a host with seed 1 and no links to it scores 1. They
    spread until no score changes by ``tolerance`` or more in a round.
    """
    ranks = passed = seeds.select("kind", "host", F.col("seed").alias("score"))
    while True:
        passed = written(passed.withColumnRenamed("host", "source").join(links, ["kind", "source"])
                         .groupBy("kind", F.col("target").alias("host"))
                         .agg(F.sum(F.col("score") * F.col("weight") * damping).alias("score")), "passed-scores")
        ranks = ranks.unionByName(passed)
        if (passed.agg(F.max("score")).first()[0] or 0.0) < tolerance:
            return ranks.groupBy("kind", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], threshold: float = 0.5,
               tolerance: float = 0.001, damping: float = 0.85, url: str = "url", html: str = "html") -> DataFrame:
    """Every page with host, path, rule, verdict (allow or block), trust and distrust of its host.

    A rule's verdict stands. A page without a rule is blocked when its host's distrust
    exceeds its trust by ``threshold`` or more. A host is a trusted (blocked) seed to the
    degree that allow (block) rules cover its pages; scores spread until they change by less
    than ``tolerance`` in a round. A null URL, or one without ``://``,
    has an empty host and path and is allowed. Columns of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    carried = [c for c in pages.columns if c not in added and c != html]
    host, path = url_host(F.col(url)), url_path(F.col(url))
    blocked = F.col("rule").isin(list(block))
    judged = (pages.select(*[F.col(f"`{c}`") for c in carried], host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow])))

    shares = written(judged.where(F.col("host") != "").groupBy("host").agg(
        F.avg(F.when(F.col("rule").isNotNull() & ~blocked, 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(blocked, 1.0).otherwise(0.0)).alias("distrust")), "host-shares")
    seeds = shares.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, seed)"))
    links = written(host_links(pages, url, html), "host-links")
    backwards = links.groupBy("target").agg(F.sum("weight").alias("total"))
    reverse = (links.join(backwards, "target")
               .select(F.lit("distrust").alias("kind"), F.col("target").alias("source"),
                       F.col("source").alias("target"), (F.col("weight") / F.col("total")).alias("weight")))
    both = written(links.select(F.lit("trust").alias("kind"), "source", "target", "weight")
                   .unionByName(reverse), "host-edges")
    scores = written(spread(seeds.where("seed > 0"), both, tolerance, damping)
                     .groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k)
                                            for k in ("trust", "distrust")]), "host-scores")
    doubtful = F.coalesce(F.col("distrust") - F.col("trust"), F.lit(0.0)) >= threshold
    verdict = F.when(blocked | (F.col("rule").isNull() & doubtful), "block").otherwise("allow")
    return (judged.join(scores, "host", "left").withColumn("verdict", verdict)
            .select(*[f"`{c}`" for c in carried], *added))
