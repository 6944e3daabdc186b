"""Dealing documents into shards of near equal bytes, equal texts staying together.

Groups are packed best fit decreasing: the largest group first, each into the shard with
the least room that still holds it. Only groups that matter for balance are packed one by
one; the many small ones travel in bundles, so what the driver packs does not grow with
the data.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.numbering import numbered
from tallyspark.operators.materialize import written

# Bundles of small groups, and the part of a shard above which a group is packed by itself.
_BUNDLES_PER_SHARD = 200
_LARGE_PART = 1 / 200


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of every item and the number of bins; no item may exceed ``capacity``.

    Open bins are kept ordered by room, so the tightest fitting one is found by bisection.
    """
    bins: list[tuple[int, int]] = []
    placed, opened = [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(bins, (sizes[item], -1))
        if at < len(bins):
            room, chosen = bins.pop(at)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        insort(bins, (room - sizes[item], chosen))
        placed[item] = chosen
    return placed, opened


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """The shard of every item, for the least capacity at which ``shards`` bins suffice."""
    low, high = max([-(-sum(sizes) // shards), *sizes, 1]), max(sum(sizes), 1)
    best = [0] * len(sizes)
    while low <= high:
        capacity = (low + high) // 2
        placed, opened = best_fit_decreasing(sizes, capacity)
        if opened <= shards:
            best, high = placed, capacity - 1
        else:
            low = capacity + 1
    return best


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    overfull: float = 1.1) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text has none and counts as empty).
    Slots number each shard's documents from 0. Documents of equal text share a shard,
    unless they alone would fill it beyond ``overfull`` times its share: such a group is
    split over as few shards as hold it.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(key, (F.octet_length(content) + 8).cast("long").alias("size"),
                            F.crc32(content.cast("binary")).alias("text_crc32"),
                            F.xxhash64(content).alias("group"))
    rows = written(rows, "document-sizes")
    groups = written(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")),
                     "text-groups")
    total, n_rows = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    share = max(1, -(-total // shards))

    bundles = shards * _BUNDLES_PER_SHARD
    bundle = F.pmod("group", F.lit(bundles)).cast("long")
    is_large = F.col("size") > share * _LARGE_PART
    # At most shards / _LARGE_PART large groups and `bundles` bundles, whatever the data.
    large = groups.where(is_large).select("group", "size").collect()
    small = groups.where(~is_large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()

    sizes, owners = [], []
    for i, r in enumerate(large):
        pieces = 1 if r["size"] <= share * overfull else -(-r["size"] // share)
        sizes += [-(-r["size"] // pieces)] * pieces
        owners += [i] * pieces
    placed = pack_into(sizes + [r["size"] for r in small], shards)
    homes: list[list[int]] = [[] for _ in large]
    for owner, shard in zip(owners, placed):
        homes[owner].append(shard)

    spark = documents.sparkSession
    by_group = spark.createDataFrame([(r["group"], h) for r, h in zip(large, homes)],
                                     "group long, homes array<int>")
    by_bundle = spark.createDataFrame([(r["bundle"], s) for r, s in zip(small, placed[len(sizes):])],
                                      "bundle long, home int")
    piece = F.pmod(F.xxhash64(key), F.size("homes")).cast("int")
    dealt = (rows.withColumn("bundle", bundle)
             .join(F.broadcast(by_group), "group", "left").join(F.broadcast(by_bundle), "bundle", "left")
             .withColumn("shard", F.coalesce(F.get("homes", piece), F.col("home")))
             .select(key, "size", "text_crc32", "shard"))
    return numbered(dealt, "shard", key, "slot", n_rows)
