"""The tree of shared beginnings of conversations.

A model that reads conversations with a common beginning can compute that beginning once.
Identical conversations are first collapsed into one sequence with a weight and a list of
the conversations that end there. Sequences that only begin another one are dropped to find
the leaves. Each remaining turn is then one prefix, and prefixes are added up with their
weights, so the work grows with the number of turns, not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.running import running_totals
from tallyspark.operators.materialize import written

_ORDER = ("turn", "role", "text")
_MODULUS = (1 << 63) - 1
_EMPTY = hashlib.sha256(b"").hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): each conversation's turns numbered from 1.

    Turns are ordered by ``turn`` (NULL first), equal ones by role and text. A NULL role or
    text counts as empty. Rows without a conversation are left out.
    """
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = running_totals(filled, "conv_id", _ORDER, {"position": F.lit(1)})
    return numbered.select("conv_id", F.col("position").cast("long").alias("position"), "role", "text")


def _prefix(first: Column, second: Column) -> Column:
    """A 128-bit key of a prefix from the sums over its turns."""
    return F.struct(*[F.pmod(total, F.lit(_MODULUS)).cast("long").alias(name)
                      for name, total in (("a", first), ("b", second))])


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, bytes): every prefix that ends with a turn.

    A prefix is known by the sums of two hashes of its turns, each taken with its position.
    """
    hashes = {name: F.xxhash64(F.lit(seed), "position", "role", "text").cast("decimal(20,0)")
              for name, seed in (("a", 1), ("b", 2))}
    short = written(turns.select("conv_id", "position", F.octet_length("text").alias("bytes"),
                                 *[h.alias(f"own_{name}") for name, h in hashes.items()]), "turn-hashes")
    summed = running_totals(short, "conv_id", ["position"], {name: F.col(f"own_{name}") for name in hashes})
    return summed.select("conv_id", F.col("position").alias("depth"), _prefix(F.col("a"), F.col("b")).alias("node"),
                         _prefix(F.col("a") - F.col("own_a"), F.col("b") - F.col("own_b")).alias("parent"), "bytes")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows to (node, first, ids): runs of one node's ids as text."""
    for batch in batches:
        nodes = list(zip(*(batch.column(name).to_pylist() for name in ("a", "b"))))
        ids = batch.column("conv_id").to_pylist()
        starts = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
        runs = list(zip(starts, [*starts[1:], len(ids)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([nodes[i][0] for i, _ in runs], pa.int64()), pa.array([nodes[i][1] for i, _ in runs], pa.int64()),
             pa.array([ids[i] for i, _ in runs], pa.int64()), pa.array([",".join(map(str, ids[i:j])) for i, j in runs], pa.string())],
            names=["a", "b", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, first, ids) rows to one digest per node; only a node's running hash is held."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])],
                                          names=["a", "b", "ends_sha256"])
    for batch in batches:
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    yield result()
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield result()


def _end_lists(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ascending, comma-joined ids of the conversations that end at a node.

    All ids are sorted and joined to runs by many tasks first; a node's digest then reads few rows.
    """
    flat = ends.select("node.a", "node.b", "conv_id")
    runs = written(flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
                   .mapInArrow(_joined_ids, "a long, b long, first long, ids string"), "end-lists")
    return (runs.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one at depth 0 included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may name further
    ones without a turn. A node is known by its depth and its smallest member:

    * conv_id: the smallest conversation that begins so; parent_conv_id: its parent's (root: NULL)
    * n_convs: conversations that begin so; n_children: different next turns
    * n_leaves: nodes without children at or below it
    * saved_tokens: text bytes that need no second reading at or below it: each node's last
      text once for every member but the first
    * ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, comma-joined

    No conversations give no rows. Repeated turn rows are turns like any other.
    """
    prefixes = written(_prefixes(written(in_order(turns), "turns-in-order")), "prefixes")
    root = _prefix(F.lit(0), F.lit(0))
    ids = prefixes.select("conv_id") if conversations is None else \
        prefixes.select("conv_id").unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))

    # Identical conversations become one sequence, named by the smallest of them.
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("end"), F.max("depth").alias("length"))
    ends = written(ids.distinct().join(last, "conv_id", "left")
                   .select("conv_id", F.coalesce("end", root).alias("node"), F.coalesce("length", F.lit(0)).alias("length")), "ends")
    sequences = written(ends.groupBy("node", "length").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")),
                        "sequences")
    paths = prefixes.join(sequences.select("conv_id", "length", "weight"), "conv_id")
    roots = sequences.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"),
                             F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).alias("bytes"), "length", "weight")
    paths = written(paths.unionByName(roots), "paths")

    # A sequence that another one continues is no leaf.
    continued = paths.where("depth < length").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = written(paths.join(leaves, "conv_id", "left").groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")), "nodes")

    # Every node is counted on the path of its smallest member, and so once in each node above.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    counted = written(paths.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left")
                      .select("conv_id", "node", (-F.col("depth")).alias("height"), F.coalesce("saved", F.lit(0)).alias("saved")), "savings")
    saved = (running_totals(counted, "conv_id", ["height"], {"below": F.col("saved")})
             .groupBy("node").agg(F.sum("below").alias("saved_tokens")))
    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, "node").join(children, "node", "left").join(_end_lists(ends), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")))
