"""Packing tokenised documents into sequences of a fixed length with little padding.

A document is cut into full windows and a tail. The tails' lengths form a histogram of
fixed size, and only the histogram is planned on the driver: combinations of two or three
lengths that fill a window exactly get repeat counts by non-negative least squares; the
counts are rounded down, and what is left is packed greedily, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bpe import SPLIT_PATTERN
from tallyspark.llm.numbering import numbered
from tallyspark.operators.materialize import short_batches, written


def fills(window: int, coarse: int = 16) -> np.ndarray:
    """Combinations of two or three lengths that sum to ``window`` (a pair's third length is 0).

    Every pair; of the triples, those whose shortest length is one of ``coarse`` steps.
    """
    half = np.arange(1, window // 2 + 1)
    found = [np.stack([np.zeros_like(half), half, window - half])]
    for a in range(max(1, window // (3 * coarse)), window // 3 + 1, max(1, window // (3 * coarse))):
        b = np.arange(a, (window - a) // 2 + 1)
        found.append(np.stack([np.full_like(b, a), b, window - a - b]))
    return np.concatenate(found, axis=1).T


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative x minimising the squared distance between the lengths used and the histogram.

    Projected gradient with momentum; each combination uses each of its lengths once.
    """
    target = histogram.astype(float)
    target[0] = 0
    n = len(combinations)
    uses = np.bincount(combinations.ravel(), minlength=len(target)).astype(float)
    uses[0] = 0
    step = 1 / max(1.0, 3 * uses.max())
    x = ahead = np.zeros(n)
    momentum = 1.0
    for _ in range(steps):
        used = np.bincount(combinations.ravel(), np.repeat(ahead, 3), len(target))
        miss = target - used
        miss[0] = 0
        moved = np.maximum(0, ahead + step * miss[combinations].sum(axis=1))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - x)
        x, momentum = moved, following
    return x


def plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths, repeats): sequences that together use every tail; ``histogram[n]`` tails have length n."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    window = len(left) - 1
    sequences: list[tuple[list[int], int]] = []

    def take(lengths: list[int], wanted: int | None = None) -> None:
        kinds, times = np.unique(lengths, return_counts=True)
        most = int((left[kinds] // times).min())
        repeats = most if wanted is None else min(wanted, most)
        if repeats:
            left[kinds] -= times * repeats
            sequences.append((lengths, repeats))

    combinations = fills(window)
    counts = np.floor(repeat_counts(combinations, left)).astype(np.int64)
    for i in np.argsort(-counts, kind="stable"):
        if not counts[i]:
            break
        take([int(n) for n in combinations[i] if n], int(counts[i]))
    while left.any():
        room, lengths, free = window, [], left.copy()
        while (fitting := np.flatnonzero(free[:room + 1])).size:
            lengths.append(int(fitting[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        take(lengths)
    return sequences


def _places(sequences: list[tuple[list[int], int]]) -> tuple[list[tuple], int]:
    """(length, from, to, sequence, offset) for each run of equal tails, and the number of sequences."""
    used: dict[int, int] = {}
    places, first = [], 0
    for lengths, repeats in sequences:
        offset = 0
        for length in lengths:
            start = used.get(length, 0)
            places.append((length, start, start + repeats, first, offset))
            used[length] = start + repeats
            offset += length
        first += repeats
    return places, first


def _tokenised(shared, window: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            totals, digests, pieces = [], [], []
            for text in batch.column(1):
                # Remembering the ids of words is no faster here, and takes memory.
                ids = np.array(tokens.encode_ordinary(text.as_py() or ""), "<u4").tobytes() + end
                cut = [ids[i:i + 4 * window] for i in range(0, len(ids), 4 * window)]
                totals.append(len(ids) // 4)
                digests.append([zlib.crc32(piece) for piece in cut])
                pieces.append(cut if with_ids else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(digests, pa.list_(pa.int64())),
                 pa.array(pieces, pa.list_(pa.binary()))], names=["key", "doc_tokens", "crcs", "pieces"])
        # The worker waits for its next task while others sort and write the pieces.
        pa.default_memory_pool().release_unused()
    return rows


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], window: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: (key, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids]).

    Every text (null: empty) is encoded and followed by ``end_id``. A piece lies in one
    sequence at ``offset``; pieces of a sequence follow each other without gaps and hold
    at most ``window`` ids. ``with_ids`` adds the ids, packed as little-endian unsigned
    32-bit integers; ``ids_crc32`` is their checksum.
    """
    spark = documents.sparkSession
    rows = documents.select(key, text)
    key_type = rows.schema[key].dataType.simpleString()
    with short_batches(spark):
        tokenised = written(rows.mapInArrow(
            _tokenised(spark.sparkContext.broadcast(ranks), window, end_id, with_ids),
            f"key {key_type}, doc_tokens long, crcs array<long>, pieces array<binary>"), "tokenised")

    columns = ["key", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    tail = F.col("doc_tokens") % window
    tails = (tokenised.where(tail > 0).withColumn("length", tail).withColumn("start", F.col("doc_tokens") - tail)
             .withColumn("ids_crc32", F.element_at("crcs", -1)).withColumn("ids", F.element_at("pieces", -1))
             .select(*columns))
    # A piece's row takes its own ids only, not those of the whole document.
    pieces = F.arrays_zip("crcs", "pieces") if with_ids else F.arrays_zip("crcs")
    full = (tokenised.where(F.col("doc_tokens") >= window).select("key", "doc_tokens", F.posexplode(pieces).alias("i", "piece"))
            .withColumn("start", F.col("i").cast("long") * window).where(F.col("start") + window <= F.col("doc_tokens"))
            .withColumn("length", F.lit(window).cast("long")).withColumn("ids_crc32", F.col("piece.crcs")))
    if with_ids:
        full = full.withColumn("ids", F.col("piece.pieces"))

    counts = {r["length"]: r["n"] for r in tails.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    histogram = np.array([counts.get(n, 0) for n in range(window + 1)])
    places, n_sequences = _places(plan(histogram))
    # The table of places depends on the window's length, not on the number of documents.
    # As an Arrow table it needs no Python workers.
    table = spark.createDataFrame(pa.table(dict(zip(("_length", "_from", "_to", "_sequence", "offset"),
                                                    np.array(places or [(0, 0, 0, 0, 0)], np.int64).T.copy()))))
    placed = (numbered(tails, "length", "key", "_number", int(histogram.sum()), least_parts=16)
              .join(F.broadcast(table), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_from"))
                    & (F.col("_number") < F.col("_to")))
              .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_from")))
    full = (full.select(*columns)
            .withColumn("sequence_id", F.monotonically_increasing_id() + n_sequences)
            .withColumn("offset", F.lit(0).cast("long")))
    order = [F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
             *(["ids"] if with_ids else [])]
    return full.select(*order).unionByName(placed.select(*order))
