"""Removing passages that already stand in an earlier document.

A window is a run of consecutive words. Windows are dealt by their minimiser, the
smallest hash among the short word runs inside: equal windows have equal minimisers, and
neighbouring windows mostly share theirs, so a stretch of them travels as one packed
string. A stretch whose minimiser no other document has cannot repeat and does not travel,
and equal stretches travel once, from their first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import HASHED_BYTES, mixed, sliding_min, text_slices, window_hashes, word_hashes
from tallyspark.operators.materialize import short_batches, temporary_tables, written

# Words in the runs whose hashes compete to be a window's minimiser.
MINIMISER_WORDS = 8
_STRETCHES_PER_BUCKET = 20_000
# Texts that are rewritten before they are passed on.
_TEXTS_AT_ONCE = 1000
_NONE = np.empty(0, np.uint64)


def _stretches(texts: pa.Array, window: int) -> Iterator[tuple]:
    """(text number, first windows, window counts, minimisers, contents, window hashes) per text."""
    competing = min(MINIMISER_WORDS, window)
    done = 0
    for part in text_slices(texts, HASHED_BYTES):
        words, counts = word_hashes(part)
        windows = window_hashes(words, window)
        smallest = sliding_min(window_hashes(words, competing), window - competing + 1)
        at = 0
        for i, n in enumerate(counts.tolist(), done):
            hashes, own = windows[at:at + max(0, n - window + 1)], smallest[at:at + max(0, n - window + 1)]
            at += n
            if not len(hashes):
                # An empty part of the hashes would keep all of them in memory.
                yield i, _NONE, _NONE, _NONE, _NONE, _NONE
                continue
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            # A minimiser recurring in a long text may join two stretches; cut them at window length,
            # so that the first and the last window together hold every word.
            sizes = np.diff(starts, append=len(own))
            if sizes.max() > window:
                starts = np.concatenate([np.arange(s, s + size, window) for s, size in zip(starts, sizes)])
                sizes = np.diff(starts, append=len(own))
            contents = mixed(hashes[starts] + mixed(hashes[starts + sizes - 1]) * np.uint64(3)
                             + sizes.astype(np.uint64))
            yield i, starts, sizes, own[starts], contents, hashes
        done += len(part)


def _index(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f[:5] for f in _stretches(batch.column("text"), window)]
            lists = [pa.array([f[k].astype(kind) for f in found], pa.list_(pa.from_numpy_dtype(kind)))
                     for k, kind in ((1, "i4"), (2, "i4"), (3, "i8"), (4, "i8"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), *lists],
                                             names=["id", "text_key", "start", "size", "minimiser", "content"])
    return rows


def _packed(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_pylist(), batch.column("text_key").to_pylist()
            wanted, parts = batch.column("contents").to_pylist(), batch.column("parts").to_pylist()
            out: list[tuple] = []
            for i, starts, sizes, minimisers, contents, hashes in _stretches(batch.column("text"), window):
                spread = dict(zip(wanted[i], parts[i]))
                for start, size, minimiser, content in zip(starts.tolist(), sizes.tolist(),
                                                           minimisers.astype("i8").tolist(),
                                                           contents.astype("i8").tolist()):
                    if not (n := spread.get(content)):
                        continue
                    own = hashes[start:start + size]
                    if n == 1:
                        out.append((minimiser, 0, ids[i], keys[i], start, own.tobytes(), None))
                        continue
                    # A very common minimiser: its windows are dealt on by their own hash.
                    part = own % np.uint64(n)
                    for p in np.unique(part).tolist():
                        chosen = np.flatnonzero(part == p).astype("i4")
                        out.append((minimiser, p, ids[i], keys[i], start, own[chosen].tobytes(), chosen.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["minimiser", "part", "id", "text_key", "start", "windows",
                                                    "offsets"])
    return rows


def _later_windows(bucket: pd.DataFrame) -> pd.DataFrame:
    """Windows of a bucket that also start in a document with a smaller id."""
    sizes = bucket["windows"].map(len).to_numpy() // 8
    windows = np.frombuffer(b"".join(bucket["windows"]), np.uint64)
    row = np.repeat(np.arange(len(bucket)), sizes)
    offset = np.concatenate([np.arange(n) if o is None else np.frombuffer(o, "i4")
                             for n, o in zip(sizes, bucket["offsets"])])
    ids = bucket["id"].to_numpy()[row]
    order = np.lexsort((ids, windows))
    windows, ids, row, offset = windows[order], ids[order], row[order], offset[order]
    first = np.flatnonzero(np.concatenate([[True], windows[1:] != windows[:-1]]))
    lowest = np.repeat(ids[first], np.diff(first, append=len(windows)))
    late = np.flatnonzero(ids > lowest)
    return pd.DataFrame({"id": ids[late], "text_key": bucket["text_key"].to_numpy()[row[late]],
                         "start": bucket["start"].to_numpy()[row[late]] + offset[late]}).astype({"start": "int32"})


def _without_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, _TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), _TEXTS_AT_ONCE)):
        totals, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans.as_py() or ():
                gone[span["start"]] += 1
                gone[span["start"] + span["size"] + window - 1] -= 1
            left = np.cumsum(gone[:-1]) == 0
            totals.append(len(words))
            removed.append(len(words) - int(left.sum()))
            kept.append(b" ".join(words if left.all() else [words[i] for i in np.flatnonzero(left)]).decode())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names if c not in ("text", "spans")),
             pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=[*(c for c in batch.schema.names if c not in ("text", "spans")), "n_words", "n_removed", "kept"])


def repeated_spans(documents: DataFrame, window: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text_key, spans): runs of windows of a document that also start in one with a smaller id.

    A span covers ``size`` windows from window ``start`` on. ``text_key`` is a hash of the
    text, which tells rows with a repeated id apart. Windows are compared by 64-bit hashes.
    """
    texts = (documents.where(F.col(key).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("text_key"),
                     F.col(text).alias("text")))
    index = written(texts.mapInArrow(_index(window), "id long, text_key long, start array<int>, size array<int>, "
                                                     "minimiser array<long>, content array<long>"), "stretches")
    stretches = (index.select("id", "text_key", F.explode(F.arrays_zip("start", "size", "minimiser", "content"))
                              .alias("s")).select("id", "text_key", "s.*"))
    firsts = written(stretches.groupBy("minimiser", "content").agg(F.min("id").alias("first"),
                                                                   F.max("id").alias("last")), "first-stretches")
    # Every later copy of a whole stretch goes.
    copies = (stretches.join(firsts.where("first < last").drop("last"), ["minimiser", "content"])
              .where("id > first").select("id", "text_key", "start", "size"))

    # Different stretches with one minimiser may overlap: compare the windows of each one's first document.
    met = (firsts.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("low"),
                                           F.max("first").alias("high")).where("n > 1 AND low < high"))
    parts = F.ceil(F.col("n") / 2_000).cast("long")
    compared = written(firsts.join(met.select("minimiser", parts.alias("parts")), "minimiser")
                       .groupBy(F.col("first").alias("id"))
                       .agg(F.collect_list("content").alias("contents"), F.collect_list("parts").alias("parts")),
                       "compared-stretches")
    n = compared.agg(F.coalesce(F.sum(F.size("contents")), F.lit(0))).first()[0]
    packed = (texts.join(compared, "id")
              .mapInArrow(_packed(window), "minimiser long, part long, id long, text_key long, start int, "
                                           "windows binary, offsets binary"))
    buckets = max(64, n // _STRETCHES_PER_BUCKET)
    later = (packed.groupBy(F.pmod(F.xxhash64("minimiser", "part"), F.lit(buckets)).alias("bucket"))
             .applyInPandas(_later_windows, "id long, text_key long, start int"))
    return (copies.unionByName(later.withColumn("size", F.lit(1))).groupBy("id", "text_key")
            .agg(F.collect_list(F.struct("start", "size")).alias("spans")))


def remove_repeated(documents: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with n_words, n_removed and ``kept``: its remaining words joined by one space.

    A word goes if a window covering it also starts in a document with a smaller ``key``.
    Windows are judged on the input. A null or empty text has no words; a document
    without a key keeps all of its words. The other columns stay; columns named like the
    new ones are replaced.
    """
    with temporary_tables(documents.sparkSession), short_batches(documents.sparkSession):
        spans = written(repeated_spans(documents, window, key, text), "repeated-spans", outlives=True)
    spans = spans.toDF("_id", "_span_text_key", "_spans")
    added = ("n_words", "n_removed", "kept")
    carried = [c for c in documents.columns if c not in added]
    rows = (documents.withColumn("_text_key", F.xxhash64(text))
            .join(spans, (F.col(key) == F.col("_id")) & (F.col("_text_key") == F.col("_span_text_key")), "left")
            .select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col("_spans").alias("spans")))
    own_text = (set(documents.columns) - set(documents.drop(text).columns)).pop()

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Texts travel once, as a part of their row.
        return pa.RecordBatch.from_arrays([batch.column("row"), batch.column("row").field(own_text), batch.column("spans")],
                                          names=["row", "text", "spans"])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return (rows.mapInArrow(lambda batches: _without_spans(map(with_text, batches), window), schema)
            .select(*[F.col(f"row.`{c}`") for c in carried], *added))
