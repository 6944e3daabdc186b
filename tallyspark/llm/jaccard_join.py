"""Linking documents whose sets of word n-grams are nearly the same.

One minus the Jaccard similarity is a metric, so distances to pivot documents bound the
distances between all others. Unrelated documents are all at distance 1, where pivots tell
nothing apart; so the corpus is first cut into regions of related documents by min-wise
samples, and the metric join runs inside each region: pivots divide it into Voronoi cells,
a document near a border also joins the cells it could have a partner in, and cells are
joined in the same way. Every link is decided by the exact similarity of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.words import HASHED_BYTES, mixed, text_slices, window_hashes, word_hashes
from tallyspark.operators.materialize import filtered_joins, short_batches, temporary_tables, written

# Two documents meet when they agree on all samples of one band. At similarity 0.8 they fail
# to meet in any of the bands with probability (1 - 0.8**4)**52, about 1e-12.
BANDS, SAMPLES_PER_BAND = 52, 4
_FACTORS = np.random.default_rng(77).integers(1, 2**63, BANDS * SAMPLES_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# One bit of each sample; related documents agree on over three quarters of them (similarity
# over one half), which those at 0.8 miss by ten standard deviations.
_BITS = BANDS * SAMPLES_PER_BAND
_RELATED_BITS = _BITS * 3 // 4
# Close documents (similarity over three quarters) are so near that a partner at 0.8 of the one is related to the other.
_CLOSE_BITS = _BITS * 7 // 8

# Shingles and documents of the regions one task joins in memory; larger regions are compared in blocks.
REGION_SHINGLES = 4_000_000
REGION_DOCUMENTS = 5_000
# Pivots of the first round; later rounds take more of them, as long as they are short.
_PIVOTS_PER_ROUND = 256
_PIVOT_GROWTH = 4
_PIVOT_SHINGLES = 1_000_000
# Sets of neighbouring cells that a task looks at together.
_ROWS_AT_ONCE = 1 << 17
_SMALL_CELL = 16


def shingle_sets(texts: list | pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word runs, A-Z folded.

    A text with fewer words is one run of its own; without words its set is empty.
    """
    for part in text_slices(texts, HASHED_BYTES):
        hashes, counts = word_hashes(part, lower=True)
        runs, at = window_hashes(hashes, words), 0
        for n in counts.tolist():
            if n >= words:
                yield np.unique(runs[at:at + n - words + 1])
            else:
                yield window_hashes(hashes[at:at + n], n) if n else runs[:0]
            at += n


def _gathered(sets: Iterator[np.ndarray], limit: int = 100_000) -> Iterator[list[np.ndarray]]:
    """The sets in lists of about ``limit`` shingles (one empty list for no sets)."""
    some, size = [], 0
    for one in sets:
        some.append(one)
        size += len(one)
        if size >= limit:
            yield some
            some, size = [], 0
    yield some


def _sampled(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per set: its size, a hash of the whole, its band keys and the bits of its samples."""
    sizes = np.array([len(s) for s in sets], np.int64)
    some = np.flatnonzero(sizes)
    node, bands = np.zeros(len(sets), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
    bits = np.zeros((len(sets), 256), bool)
    if len(some):
        values = np.concatenate([sets[i] for i in some])
        starts = np.cumsum(sizes[some]) - sizes[some]
        node[some] = mixed(np.add.reduceat(mixed(values), starts))
        for j, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(values * factor, starts)
            bits[some, j] = (least >> np.uint64(40)) & np.uint64(1)
            bands[some, j // SAMPLES_PER_BAND] = mixed(bands[some, j // SAMPLES_PER_BAND] + least + np.uint64(j))
    return sizes, node, bands, np.packbits(bits, axis=1).view("i8")


def _described(words: int):
    """Per document: set size, a hash of the whole set, band keys and sample bits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_of = [[], [], [], []]
            for some in _gathered(shingle_sets(batch.column("text"), words)):
                for collected, values in zip(rows_of, _sampled(some)):
                    collected.append(values)
            sizes, node, bands, packed = map(np.concatenate, rows_of)
            keys = [b if n else None for b, n in zip(bands.view("i8"), sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes), pa.array(node.view("i8")),
                 pa.array(keys, pa.list_(pa.int64())), *(pa.array(packed[:, k]) for k in range(4))],
                names=["id", "text_key", "n_shingles", "node", "bands", "b0", "b1", "b2", "b3"])
    return rows


def groups_in_cells(cells: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(last set of each set's group, sets that led) by position; ``cells`` is sorted.

    All cells take turns side by side. The first set of a cell that isn't close to an earlier
    leader leads: it joins the groups of all sets of the cell that it is related to. A cell is
    done when it is one group, or when no set is left to lead.
    """
    group, met, led = np.arange(len(cells)), np.zeros(len(cells), bool), np.zeros(len(cells), bool)
    rows = group.copy()
    while len(rows):
        starts = np.flatnonzero(np.diff(cells[rows], prepend=~cells[rows[:1]]))
        turn = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        least, most = np.minimum.reduceat(group[rows], starts), np.maximum.reduceat(group[rows], starts)
        waiting = (least < most) & ~np.logical_and.reduceat(met[rows], starts)
        if not waiting.all():
            rows = rows[waiting[turn]]
            continue
        leaders = np.minimum.reduceat(np.where(met[rows], len(cells), rows), starts)
        led[leaders] = True
        differing = np.bitwise_count(bits[rows] ^ bits[leaders[turn]]).sum(axis=1, dtype=np.int64)
        related = differing <= _BITS - _RELATED_BITS
        joined = np.maximum.reduceat(np.where(related, group[rows], -1), starts)
        renamed = np.arange(len(cells))
        renamed[group[rows[related]]] = joined[turn[related]]
        group[rows] = renamed[group[rows]]
        met[rows[differing <= _BITS - _CLOSE_BITS]] = True
    return group, led


def _pairs_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each set with the last one of its group, for rows sorted by cell."""
    def pairs(rows: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        last, led = groups_in_cells(rows[:, 0], rows[:, 2:].view(np.uint64))
        some = np.flatnonzero(last != np.arange(len(rows)))
        nodes = np.unique(np.column_stack([rows[some, 1], rows[last[some], 1]]), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], names=["a", "b"]), rows[led]

    held = [np.empty((0, 6), np.int64)]
    for batch in batches:
        held.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, held)) < _ROWS_AT_ONCE:
            continue
        rows = np.concatenate(held)
        # The last cell may go on. Of one that is too long to hold, the leaders do.
        cut = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        found, leaders = pairs(rows[:cut] if cut else rows)
        held = [rows[cut:] if cut else leaders]
        yield found
    yield pairs(np.concatenate(held))[0]


def related_pairs(described: DataFrame) -> DataFrame:
    """(a, b): pairs of sets that join the sets related through a common band.

    A task reads the cells of a band sorted, so each set gives at most one pair in a cell,
    however many sets of the cell it is related to. The sets that one set meets in different
    cells are then paired with each other instead: they are few, so near copies of a text
    give about one pair each, not one for each band.
    """
    bits = ("b0", "b1", "b2", "b3")
    sets = described.groupBy("node").agg(*[F.any_value(c).alias(c) for c in ("bands", *bits)])
    pairs = (sets.select(F.explode("bands").alias("cell"), "node", *bits).repartition("cell").sortWithinPartitions("cell", "node")
             .mapInArrow(_pairs_in_cells, "a long, b long"))
    met = pairs.groupBy("a").agg(F.collect_set("b").alias("met")).withColumn("b", F.array_max("met"))
    joined = F.array_append(F.array_remove("met", F.col("b")), F.col("a"))
    return met.select(F.explode(joined).alias("a"), "b").distinct()


def regions(described: DataFrame) -> DataFrame:
    """(node, region): sets that a common band and enough common samples join, directly or through others."""
    return components(related_pairs(described)).withColumnRenamed("component", "region")


class _Links:
    """Components of the documents of one region, by position."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def similarities(pivot: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(intersection, union) sizes of ``pivot`` with each set; all are sorted and not empty."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    at = np.searchsorted(pivot, values)
    at[at == len(pivot)] = 0
    common = np.add.reduceat((pivot[at] == values).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    return common, sizes + len(pivot) - common


def join_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a region, the first set it is linked with, directly or through others.

    Sets link when 100 * intersection >= percent * union.
    """
    links, reach = _Links(len(sets)), 1 - percent / 100

    def compare(pivot: int, others: np.ndarray) -> np.ndarray:
        common, union = similarities(sets[pivot], [sets[i] for i in others])
        for i in others[100 * common >= percent * union]:
            links.join(pivot, int(i))
        return 1 - common / union

    def split(cell: np.ndarray) -> list[np.ndarray]:
        """Join the pivots of a cell with all of it; returns the cells that are left to join."""
        if len({links.find(int(i)) for i in cell}) < 2:
            return []
        count = int(len(cell) ** 0.5) if len(cell) > _SMALL_CELL else len(cell)
        others = cell[count:]
        # The pivots are done: each meets every document of the cell.
        distances = np.empty((count, len(others)), np.float32)
        for row, pivot in enumerate(cell[:count]):
            distances[row] = compare(int(pivot), cell)[count:]
        if not len(others):
            return []
        nearest, least = distances.argmin(axis=0), distances.min(axis=0)
        borders = distances <= least + 2 * reach + 1e-6
        if borders.sum() > 2 * len(others):
            return [others]  # the pivots do not tell these apart
        return [others[borders[p]] for p in np.unique(nearest)]

    cells = [np.arange(len(sets))]
    while cells:
        cells.extend(split(cells.pop()))
    return np.array([links.find(i) for i in range(len(sets))])


def _linked(words: int, percent: int):
    def links(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("node", ignore_index=True)
        first = join_region(list(shingle_sets(region["text"].tolist(), words)), percent)
        nodes = region["node"].to_numpy()
        return pd.DataFrame({"a": nodes, "b": nodes[first]})
    return links


def _linked_to_pivots(words: int, percent: int):
    def links(members: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(pivots):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets, nodes = list(shingle_sets(members["text"].tolist(), words)), members["node"].to_numpy()
        # One link to the first of each group says as much as all links within it.
        groups, n = _Links(len(members) + len(pivots)), len(members)
        for k, pivot in enumerate(shingle_sets(pivots["text"].tolist(), words)):
            common, union = similarities(pivot, sets)
            for i in np.flatnonzero(100 * common >= percent * union):
                groups.join(n + k, int(i))
        nodes = np.concatenate([nodes, pivots["node"].to_numpy()])
        first = np.array([groups.find(i) for i in range(len(nodes))])
        linked = first != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[first[linked]]})
    return links


def _links_of_large_regions(members: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Links within regions too large for one task; ``members`` has region, node, n_shingles, text, part, parts.

    Pivots meet every other document of their region, which is spread over many tasks.
    Documents linked into the region's largest component need no turn as a pivot as long as
    it is the largest: in the end all that were no pivots are in one component.
    """
    columns = ("region", "part", "node", "text")
    found, done, todo, count = None, None, members.select("region", "node", "n_shingles"), _PIVOTS_PER_ROUND
    while True:
        todo = written(todo, "pivots-to-come")
        if not todo.head(1):
            return found
        order = Window.partitionBy("region").orderBy(F.xxhash64("node")).rowsBetween(Window.unboundedPreceding, 0)
        ranked = todo.select("region", "node", F.count(F.lit(1)).over(order).alias("turn"),
                             F.sum("n_shingles").over(order).alias("shingles"))
        short = (F.col("turn") <= _PIVOTS_PER_ROUND) | (F.col("shingles") <= _PIVOT_SHINGLES)
        now = written(ranked.where((F.col("turn") <= count) & short), "pivots")
        count *= _PIVOT_GROWTH
        pivots = (members.join(now.select("region", "node"), ["region", "node"])
                  .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
        # Both sides come from one table; new aliases keep their columns apart.
        pivots = pivots.select(*[F.col(c).alias(c) for c in columns])
        links = (members.select(*columns).groupBy("region", "part").cogroup(pivots.groupBy("region", "part"))
                 .applyInPandas(_linked_to_pivots(words, percent), "a long, b long"))
        found = written(links if found is None else found.unionByName(links), "large-region-links")
        joined = (members.select("region", "node", "n_shingles").join(components(found), "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
        largest = (joined.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
        outside = joined.join(largest, "region").where("component <> largest").select("region", "node", "n_shingles")
        turned = now.select("region", "node")
        done = written(turned if done is None else done.unionByName(turned), "past-pivots")
        todo = outside.join(done, ["region", "node"], "left_anti")


def link_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every document.

    Documents link when their sets of ``words``-word runs have a Jaccard similarity of at
    least ``percent``/100; ``component_id`` is the smallest key reachable by links. A null
    text, or one without words, has no runs and links with nothing; neither does a document
    without a key. Sets are compared by 64-bit hashes of their runs.
    """
    with temporary_tables(documents.sparkSession):
        return written(_near_duplicates(documents, words, percent, key, text), "near-duplicates", outlives=True)


def _near_duplicates(documents: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    texts = documents.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("text_key"),
                             F.col(text).alias("text"))
    with short_batches(documents.sparkSession):
        described = written(texts.mapInArrow(_described(words), "id long, text_key long, n_shingles long, node long, "
                                             "bands array<long>, b0 long, b1 long, b2 long, b3 long"), "shingle-sets")
    filled = described.where("n_shingles > 0 AND id IS NOT NULL")
    in_region = regions(filled)

    # One document stands for all with the same set.
    chosen = (filled.join(in_region, "node").groupBy("region", "node", "n_shingles")
              .agg(F.min(F.struct("id", "text_key")).alias("first")))
    chosen = written(chosen.select("region", "node", "n_shingles", "first.*"), "region-members")
    sizes = chosen.groupBy("region").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("documents"))
    parts = F.ceil(F.greatest(F.col("total") / REGION_SHINGLES, F.col("documents") / REGION_DOCUMENTS)).cast("long")
    chosen = written(chosen.join(sizes, "region").withColumn("parts", parts), "region-parts")
    with filtered_joins(documents.sparkSession):
        # Only texts of sets in a region are shuffled; every region has more than one set.
        members = written(texts.join(chosen.where("documents > 1").select("region", "node", "id", "text_key", "n_shingles", "parts"), ["id", "text_key"])
                          .dropDuplicates(["region", "node"])
                          .select("region", "node", "n_shingles", "text", "parts",
                                  F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")), "region-texts")
    links = (members.where("parts = 1").select("region", "node", "text").groupBy("region")
             .applyInPandas(_linked(words, percent), "a long, b long"))
    large = _links_of_large_regions(members.where("parts > 1"), words, percent)
    linked = components(links if large is None else links.unionByName(large))

    whole = (filled.join(linked, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = whole.groupBy("component").agg(F.min("id").alias("component_id"))
    empty = described.where("n_shingles = 0 OR id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (whole.join(smallest, "component").select("id", "n_shingles", "component_id").unionByName(empty)
            .withColumnRenamed("id", key))
