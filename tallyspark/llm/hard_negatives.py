"""Hard negatives: rows of another label that are nearly as near to an anchor as its positives.

Rows are kept in trees of split points. A row belongs to the split point nearest to it, and
each split point knows the range of its distances to the rows of every sibling. A search
for scores within a window is a search of a ring around the anchor: siblings whose ranges
the ring cannot meet are left out, and the rows that remain are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.blocks import matrix, search_blocks
from tallyspark.operators.materialize import written

_SPLIT_POINTS, _LEAF_ROWS, _QUERIES = 12, 512, 1024
_NONE = np.iinfo(np.int64).min
# Scores and places share one number: a higher score first, then a smaller id.
_PLACES = 1 << 16


class SplitPointTree:
    """Vectors of whole numbers, searched for the largest inner products within a window."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, seed: int = 3):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.labels = ids[order], vectors[order], labels[order]
        # One more coordinate gives all rows the same length, so that the inner product alone
        # decides the distance of a row from a query.
        squares = np.einsum("ij,ij->i", vectors, vectors)[order]
        self.square = float(squares.max())
        self.rest = np.sqrt(self.square - squares)
        random = np.random.default_rng(seed)
        self.nodes: list[tuple] = [()]
        todo = [(0, np.arange(len(ids)))]
        while todo:
            place, rows = todo.pop()
            split = random.choice(rows, _SPLIT_POINTS, replace=False) if len(rows) > _LEAF_ROWS else rows[:0]
            distances = self._between(split, rows)
            nearest = distances.argmin(axis=0) if len(split) else split
            kinds = np.unique(nearest)
            if len(kinds) < 2:  # few rows, or copies of one
                self.nodes[place] = (rows,)
                continue
            ranges = np.array([[distances[:, nearest == k].min(axis=1), distances[:, nearest == k].max(axis=1)] for k in kinds])
            children = range(len(self.nodes), len(self.nodes) + len(kinds))
            self.nodes[place] = (split, ranges[:, 0], ranges[:, 1], children)
            self.nodes.extend([()] * len(kinds))
            todo.extend((child, rows[nearest == k]) for child, k in zip(children, kinds))

    def _between(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        products = self.vectors[some] @ self.vectors[others].T + np.outer(self.rest[some], self.rest[others])
        return np.sqrt(np.maximum(0, 2 * (self.square - products)))

    def search(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, labels: np.ndarray, own: np.ndarray,
               same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score): the ``k`` best rows of each query with a score from ``low`` to ``high``.

        Rows have the query's label, or any other one; the row with the id ``own`` is left out.
        """
        best = np.full((len(queries), k), _NONE)
        floor = low.astype(np.float64)
        squares = np.einsum("ij,ij->i", queries, queries) + self.square

        def ranked(q: np.ndarray, rows: np.ndarray) -> np.ndarray:
            scores = np.rint(queries[q] @ self.vectors[rows].T).astype(np.int64)
            fits = ((scores >= low[q, None]) & (scores <= high[q, None]) & (self.ids[rows] != own[q, None])
                    & ((self.labels[rows] == labels[q, None]) == same_label))
            return np.where(fits, scores * _PLACES + (_PLACES - 1 - rows), _NONE)

        def top(keys: np.ndarray) -> np.ndarray:
            return np.partition(keys, -k, axis=1)[:, -k:]

        def raise_floor(q: np.ndarray, keys: np.ndarray) -> None:
            least = keys.min(axis=1)
            floor[q] = np.where(least > _NONE, np.maximum(floor[q], least // _PLACES), floor[q])

        # First every query goes straight to its nearest leaf: what it finds there narrows its ring.
        for first in (True, False):
            todo = [(0, np.arange(len(queries)))]
            while todo:
                place, q = todo.pop()
                node = self.nodes[place]
                if len(node) == 1:
                    for start in range(0, len(node[0]), _LEAF_ROWS):
                        keys = top(np.concatenate([np.full((len(q), k), _NONE) if first else best[q],
                                                   ranked(q, node[0][start:start + _LEAF_ROWS])], axis=1))
                        raise_floor(q, keys)
                        if not first:
                            best[q] = keys
                    continue
                split, nearest, farthest, children = node
                distances = np.sqrt(np.maximum(0, squares[q, None] - 2 * (queries[q] @ self.vectors[split].T)))
                if first:
                    # Subtrees are named by the split point with the smallest range to them.
                    goes = distances[:, nearest.argmin(axis=1)].argmin(axis=1)
                    todo.extend((child, q[goes == j]) for j, child in enumerate(children) if (goes == j).any())
                    continue
                slack = 1e-6 * self.square**0.5 + 1e-9
                outer = np.sqrt(np.maximum(0, squares[q] - 2 * np.maximum(floor[q], -self.square - squares[q])))[:, None] + slack
                inner = np.sqrt(np.maximum(0, squares[q] - 2 * np.minimum(high[q], squares[q])))[:, None] - slack
                for j, child in enumerate(children):
                    meets = ((nearest[j] <= distances + outer) & (farthest[j] >= distances - outer)
                             & (farthest[j] >= inner - distances)).all(axis=1)
                    if meets.any():
                        todo.append((child, q[meets]))
        query, at = np.nonzero(best > _NONE)
        keys = best[query, at]
        return query, _PLACES - 1 - keys % _PLACES, keys // _PLACES


def _build(rows: pa.StructArray) -> SplitPointTree:
    return SplitPointTree(rows.field("id").to_numpy(), matrix(rows.field("vector")), rows.field("label").to_numpy())


def _search(same_label: bool, k: int):
    def search(tree: SplitPointTree, queries: pa.StructArray) -> pa.RecordBatch:
        found = []
        for start in range(0, len(queries), _QUERIES):
            some = queries.slice(start, _QUERIES)
            own, label, low, high = (some.field(name).to_numpy() for name in ("anchor_id", "label", "low", "high"))
            query, row, score = tree.search(matrix(some.field("vector")), low, high, label, own, same_label, k)
            found.append((own[query], some.field("positive_id").to_numpy(zero_copy_only=False)[query], tree.ids[row], score))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found)],
                                          names=["anchor_id", "positive_id", "id", "score"])
    return search


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have id (long, unique), label (int) and vector (array of whole numbers). A
    row's score is its inner product with the anchor; higher scores come first, ties by
    smaller id. An anchor's positives are the first rows of its label, itself left out. For
    each, the first rows of other labels are returned that score ``least_percent`` to
    ``most_percent`` of the positive's score. Rows with a NULL in any column take no part; an
    anchor meets only vectors of its own length. Inner products must stay below 2**46.
    """
    def whole(table: DataFrame) -> DataFrame:
        known = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        return table.select(F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("label"), "vector").where(known & (F.size("vector") > 0))

    limit = F.lit(1 << 46)
    found = "anchor_id long, positive_id long, id long, score long"
    stored, asked = written(whole(rows), "candidates"), whole(anchors).withColumnRenamed("id", "anchor_id")
    everything = asked.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "label", "vector",
                              (-limit).alias("low"), limit.alias("high"))
    order = [F.desc("score"), F.col("id")]
    near = search_blocks(stored, everything, _build, _search(True, positives), found)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    near = written(near.withColumn("place", place).where(F.col("place") <= positives)
                   .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = (near.join(asked, "anchor_id").select(
        "anchor_id", "positive_id", "label", "vector", F.ceil(F.col("positive_score") * least_percent / 100).alias("low"),
        F.floor(F.col("positive_score") * most_percent / 100).alias("high")).where("low <= high"))
    hard = search_blocks(stored, windows, _build, _search(False, negatives), found)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return (hard.withColumn("rank", rank).where(F.col("rank") <= negatives).join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
