"""Counting copies and near copies of a text as one text.

A text has two sketches, and weighs one divided by the number of texts that share the more
common of them. However many copies there are, together they weigh about as much as one
text. Weights are whole numbers, so that their sums do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.materialize import written

_WHOLE = 1 << 30
# Terms in a sketch: unrelated texts seldom share them all, and an edit seldom meets both sketches.
_SKETCHED = 4


def terms(text: Column) -> Column:
    """Hashes of the distinct terms of a text: runs of letters and digits, lower-cased."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def sketched(texts: DataFrame, own_terms: str = "terms") -> DataFrame:
    """``texts`` with the columns low and high: hashes of the smallest and of the largest terms."""
    ordered = texts.withColumn(own_terms, F.sort_array(own_terms))
    last = F.slice(F.reverse(own_terms), 1, _SKETCHED)
    return ordered.withColumns({"low": F.xxhash64(F.slice(own_terms, 1, _SKETCHED)), "high": F.xxhash64(last)})


def weights(texts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by, low, high, n, weight): the weight of each of the n texts with these sketches.

    Only texts with equal values in the columns ``by`` count as copies of each other.
    """
    pairs = written(texts.groupBy(*by, "low", "high").agg(F.count(F.lit(1)).alias("n")), "sketches")
    low = pairs.groupBy(*by, "low").agg(F.sum("n").alias("as_low"))
    high = pairs.groupBy(*by, "high").agg(F.sum("n").alias("as_high"))
    weight = F.floor(F.lit(_WHOLE) / F.greatest("as_low", "as_high"))
    return written(pairs.join(low, [*by, "low"]).join(high, [*by, "high"])
                   .select(*by, "low", "high", "n", weight.alias("weight")), "text-weights")


def texts_in(weight: Column) -> Column:
    """Aggregate: the number of texts with these weights, copies taken together."""
    return F.round(F.sum(weight) / _WHOLE, 3)
