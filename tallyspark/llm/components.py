"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.materialize import temporary_tables, written


def components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (a, b) with the smallest node it can reach.

    Each round a node takes the smallest label among its neighbours and then the label of
    that label, so long chains close in logarithmically few rounds. Rounds are written as
    tables, so a lost executor repeats only its own tasks.
    """
    with temporary_tables(edges.sparkSession):
        both = written(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where("a <> b").distinct(), "edges")
        labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component"), F.lit(True).alias("moved")), "labels")
        while labels.where("moved").head(1):
            offered = (both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("offer")), "b")
                       .groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer")))
            better = (labels.join(offered, "node")
                      .select("node", F.col("component").alias("old"), F.least("component", "offer").alias("near")))
            jumps = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
            labels = written(better.join(jumps, "near", "left")
                             .select("node", F.least("near", "far").alias("component"),
                                     (F.least("near", "far") < F.col("old")).alias("moved")), "labels")
        return written(labels.select("node", "component"), "components", outlives=True)
