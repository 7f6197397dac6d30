"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """The smallest node that each node reaches: rows (node, component) for all nodes of ``links`` (a, b).

    Every node takes the smallest label among its neighbours and then the label of that label, until nothing
    changes; the number of passes grows with the logarithm of the longest chain.  Each pass is a written table.
    """
    edges = scratch.table(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(),
                          f"{name}-links")
    labels = scratch.table(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                           .select("node", F.least("node", "b").alias("component")), f"{name}-0")
    step = 0
    while True:
        step += 1
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        own = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                               F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        new = scratch.table(own.join(jump, "next").select("node", F.least("next", "far").alias("component"), "old"),
                            f"{name}-{step}")
        if new.where("component != old").isEmpty():
            return new.drop("old")
        scratch.drop(f"{name}-{step - 1}")
        labels = new.drop("old")
