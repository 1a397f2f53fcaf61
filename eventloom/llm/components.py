"""Connected components of a link table, without ever gathering the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the smallest node names its component.

    Alternates two steps that keep components and shorten paths: first each
    node's larger neighbours, then its smaller ones, are hung on the smallest
    neighbour. It ends when a pass changes nothing, after a number of passes
    that grows with the logarithm of the longest path. Each pass is written
    out, so a lost executor costs no more than one pass.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                     F.least("a", "b").alias("component")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("component > node").select(F.col("component").alias("node"), "low").distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("component"))
        small = large.join(lowest, "node").where("low <> component").select(F.col("low").alias("node"), "component")
        edges = materialize(small.union(lowest).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
